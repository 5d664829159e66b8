"""Properties of the seeded and approximate jobs on the small table set."""

from __future__ import annotations

from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import distributions as D
from barwise.operators import samples as S
from barwise.operators.returns import statistic_rows
from barwise.sources.tables import read_table


def test_assign_batches_cover_each_sample_once(spark, small_dir):
    bars = B.current_bars(read_table(spark, small_dir, "daily_bars"))
    a = S.assign_batches(bars, lookback=5, size=16, epochs=2, seed=3)
    samples = S.split_with_overlap(bars, 5).count()
    assert a.count() == 2 * samples
    assert a.groupBy("symbol", "epoch", "trade_date").count().where("count > 1").count() == 0
    sizes = a.groupBy("symbol", "split", "epoch", "batch").count()
    assert sizes.where("count > 16").count() == 0
    again = S.assign_batches(bars, lookback=5, size=16, epochs=2, seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, a.collect()))
    test = a.where((F.col("split") == "test") & (F.col("epoch") == 0)).collect()
    by_symbol = {}
    for r in test:
        by_symbol.setdefault(r.symbol, []).append((r.trade_date, r.batch))
    for rows in by_symbol.values():
        rows.sort()
        assert [b for _, b in rows] == [i // 16 for i in range(len(rows))]


def test_quantiles_within_rank_error(spark, small_dir):
    bars = B.current_bars(read_table(spark, small_dir, "daily_bars"))
    q = D.return_quantiles_approx(bars).collect()
    rets = {}
    for r in statistic_rows(bars).select("symbol", "r").collect():
        rets.setdefault(r.symbol, []).append(r.r)
    for row in q:
        xs = rets[row.symbol]
        n = len(xs)
        below = sum(1 for x in xs if x < row.value)
        above = sum(1 for x in xs if x > row.value)
        assert below <= (row.q + 0.01) * n + 1e-9
        assert above <= (1 - row.q + 0.01) * n + 1e-9
