"""Jobs that store their result: a rerun replaces the stored table instead of adding to it."""

from __future__ import annotations

import os

from barwise.operators.bars import current_bars
from barwise.plans import market, models
from tests.helpers import bars_frame


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_risk_summary_rerun_replaces_the_table(spark, small_dir, scratch):
    out = os.path.join(scratch, "summary")
    first = _rows(market.risk_summary(spark, small_dir, out_path=out))
    second = _rows(market.risk_summary(spark, small_dir, out_path=out))
    assert first and first == second
    assert len({r[0] for r in second}) == len(second)


def test_splits_are_written_per_split_and_symbol_without_an_index(spark, small_dir, scratch):
    out = os.path.join(scratch, "splits")
    first = _rows(market.write_splits(spark, small_dir, out_path=out))
    second = market.write_splits(spark, small_dir, out_path=out)
    assert first == _rows(second)
    assert "idx" not in second.columns
    splits = sorted(d for d in os.listdir(out) if d.startswith("split="))
    assert splits == ["split=test", "split=train"]
    assert all(d.startswith("symbol=") for d in os.listdir(os.path.join(out, "split=train"))
               if not d.startswith((".", "_")))


def test_linear_weights_are_stored_once_per_model(spark, small_dir, scratch):
    out = os.path.join(scratch, "weights")
    models.linear_fit(spark, small_dir, out_path=out)
    stored = models.linear_fit(spark, small_dir, out_path=out)
    ids = [r.model_id for r in stored.collect()]
    assert ids and len(ids) == len(set(ids))


def test_action_log_quarantine_holds_exactly_the_unreadable_steps(spark, scratch):
    import pytest

    root = os.environ.get("TEST_DATA_DIR")
    odd = os.path.join(root, "odd") if root else None
    if not odd or not os.path.isdir(odd):
        pytest.skip("the odd table set is missing")
    from barwise.plans import agents
    from barwise.sources.tables import read_table

    out = os.path.join(scratch, "quarantine")
    clean = {(r.run_id, r.step) for r in agents.clean_action_log(spark, odd, out).collect()}
    held = spark.read.parquet(out).collect()
    logged = read_table(spark, odd, "agent_actions").select("run_id", "step", "action") \
        .distinct().collect()
    words = {(r.run_id, r.step): r.action for r in logged}
    assert len(words) == len(logged)
    assert held and clean.isdisjoint({(q.run_id, q.step) for q in held})
    assert clean | {(q.run_id, q.step) for q in held} == set(words)
    for q in held:
        action = words[(q.run_id, q.step)]
        if action is None:
            assert q.reason == "null action"
        else:
            assert action.strip().lower() not in {"buy", "sell", "hold"}
            assert q.reason == "unknown action: " + action.strip().lower()


def test_bars_of_a_larger_feed_are_in_more_parts(spark):
    feed = bars_frame(spark, {f"S{i}": [1.0, 2.0] for i in range(30)})
    few, many = (current_bars(feed.repartition(n)).rdd.getNumPartitions() for n in (1, 6))
    assert many == 6 * few > 6
