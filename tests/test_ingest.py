"""Parsing the nightly price export, from raw lines built here."""

from __future__ import annotations

import datetime as dt
import os

from barwise.sources.price_files import file_lines, ingest_lines, read_bars_csv, read_export, typed_lines


def _lines(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, text) for path, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, text string")


# Invented export files covering the export's quirks.
FILES = {
    "prices/100001abETF.csv": [
        "date,open,high,low,close,volumn\r",
        " 2021/03/04,2.01,2.05,2,2.04,1500000\r",
        " 2021/03/05,2.04,2.11,2.03,2.1,3100000000\r",
        " 2021/03/05,2.04,2.11,2.03,2.1,3100000000\r",   # repeated line counts once
        " 2021/03/08,2.1,,2.0,2.05,100\r",             # empty field
        " 2021/03/09,2.1,2.2,2.0,x,100\r",             # unparsable close
        " 2021/03/10,2.1,2.2,2.0,2.15,100\r",
        " 2021/03/10,2.1,2.2,2.0,2.16,100\r",          # conflicting line for one date
        "\r",
    ],
    "prices/200002cd.csv": [
        " Date , Open,High,Low,Close,Volume",
        "2022-01-03,10,11,9.5,10.5,7",
    ],
    "prices/300003ef.csv": ["date,open,high,low,volumn", " 2021/03/04,1,1,1,5"],
    "prices/archive/100001abETF.csv": ["date,open,high,low,close,volumn", " 2021/03/04,9,9,9,9,9"],
    "prices/README.txt": ["Price files exported nightly."],
}


def test_ingest_rules(spark):
    r = ingest_lines(_lines(spark, FILES))
    bars = {(b.symbol, b.trade_date): b for b in r.bars.collect()}
    assert set(bars) == {("100001abETF", dt.date(2021, 3, 4)), ("100001abETF", dt.date(2021, 3, 5)),
                         ("200002cd", dt.date(2022, 1, 3))}
    b = bars[("100001abETF", dt.date(2021, 3, 5))]
    assert (b.open, b.high, b.low, b.close, b.volume) == (2.04, 2.11, 2.03, 2.1, 3100000000)
    assert bars[("100001abETF", dt.date(2021, 3, 4))].low == 2.0
    assert bars[("200002cd", dt.date(2022, 1, 3))].close == 10.5
    quarantined = {(q.path, q.line_no): q.reason for q in r.quarantine.collect()}
    assert set(quarantined) == {("prices/100001abETF.csv", 5), ("prices/100001abETF.csv", 6),
                                ("prices/100001abETF.csv", 7), ("prices/100001abETF.csv", 8)}
    assert quarantined[("prices/100001abETF.csv", 7)] == "date has conflicting lines"
    rejected = {x.path: list(x.missing) for x in r.rejected.collect()}
    assert rejected == {"prices/300003ef.csv": ["close"]}


def test_read_export_from_files(spark, scratch):
    for path, lines in FILES.items():
        full = os.path.join(scratch, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    r = read_export(spark, scratch)
    assert r.bars.count() == 3
    assert r.quarantine.count() == 4
    assert r.rejected.count() == 1


def test_typed_lines_keep_bad_ones_apart(spark):
    # Invented lines: too many fields, white space, and a header without a volume.
    more = {"a/1.csv": ["close, DATE ,open\r", "1,2020-01-02,2\t\r", "1,2020-01-02,2", " ", "1,2020-01-02,2,3", "1,2020-01-02"]}
    rows = typed_lines(_lines(spark, FILES | more)).collect()
    assert {r.path for r in rows} == {"prices/100001abETF.csv", "prices/200002cd.csv", "prices/archive/100001abETF.csv", "a/1.csv"}
    assert sorted(r.bad_line for r in rows if r.bad_line) == [
        "1,2020-01-02", "1,2020-01-02,2,3", "2021/03/08,2.1,,2.0,2.05,100", "2021/03/09,2.1,2.2,2.0,x,100"]
    assert all(tuple(r)[1:-1] == (None,) * 6 for r in rows if r.bad_line)
    assert [tuple(r) for r in rows if r.path == "a/1.csv" and not r.bad_line] == 2 * [
        ("a/1.csv", dt.date(2020, 1, 2), 2.0, None, None, 1.0, None, None)]
    assert len([r for r in rows if r.path == "prices/100001abETF.csv"]) == 7


def test_files_are_read_in_splits(spark, scratch):
    path = os.path.join(scratch, "big.csv")
    # Invented bars, one a day.
    lines = ["date,close"] + [f"{dt.date(2000, 1, 1) + dt.timedelta(i)},{i}\r" for i in range(3000)]
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = file_lines(spark, path)
        assert read.select("text").rdd.getNumPartitions() > 1
        assert sorted((r.line_no, r.text) for r in read.collect()) == list(enumerate(lines, 1))
        assert sorted(r.close for r in read_bars_csv(spark, path).collect()) == list(range(3000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_data_line_is_a_bar_or_quarantined(spark, small_dir):
    """On the largest export: nothing is dropped silently, nothing is both kept and quarantined."""
    from pyspark.sql import functions as F

    from barwise.sources.tables import read_table

    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    lines = read_table(spark, folder, "price_files")
    r = ingest_lines(lines)
    rejected = {x.path for x in r.rejected.collect()}
    reasons = {(q.path, q.line_no): q.reason for q in r.quarantine.collect()}
    quarantined = set(reasons)
    kept = {(b.symbol, b.trade_date) for b in r.bars.collect()}
    data = (lines.where(F.col("path").rlike(r"^prices/[^/]+\.csv$") & (F.col("line_no") > 1))
            .select("path", "line_no", "text").distinct().collect())
    seen = 0
    for row in data:
        text = row.text.rstrip("\r").strip()
        if not text:
            continue
        if row.path in rejected:
            assert (row.path, row.line_no) not in quarantined
            continue
        seen += 1
        symbol = row.path[len("prices/"):-len(".csv")]
        # The files of these tables put the date in the first column.
        day = text.split(",")[0].strip().replace("/", "-")
        try:
            date = dt.date.fromisoformat(day)
        except ValueError:
            date = None
        in_bars = (symbol, date) in kept
        assert in_bars or (row.path, row.line_no) in quarantined, (row.path, row.line_no)
        if reasons.get((row.path, row.line_no)) == "date has conflicting lines":
            assert not in_bars, (row.path, row.line_no)
    assert seen > 0
    assert {p for p, _ in quarantined} <= {x.path for x in data} - rejected
