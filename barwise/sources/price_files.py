"""Typed daily bars from the nightly CSV export.

The export is one file per symbol, ``prices/<symbol>.csv``.  ``file_lines`` reads files as
numbered lines, in splits, so a file of any size is read by many tasks.  Two parsers work on
such lines, or on a stored table of them:

* ``typed_lines`` gives one row per line and keeps a bad line in a column of its own;
* ``ingest_lines`` gives one bar per symbol and date, with bad lines in quarantine.

Rules of ``ingest_lines``: only files directly in the folder whose name ends in ``.csv`` count; line 1
is the header, whose names are trimmed and compared case-insensitively, with
``volumn`` read as ``volume``; fields bind by name.  A file without a ``date``
or ``close`` column is rejected whole.  Data lines lose a trailing carriage
return and surrounding blanks, and empty lines are skipped.  Dates are
``yyyy/MM/dd`` or ``yyyy-MM-dd``; prices are decimals (whole numbers may lack a
point) and volume an integer.  A line with an empty or unparsable field is
quarantined; identical repeated lines count once; a date with two different
readable lines is quarantined entirely.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COLUMNS = ["date", "open", "high", "low", "close", "volume"]
REQUIRED = ["date", "close"]
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"


@dataclass
class Ingested:
    bars: DataFrame        # symbol, trade_date, open, high, low, close, volume
    quarantine: DataFrame  # path, line_no, reason
    rejected: DataFrame    # path, missing (array of column names)


def _header_names(text: F.Column) -> F.Column:
    names = F.transform(F.split(F.regexp_replace(text, "\r$", ""), ","),
                        lambda c: F.lower(F.trim(c)))
    return F.transform(names, lambda c: F.when(c == "volumn", F.lit("volume")).otherwise(c))


def _parse_number(field: F.Column) -> F.Column:
    return F.when(field.rlike(NUMBER), field.try_cast("double"))


def ingest_lines(lines: DataFrame, folder: str = "prices") -> Ingested:
    """Parse raw export lines into bars, quarantined lines and rejected files."""
    prefix = folder.rstrip("/") + "/"
    in_folder = (F.col("path").startswith(prefix)
                 & ~F.substr("path", F.lit(len(prefix) + 1)).contains("/")
                 & F.col("path").endswith(".csv"))
    # Rows equal in path and line_no are identical copies: a hash distinct
    # collapses them map-side.
    files = lines.where(in_folder).select("path", "line_no", "text").distinct()
    files = files.withColumn(
        "symbol", F.regexp_extract(F.col("path"), r"([^/]+)\.csv$", 1))

    headers = (files.where(F.col("line_no") == 1)
               .select("path", _header_names(F.col("text")).alias("names")))
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED]),
                       lambda c: ~F.array_contains(F.col("names"), c))
    headers = headers.withColumn("missing", missing)
    rejected = headers.where(F.size("missing") > 0).select("path", "missing")
    accepted = headers.where(F.size("missing") == 0).select("path", "names")

    text = F.trim(F.regexp_replace(F.col("text"), "\r$", ""))
    body = (files.where(F.col("line_no") > 1).withColumn("line", text)
            .where(F.col("line") != "")
            .join(accepted, "path"))
    fields = F.split(F.col("line"), ",")

    def field(name: str) -> F.Column:
        pos = F.array_position(F.col("names"), name)
        return F.when(pos > 0, F.trim(F.try_element_at(fields, pos.cast("int"))))

    present = {c: F.array_contains(F.col("names"), c) for c in COLUMNS}
    raw = {c: field(c) for c in COLUMNS}
    date_text = raw["date"]
    parsed = {
        "trade_date": F.coalesce(F.try_to_date(date_text, "yyyy/MM/dd"),
                                 F.try_to_date(date_text, "yyyy-MM-dd")),
        **{c: _parse_number(raw[c]) for c in ["open", "high", "low", "close"]},
        "volume": F.when(raw["volume"].rlike(INTEGER), raw["volume"].try_cast("bigint")),
    }
    out_name = {"date": "trade_date"}
    bad = F.lit(False)
    for c in COLUMNS:
        value = parsed[out_name.get(c, c)]
        bad = bad | (present[c] & (raw[c].isNull() | (raw[c] == "") | value.isNull()))
    typed = body.select("path", "line_no", "symbol", "line", bad.alias("_bad"),
                        *[v.alias(k) for k, v in parsed.items()])
    bad_lines = typed.where(F.col("_bad")).select(
        "path", "line_no", F.lit("empty or unparsable field").alias("reason"))
    good = typed.where(~F.col("_bad"))
    # One aggregation per (symbol, trade_date) decides whether the date has a
    # single distinct line (min = max) and takes its values; it combines
    # map-side, so repeated lines collapse before the shuffle.
    values = ["open", "high", "low", "close", "volume"]
    per_date = good.groupBy("symbol", "trade_date").agg(
        (F.min("line") == F.max("line")).alias("_single"),
        *[F.first(c).alias(c) for c in values])
    bars = per_date.where(F.col("_single")).select("symbol", "trade_date", *values)
    conflicts = (good.join(per_date.where(~F.col("_single")).select("symbol", "trade_date"),
                           ["symbol", "trade_date"], "left_semi")
                 .select("path", "line_no", F.lit("date has conflicting lines").alias("reason")))
    return Ingested(bars=bars, quarantine=bad_lines.unionByName(conflicts), rejected=rejected)


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, text) of every line of the files at ``path``, nested folders included.

    A large file is read in several splits.  Lines are numbered within their split, and the
    line counts of the splits before it, one small row each, give the number in the file.
    """
    split = ["file", "start"]
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                   F.col("value").alias("text"), F.monotonically_increasing_id().alias("place")))
    sizes = raw.groupBy(*split).count()
    before = F.sum("count").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*split, F.coalesce(before, F.lit(0)).alias("offset"))
    nth = F.row_number().over(Window.partitionBy(*split).orderBy("place"))
    return raw.withColumn("nth", nth).join(offsets, split).select(
        "file", (F.col("offset") + F.col("nth")).cast("int").alias("line_no"), "text")


def read_export(spark: SparkSession, root: str, folder: str = "prices") -> Ingested:
    """Read the export's files below ``root/<folder>`` and parse them.

    Nested folders are read but then ignored by the same path rule as the line table.
    """
    base = f"{root.rstrip('/')}/{folder.strip('/')}"
    inside = re.sub("^[a-z0-9]+:/*", "/", base) + "/"
    below = F.substr("file", F.locate(inside, F.col("file")) + len(inside))
    rel = F.concat(F.lit(folder.strip("/") + "/"), below)
    return ingest_lines(file_lines(spark, base).select(rel.alias("path"), "line_no", "text"), folder)


WHITE_SPACE = " \t\n\r\f\v"
TYPED_COLUMNS = ["trade_date", "open", "high", "low", "close", "volume"]


def file_headers(lines: DataFrame) -> DataFrame:
    """(path, names, missing) of every file: its column names and the required ones it lacks."""
    names = F.transform(F.split("text", ","), lambda c: F.lower(F.trim(c, F.lit(WHITE_SPACE))))
    names = F.transform(names, lambda c: F.when(c == "volumn", F.lit("volume")).otherwise(c))
    missing = F.array_except(F.array(*map(F.lit, REQUIRED)), F.col("names"))
    return lines.where("line_no = 1").select("path", names.alias("names")).withColumn("missing", missing)


def typed_lines(lines: DataFrame) -> DataFrame:
    """(path, trade_date, open, high, low, close, volume, bad_line) of every line after the first.

    ``lines`` has path, line_no and text.  Blank lines, and files whose header lacks a date
    or close column, give no rows; repeated lines stay repeated.  White space around a line
    or field does not matter.  A line with another number of fields than the header, or with
    an empty or unparsable one, is kept in ``bad_line`` and has no values.  In other lines only
    columns that the file lacks are null.
    """
    headers = file_headers(lines).where(F.size("missing") == 0).select("path", "names")
    rows = (lines.where("line_no > 1").select("path", F.trim("text", F.lit(WHITE_SPACE)).alias("line"))
            .where("line != ''").join(headers, "path")
            .withColumn("fields", F.transform(F.split("line", ","), lambda f: F.trim(f, F.lit(WHITE_SPACE)))))

    def field(name: str) -> F.Column:
        at = F.array_position("names", name).cast("int")
        return F.when(at > 0, F.get("fields", at - 1))

    date, volume = field("date"), field("volume")
    values = {"trade_date": F.coalesce(F.try_to_date(date, "yyyy/MM/dd"), F.try_to_date(date, "yyyy-MM-dd")),
              **{c: _parse_number(field(c)) for c in ["open", "high", "low", "close"]},
              "volume": F.when(volume.rlike(INTEGER), volume.try_cast("bigint"))}
    unread = [F.array_contains("names", name) & F.col(c).isNull() for name, c in zip(COLUMNS, TYPED_COLUMNS)]
    bad = (F.size("fields") != F.size("names")) | F.array_contains("fields", "")
    for condition in unread:
        bad = bad | condition
    typed = rows.withColumns(values).withColumn("bad", bad)
    return typed.select("path", *[F.when(~F.col("bad"), F.col(c)).alias(c) for c in TYPED_COLUMNS],
                        F.when(F.col("bad"), F.col("line")).alias("bad_line"))


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """``typed_lines`` of the price CSV files at ``path``, a file or a folder."""
    return typed_lines(file_lines(spark, path).withColumnRenamed("file", "path"))
