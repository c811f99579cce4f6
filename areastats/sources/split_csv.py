"""Read large CSV files with many tasks each, however their records break over lines.

A quoted field may hold line breaks, so whether a line starts a record depends
on all quotes before it in the file.  Spark deals out each file in splits of
lines.  Every split counts its quotes; a running total over the splits of a
file tells each one whether it begins inside a field, and the same total over
its own lines finds where records start.  Lines of a record then meet, and only
single records are parsed.

Quotes inside a field must be doubled, and the field quoted.  Where a quote is
missing, all that follows up to the next quote looks like one record; a record
of more than ``max_lines`` lines is set aside as a problem and not put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.session import stored
from areastats.sources import landing

MAX_LINES = 10_000


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, split, line_no, line, quotes) for all lines; ``line_no`` orders the lines of a split."""
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    line = F.when(F.col("first"), F.regexp_replace("value", "^\ufeff", "")).otherwise(F.col("value"))
    at = read.select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
    ).withColumn("first", (F.col("split") == 0) & F.col("value").startswith("\ufeff"))
    return at.select("path", "split", "line_no", line.alias("line")).withColumn(
        "quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    )


def _before(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``rows`` with the total of ``value`` over the earlier splits of their file."""
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("path", "split").agg(F.sum(value).alias("total"))
    return rows.join(totals.select("path", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias(name)), ["path", "split"])


def csv_records(spark: SparkSession, path: str, max_lines: int = MAX_LINES) -> DataFrame:
    """(path, record_no, record, n_lines) of the CSV files under ``path``; the header is record -1, blank lines are none.

    ``record`` is NULL if it has more than ``max_lines`` lines.
    """
    lines = stored(_lines(spark, path))  # numbered as this one scan found them
    so_far = Window.partitionBy("path", "split").orderBy("line_no")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    outside = (F.col("quotes_before") + F.coalesce(F.sum("quotes").over(earlier), F.lit(0))) % 2 == 0
    blank = F.col("line").isin("", "\r")
    marked = _before(lines, "quotes", "quotes_before").withColumn("outside", outside).where(~(F.col("outside") & blank)).select(
        "path", "split", "line_no", "line", F.col("outside").cast("long").alias("starts")
    )
    numbered = _before(marked, "starts", "starts_before").select(
        "path", "line_no", "split", "line", (F.col("starts_before") + F.sum("starts").over(so_far) - 2).alias("record_no")
    )
    record = Window.partitionBy("path", "record_no")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(
        F.when(F.col("n_lines") <= max_lines, F.struct("split", "line_no", "line"))
    )), lambda part: part["line"]), "\n")
    return numbered.withColumn("n_lines", F.count("*").over(record)).groupBy("path", "record_no", "n_lines").agg(
        F.when(F.col("n_lines") <= max_lines, F.regexp_replace(text, "\r$", "")).alias("record")
    ).select("path", "record_no", "record", "n_lines")


def read_library_files(spark: SparkSession, path: str, max_lines: int = MAX_LINES) -> DataFrame:
    """Typed library records of the CSV files under ``path``, as ``landing.parse_library_files`` gives them."""
    landing.ship_workers()
    from areastats.sources import tasks

    records = csv_records(spark, path, max_lines)
    headers = records.where("record_no = -1").select("path", F.col("record").alias("header"))

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.name for f in landing_schema]
        for frame in frames:
            rows = [tasks.library_record(*row) for row in frame.itertuples(index=False, name=None)]
            yield pd.DataFrame(rows, columns=names).astype(object)

    landing_schema = landing.LIBRARY_RECORDS.fields
    return (
        records.where("record_no >= 0").join(headers, "path")
        .select("path", "record_no", "record", "n_lines", "header").mapInPandas(parse, landing.LIBRARY_RECORDS)
    )
