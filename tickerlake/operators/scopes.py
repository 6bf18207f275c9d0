"""Date ranges per ticker, merged so that every row is asked for once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARLIEST, LATEST = "0001-01-01", "9999-12-31"


def merged_ranges(asked: DataFrame) -> DataFrame:
    """One row per ticker with its disjoint ranges, from any number of overlapping ones.

    ``asked`` has ticker, desde and hasta (inclusive; null is open).  A range
    that ends before it starts covers nothing.  Ranges are first reduced to
    one per ticker and first day, so a ticker that most requests ask for costs
    no more than its days.
    """
    first, last = F.coalesce("desde", F.lit(EARLIEST).cast("date")), F.coalesce("hasta", F.lit(LATEST).cast("date"))
    longest = (
        asked.select("ticker", first.alias("first"), last.alias("last"))
        .where(F.col("first") <= F.col("last"))
        .groupBy("ticker", "first")
        .agg(F.max("last").alias("last"))
    )
    in_order = Window.partitionBy("ticker").orderBy("first")
    covered = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(covered.isNull() | (F.col("first") > covered), 1).otherwise(0)
    grouped = longest.withColumn("starts", starts).withColumn("number", F.sum("starts").over(in_order))
    ranges = grouped.groupBy("ticker", "number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy("ticker").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def rows_in_ranges(rows: DataFrame, ranges: DataFrame, date: str) -> DataFrame:
    """Rows whose ``date`` lies in one of their ticker's ranges, once each; without a date, none."""
    within = F.exists("ranges", lambda span: F.col(date).between(span["first"], span["last"]))
    return rows.join(ranges, "ticker").where(within).select(*rows.columns)
