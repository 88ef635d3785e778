"""Gapless numbers within groups or in order, without one task ever holding a whole group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

# Rows sorted together; larger groups are dealt to more buckets.
ROWS_PER_BUCKET = 100_000


def number_within(rows: DataFrame, group: str, row_id: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each ``group``.

    ``rows`` must be a written table whose ``row_id`` is unique. Each group is
    dealt to buckets of about :data:`ROWS_PER_BUCKET` rows by a hash of
    ``row_id``; rows are numbered within their bucket, on top of the sizes of the
    buckets before it, so a group with most of the rows spreads like any other.
    """
    size = rows.agg(F.count(F.lit(1))).first()[0]
    buckets = max(1, math.ceil(size / ROWS_PER_BUCKET))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(row_id), F.lit(buckets)))
    before = Window.partitionBy("_group").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
        .select("_group", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(row_id)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")))
        .withColumn(name, (F.col("_place") + F.col("_before")).cast("long"))
        .drop("_bucket", "_place", "_group", "_b", "_before")
    )


def number_in_order(rows: DataFrame, name: str, *order: F.Column) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... over all rows in the given order, which should leave no ties.

    ``rows`` should be a written table: it is read once to sample the order and
    once to sort. Each task sorts one range of the order; the rows of the ranges
    before it are added afterwards. Result rows come from a written table.
    """
    size = rows.agg(F.count(F.lit(1))).first()[0]
    ranges = max(1, math.ceil(size / ROWS_PER_BUCKET))
    # The generated id holds the number of the range above bit 33 and the place in it below.
    placed = stored(
        rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        "ordered",
    )
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))  # one row for 100,000
        .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    return (
        placed.join(offsets, part == F.col("_range"))
        .withColumn(name, place + F.col("_before")).drop("_at", "_range", "_before")
    )
