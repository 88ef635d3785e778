"""Connected components of links between rows, found by Spark in a few rounds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """For every id in ``links`` (``a``, ``b``): ``id`` and ``component``, the smallest id it reaches.

    Each round hangs all larger neighbours of an id, then all smaller ones, on the
    smallest of them, until every id hangs on the smallest of its component. Rounds
    grow with the logarithm of the longest path. Neighbours are never gathered in
    one place: only their minimum is, and it is joined back from a written table,
    so that adaptive execution can split the links of an id that has very many.
    ``stored`` writes a table to a shared folder under a name and reads it back.
    """
    edges = links.filter("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")
    )
    edges, before = stored(edges.distinct(), "links"), None
    while (state := _summary(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        edges = stored(_hang(both, F.col("to") > F.col("id"), stored), "links")
        edges = stored(_hang(edges, F.lit(True), stored), "links")
    roots = edges.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    return edges.select("id", F.col("to").alias("component")).union(roots)


def _hang(edges: DataFrame, moved: F.Column, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Hang the ``moved`` neighbours of each id, and the id itself, on the smallest id among them all."""
    least = stored(edges.groupBy(F.col("id").alias("_id")).agg(F.least(F.min("to"), F.first("id")).alias("_least")), "least")
    neighbours = edges.filter(moved).join(least, F.col("id") == F.col("_id"))
    neighbours = neighbours.select(F.col("to").alias("id"), F.col("_least").alias("to"))
    return neighbours.union(least.select(F.col("_id"), F.col("_least"))).filter("id != to").distinct()


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first())
