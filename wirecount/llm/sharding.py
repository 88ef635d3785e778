"""Deal rows to shards by descending a weighted tree of regions, racks and shards.

At every level each child draws ``ln(u) / weight`` from a hash ``u`` of the row's
key and the child's name, and the largest draw wins. A child is chosen in
proportion to its weight, and a changed weight moves rows only into or out of
that child: all other draws stay as they were. Shards added under a region of
their own therefore take rows only into themselves.

Null keys count as one key. Rows that share a key share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .numbering import number_within
from .tables import read, stored

# A tree maps a child's name to its subtree, or a shard's name to (number, weight).
Tree = dict[str, "Tree | tuple[int, float]"]

SHARDS = 8


def weight(node: Tree | tuple[int, float]) -> float:
    """The weight of a shard, or the sum of the weights below a node."""
    return node[1] if isinstance(node, tuple) else sum(weight(x) for x in node.values())


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The number of the shard that ``key`` falls to."""
    draws = []
    for name, child in tree.items():
        if weight(child) <= 0:
            continue
        at = f"{path}/{name}"
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(at)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        below = F.lit(child[0]) if isinstance(child, tuple) else shard_of(key, child, at)
        draws.append((F.log(uniform) / F.lit(float(weight(child))), below))
    if not draws:
        raise ValueError("a tree needs a shard of positive weight")
    best = draws[0][0] if len(draws) == 1 else F.greatest(*[x for x, _ in draws])
    chosen = draws[-1][1]
    for draw, below in reversed(draws[:-1]):
        chosen = F.when(draw == best, below).otherwise(chosen)
    return chosen


def even_tree(shards: int, racks: int = 2, regions: int = 2) -> Tree:
    """Shards 0..n-1 of weight 1, in ``regions`` regions of ``racks`` racks."""
    tree: Tree = {}
    for number in range(shards):
        region = tree.setdefault(f"region{number % regions}", {})
        region.setdefault(f"rack{number // regions % racks}", {})[f"shard{number}"] = (number, 1.0)
    return tree


def grown(tree: Tree, number: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own."""
    return {**tree, f"region-of-{number}": {"rack0": {f"shard{number}": (number, weight)}}}


def assign_shards(rows: DataFrame, key: str, tree: Tree) -> DataFrame:
    """Add ``shard``, the shard each row's ``key`` falls to."""
    return rows.withColumn("shard", shard_of(F.col(key), tree).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight, its place there, and its shard once a ninth is added.

    A null text has size 1 and the checksum of an empty one.
    """
    tree = even_tree(SHARDS)
    docs = read(spark, folder, "documents", "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    placed = assign_shards(docs, "doc_id", tree).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        shard_of(F.col("doc_id"), grown(tree, SHARDS)).cast("int").alias("grown_shard"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    numbered = number_within(stored(placed, "shards"), "shard", "row_id", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
