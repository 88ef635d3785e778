"""A Merkle tree over the rows of a table: proof that a row belongs to a published data set.

Each row is hashed to a leaf. Leaves of one group, in the order of their ids, form a
tree: ``fanout`` neighbours are hashed to their parent, and so on until one node
is left. The nodes left of all groups form a tree above in the same way, and its top
is the root. Whoever holds the root can check a row with its siblings on the way up,
which are a few hundred bytes a level, without reading the rest.

Every level is one table of parents with a column for each of their children: equal
digests in a row's columns need no join to be hashed, and a child's siblings are the
other columns. Trees grow by the logarithm of their largest group, and a group with
most of the rows is dealt to tasks by parent like any other.

Digests are lower-case hex SHA-256 of joined strings. A value is hashed as its length in
UTF-8 bytes, a colon and the value, and null as ``-``, so no two rows have the same
string. Ids should be unique; rows that share one are ordered by their digests. Null
ids and null groups come first. An empty table has no rows in its manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .numbering import number_in_order
from .tables import read, stored

FANOUT = 16


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


@dataclass
class Trees:
    """Trees side by side, over nodes with ``tree``, ``place`` (from 0), ``n`` and a struct ``node`` led by ``hash``.

    ``n`` counts the nodes of the tree in that level. ``parents[k]`` holds the
    parents of level ``k``, leaves being level 0, with a column ``_0``, ``_1`` ... for
    each child. ``tops`` has each tree's last node (``tree``, ``hash``, ``level``), and
    ``lone`` the leaves that are a tree by themselves.
    """

    parents: list[DataFrame]
    tops: DataFrame
    lone: DataFrame


def _slots(fanout: int) -> list[str]:
    return [f"_{k}" for k in range(fanout)]


def _joined(slots: list[str]) -> Column:
    """The digests of these children, one after another; missing ones give nothing."""
    return F.concat_ws("", *[f"{name}.hash" for name in slots]) if slots else F.lit("")


def grow(leaves: DataFrame, largest: int, fanout: int) -> Trees:
    """Build trees upwards from their leaves; the ``largest`` tree has that many."""
    nodes, parents, slots = leaves, [], _slots(fanout)
    tops = leaves.filter("n = 1").select("tree", "node.hash", F.lit(0).alias("level"))
    while largest > 1:
        largest = -(-largest // fanout)
        above = F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("n") / fanout).alias("n")
        spread = nodes.filter("n > 1").groupBy("tree", *above).agg(
            *[F.max(F.when(F.col("place") % fanout == k, F.col("node"))).alias(name) for k, name in enumerate(slots)]
        )
        parents.append(stored(spread, "merkle_parents"))
        nodes = parents[-1].select("tree", "place", "n", F.struct(F.sha2(_joined(slots), 256).alias("hash")).alias("node"))
        tops = tops.union(nodes.filter("n = 1").select("tree", "node.hash", F.lit(len(parents)).alias("level")))
    return Trees(parents, stored(tops, "merkle_tops"), leaves.filter("n = 1").select("tree", "node"))


def descend(trees: Trees, tops: DataFrame, fanout: int) -> DataFrame:
    """Every leaf's ``node`` with ``top``, the hash of its tree, and ``path``: what stands left and right of it on its way up.

    ``tops`` are those of the trees, each with the ``path`` from there on.
    """
    slots = _slots(fanout)
    children = F.array(*[
        F.struct(
            F.lit(k).alias("slot"), F.col(name).alias("node"),
            F.struct(_joined(slots[:k]).alias("left"), _joined(slots[k + 1:]).alias("right")).alias("beside"),
        ) for k, name in enumerate(slots)
    ])
    tops = tops.select("tree", F.lit(0).cast("long").alias("place"), F.col("hash").alias("top"), "path", "level")
    found = trees.lone.join(tops.filter("level = 0"), "tree").select("node", "top", "path")
    paths = None
    for level in range(len(trees.parents), 0, -1):
        ended = tops.filter(F.col("level") == level).drop("level")
        paths = ended if paths is None else stored(paths.drop("node"), "merkle_paths").union(ended)
        known = trees.parents[level - 1].join(paths, ["tree", "place"]).select(
            "tree", "place", "top", "path", F.explode(F.filter(children, lambda x: x["node"].isNotNull())).alias("child")
        )
        paths = known.select(
            "tree", (F.col("place") * fanout + F.col("child.slot")).alias("place"), "top",
            F.concat(F.array("child.beside"), "path").alias("path"), "child.node",
        )
    return found if paths is None else found.union(paths.select("node", "top", "path"))


def build_manifest(
    docs: DataFrame, values: list[str], group: str = "source", key: str = "doc_id", carried: dict[str, Column] | None = None,
    fanout: int = FANOUT,
) -> DataFrame:
    """For every row of ``docs``: ``key``, ``leaf``, ``subroot`` of its group, ``root`` and ``path``.

    A leaf hashes ``values``. ``path`` lists, level by level from the leaf to the root,
    the digests to the left and to the right, each joined to one string: the row's
    proof, which :func:`fold` checks. ``carried`` adds further columns.
    """
    extra = {f"carried{k}": c for k, c in enumerate((carried or {}).values())}
    leaves = docs.select(
        F.col(group).alias("group"), F.col(key).alias("key"), leaf_digest(*[F.col(v) for v in values]).alias("hash"),
        *[c.alias(name) for name, c in extra.items()],
    )
    placed = number_in_order(stored(leaves, "merkle_leaves"), "at", F.col("group"), F.col("key"), F.col("hash"))
    groups = stored(placed.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")), "merkle_groups")
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.max("n")).first()
    groups = number_in_order(groups, "tree", F.col("group")).withColumnRenamed("group", "of")
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "n", F.struct("hash", "key", *extra).alias("node")
    )
    trees = grow(nodes, largest or 0, fanout)
    subroots = trees.tops.select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).alias("n"), F.struct("hash", "tree", "level").alias("node")
    )
    above = grow(subroots, n_groups, fanout)
    no_path = F.array().cast("array<struct<left: string, right: string>>")
    tops = descend(above, above.tops.withColumn("path", no_path), fanout).select("node.*", F.col("top").alias("root"), "path")
    root = above.tops.first()
    return descend(trees, stored(tops.drop("root"), "merkle_subroots"), fanout).select(
        F.col("node.key").alias(key), F.col("node.hash").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root and root["hash"]).cast("string").alias("root"), "path",
        *[F.col(f"node.{name}").alias(given) for name, given in zip(extra, carried or {})],
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and what stands beside it on its way up."""
    return F.aggregate(path, leaf, lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests beside a leaf's way up, level by level and from left to right, as one string."""
    return F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), "")


LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root of all, after lower-casing the texts of one id in five.

    Those with a capital letter must fail, and all others must pass.
    """
    docs = read(spark, folder, "documents", *LEAF_COLUMNS)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    tampered = F.when(chosen, leaf_digest(*[F.col(c) for c in LEAF_COLUMNS[:-1]], lowered))
    rows = build_manifest(docs, LEAF_COLUMNS, carried={"tampered": tampered})
    proven = rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        fold(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
