"""Link embeddings that point nearly the same way, by an epsilon grid order join.

Unit vectors of cosine ``t`` lie ``sqrt(2 - 2t)`` apart, the join's epsilon. Vectors
are projected on a few leading principal directions, laid on a grid of that width
and sorted by cell, so that a sequence of them is compact in space. Sequences are
cut into blocks with their bounds. Two blocks are joined only if their bounds come
within epsilon of each other: by halves, again and again, dropping halves that are
provably too far apart, until small pieces are compared vector by vector.

In many dimensions a few directions tell whole blocks apart only if the vectors form
clusters. Vectors are therefore also told apart one by one: their places along more
directions, and the length of what these leave out, bound every cosine from above, so
that all components are compared only where the bound allows a link.

Directions come from a bounded sample; they only decide how well distant vectors
are told apart, never which ones are linked. Equal vectors are compared once
and counted as often as they occur.

Only vectors of the same label and length are compared. Vectors that are missing,
all zero or hold a missing or non-finite component link with nothing, nor do rows
without label or id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from .components import components
from .tables import read, sample_of, stored

# Directions that bound cosines, and how many of them the grid has.
DIRECTIONS = 16
GRID_DIRECTIONS = 4
SAMPLE_VECTORS = 4096
# A block holds this many vectors, or fewer long ones.
BLOCK_VECTORS = 4096
BLOCK_BYTES = 1 << 20
LEAF_VECTORS = 256

# Bounds are widened by this much, far above the rounding errors of 32-bit numbers and far below epsilon.
SLACK = 1e-5


@dataclass
class Piece:
    """Neighbours in grid order: components, lengths, outlines, ids and copies.

    An outline holds the places of a unit vector along the leading directions and,
    last, the length of the rest. The product of two outlines is never below the cosine.
    """

    vectors: np.ndarray
    norms: np.ndarray
    outlines: np.ndarray
    ids: np.ndarray
    copies: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def part(self, rows: slice | np.ndarray) -> Piece:
        return Piece(*(x[rows] for x in (self.vectors, self.norms, self.outlines, self.ids, self.copies)))

    def halves(self) -> list[Piece]:
        if len(self) <= LEAF_VECTORS:
            return [self]
        middle = len(self) // 2
        return [self.part(slice(None, middle)), self.part(slice(middle, None))]

    def distance(self, other: Piece) -> float:
        """How far apart two pieces are at least."""
        own, others = self.outlines[:, :-1], other.outlines[:, :-1]
        gap = np.maximum(own.min(0) - others.max(0), others.min(0) - own.max(0))
        return float(np.sqrt((np.maximum(gap, 0) ** 2).sum()))


def join_pieces(a: Piece, b: Piece, cosine: float, epsilon: float, found: list) -> None:
    """Collect (id, linked vectors, an id reached by links) for all links between two pieces, or within one."""
    if a is not b and a.distance(b) > epsilon:
        return
    if len(a) > LEAF_VECTORS or len(b) > LEAF_VECTORS:
        halves_a = a.halves()
        halves_b = halves_a if a is b else b.halves()
        for k, x in enumerate(halves_a):
            for y in halves_b[k if a is b else 0:]:
                join_pieces(x, y, cosine, epsilon, found)
        return
    same = a is b
    possible = a.outlines @ b.outlines.T >= cosine - SLACK
    if same:
        np.fill_diagonal(possible, False)
        a = b = a.part(possible.any(0) | possible.any(1))
    else:
        a, b = a.part(possible.any(1)), b.part(possible.any(0))
    linked = a.vectors @ b.vectors.T / (a.norms[:, None] * b.norms) >= cosine
    if same:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return
    reached_a, reached_b = _reach(linked, a.ids, b.ids, same)
    for piece, links, reached in ((a, linked @ b.copies, reached_a), (b, a.copies @ linked, reached_b))[:1 if same else 2]:
        some = links > 0
        found.append((piece.ids[some], links[some], reached[some]))


def _reach(linked: np.ndarray, a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches through links."""
    largest = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(linked, b, largest).min(1))
        new_b = new_a if same else np.minimum(b, np.where(linked, new_a[:, None], largest).min(0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: every component finite, one at least not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(False).reshape(len(column), -1)


def leading_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal directions of a bounded sample, by the number of components."""
    sample = sample_of(vectors, SAMPLE_VECTORS, "id").select("vector").collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row.vector), []).append(row.vector)
    directions = {}
    for size, rows in by_size.items():
        units = np.array(rows, np.float64)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        directions[size] = np.linalg.eigh(np.cov(units.T, ddof=0).reshape(size, size))[1][:, ::-1][:, :DIRECTIONS]
    return directions


def _places(vectors: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    """Unit vectors along the leading directions; lengths not seen in the sample use the first components."""
    vectors = vectors.astype(np.float64)
    size = vectors.shape[1]
    found = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ directions.get(size, np.eye(size)[:, :DIRECTIONS])
    return np.pad(found, ((0, 0), (0, DIRECTIONS - found.shape[1])))


def _outlines(vectors: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    places = _places(vectors, directions)
    rest = np.sqrt(np.maximum(0, 1 - (places**2).sum(1, keepdims=True)))
    return np.hstack([places, rest]).astype(np.float32)


def grid_blocks(vectors: DataFrame, directions: dict[int, np.ndarray], epsilon: float) -> DataFrame:
    """Sort vectors by label, length and grid cell, and cut the sequence into blocks with their bounds."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                places = _places(_matrix(part["vector"]), directions)[:, :GRID_DIRECTIONS]
                cells = pa.array(list(np.floor(places / epsilon).astype(np.int32)), pa.list_(pa.int32()))
                yield pa.record_batch([*part.columns, cells], [*part.schema.names, "cell"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, size = batch["label"].to_numpy(False), batch["size"].to_numpy()
            edges = np.flatnonzero((label[1:] != label[:-1]) | (size[1:] != size[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(label)]):
                vectors = _matrix(batch["vector"].slice(start, end - start))
                most = max(1, min(BLOCK_VECTORS, BLOCK_BYTES // vectors[0].nbytes))
                for k in range(start, end, most):
                    part, own = batch.slice(k, min(most, end - k)), vectors[k - start:k - start + most]
                    places = _places(own, directions)
                    yield pa.record_batch({
                        "label": part["label"].slice(0, 1),
                        "size": part["size"].slice(0, 1),
                        "low": pa.array([places.min(0)], pa.list_(pa.float64())),
                        "high": pa.array([places.max(0)], pa.list_(pa.float64())),
                        "ids": pa.array([part["id"].to_numpy().tobytes()], pa.binary()),
                        "copies": pa.array([part["copies"].to_numpy().tobytes()], pa.binary()),
                        "vectors": pa.array([own.tobytes()], pa.binary()),
                    })

    located = vectors.mapInArrow(
        locate, StructType([*vectors.schema.fields, *StructType.fromDDL("cell array<int>").fields])
    )
    order = ["label", "size", "cell", "id"]
    fields = "size int, low array<double>, high array<double>, ids binary, copies binary, vectors binary"
    return (
        stored(located, "located").repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(cut, StructType([vectors.schema["label"], *StructType.fromDDL(fields).fields]))
        .withColumn("block", F.monotonically_increasing_id())
    )


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks (``a`` <= ``b``) whose bounds come within ``epsilon``, found by the cells they touch."""

    def touched(side: str, margin: float) -> DataFrame:
        own = [F.col(c).alias(name) for c, name in (("block", side), ("low", f"low_{side}"), ("high", f"high_{side}"))]
        bounds = blocks.select("label", "size", *own)
        for k in range(2):
            cells = [
                F.floor((F.col(f"{end}_{side}")[k] + sign * margin) / epsilon) for end, sign in (("low", -1), ("high", 1))
            ]
            bounds = bounds.withColumn(f"cell{k}", F.explode(F.sequence(*cells)))
        return bounds

    gaps = F.zip_with(
        F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x))
    pairs = touched("a", epsilon).join(touched("b", 0.0), ["label", "size", "cell0", "cell1"])
    return pairs.filter((F.col("a") <= F.col("b")) & (distance <= epsilon)).select("a", "b").distinct()


def link_vectors(
    rows: DataFrame, cosine: float, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each row: ``key``, ``n_links`` (other rows at least ``cosine`` similar) and ``component_id``.

    ``component_id`` is the smallest key reachable by links. Keys are whole numbers.
    """
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + SLACK
    # Vectors travel as they are stored, in 32 or 64 bits; cosines are computed in 64.
    single = rows.schema[vector].dataType == ArrayType(FloatType(), rows.schema[vector].dataType.containsNull)
    component, kind = (np.float32, "array<float>") if single else (np.float64, "array<double>")
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"), F.col(label).alias("label"))
    valid = usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull()
    distinct = stored(
        rows.filter(valid).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.size("vector")), "vectors",
    )
    directions = leading_directions(distinct)
    blocks = stored(grid_blocks(distinct, directions, epsilon), "blocks")

    def piece(row: dict, side: str) -> Piece:
        ids, copies = (np.frombuffer(row[f"{n}_{side}"], np.int64) for n in ("ids", "copies"))
        vectors = np.frombuffer(row[f"vectors_{side}"], component).reshape(len(ids), -1).astype(np.float64)
        return Piece(vectors, np.linalg.norm(vectors, axis=1), _outlines(vectors, directions), ids, copies)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (row,) = batch.slice(k, 1).to_pylist()
                found: list = []
                a = piece(row, "a")
                join_pieces(a, a if row["a"] == row["b"] else piece(row, "b"), cosine, epsilon, found)
                if found:
                    yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "links", "reached"])

    content = ["ids", "copies", "vectors"]
    pairs = near_blocks(blocks, epsilon)
    for side in ("a", "b"):
        named = [F.col(c).alias(f"{c}_{side}") for c in content]
        pairs = pairs.join(blocks.select(F.col("block").alias(side), *named), side)
    links = stored(pairs.mapInArrow(join, "id long, links long, reached long"), "links")
    classes = components(links.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    found = stored(
        distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(classes, "id", "left")
        .select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ), "found",
    )
    linked = rows.filter(valid).join(found, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.filter(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", key)


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings of a label, at a cosine of 0.93; one of each class is kept."""
    linked = link_vectors(read(spark, folder, "embeddings", "vec_id", "embedding", "label"), 0.93)
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
