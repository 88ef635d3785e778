"""Pack token sequences of documents into as few training sequences as possible.

Only the number of pieces of each length matters to a packing, so bins are
planned from that histogram: at most one count per length, however many
documents there are. A plan is a list of patterns, each with the number of bins
filled alike. Every piece then finds its bin from its number among the pieces of
its length.

A null or empty text is a piece that holds the end id alone. Texts longer than a
sequence, and only those, are cut.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .numbering import number_within
from .tables import read, stored
from .tokenizing import REMEMBERED_BYTES, encoder

SEQUENCE_TOKENS = 2048
END_ID = 0


@dataclass
class Pattern:
    """``bins`` bins, each holding ``content[length]`` pieces of each length."""

    content: dict[int, int]
    bins: int


def plan_bins(counts: dict[int, int], size: int) -> list[Pattern]:
    """Best-two-fit over a histogram of lengths.

    A bin is filled greedily with the longest pieces that fit. Then its smallest
    piece makes way for the two unpacked pieces that fill the widened gap best,
    if they fill it better. The same filling is repeated for as many bins as the
    counts allow, so the work depends on the number of lengths, not of pieces.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        content: dict[int, int] = {}
        free = left.copy()
        gap = size
        while gap > 0 and (fitting := np.flatnonzero(free[:gap + 1])).size:
            length = int(fitting[-1])
            taken = min(int(free[length]), gap // length)
            content[length] = taken
            free[length] -= taken
            gap -= taken * length
        if gap > 0:
            smallest = min(content)
            if pair := _best_pair(free, gap + smallest, above=smallest):
                content[smallest] -= 1
                for length in pair:
                    content[length] = content.get(length, 0) + 1
                content = {length: n for length, n in content.items() if n}
        bins = min(int(left[length]) // n for length, n in content.items())
        for length, n in content.items():
            left[length] -= bins * n
        plan.append(Pattern(content, bins))
    return plan


def _best_pair(free: np.ndarray, gap: int, above: int) -> tuple[int, int] | None:
    """The two available lengths with the largest sum over ``above`` and up to ``gap``."""
    lengths = np.flatnonzero(free[:gap])
    if not lengths.size:
        return None
    # For each first length, the longest second one that still fits; 0 if none does.
    seconds = np.concatenate([[0], lengths])
    at = np.searchsorted(lengths, gap - lengths, "right")
    alone = (seconds[at] == lengths) & (free[lengths] < 2)
    second = seconds[at - alone]
    total = np.where(second > 0, lengths + second, 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(second[best])) if total[best] > above else None


def cut_documents(
    docs: DataFrame, tokenizer: str, size: int, end_id: int, key: str, text: str, remembered: int = REMEMBERED_BYTES
) -> DataFrame:
    """Encode texts, append ``end_id`` and cut those over ``size`` ids; one row per piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer, remembered).ids
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for number, content in enumerate(batch["text"]):
                ids = memoryview(ids_of(content.as_py() or "") + end)
                for k, at in enumerate(range(0, len(ids) // 4, size)):
                    part = ids[4 * at:4 * (at + size)]
                    row.append(number)
                    piece.append(k)
                    start.append(at)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            columns = {
                "key": batch["key"].take(pa.array(row, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"key {kind}, piece int, start long, length long, ids_crc32 long"
    )


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces with a unique ``piece_id``."""
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # one row per length, ``size`` at most
    keys, first_bins, copies, offsets = [], [], [], []
    used = dict.fromkeys(counts, 0)
    bin_number = 0
    for pattern in plan_bins(counts, size):
        offset = 0
        for length, n in pattern.content.items():
            keys.append((length << 48) + used[length])
            first_bins.append(bin_number)
            copies.append(n)
            offsets.append(offset)
            used[length] += n * pattern.bins
            offset += n * length
        bin_number += pattern.bins
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    table = [np.array(x, np.int64)[order] for x in (keys, first_bins, copies, offsets)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, bins, per_bin, at = table
        for batch in batches:
            length = batch["length"].to_numpy()
            key = (length << 48) + batch["number"].to_numpy()
            k = np.searchsorted(starts, key, "right") - 1
            within = key - starts[k]
            columns = {
                "sequence_id": pa.array(bins[k] + within // per_bin[k]),
                "offset": pa.array(at[k] + within % per_bin[k] * length),
            }
            kept = [n for n in batch.schema.names if n != "number"]
            yield pa.record_batch([*(batch[n] for n in kept), *columns.values()], [*kept, *columns])

    numbered = number_within(pieces, "length", "piece_id", "number")
    schema = ", ".join(f"`{n}` {t}" for n, t in numbered.dtypes if n != "number")
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    key: str = "doc_id", text: str = "text", remembered: int = REMEMBERED_BYTES,
) -> DataFrame:
    """Pack every text of ``docs``; one row per piece, with its sequence and its place there.

    A worker remembers about ``remembered`` bytes of words and their ids: more is faster.
    Columns: ``key``, piece, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers), sequence_id, offset.
    """
    pieces = cut_documents(docs, tokenizer, size, end_id, key, text, remembered)
    pieces = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    return place_pieces(pieces, size).drop("piece_id").withColumnRenamed("key", key)


def document_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The sequence of 2048 tokens, and the place in it, of every piece of every document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, folder, "documents", "doc_id", "text"), tokenizer)
