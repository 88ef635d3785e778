"""Byte-level BPE ids of texts, and texts of ids, from a file of token ranks.

The merges are a finite-state transducer whose states are tokens: it reads the bytes of
the next token and writes its id. Two tokens can stand side by side only if merging
their joint bytes gives back just these two, and a row of tokens is what BPE makes of
a text exactly if that holds for every pair of neighbours. There is one such row, and one
way to each place on it, so the transducer tries the longest next token first and goes
back where none can follow, never to the same place twice. Its steps are worked out when a
text first needs them and dropped together when there are too many, so memory is bounded.

Texts are first cut by a split pattern, and no token crosses a cut; the ids of pieces
that come again are remembered, in bounded memory. Special tokens
are not known: their strings are ordinary text. Ids are bytes here: unsigned 32-bit
integers, little-endian. A null text has no ids, null ids have no text, and ids
that do not spell UTF-8 give U+FFFD for what cannot be read.
"""

from __future__ import annotations

import base64
import codecs
import functools
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import read
from .tokenizing import Memory, little_endian

# How texts are cut before merging: contractions, letters, digits, other signs and white space apart.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Steps from one token to the next that are remembered per worker, about 100 bytes each.
MAX_STATES = 200_000

# Bytes of pieces and their ids remembered per worker, besides these steps.
REMEMBERED_BYTES = 60 << 20

# Ids decoded at a time.
CHUNK_IDS = 1 << 16

_NEVER = 1 << 32


class Merges:
    """Token ranks, which are the ids too: the neighbours of lowest joint rank merge first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.token = ranks, {rank: token for token, rank in ranks.items()}
        self.reach: dict[bytes, int] = {}  # the length of the longest token that begins with these four bytes
        for token in ranks:
            if len(token) > self.reach.get(token[:4], 3):
                self.reach[token[:4]] = len(token)
        self.edges = functools.lru_cache(1 << 13)(self._edges)

    def _edges(self, rank: int) -> tuple[list, list]:
        """How a token grows: its first and its last part, each with the rank of the next merge, after every merge."""
        parts = [self.token[rank][k:k + 1] for k in range(len(self.token[rank]))]
        first, last = [], []
        while True:
            joint = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            lowest = min(joint, default=_NEVER)
            first.append((lowest, parts[0]))
            last.append((lowest, parts[-1]))
            if lowest == _NEVER:
                return first, last
            k = joint.index(lowest)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two: nothing merges across their border first."""
        lefts, rights = iter(self.edges(left)[1]), iter(self.edges(right)[0])
        next_left, end = next(lefts)
        next_right, begin = next(rights)
        while True:
            across = self.ranks.get(end + begin, _NEVER)
            if across < next_left and across <= next_right:  # of equal ranks, the leftmost merges first
                return False
            if next_left == next_right == _NEVER:
                return True
            if next_left <= next_right:
                next_left, end = next(lefts)
            else:
                next_right, begin = next(rights)


class Steps(dict):
    """Whether a token may follow another, by both (first << 32 | second); any token may begin a text (first: -1)."""

    def __init__(self, merges: Merges) -> None:
        super().__init__()
        self._merges = merges

    def __missing__(self, step: int) -> bool:
        if len(self) >= MAX_STATES:
            self.clear()
        found = self[step] = step < 0 or self._merges.side_by_side(step >> 32, step & 0xFFFFFFFF)
        return found


class Transducer:
    """Writes the token ids of byte strings; see the module's description."""

    def __init__(self, merges: Merges) -> None:
        self._merges, self._steps = merges, Steps(merges)

    def ids(self, piece: bytes) -> bytes:
        rank_of, reach, steps = self._merges.ranks.get, self._merges.reach.get, self._steps
        size, found, closed = len(piece), array("I"), set()  # closed: places from which no token leads on
        begin, before, end = 0, -1, min(len(piece), reach(piece[:4], 3))
        while begin < size:
            while end > begin:
                token = rank_of(piece[begin:end])
                if token is not None and end not in closed and steps[before << 32 | token]:
                    found.append(token)
                    begin, before = end, token
                    end = min(size, begin + reach(piece[begin:begin + 4], 3))
                    break
                end -= 1
            else:
                closed.add(begin)
                end = begin - 1
                begin -= len(self._merges.token[found.pop()])
                before = found[-1] if found else -1
        return little_endian(found)


class Codec:
    """Encodes and decodes whole texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if missing := [x for x in range(256) if bytes([x]) not in ranks]:
            raise ValueError(f"{len(missing)} single bytes are no tokens")
        self._ranks, self._tokens = ranks, {rank: token for token, rank in ranks.items()}
        self._ids = Memory(lambda piece: self._transducer.ids(piece.encode()), REMEMBERED_BYTES)
        self._pieces = regex.compile(pattern).findall

    @functools.cached_property
    def _transducer(self) -> Transducer:
        return Transducer(Merges(self._ranks))  # made by the first text to encode: decoding does without

    def encode(self, text: str) -> bytes:
        ids = self._ids
        return b"".join([ids[x] for x in self._pieces(text)])

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of ids that arrive in chunks; a character cut by a chunk's end comes with the next."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield characters.decode(b"".join([self._tokens[x] for x in ids.tolist()]))
        yield characters.decode(b"", final=True)


@functools.cache
def codec(path: str) -> Codec:
    """The codec of a rank file (a base64 token and its rank a line), loaded once per worker process."""
    with open(path, "rb") as file:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def encode_texts(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``n_tokens`` in place of their texts, and of earlier columns of these names."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Spark's strings may hold bytes that are no UTF-8; what cannot be read counts as U+FFFD.
            texts = (str(x.as_buffer() or b"", "utf-8", "replace") if x.is_valid else "" for x in batch["_text"])
            ids = [codec(ranks).encode(x) for x in texts]
            yield _with(batch, "_text", ids=pa.array(ids, pa.binary()), n_tokens=pa.array([len(x) // 4 for x in ids], pa.int64()))

    kept = docs.drop(text, "ids", "n_tokens")
    schema = StructType([*kept.schema.fields, *StructType.fromDDL("ids binary, n_tokens long").fields])
    return docs.select(*kept.columns, F.col(text).cast("binary").alias("_text")).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, ranks: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with the column ``text`` in place of their ids, and of an earlier column of this name."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (np.frombuffer(x.as_buffer() or b"", "<u4") if x.is_valid else np.zeros(0, "<u4") for x in batch["_ids"])
            chunks = ((x[k:k + CHUNK_IDS] for k in range(0, len(x), CHUNK_IDS)) for x in values)
            yield _with(batch, "_ids", **{text: pa.array(["".join(codec(ranks).decode(x)) for x in chunks], pa.string())})

    kept = rows.drop(ids, text)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(f"`{text}` string").fields])
    return rows.select(*kept.columns, F.col(ids).alias("_ids")).mapInArrow(decode, schema)


def _with(batch: pa.RecordBatch, dropped: str, **added: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != dropped]
    return pa.record_batch([*(batch[n] for n in kept), *added.values()], [*kept, *added])


def document_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every document and decode it again: tokens, and digests of the ids and of the decoded text."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read(spark, folder, "documents", "doc_id", "text"), ranks)
    decoded = decode_ids(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
