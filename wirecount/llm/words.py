"""Words of whole Arrow text columns: positions and 64-bit hashes, found with numpy.

Text is handled as UTF-8 bytes. A word is a maximal run of the bytes a
:class:`WordRule` admits, with A-Z lowered; bytes of non-ASCII characters are
always word bytes. Columns are worked on in slices of bounded size, so memory
does not depend on how many rows share a batch; one text longer than a slice is
a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power_table(sign: int, size: int) -> np.ndarray:
    """Powers 0..size-1 of the hash base (``sign`` 1) or its inverse (-1), modulo 2**64."""
    table = _powers[sign]
    if len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), _BASE if sign == 1 else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size <= SLICE_BYTES + 1:
            _powers[sign] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordRule:
    """Which bytes form words, and the lower-case form of each byte."""

    def __init__(self, is_word) -> None:
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        self.lower = lower
        self.is_word = np.array([b > 127 or is_word(int(lower[b])) for b in range(256)])


# Everything but ASCII white space.
SPACED = WordRule(lambda b: not (b == 32 or 9 <= b <= 13))
# ASCII letters, and everything beyond ASCII.
ALPHABETIC = WordRule(lambda b: 97 <= b <= 122)
# The same and ASCII digits.
ALPHANUMERIC = WordRule(lambda b: 48 <= b <= 57 or 97 <= b <= 122)


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` is ``data[start[i]:end[i]]``, lowered.

    ``first`` holds, for each text and one past the last, the index of its first word.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A column by its name, or as ``struct.field`` one inside a struct column."""
    outer, _, inner = name.partition(".")
    return batch[outer].field(inner) if inner else batch[outer]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, text offsets in them) of about ``size`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Find and hash the words of a slice; a word never spans two texts."""
    data = rule.lower[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = rule.is_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[offsets] = inside[offsets]
    start = np.flatnonzero(opens)
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & (~inside[1:] | opens[1:])
    end = np.flatnonzero(closes)
    if len(start):
        values = (data.astype(np.uint64) + np.uint64(1)) * _power_table(1, len(data))[:len(data)]
        values[~inside[:-1]] = 0
        hashes = mix(np.add.reduceat(values, start) * _power_table(-1, len(data))[start])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words of a text, and for each text its first one.

    A text of fewer words, but not none, has its whole sequence as its only run.
    """
    count = len(words.hash)
    ends = np.repeat(words.first[1:], np.diff(words.first))
    place = np.arange(count)
    padded = np.concatenate([words.hash, np.zeros(n, np.uint64)])
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + np.where(place + k < ends, padded[k:k + count], np.uint64(0))
    starts = np.repeat(words.first[:-1], np.diff(words.first))
    keep = (place + n <= ends) | (place == starts)
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), kept_before[words.first]


def byte_ngrams(data: np.ndarray, offsets: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits for the ``n`` bytes from each place on; places near the end of a text see zeros."""
    padded = np.concatenate([data, np.zeros(n - 1, np.uint8)])
    value = np.full(len(data), n, np.uint64)
    for k in range(n):
        value = (value << np.uint64(8)) | padded[k:k + len(data)]
    for left in range(1, n):
        at = (offsets[1:] - left)[np.diff(offsets) >= left]
        beyond = np.uint64(8 * (n - left))
        value[at] = value[at] >> beyond << beyond
    return (value * np.uint64(_BASE) >> np.uint64(64 - bits)).astype(np.int64)
