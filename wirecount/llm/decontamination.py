"""Find, and remove, passages of benchmark items inside training documents.

Items become one suffix automaton over their words. A document's words are fed
through it; at each word the automaton knows the longest run ending there that
some item contains. Runs of at least ``window`` words are hits, and so is an
item of fewer words that occurs whole. Words are runs of ASCII letters, digits
and non-ASCII characters, with A-Z lowered.

Documents are never shuffled. Items are read in blocks of a bounded number of words,
one after another, each with an automaton of its own. Every block is a pass over the
documents, so neither a task nor the driver needs more memory for more or longer items;
most benchmarks are one block.

A null text has no words and is never hit. Items without words match nothing.
Repeated items count by their id: equal texts under two ids are two items.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .tables import read, stored
from .words import ALPHANUMERIC, Words, find_words, text_column, text_slices

WINDOW_WORDS = 13
# A document counts as contaminated from this share of hit words: one in twenty.
CONTAMINATED_ONE_IN = 20

# Words of the items that one automaton holds, about 15 MB in every worker; further items go to further automata.
BLOCK_WORDS = 200_000


class _States:
    """The states of a suffix automaton while items are added, with a dictionary of following words each."""

    def __init__(self) -> None:
        self.length, self.link, self.next = [0], [-1], [{}]

    def extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            target = self.next[last][word]
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = len(self.length)
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        self.next.append({})
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at != -1:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the runs of ``target`` that end after ``at`` a state of their own."""
        copy = len(self.length)
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[target])
        self.next.append(dict(self.next[target]))
        self.link[target] = copy
        while at != -1 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy


class ItemAutomaton:
    """A generalised suffix automaton of word sequences.

    State 0 is the empty run. ``length`` is the longest run of a state, ``link``
    the state of its longest suffix that occurs elsewhere too. ``steps`` holds, in
    order, state * ``words`` + word for every word that may follow a state, and
    ``targets`` the state it leads to. Words are numbers below ``words``.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int, words: int) -> None:
        self.window, self.words = window, words
        states = _States()
        for _, item in items:
            last = 0
            for word in item:
                last = states.extend(last, word)
        self.length, self.link = array("i", states.length), array("i", states.link)
        self.steps, self.targets = array("q"), array("i")
        for state, following in enumerate(states.next):
            for word in sorted(following):
                self.steps.append(state * words + word)
                self.targets.append(following[word])
        self._note_items(items)

    def _note_items(self, items: list[tuple[str, list[int]]]) -> None:
        """Note which items pass through each window, and where items shorter than a window end."""
        ends: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, list[str]]] = {}
        for name, item in items:
            state, matched = 0, 0
            for word in item:
                state, matched = self.step(state, matched, word)
                if matched >= self.window:
                    ends.setdefault(self._suffix_state(state), set()).add(name)
            if 0 < len(item) < self.window:
                self.short.setdefault(state, (len(item), []))[1].append(name)
        # Most windows belong to the same few sets of items, so each set is kept once.
        numbers: dict[frozenset[str], int] = {}
        self.items_at = array("i", bytes(4 * len(self.length)))
        for state, names in ends.items():
            self.items_at[state] = numbers.setdefault(frozenset(names), len(numbers))
        self.item_sets = list(numbers)
        # For every state the nearest short item on its way to the start.
        self.next_short = array("i", bytes(4 * len(self.length)))
        if self.short:
            for state in np.argsort(self.length, kind="stable")[1:].tolist():
                up = self.link[state]
                self.next_short[state] = up if up in self.short else self.next_short[up]

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The state and length of the longest matching run once ``word`` follows."""
        while True:
            wanted = state * self.words + word
            at = bisect_left(self.steps, wanted)
            if at < len(self.steps) and self.steps[at] == wanted:
                return self.targets[at], matched + 1
            if not state:
                return 0, 0
            state = self.link[state]
            matched = self.length[state]

    def _suffix_state(self, state: int) -> int:
        """The state of the last window of a run."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of ``words`` (start, end) that match, and the items found there."""
        spans, found = [], set()
        state = matched = 0
        for end, word in enumerate(words, 1):
            state, matched = self.step(state, matched, word)
            if matched >= self.window:
                spans.append((end - matched, end))
                found |= self.item_sets[self.items_at[self._suffix_state(state)]]
            at = state if state in self.short else self.next_short[state]
            while at:
                size, names = self.short[at]
                if size <= matched:
                    spans.append((end - size, end))
                    found.update(names)
                at = self.next_short[at]
        return spans, found


class Matcher:
    """One block of items: their vocabulary and automaton."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int) -> None:
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *(words for _, words in items)]))
        self.shortest = min([window, *(len(words) for _, words in items)])
        coded = [(name, np.searchsorted(self.known, words).tolist()) for name, words in items]
        self.automaton = ItemAutomaton(coded, window, len(self.known))

    def code(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of words, -1 for words no item has."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)


def _runs(codes: np.ndarray, first: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Runs of at least ``shortest`` known words, none crossing from one text to the next."""
    known = np.concatenate([[False], codes >= 0, [False]])
    opens, closes = known[1:] & ~known[:-1], known[:-1] & ~known[1:]
    border = first[(first > 0) & (first < len(codes))]
    border = border[known[border] & known[border + 1]]
    opens[border] = True
    closes[border] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    long = end - start >= shortest
    return zip(start[long].tolist(), end[long].tolist())


def _blocks(items: DataFrame, key: str, text: str, window: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Ids and word hashes of items in lists of about :data:`BLOCK_WORDS` words, fetched one after another.

    Longer items come in pieces that overlap by all but one word of a window, so that every window is within one.
    """
    block, size = [], 0
    for name, content in items.select(F.col(key).cast("string"), F.coalesce(text, F.lit(""))).toLocalIterator():
        for _, _, data, offsets in text_slices(pa.array([content])):
            words = find_words(data, offsets, ALPHANUMERIC).hash
            for start in range(0, max(1, len(words) - window + 1) if len(words) else 0, BLOCK_WORDS):
                block.append((name or "", words[start:start + BLOCK_WORDS + window - 1]))
                size += len(block[-1][1])
                if size >= BLOCK_WORDS:
                    yield block
                    block, size = [], 0
    if block:
        yield block


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """For each document: ``key``, ``n_words``, ``n_hit``, ``item_ids`` (strings, sorted) and ``spans``.

    ``spans`` are the byte ranges (start, end) of matching passages in the UTF-8
    text, merged and in order. If ``key`` is a struct, ``text`` may be one of its
    fields (``key.field``); it then travels only once.
    """
    inside = text.startswith(f"{key}.")
    text_at = f"key.{text[len(key) + 1:]}" if inside else "text"
    blocks = _blocks(items, item_key, item_text, window)
    found = docs.select(
        F.col(key).alias("key"), *([] if inside else [F.col(text).alias("text")]),
        F.lit(None).cast("array<string>").alias("item_ids"), F.lit(None).cast("array<array<long>>").alias("runs"),
    )
    kind = StructType([StructField("key", docs.schema[key].dataType)])
    block = next(blocks, [])
    while block is not None:
        matcher = docs.sparkSession.sparkContext.broadcast(Matcher(block, window))
        block = next(blocks, None)
        last = block is None
        passed_on = _MATCHES if inside else f"text string, {_MATCHES}"
        schema = StructType(kind.fields + StructType.fromDDL(_FOUND if last else passed_on).fields)
        found = found.mapInArrow(_search(matcher, last, text_at), schema)
        if not last:
            found = stored(found, "contamination")
            matcher.unpersist()
    return found.withColumnRenamed("key", key)


_FOUND = "n_words long, n_hit long, item_ids array<string>, spans array<array<long>>"
_MATCHES = "item_ids array<string>, runs array<array<long>>"


def _search(matcher: Broadcast, last: bool, text: str):
    """One pass over documents: adds a block's matches to those of earlier blocks."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(text_column(batch, text)):
                part = batch.slice(row, end - row)
                words = find_words(data, offsets, ALPHANUMERIC)
                names: list[set[str]] = [set(x or ()) for x in part["item_ids"].to_pylist()]
                runs: list[list[list[int]]] = [x or [] for x in part["runs"].to_pylist()]
                codes = matcher.value.code(words.hash)
                for start, stop in _runs(codes, words.first, matcher.value.shortest):
                    k = int(np.searchsorted(words.first, start, "right")) - 1
                    spans, found = matcher.value.automaton.hits(codes[start:stop].tolist())
                    names[k] |= found
                    runs[k] += [[start + a - int(words.first[k]), start + b - int(words.first[k])] for a, b in spans]
                item_ids = pa.array([sorted(x) for x in names], pa.list_(pa.string()))
                columns = {"key": part["key"]}
                if last:
                    columns |= _summary(words, runs, offsets, item_ids)
                else:
                    passed_on = pa.array(runs, pa.list_(pa.list_(pa.int64())))
                    columns |= {"text": part["text"]} if text == "text" else {}
                    columns |= {"item_ids": item_ids, "runs": passed_on}
                yield pa.record_batch(list(columns.values()), list(columns))

    return search


def _summary(words: Words, runs: list[list[list[int]]], offsets: np.ndarray, item_ids: pa.Array) -> dict[str, pa.Array]:
    """Words, hit words and byte ranges of hit passages of each text."""
    change = np.zeros(len(words.hash) + 1, np.int64)
    for k, spans in enumerate(runs):
        for a, b in spans:
            change[words.first[k] + a] += 1
            change[words.first[k] + b] -= 1
    covered = np.cumsum(change)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(covered)])
    spans = [_byte_spans(words, covered, k, int(offsets[k])) if x else [] for k, x in enumerate(runs)]
    return {
        "n_words": pa.array(np.diff(words.first).astype(np.int64)),
        "n_hit": pa.array(np.diff(before[words.first]).astype(np.int64)),
        "item_ids": item_ids,
        "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
    }


def _byte_spans(words: Words, covered: np.ndarray, text: int, offset: int) -> list[list[int]]:
    """Byte ranges of the covered runs of words of one text."""
    first, last = words.first[text], words.first[text + 1]
    edge = np.diff(np.concatenate([[0], covered[first:last].astype(np.int8), [0]]))
    start, end = np.flatnonzero(edge == 1) + first, np.flatnonzero(edge == -1) + first - 1
    return np.stack([words.start[start] - offset, words.end[end] - offset], 1).tolist()


def is_contaminated(one_in: int = CONTAMINATED_ONE_IN) -> F.Column:
    """Whether at least one word in ``one_in``, and at least one, is part of a matching passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, one_in: int = CONTAMINATED_ONE_IN
) -> DataFrame:
    """``docs`` without contaminated documents; the others keep their rows and texts as they are.

    Works where documents lie: the text travels through the search, so no join is needed.
    """
    rows = docs.select(F.struct("*").alias("_row"))
    found = find_contamination(rows, items, window, key="_row", text="_row.text")
    return found.filter(~is_contaminated(one_in)).select("_row.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words, hit words, items found and the verdict."""
    found = find_contamination(
        read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text")
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
