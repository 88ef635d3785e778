"""Name the language of texts, and of each word of code-switched ones, with a linear-chain conditional random field.

The chain's states are languages and its steps are words. A word speaks for a
language through learned weights of its own (a lexicon), of its character
n-grams and, as the n-grams that touch its edge, of its affixes. Learned
transition weights say how readily one language follows another. Forward-backward
gives every word's probability of each language in its context; a text's
language is the one with the largest average, which is its score.

Words are runs of ASCII letters and non-ASCII characters, with A-Z lowered.
Chains are at most :data:`CHAIN_WORDS` long, so a text of any length is read whole.

Learning uses a bounded sample, the same whatever the size of the corpus: the
openings of :data:`TRAINING_TEXTS` documents of each language, strung into chains
of which half change language midway. A missing text, or one without any letter,
is :data:`UNKNOWN` with score 0, and so is every text if no language was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import read
from .words import ALPHABETIC, Words, byte_ngrams, find_words, text_slices

UNKNOWN = "und"

TRAINING_TEXTS = 200
TRAINING_CHARACTERS = 2000

CHAIN_WORDS = 64
BITS = 16
NGRAMS = (2, 4)
EPOCHS = 4
BATCH_CHAINS = 32
LEARNING_RATE = 0.5


@dataclass
class LanguageModel:
    """``feature`` [hash, language] and ``transition`` [from, to] hold the weights of the field."""

    languages: list[str]
    feature: np.ndarray
    transition: np.ndarray

    def word_probabilities(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
        """The words of consecutive texts and each one's probability of every language."""
        words = find_words(data, offsets, ALPHABETIC)
        chain, place, length = cut_chains(words.first)
        emission = np.zeros((len(length), CHAIN_WORDS, len(self.languages)), np.float32)
        emission[chain, place] = emissions(words, self.feature)
        return words, forward_backward(emission, length, self.transition)[0][chain, place]


def cut_chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its chain and its place there, and the length of every chain; chains lie within a text."""
    count = np.diff(first)
    within = np.arange(first[-1]) - np.repeat(first[:-1], count)
    chains_before = np.concatenate([[0], np.cumsum(-(-count // CHAIN_WORDS))])
    chain = np.repeat(chains_before[:-1], count) + within // CHAIN_WORDS
    return chain, within % CHAIN_WORDS, np.bincount(chain, minlength=chains_before[-1])


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in a row, and where those of each word begin.

    Besides the word itself these are the n-grams of its letters with one blank on either side.
    """
    size = words.end - words.start
    edge = np.cumsum(size + 2)
    begin = edge - size - 2
    padded = np.full(int(edge[-1]) if len(edge) else 0, 32, np.uint8)
    letters = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    padded[np.repeat(begin + 1, size) + letters] = words.data[np.repeat(words.start, size) + letters]
    own = (words.hash >> np.uint64(64 - BITS)).astype(np.int64)
    texts = np.concatenate([[0], edge])[words.first]
    columns = [byte_ngrams(padded, texts, n, BITS) for n in NGRAMS]
    # The blank before a word starts its affixes; the one after it only ends them, and gives way to the word itself.
    columns[0][edge - 1] = own
    columns[1][edge - 1] = own
    return np.stack(columns, 1).ravel(), begin * len(NGRAMS)


def emissions(words: Words, feature: np.ndarray) -> np.ndarray:
    """The summed feature weights of each word, by language."""
    features, begin = word_features(words)
    if not len(begin):
        return np.zeros((0, feature.shape[1]), np.float32)
    return np.add.reduceat(feature[features], begin, axis=0)


def forward_backward(
    emission: np.ndarray, length: np.ndarray, transition: np.ndarray, count: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each place's language and, if asked to ``count``, the expected number of each transition.

    ``emission`` is [chain, place, language]; places from a chain's length on are ignored.
    """
    chains, places, languages = emission.shape
    weight = np.exp(emission - emission.max(2, keepdims=True, initial=-np.inf))
    step = np.exp(transition)
    forward = np.empty_like(weight)
    state = np.full((chains, languages), 1 / languages)
    for t in range(places):
        state = weight[:, t] * (state @ step if t else 1)
        state /= state.sum(1, keepdims=True)
        forward[:, t] = state
    backward = np.ones((chains, languages))
    probability = np.empty_like(weight)
    expected = np.zeros_like(step)
    for t in range(places - 1, -1, -1):
        both = forward[:, t] * backward
        probability[:, t] = both / both.sum(1, keepdims=True)
        if t:
            ahead = weight[:, t] * backward
            inside = (t < length)[:, None]
            reach = ahead @ step.T
            if count:
                joint_total = (forward[:, t - 1] * reach).sum(1, keepdims=True)
                expected += (np.where(inside, forward[:, t - 1] / joint_total, 0).T @ ahead) * step
            backward = np.where(inside, reach, 1)
            backward /= backward.sum(1, keepdims=True)
    return probability, expected


def train_languages(texts: dict[str, list[str]], seed: int = 1) -> LanguageModel:
    """Learn weights that make the languages of chains of labelled words most likely, by gradient descent."""
    random = np.random.default_rng(seed)
    languages = sorted(texts)
    feature = np.zeros((1 << BITS, len(languages)), np.float32)
    transition = np.zeros((len(languages), len(languages)))
    halves = [
        (k, half)
        for k, name in enumerate(languages) for text in texts[name] for half in _pieces(text, CHAIN_WORDS // 2)
    ]
    if len(languages) < 2 or not halves:
        return LanguageModel(languages, feature, transition)
    for _ in range(EPOCHS):
        # Neighbours in one order share a language, in the other they seldom do.
        mixed = random.permutation(len(halves)).tolist()
        together = sorted(random.permutation(len(halves)).tolist(), key=lambda k: halves[k][0])
        chains = [order[i:i + 2] for order in (together, mixed) for i in range(0, len(order), 2)]
        random.shuffle(chains)
        for i in range(0, len(chains), BATCH_CHAINS):
            _learn(feature, transition, [[halves[k] for k in chain] for chain in chains[i:i + BATCH_CHAINS]])
    return LanguageModel(languages, feature, transition)


def _pieces(text: str, size: int) -> list[str]:
    """Runs of ``size`` words, without the rest."""
    words = text.split()
    return [" ".join(words[i:i + size]) for i in range(0, len(words) - size + 1, size)] or ([text] if words else [])


def _learn(feature: np.ndarray, transition: np.ndarray, chains: list[list[tuple[int, str]]]) -> None:
    """One step along the gradient of a batch: what the labels show minus what the model expects."""
    texts = pa.array([text for chain in chains for _, text in chain])
    ((_, _, data, offsets),) = text_slices(texts)
    words = find_words(data, offsets, ALPHABETIC)
    count = np.diff(words.first)
    label = np.repeat([k for chain in chains for k, _ in chain], count)
    halves = np.cumsum([0, *map(len, chains)])
    chain, place, length = cut_chains(words.first[halves])
    emission = np.zeros((len(length), CHAIN_WORDS, feature.shape[1]), np.float32)
    emission[chain, place] = emissions(words, feature)
    probability, expected = forward_backward(emission, length, transition, count=True)
    change = -probability[chain, place]
    change[np.arange(len(label)), label] += 1
    features, begin = word_features(words)
    per_word = np.diff(np.append(begin, len(features)))
    rate = LEARNING_RATE / len(NGRAMS)
    np.add.at(feature, features, (rate * np.repeat(change / per_word[:, None], per_word, axis=0)).astype(np.float32))
    follows = place[1:] > 0
    seen = np.zeros_like(transition)
    np.add.at(seen, (label[:-1][follows], label[1:][follows]), 1)
    transition += LEARNING_RATE * (seen - expected) / max(1, follows.sum())


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from the documents of ``docs`` whose ``language`` is known."""
    order = Window.partitionBy(language).orderBy(F.xxhash64(key), key)
    known = docs.filter(F.col(language).isNotNull() & F.col(key).isNotNull())
    # A bounded number of ids for each language; their texts are fetched where they lie.
    numbered = known.select(key, language).withColumn("_n", F.row_number().over(order))
    chosen = numbered.filter(F.col("_n") <= TRAINING_TEXTS).select(key)
    rows = (
        known.join(F.broadcast(chosen.distinct()), key, "left_semi")
        .select(language, F.substring(text, 1, TRAINING_CHARACTERS).alias("text"), F.xxhash64(key).alias("order")).collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.order, r.text or "")):
        texts.setdefault(row[0], []).append(row.text or "")
    return train_languages(texts)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: ``key``, ``lang_pred``, ``score`` and ``spans``.

    ``spans`` are the runs of words of one language (start and end byte in the
    UTF-8 text, language), which show where a text switches.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                lettered = batch["lettered"].slice(row, end - row).to_numpy(False)
                best, score, spans = _languages_of(shared.value, data, offsets, lettered)
                columns = {
                    "key": batch["key"].slice(row, end - row),
                    "lang_pred": pa.array(names[best], pa.string()),
                    "score": pa.array(score, pa.float64()),
                    "spans": pa.array(
                        [[{"start": a, "end": b, "lang": names[k]} for a, b, k in x] for x in spans],
                        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])),
                    ),
                }
                yield pa.record_batch(list(columns.values()), list(columns))

    schema = StructType.fromDDL("lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>")
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), lettered.alias("lettered"))
    return rows.mapInArrow(identify, StructType([rows.schema["key"], *schema.fields])).withColumnRenamed("key", key)


def _languages_of(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, lettered: np.ndarray):
    """Each text's language (the last number for none), its score and its spans of one language."""
    none = len(model.languages)
    if not none:
        return np.zeros(len(lettered), np.int64), np.zeros(len(lettered)), [[] for _ in lettered]
    words, probability = model.word_probabilities(data, offsets)
    total = np.concatenate([np.zeros((1, none)), np.cumsum(probability, axis=0, dtype=np.float64)])
    share = np.diff(total[words.first], axis=0) / np.maximum(np.diff(words.first), 1)[:, None]
    best = np.where(lettered, share.argmax(1), none)
    score = np.where(lettered, np.clip(share.max(1), 0, 1), 0.0)
    language = probability.argmax(1)
    changes = np.ones(len(language), bool)
    changes[1:] = language[1:] != language[:-1]
    changes[words.first[:-1][np.diff(words.first) > 0]] = True
    start = np.flatnonzero(changes)
    last = np.append(start, len(language))[1:] - 1
    text = np.searchsorted(words.first, start, "right") - 1
    spans: list[list] = [[] for _ in lettered]
    begin, end = words.start[start] - offsets[text], words.end[last] - offsets[text]
    for k, a, b, name in zip(*(x.tolist() for x in (text, begin, end, language[start]))):
        spans[k].append((a, b, name))
    return best, score, spans


def held_out(key: str = "doc_id") -> F.Column:
    """One document in four, by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the known languages of those not held out."""
    docs = read(spark, folder, "documents", "doc_id", "text", "lang")
    model = learn_languages(docs.filter(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
