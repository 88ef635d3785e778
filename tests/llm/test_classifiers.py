"""Language and quality models: exact chain probabilities, held-out accuracy and odd rows."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from wirecount.llm import language, quality
from wirecount.llm.words import text_slices

# Made-up rows: missing and empty texts, no letters, repeated ids, missing ids and labels.
ODD = [(1, None, "en"), (2, "", "en"), (3, "123 !?", None), (4, "der die das", "de"), (4, "der die das", "de"), (None, "the", None)]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return {r.doc_id: r for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}


def test_forward_backward_sums_over_all_paths():
    random = np.random.default_rng(2)
    emission, transition, length = random.normal(size=(2, 4, 3)), random.normal(size=(3, 3)), np.array([4, 2])
    probability, expected = language.forward_backward(emission, length, transition, count=True)
    pairs = np.zeros((3, 3))
    for chain, size in enumerate(length):
        places, total, moves = np.zeros((size, 3)), 0, np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(size)):
            steps = list(zip(path, path[1:]))
            weight = np.exp(sum(emission[chain, t, k] for t, k in enumerate(path)) + sum(transition[s] for s in steps))
            total += weight
            for t, k in enumerate(path):
                places[t, k] += weight
            for s in steps:
                moves[s] += weight
        np.testing.assert_allclose(probability[chain, :size], places / total)
        pairs += moves / total
    np.testing.assert_allclose(expected, pairs)


def test_languages_of_held_out_documents(spark, data_root, documents):
    rows = language.document_languages(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(documents)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == documents[r.doc_id].lang for r in tested) > 0.97 * len(tested) > 100


def test_words_of_a_text_that_switches_language(documents):
    texts = {}
    for r in documents.values():
        texts.setdefault(r.lang, []).append(r.text)
    model = language.train_languages({k: [x[:2000] for x in v[:60]] for k, v in texts.items()})
    first, second = (" ".join(texts[k][61].split()[:20]) for k in ("de", "es"))
    ((_, _, data, offsets),) = text_slices(pa.array([f"{first} {second}"]))
    _, _, (spans,) = language._languages_of(model, data, offsets, np.array([True]))
    assert [model.languages[k] for _, _, k in spans] == ["de", "es"]
    assert abs(spans[0][1] - len(first.encode())) < 25


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.learn_languages(docs)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred == "und") for r in found) == [
        (0, False), (1, True), (2, True), (3, True), (4, False), (4, False)
    ]
    none = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, none).collect()} == {"und"}


def test_word_features_do_not_depend_on_neighbouring_texts():
    texts = ["", "one two", "x", "", "drei vier", "five"]
    rule = language.ALPHABETIC
    ((_, _, data, offsets),) = text_slices(pa.array(texts))
    together = language.word_features(language.find_words(data, offsets, rule))[0].tolist()
    alone = []
    for text in texts:
        ((_, _, data, offsets),) = text_slices(pa.array([text]))
        alone += language.word_features(language.find_words(data, offsets, rule))[0].tolist()
    assert together == alone


def test_quality_of_held_out_documents(spark, data_root):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = quality.document_quality(spark, f"{data_root}/sf0.1").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in tested) > 0.97 * len(tested) > 500


def test_quality_is_the_plain_average_of_a_text_alone(spark):
    """Texts scored together, in slices, against one text at a time."""
    random = np.random.default_rng(2)
    model = quality.QualityModel(random.normal(size=1 << quality.BITS).astype(np.float32), 0.25, -1.5)
    texts = ["", None, "x", "same same same other", "Ünï cödé " * 50, "a b\nc\td", "word " * 90_000] + [f"text number {k}" for k in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(2)
    found = {r.id: r.score for r in quality.score_quality(frame, model).collect()}
    for k, text in enumerate(texts):
        ((_, _, data, offsets),) = text_slices(pa.array([text or ""]))
        features, _ = quality.text_features(data, offsets)
        logit = sum(map(float, model.feature[features])) / len(features) + 0.25 if len(features) else -1.5
        assert abs(found[k] - 1 / (1 + np.exp(-logit))) < 1e-9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(4, 1), (3, 0), (2, None), (None, 1), (1, 1)], "doc_id long, quality int")
    for known in (labels, labels.filter("quality = 1"), labels.limit(0)):
        scored = quality.score_quality(docs, quality.learn_quality(docs, known))
        rows = scored.collect()
        assert scored.columns == ["doc_id", "text", "score"] and len(rows) == len(ODD)
        assert all(0 <= r.score <= 1 for r in rows)
    assert min(r.score for r in rows) > 0.99  # nothing is known to be bad
    assert quality.score_quality(docs.limit(0), quality.learn_quality(docs, labels)).count() == 0
