"""Byte-level BPE against the tiktoken library, and exact round trips. Texts are made up."""

import base64
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken

from wirecount.llm import byte_bpe


def ranks_path(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(name="byte_bpe_50k.tiktoken"):
    with open(ranks_path(name), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), list(ranks)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_random_strings_get_the_library_ids(name):
    """Half of them are strung together from tokens, whose merges then compete."""
    expected, tokens = library(name)
    codec, draw = byte_bpe.codec(ranks_path(name)), random.Random(3)
    letters = [*"aabcdeghinrst  '\n\t1é中ि😀\x1c\x85", "ing", "'ll", "<|endoftext|>"]
    for k in range(6000):
        if k % 2:
            text = b"".join(draw.choices(tokens, k=draw.randint(1, 6))).decode("utf-8", "ignore")
        else:
            text = "".join(draw.choices(letters, k=draw.randint(0, 40)))
        assert codec.encode(text) == packed(expected.encode_ordinary(text)), repr(text)


def test_long_runs_without_a_cut():
    expected, codec = library()[0], byte_bpe.codec(ranks_path())
    for text in ("a" * 20_000, " " * 5000 + "x", "ab" * 9000, "é" * 3000, "xyz" * 1000 + "\n" * 999):
        assert codec.encode(text) == packed(expected.encode_ordinary(text))


def test_ids_do_not_depend_on_forgotten_states(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_STATES", 3)
    expected = library()[0]
    codec = byte_bpe.Codec({token: expected.encode_single_token(token) for token in expected.token_byte_values()})
    text = "The transducer forgets everything after nearly every word, and carries on."
    assert codec.encode(text) == packed(expected.encode_ordinary(text))


def test_new_words_take_little_memory():
    """Names, typing errors and codes: words that come once must not leave much behind."""
    draw, codec = random.Random(5), byte_bpe.Codec(dict(byte_bpe.codec(ranks_path())._ranks))
    codec.encode("made ready by the first text")
    tracemalloc.start()
    for _ in range(20_000):
        codec.encode("".join(draw.choices("abcdefghiklmnoprstuvwz", k=12)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 40 << 20


def test_characters_cut_between_chunks_are_put_together():
    codec = byte_bpe.codec(ranks_path())
    ids = np.frombuffer(codec.encode("é中😀 ñ"), "<u4")
    parts = list(codec.decode(ids[k:k + 1] for k in range(len(ids))))
    assert "".join(parts) == "é中😀 ñ" and "" in parts[:-1]
    assert "".join(codec.decode([np.frombuffer(codec.encode("😀"), "<u4")[:1]])) == "�"


def test_documents_come_back_unchanged(spark):
    rows = [("It's <|endoftext|> here", 1, 7, "x"), (None, 2, 7, "y"), ("", None, None, None), ("über  ñandú\t😀 " * 900, 3, 1, "z"), ("It's", 1, 0, "w")]
    docs = spark.createDataFrame(rows, "text string, doc_id long, n_tokens long, ids string")
    encoded = byte_bpe.encode_texts(docs, ranks_path())
    assert encoded.columns == ["doc_id", "ids", "n_tokens"]
    expected = library()[0]
    want = sorted((r[1] or 0, len(expected.encode_ordinary(r[0] or "")), r[0] or "") for r in rows)
    got = byte_bpe.decode_ids(encoded, ranks_path()).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.text) for r in got) == want
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.limit(0), ranks_path()), ranks_path()).count() == 0
    assert byte_bpe.decode_ids(spark.createDataFrame([(None,)], "ids binary"), ranks_path()).first().text == ""


def test_stored_documents(spark, data_root):
    expected = library()[0]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    rows = byte_bpe.document_round_trip(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids, text = expected.encode_ordinary(texts[r.doc_id]), texts[r.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed(ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
