"""Token counts, id files and packing against the tokenizer library and plain Python."""

import os
import random
import zlib
from collections import defaultdict
from struct import pack

import pytest
from tokenizers import Tokenizer

from wirecount.llm import id_files, packing, token_counts
from wirecount.llm.tokenizing import TextEncoder, little_endian

SCHEMA = "text string, doc_id long, row_id string"
# Made up for the tests: empty, missing, repeated and very long texts, special strings, odd characters.
ROWS = [
    ("Plain words, twice: plain words.", 4, "a"), (None, 2, "b"), ("", 9, "c"), ("Plain words, twice: plain words.", 1, "d"),
    ("it's <|endoftext|> here", 3, "e"), ("über  ñandú\tΣΣ ½²5 \x1c!", 7, None), ("word " * 5000, 5, "f"), ("x", None, "g"),
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name):
    model = Tokenizer.from_file(tokenizer(name))
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_library_ids(name):
    """Random strings of characters that tokenizers treat in special ways."""
    letters = [*"aBzé ßİΣςſ'stTre  \n\t\r\x0b\x1c\x1f\x85\xa0 　̸́=²½Ⅷ5 7_-.,!\"<|>€中आि😀", "<|endoftext|>", "'s", "'ll"]
    draw = random.Random(5)
    encoder, expected = TextEncoder(tokenizer(name)), library_ids(name)
    for _ in range(3000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 30)))
        assert encoder.ids(text) == little_endian(expected(text)), repr(text)
        assert encoder.count(text) == len(expected(text)), repr(text)


def test_token_counts_and_cache(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    expected = library_ids("byte_bpe_50k.json")
    cache = str(tmp_path / "cache")
    for rows, distinct in ((ROWS, 7 - 1), (ROWS + [("new", 11, "h")], 7)):
        counted = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), tokenizer("byte_bpe_50k.json"), cache)
        assert sorted((r.doc_id or 0, r.n_tokens) for r in counted.collect()) == sorted(
            (doc or 0, len(expected(text))) for text, doc, _ in rows
        )
        assert spark.read.parquet(cache).count() == distinct  # null and '' are one text, and so are the copies
    assert token_counts.count_tokens(docs.limit(0), tokenizer("byte_bpe_50k.json"), cache).count() == 0


def test_counts_appended_twice_and_an_earlier_count(spark, tmp_path):
    docs, cache = spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "cache")
    first = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), cache)
    expected = sorted(map(str, first.collect()))
    spark.createDataFrame(spark.read.parquet(cache).collect(), token_counts.CACHE_SCHEMA).write.mode("append").parquet(cache)
    again = token_counts.count_tokens(docs.selectExpr("*", "'old' as n_tokens"), tokenizer("byte_bpe_50k.json"), cache)
    assert again.columns == first.columns and sorted(map(str, again.collect())) == expected


def test_sentencepiece_models_count_too(spark, tmp_path):
    docs = spark.createDataFrame([("two words",), (None,)], "text string")
    rows = token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"), str(tmp_path / "cache")).collect()
    assert {r.text: r.n_tokens for r in rows}[None] == 0 and {r.text: r.n_tokens for r in rows}["two words"] == 2


def test_id_files_round_trip(spark, tmp_path):
    expected = library_ids("word_bpe_49k.json")
    path = str(tmp_path / "ids")
    id_files.write_ids(spark.createDataFrame(ROWS, SCHEMA).repartition(3), path, tokenizer("word_bpe_49k.json"))
    found = id_files.read_ids(spark, path).collect()
    start = 0
    for text, doc, _ in sorted(ROWS, key=lambda r: (r[1] is not None, r[1])):
        ids = [*expected(text), 2]
        (row,) = [r for r in found if r.doc_id == doc]
        assert (row.ids, row.n_tokens, row.start) == (ids, len(ids), start)
        assert row.ids_crc32 == zlib.crc32(pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_id_files_of_no_documents(spark, tmp_path):
    path = str(tmp_path / "ids")
    id_files.write_ids(spark.createDataFrame([], SCHEMA), path, tokenizer("word_bpe_49k.json"))
    assert id_files.read_ids(spark, path).count() == 0


def check_packing(rows, texts, size):
    expected = library_ids("word_bpe_49k.json")
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for content in bins.values():
        end = 0
        for offset, length in sorted(content):
            assert offset == end
            end += length
        assert end <= size
    for doc, text in texts.items():
        ids = [*expected(text), 0]
        cut = [ids[k:k + size] for k in range(0, len(ids), size)]
        found = sorted(pieces[doc], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in found] == [
            (k, k * size, len(x), zlib.crc32(pack(f"<{len(x)}I", *x))) for k, x in enumerate(cut)
        ]
    return len(bins), sum(r.length for r in rows)


def test_packing_holds_every_piece_once(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 64).collect()
    check_packing(rows, {doc: text for text, doc, _ in ROWS}, 64)
    assert packing.pack_documents(docs.limit(0), tokenizer("word_bpe_49k.json"), 64).count() == 0


def test_packing_of_stored_documents_wastes_little(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = packing.document_packing(spark, f"{data_root}/sf0.01").collect()
    bins, tokens = check_packing(rows, {r.doc_id: r.text for r in docs.collect()}, 2048)
    assert bins <= 1.02 * tokens / 2048 + 1


def test_smallest_piece_makes_way_for_two_that_fit_better():
    """6 + 3 leaves a gap of 1; 6 + 2 + 2 leaves none, and the 3 goes to the next bin."""
    plan = packing.plan_bins({6: 1, 3: 1, 2: 2}, 10)
    assert [(p.content, p.bins) for p in plan] == [({6: 1, 2: 2}, 1), ({3: 1}, 1)]


def test_plan_packs_random_lengths_completely():
    draw = random.Random(3)
    for _ in range(200):
        counts = {draw.randint(1, 50): draw.randint(1, 1000) for _ in range(draw.randint(1, 12))}
        packed = defaultdict(int)
        for p in packing.plan_bins(counts, 50):
            assert p.bins > 0 and sum(length * n for length, n in p.content.items()) <= 50
            for length, n in p.content.items():
                packed[length] += n * p.bins
        assert packed == counts
