"""Encoding by distinct words against the tokenizer library on whole texts.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import sys
from collections import Counter

import pytest
import regex

from assay.llm import byte_pairs
from assay.llm.packing import SPLIT, encoder

SCHEMA = "doc_id long, text string, word string, chunk int, ids string"


@pytest.fixture(scope="module")
def whole():
    return encoder(byte_pairs.read_ranks(byte_pairs.default_ranks_file()))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    alphabet = "ab'sS  \n\r\t.,!<|>19é漢ßي  \x1c\x85🙂é"
    texts = [None, "", " ", "\n\n  x", "it's <|endoftext|>  y ", "a" * 3000, "word " * 20_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 200))) for _ in range(200)]
    rows = [(i, text, "w", 3, "i") for i, text in enumerate(texts)]
    return rows + [rows[8], rows[8], (None, "no id", None, None, None)]


@pytest.mark.parametrize("chunk_words", [50, 1 << 20])
def test_equals_the_library_and_decodes(spark, whole, rows, monkeypatch, chunk_words):
    monkeypatch.setattr(byte_pairs, "CHUNK_WORDS", chunk_words)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = byte_pairs.decode_texts(byte_pairs.encode_texts(docs)).collect()
    want = Counter((r[0], tuple(whole.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in rows)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == want


def test_query_gives_digests(spark, whole, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    want = Counter()
    for r in rows:
        ids = whole.encode_ordinary(r[1] or "")
        both = ",".join(map(str, ids)).encode(), (r[1] or "").encode()
        want[(r[0], len(ids), *(hashlib.sha256(x).hexdigest() for x in both))] += 1
    assert Counter(map(tuple, byte_pairs.documents_encoded(spark, str(tmp_path)).collect())) == want


def test_long_chunks_travel_in_parts(spark, whole, monkeypatch):
    monkeypatch.setattr(byte_pairs, "WORDS_TOGETHER", 50)
    texts = [f"word {i} of many" for i in range(100)] + [""] * 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = byte_pairs.word_chunks(docs, texts=True).collect()
    assert len({r.chunk for r in rows}) == 1 and len(rows) >= 10
    got = {r.doc_id: r.ids for r in byte_pairs.encode_texts(docs).collect()}
    assert got == {i: whole.encode_ordinary(text) for i, text in enumerate(texts)}


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, byte_pairs.encode_texts(docs).collect())) == [(1, []), (2, []), (2, [])]


def test_empty_table(spark):
    assert byte_pairs.encode_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_character_is_split_as_the_library_splits_it(whole):
    """Characters between a letter, a digit and a space show by their ids which class they are in."""
    split = regex.compile(SPLIT).findall
    marks = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for first in range(0, len(marks), 5000):
        text = "".join(f"a{c}a1{c}1 {c} " for c in marks[first : first + 5000])
        ids = [i for word in split(text) for i in whole.encode_ordinary(word)]
        assert ids == whole.encode_ordinary(text)
