"""The whole pipeline on a small corpus, stage by stage and end to end.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from assay.llm import language, near_duplicates
from assay.llm.packing import default_ranks_file, encoder

SCHEMA = "doc_id long, text string, lang string, source string, `n-chars` string, document string, id string, key int"


def prose(seed: int, n: int, ends: str = "aeiou") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("bcdfgl") + rng.choice(ends) + rng.choice("mnrst") + rng.choice(ends) for _ in range(n))


def row(doc_id, text, lang="xx", source="a"):
    return (doc_id, text, lang, source, "1", "d", "i", 5)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    texts = [prose(i, 60) + "." for i in range(24)]
    rows = [row(i, f"{text}\nA line in every text\n{prose(100 + i, 40)}", source="ab"[i % 2]) for i, text in enumerate(texts)]
    copied = rows[3][1]
    return rows + [
        row(50, copied),  # an exact copy
        row(51, copied + " more"),  # a near copy
        row(5, copied), rows[7], rows[7],  # a copy that shares its id with another text, and equal rows
        row(None, copied),
        row(60, "Быстрая лиса прыгает через собаку", None), row(61, "12 34 !", None), row(62, None), row(63, ""),
    ]


def test_result_holds_one_of_each_text_in_whole_sequences(spark, corpus, tmp_path):
    spark.createDataFrame(corpus, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Sources a and b hold half of the words each but share them 1 to 2, so some of a's texts go.
    with open(default_ranks_file(), "rb") as f:
        decode = encoder(f.read()).decode
    texts = {}
    for p in pieces:
        texts.setdefault(p.doc_id, set()).add(decode([t for t in p.tokens if t]))
    assert set(texts) <= set(range(24))
    assert {i for i in range(24) if i % 2} <= set(texts)
    for doc_id, found in texts.items():
        assert found == {corpus[doc_id][1].replace("A line in every text\n", "")}
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(a[0] != b[0] or a[1] + a[2] == b[1] for a, b in zip(places, places[1:]))


def test_near_copies_are_removed_by_row(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    got = near_duplicates.one_of_each_group(docs)
    assert got.columns == docs.columns
    expected = [*corpus[:24], *corpus[-4:]]  # texts without a word, or with too few to be alike, all stay
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_unknown_languages_go_and_columns_stay(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    got = language.in_known_language(docs)
    assert got.columns == docs.columns
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, corpus[:-4]))


def test_without_language_labels_nothing_is_dropped(spark, corpus):
    docs = spark.createDataFrame([(r[0], r[1], None, *r[3:]) for r in corpus], SCHEMA)
    assert language.in_known_language(docs).count() == len(corpus)
