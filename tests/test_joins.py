"""Salted joins give the plain join's rows, whatever is split."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from assay.operators.joins import hot_keys, key_counts, salted_join, salted_joins


@pytest.fixture(scope="module")
def sides(spark):
    big = spark.range(0, 5000, numPartitions=6).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([(1, "one"), (1, "uno"), (3, "three"), (None, "none")], "rk long, name string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_rows", [0, 100, 10**9])
def test_salted_equals_plain(sides, how, hot_rows):
    big, small = sides
    plain = big.join(small, big["k"] == small["rk"], how)
    hot = hot_keys(key_counts(big, ["k"]), ["k"], hot_rows)
    salted = salted_join(big, small, [("k", "rk")], how, F.col("v"), hot)
    assert salted.columns == plain.columns
    assert Counter(tuple(r) for r in salted.collect()) == Counter(tuple(r) for r in plain.collect())


def test_hot_keys_are_bounded_by_threshold(sides):
    big, _ = sides
    assert [(r.k, r._parts) for r in hot_keys(key_counts(big, ["k"]), ["k"], 1000).collect()] == [(1, 3)]
    assert [r._parts for r in hot_keys(key_counts(big, ["k"]), ["k"], 10, max_parts=7).collect()
            if r.k == 1] == [7]


@pytest.mark.parametrize("hot_rows", [0, 100, 10**9])
def test_salted_chain_equals_plain_chain(spark, sides, hot_rows):
    big, small = sides
    other = spark.createDataFrame([(1, 10), (2, 20), (1, 11)], "ok long, extra long")
    plain = big.join(small, big["k"] == small["rk"], "inner").join(other, big["k"] == other["ok"], "left")
    hot = hot_keys(key_counts(big, ["k"]), ["k"], hot_rows, max_parts=3)
    chained = salted_joins(
        big, [(small, [("k", "rk")], "inner"), (other, [("k", "ok")], "left")], F.col("v"), hot, null_parts=3
    )
    assert chained.columns == plain.columns
    assert Counter(tuple(r) for r in chained.collect()) == Counter(tuple(r) for r in plain.collect())


def test_chain_rejects_different_left_keys(sides):
    big, small = sides
    hot = hot_keys(key_counts(big, ["k"]), ["k"], 10)
    with pytest.raises(ValueError):
        salted_joins(big, [(small, [("k", "rk")], "inner"), (small, [("v", "rk")], "left")],
                     F.col("v"), hot)


def test_orphans_by_hand(spark):
    from assay.operators.audit import orphan_rows

    child = spark.createDataFrame(
        [("a", 1, "x"), ("a ", 1, "space"), ("A", 1, "case"), (None, 1, "null"), ("b", None, "null"),
         ("c", 3, "gone"), ("c", 3, "gone")],
        "k string, n int, note string",
    )
    parent = spark.createDataFrame([("a", 1), ("a", 1), ("c", 4), (None, 1)], "k string, m int")
    got = orphan_rows(child, parent, [("k", "k"), ("n", "m")])
    assert got.columns == child.columns
    assert sorted(r.note for r in got.collect()) == ["case", "gone", "gone", "space"]
