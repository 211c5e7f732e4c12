"""Thinning keeps every row that a join can match, and few others."""

from pyspark.sql import functions as F

from assay.llm.samples import sampled_ids
from assay.llm.thinning import surely_absent, thinned


def test_thinned_keeps_all_matches(spark):
    rows = spark.createDataFrame([(i if i % 7 else None, i * i, "_word") for i in range(-500, 500)], "a long, b long, _bitsy string")
    wanted = rows.where("b % 3 = 0").selectExpr("a as x", "b as y")
    kept = {tuple(r) for r in thinned(rows, ["a", "b"], wanted, ["x", "y"]).collect()}
    assert kept >= {tuple(r) for r in rows.where("b % 3 = 0").collect()}
    assert len(kept) < 400
    assert thinned(rows, ["a", "b"], wanted.limit(0), ["x", "y"]).count() == 0


def test_sample_is_bounded_and_repeatable(spark):
    ids = spark.range(5000).toDF("doc_id")
    picked = {r.doc_id for r in sampled_ids(ids, 500).collect()}
    assert 400 < len(picked) < 600
    assert picked == {r.doc_id for r in sampled_ids(ids.repartition(7), 500).collect()}
    assert sampled_ids(ids, 9000).count() == 5000
    assert sampled_ids(ids.limit(0), 10).count() == 0


def test_the_two_parts_make_the_whole(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) as k", "id as v")
    wanted = spark.range(0, 20_000, 9).selectExpr("nullif(id, 9) as w")
    near, far = thinned(rows, ["k"], wanted, ["w"]), surely_absent(rows, ["k"], wanted, ["w"])
    assert near.count() + far.count() == rows.count()
    assert far.join(wanted, F.col("k").eqNullSafe(F.col("w")), "left_semi").count() == 0
    assert near.count() < 2_400
