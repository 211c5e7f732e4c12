"""Results do not depend on how the input is partitioned; snapshots are idempotent."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from assay.operators.reconcile import reconcile
from assay.operators.rows import surplus_rows
from assay.operators.staging import snapshot
from assay.plans.quote_jobs import ITEM_KEY, item_sides
from assay.sources import read_table


def test_reconcile_ignores_partitioning(spark, data_dir):
    e, a = item_sides(spark, data_dir)
    base = reconcile(e, a, ITEM_KEY).first()
    moved = reconcile(e.repartition(7), a.repartition(3, "Record_Effective_Date"), ITEM_KEY).first()
    assert base == moved


def test_snapshot_ignores_partitioning_and_is_idempotent(spark, data_dir):
    amounts = read_table(spark, data_dir, "pol_cov_amts")
    keys = ["pol_ver_dt", "pol_cov_no"]

    def key_times(df):
        return Counter(tuple(r) for r in df.select(*keys, "audit_stage_insert_time").collect())

    base = snapshot(amounts, keys, "audit_stage_insert_time", True, "2024-03-15")
    moved = snapshot(amounts.repartition(5), keys, "audit_stage_insert_time", True, "2024-03-15")
    assert key_times(base) == key_times(moved)
    again = snapshot(base.drop("rnb"), keys, "audit_stage_insert_time", True, "2024-03-15")
    assert sorted(again.collect()) == sorted(base.collect())


def test_surplus_counts_ignore_partitioning(spark, data_dir):
    posts = read_table(spark, data_dir, "influencer_instagram")

    def per_user(df):
        return {r.user_id: r["count"] for r in df.groupBy("user_id").count().collect()}

    base = surplus_rows(posts, ["user_id"], ["user_id", "username"])
    moved = surplus_rows(posts.repartition(11, F.col("post_id")), ["user_id"], ["user_id", "username"])
    assert per_user(base) == per_user(moved)
