"""Sinks: scratch replacement, positional append, bucketed tables, copy-on-write and conform."""

from __future__ import annotations

import tempfile

import pytest

from assay.plans import posts, quote_jobs
from assay.sources import append_rows, read_table, replace_table, write_bucketed
from tests.test_plans import plan_of


def test_replace_refuses_its_own_source(spark):
    path = tempfile.mkdtemp(prefix="assay-sink-") + "/t"
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError):
        replace_table(spark.read.parquet(path).where("id > 1"), path)
    assert spark.read.parquet(path).count() == 5


def test_replace_overwrites_previous_run(spark):
    path = tempfile.mkdtemp(prefix="assay-sink-") + "/t"
    replace_table(spark.range(5), path)
    assert replace_table(spark.range(3), path).count() == 3


def test_append_matches_columns_by_position(spark):
    path = tempfile.mkdtemp(prefix="assay-sink-") + "/log"
    append_rows(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    out = append_rows(spark.createDataFrame([(2, "b")], "p int, q string"), path)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b")]
    assert out.columns == ["x", "y"]


def test_bucketed_table_declares_buckets_and_reruns(spark):
    path = tempfile.mkdtemp(prefix="assay-sink-") + "/b"
    df = spark.range(100).selectExpr("id % 7 AS k", "id")
    write_bucketed(df, "bucket_probe", ["k"], 4, path)
    out = write_bucketed(df, "bucket_probe", ["k"], 4, path, files_per_bucket=2)
    assert out.count() == 100
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED bucket_probe").collect()}
    assert detail["Num Buckets"] == "4"
    assert detail["Bucket Columns"] == "[`k`]"
    assert detail["Sort Columns"] == "[`k`]"


def test_clustered_posts_join_on_user_without_shuffle(spark, data_dir):
    a = posts.post_table_clustered_copy(spark, data_dir, buckets=4, table="posts_by_user_a")
    b = posts.post_table_clustered_copy(spark, data_dir, buckets=4, table="posts_by_user_b")
    joined = a.join(b, "user_id").groupBy("user_id").count()
    assert "Exchange hashpartitioning(user_id" not in plan_of(joined)
    assert a.count() == read_table(spark, data_dir, "influencer_instagram").count()


def test_truncated_posts_rerun_on_own_output(spark, data_dir):
    once = posts.post_dates_truncated(spark, data_dir)
    folder = tempfile.mkdtemp(prefix="assay-sink-")
    replace_table(once, f"{folder}/influencer_instagram.parquet")
    twice = posts.post_dates_truncated(spark, folder, target=f"{folder}/again")
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert read_table(spark, data_dir, "influencer_instagram").count() == once.count()


def test_conform_is_stored_in_namespace_and_idempotent(spark, data_dir):
    first = quote_jobs.schedule_item_conform(spark, data_dir)
    assert spark.catalog.tableExists("intg_quote.quote_line_schedule_item")
    folder = tempfile.mkdtemp(prefix="assay-sink-")
    replace_table(first, f"{folder}/quote_line_schedule_item.parquet")
    first_rows = sorted(first.collect(), key=str)
    second = quote_jobs.schedule_item_conform(spark, folder)
    assert first_rows == sorted(second.collect(), key=str)
