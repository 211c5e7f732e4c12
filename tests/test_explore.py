"""Exploration operators on hand-made posts and channels, and properties on the test tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assay.operators.explore import (
    cross_source_totals,
    prefix_totals,
    recent_top_rows,
    repeated_entities,
    top_entities_by_peak,
    truncate_to_day,
)
from assay.operators.rows import repeat_rows, surplus_rows
from assay.plans import posts
from assay.sources import read_table

POST_SCHEMA = (
    "post_id bigint, user_id bigint, username string, follower_count bigint, like_count bigint, "
    "comments_count bigint, timestamp timestamp_ntz"
)


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def posts_df(spark):
    # Made-up posts for the test: nulls in ids, counts and followers; a name with two posts.
    rows = [
        (1, 1, "isa", 100, 10, 1, _ts("2024-03-01 00:00:00")),
        (2, 1, "isa", 120, 30, 2, _ts("2024-03-20 09:30:00")),
        (3, 2, "Ism", 500, 50, 0, _ts("2024-03-25 12:00:00")),
        (4, 3, "bo", None, None, 1, _ts("2024-03-28 08:00:00")),
        (5, None, "cy", 40, 5, 1, _ts("2024-02-29 23:59:59")),
        (6, None, "cy", 40, 7, 1, _ts("2024-04-02 10:00:00")),
    ]
    return spark.createDataFrame(rows, POST_SCHEMA)


@pytest.fixture(scope="module")
def channels_df(spark):
    rows = [("isa", 1000, 9000), ("isa", 10, 90), ("zed", 5, 50)]
    return spark.createDataFrame(rows, "username string, subscriber_count bigint, total_view_count bigint")


def test_peak_puts_null_first(posts_df):
    got = top_entities_by_peak(posts_df, ["user_id", "username"], "follower_count").collect()
    assert [tuple(r) for r in got] == [(3, "bo", None), (2, "Ism", 500)]


def test_repeated_entities_skip_null_ids(posts_df):
    got = repeated_entities(posts_df, ["user_id", "username"], "user_id").collect()
    assert [tuple(r) for r in got] == [(1, "isa")]


def test_surplus_rows_leave_one_per_key(posts_df):
    got = surplus_rows(posts_df, ["user_id"], ["user_id", "username"]).collect()
    assert Counter(tuple(r) for r in got) == Counter([(1, "isa"), (None, "cy")])


def test_recent_rows_window_is_inclusive_and_open_ended(posts_df):
    got = recent_top_rows(
        posts_df, "timestamp", "like_count", ["post_id"], as_of=dt.date(2024, 3, 31),
        tiebreak=["post_id"],
    ).collect()
    assert [r.post_id for r in got] == [4, 3, 2, 1, 6]


def test_prefix_is_case_sensitive(posts_df):
    got = prefix_totals(posts_df, "username", "is", "like_count").collect()
    assert [tuple(r) for r in got] == [("isa", 40)]


def test_cross_totals_fan_out_and_defaults(posts_df, channels_df):
    args = (
        posts_df, channels_df, "username", ["like_count", "comments_count", "follower_count"],
        {"total_insta_likes": "like_count"},
        {"total_subscriber": "subscriber_count", "total_youtube_view": "total_view_count"},
    )
    fanned = [tuple(r) for r in cross_source_totals(*args).collect()]
    assert fanned == [("cy", 12, 0, 0), ("isa", 80, 2020, 18180)]
    single = [tuple(r) for r in cross_source_totals(*args, fan_out=False).collect()]
    assert single == [("cy", 12, 0, 0), ("isa", 40, 1010, 9090)]


def test_truncate_keeps_type_and_is_idempotent(posts_df):
    once = truncate_to_day(posts_df, "timestamp")
    assert dict(once.dtypes)["timestamp"] == "timestamp_ntz"
    twice = truncate_to_day(once, "timestamp")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.hour("timestamp") != 0).count() == 0


def test_repeat_rows_expands_large_counts(spark):
    df = spark.createDataFrame([("a", 10001), ("b", 0), ("c", 3)], "k string, n long")
    got = Counter(r.k for r in repeat_rows(df, "n", chunk=100).collect())
    assert got == Counter({"a": 10001, "c": 3})


def test_surplus_rows_on_a_hot_key_spread_over_partitions(spark):
    # One key holds most rows and spans every input partition; keep=2 leaves two of them.
    df = spark.range(0, 20000, numPartitions=8).select(
        F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 3).alias("v"),
    )
    got = surplus_rows(df, ["k"], ["k", "v"], keep=2)
    per_key = {r.k: r.c for r in got.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert per_key == {7: 16000 - 2}
    want = Counter(tuple(r) for r in df.where("k = 7").collect())
    assert not Counter(tuple(r) for r in got.collect()) - want


def test_surplus_post_rows_counts_match_brute_force(spark, data_dir):
    table = read_table(spark, data_dir, "influencer_instagram")
    got = posts.surplus_post_rows(spark, data_dir)
    sizes = {r.user_id: r.n for r in table.groupBy("user_id").count().withColumnRenamed("count", "n").collect()}
    out = {r.user_id: r.n for r in got.groupBy("user_id").count().withColumnRenamed("count", "n").collect()}
    assert out == {k: v - 1 for k, v in sizes.items() if v > 1}
    surplus = Counter(tuple(r) for r in got.collect())
    source = Counter(tuple(r) for r in table.select("user_id", "username").collect())
    assert not surplus - source
    single_name = {r.user_id for r in table.groupBy("user_id").agg(
        F.count_distinct(F.coalesce("username", F.lit("\u0000"))).alias("d")).where("d = 1").collect()}
    for (uid, name), n in surplus.items():
        if uid in single_name:
            assert n == sizes[uid] - 1
