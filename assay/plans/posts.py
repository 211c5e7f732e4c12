"""Exploration jobs over scraped posts (``influencer_instagram``) and channels (``influencer_youtube``).

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.functions.text import name_key
from assay.operators.audit import duplicate_keys
from assay.operators.connected import connected_groups
from assay.operators.explore import (
    cross_source_totals,
    distinct_values,
    prefix_totals,
    recent_top_rows,
    repeated_entities,
    top_entities_by_peak,
    truncate_to_day,
)
from assay.operators.rows import surplus_rows
from assay.operators.running import with_rank
from assay.session import scratch_path
from assay.sources import read_table, replace_table, write_bucketed

POSTS = "influencer_instagram"
CHANNELS = "influencer_youtube"
USER = ["user_id", "username"]


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POSTS)


def top_followed_users(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` user and name pairs with the highest peak follower count."""
    return top_entities_by_peak(_posts(spark, data_dir), USER, "follower_count", k, "max_followers")


def repeated_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and name pairs on more than one post, counting non-null user ids."""
    return repeated_entities(_posts(spark, data_dir), USER, "user_id")


def duplicate_post_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and name pairs held by more than one post row, with the row count; null ids included."""
    return duplicate_keys(_posts(spark, data_dir), USER, "row_count")


def surplus_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post row beyond the first of its user id: what a clean-up would delete."""
    return surplus_rows(_posts(spark, data_dir), ["user_id"], USER, keep=1)


def distinct_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct username, null included."""
    return distinct_values(_posts(spark, data_dir), "username")


def recent_top_liked_posts(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """The five most-liked posts from midnight 30 days before ``as_of`` (default: today) on."""
    return recent_top_rows(
        _posts(spark, data_dir),
        "timestamp",
        "like_count",
        ["username", "like_count", "timestamp", "profile_url", "post_media_url"],
        as_of=as_of,
        days=30,
        k=5,
        tiebreak=["post_id", "timestamp", "user_id", "username"],
    )


def top_liked_posts_june_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-liked posts as of 30 June 2024, so from 31 May on."""
    return recent_top_liked_posts(spark, data_dir, dt.date(2024, 6, 30))


def post_dates_truncated(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The posts with each timestamp reset to midnight, stored as a new table and read back."""
    out = truncate_to_day(_posts(spark, data_dir), "timestamp")
    return replace_table(out, target or scratch_path(spark, "posts_day_truncated"))


def prefix_like_totals(spark: SparkSession, data_dir: str, prefix: str = "is") -> DataFrame:
    """Total likes per username starting with ``prefix`` (case-sensitive), largest first."""
    return prefix_totals(_posts(spark, data_dir), "username", prefix, "like_count", "total_likes")


def _cross(spark: SparkSession, data_dir: str, fan_out: bool) -> DataFrame:
    return cross_source_totals(
        _posts(spark, data_dir),
        read_table(spark, data_dir, CHANNELS),
        "username",
        ["like_count", "comments_count", "follower_count"],
        {"total_insta_likes": "like_count"},
        {"total_subscriber": "subscriber_count", "total_youtube_view": "total_view_count"},
        k=5,
        fan_out=fan_out,
    )


def cross_platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engaged name, likes and channel totals summed over the joined post-channel rows."""
    return _cross(spark, data_dir, fan_out=True)


def cross_platform_totals_unfanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engaged name, likes and channel totals each summed on its own side."""
    return _cross(spark, data_dir, fan_out=False)


def distinct_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts with exact repeated rows removed."""
    return _posts(spark, data_dir).distinct()


def post_table_clustered_copy(
    spark: SparkSession,
    data_dir: str,
    buckets: int = 8,
    table: str = "influencer_instagram_by_user",
    files_per_bucket: int = 1,
) -> DataFrame:
    """The posts stored bucketed and sorted by ``user_id``, read back from the catalog table.

    Each bucket is one sorted file, so choose ``buckets`` for the table's size.
    """
    return write_bucketed(
        _posts(spark, data_dir),
        table,
        ["user_id"],
        buckets,
        scratch_path(spark, "tables", table),
        files_per_bucket=files_per_bucket,
    )


def user_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids posting under more than one exact username (renames, case, spaces, accents).

    Output: ``user_id``, ``name_count`` and ``usernames`` (sorted).  Names are collected per user
    after a map-side distinct, so the list grows with a user's names, never with their posts.
    Posts without a user id belong to no known user and are left out.
    """
    names = _posts(spark, data_dir).where("user_id is not null and username is not null").select(*USER).distinct()
    per_user = names.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.sort_array(F.collect_list("username")).alias("usernames"),
    )
    return per_user.where(F.col("name_count") > 1)


def influencer_engagement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names active on both platforms with their engagement rate and rank on each.

    ``post_engagement_rate`` is likes plus comments per follower over posts that have all three, and
    ``views_per_subscriber`` views per subscriber over channels that have both.  Each side is summed by name
    before they meet.  Equal rates share a rank.
    """
    engaged = _posts(spark, data_dir).where("like_count > 0 and comments_count > 0 and follower_count > 0")
    channels = read_table(spark, data_dir, CHANNELS).where("subscriber_count > 0 and total_view_count is not null")
    post_rate = F.sum(F.col("like_count") + F.col("comments_count")) / F.sum("follower_count")
    posts = engaged.groupBy("username").agg(post_rate.alias("post_engagement_rate"))
    views = channels.groupBy("username").agg((F.sum("total_view_count") / F.sum("subscriber_count")).alias("views_per_subscriber"))
    both = posts.join(views, "username")
    return with_rank(with_rank(both, "post_engagement_rate", "post_rank"), "views_per_subscriber", "channel_rank")


def cross_platform_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post accounts and channels whose names match but for case, outer spaces and accent encoding.

    One row per ``user_id`` and ``channel_username``; ``exact_match`` tells whether the account ever bore exactly
    that name.  Names are made distinct first, so repeated posts cost nothing.
    """
    accounts = _posts(spark, data_dir).where("user_id is not null").select(*USER).distinct()
    channels = read_table(spark, data_dir, CHANNELS).select(F.col("username").alias("channel_username")).distinct()
    linked = accounts.withColumn("name", name_key("username")).join(channels.withColumn("name", name_key("channel_username")), "name")
    same = F.col("username") == F.col("channel_username")
    return linked.groupBy("user_id", "channel_username").agg(F.bool_or(same).alias("exact_match"))


def creator_total_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole audience of each creator: followers of all their accounts, subscribers of all their channels.

    Accounts that match a channel by one name (see :func:`cross_platform_identity_links`) are one creator, also
    through others.  Every account of a name is linked to the smallest one, so a name borne by many accounts costs
    one link for each and never a pair of each two.  An account counts with its peak of followers, and a channel
    row that repeats counts once.
    """
    posts = _posts(spark, data_dir).where("user_id is not null")
    channels = read_table(spark, data_dir, CHANNELS).select("username", "subscriber_count").distinct()
    by_name = channels.withColumn("name", name_key("username")).where("name is not null").groupBy("name").agg(
        F.count_distinct("username").alias("channels"), F.sum("subscriber_count").alias("subscribers")
    )
    names = posts.select(*USER).distinct().select("user_id", name_key("username").alias("name")).distinct()
    shared = names.join(by_name, "name", "left_semi")
    first = shared.groupBy("name").agg(F.min("user_id").alias("first_id"))
    groups = connected_groups(shared.join(first, "name").select("user_id", "first_id"))

    accounts = posts.groupBy("user_id").agg(F.max("follower_count").alias("followers"))
    creators = accounts.join(groups.toDF("user_id", "group_id"), "user_id", "left").groupBy(
        F.coalesce("group_id", "user_id").alias("creator_id")
    ).agg(F.count("*").alias("account_count"), F.sum("followers").alias("followers"))
    owned = by_name.join(first, "name").join(groups.toDF("first_id", "group_id"), "first_id", "left").groupBy(
        F.coalesce("group_id", "first_id").alias("creator_id")
    ).agg(F.sum("channels").alias("channels"), F.sum("subscribers").alias("subscribers"))

    def or_zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast("long"))

    return creators.join(owned, "creator_id", "left").select(
        "creator_id", "account_count", or_zero("channels").alias("channel_count"),
        or_zero("followers").alias("followers"), or_zero("subscribers").alias("subscribers"),
    )


def influencer_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, likes, comments and follower growth of each user by month; a post scraped again counts once.

    A post belongs to the month it was first seen in, with its largest counts.  ``follower_growth`` compares a
    month's peak with that of the latest earlier month that has one.
    """
    scraped = _posts(spark, data_dir).where("user_id is not null and timestamp is not null")
    posts = scraped.groupBy("user_id", "post_id").agg(
        F.trunc(F.min("timestamp"), "month").alias("month"), F.max("like_count").alias("likes"),
        F.max("comments_count").alias("comments"), F.max("follower_count").alias("followers"),
    )
    months = posts.groupBy("user_id", "month").agg(
        F.count("*").alias("posts"), F.coalesce(F.sum("likes"), F.lit(0)).alias("total_likes"),
        F.coalesce(F.sum("comments"), F.lit(0)).alias("total_comments"), F.max("followers").alias("peak_followers"),
    )
    # A user has as many rows here as months.
    earlier = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("peak_followers", ignorenulls=True).over(earlier)
    return months.withColumn("follower_growth", F.col("peak_followers") - before)
