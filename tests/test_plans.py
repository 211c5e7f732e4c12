"""Plan checks: no Python in any job, filters and projections reach the scan, no row-pair joins."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from assay.plans import posts, quote_jobs
from assay.plans.schedule_items import staging_snapshot
from assay.sources import read_table

JOBS = [
    posts.top_followed_users, posts.repeated_user_keys, posts.duplicate_post_keys,
    posts.surplus_post_rows, posts.distinct_usernames, posts.recent_top_liked_posts,
    posts.prefix_like_totals, posts.cross_platform_totals, posts.cross_platform_totals_unfanned,
    posts.distinct_post_rows, quote_jobs.open_header_records, quote_jobs.header_active_flags,
    quote_jobs.header_version_duplicates, quote_jobs.loaded_active_flag_mismatch,
    quote_jobs.loaded_derived_column_mismatch, quote_jobs.item_without_header,
    quote_jobs.item_without_quote_line, quote_jobs.staging_length_overflow,
    quote_jobs.schedule_item_length_check, quote_jobs.item_without_version,
    quote_jobs.quote_line_without_header, quote_jobs.coverage_amount_without_coding,
    quote_jobs.item_without_location, quote_jobs.recreational_without_item,
    quote_jobs.item_first_load_snapshot_by_policy, quote_jobs.policy_version_transaction_snapshot,
    quote_jobs.read_job_watermark, quote_jobs.item_loads_since_watermark,
    quote_jobs.staging_repeated_loads, quote_jobs.schedule_item_expected_build,
    quote_jobs.schedule_item_expected_from_snapshots, quote_jobs.duplicate_business_keys_loaded,
    quote_jobs.null_business_keys_loaded, quote_jobs.reconcile_row_counts,
    quote_jobs.reconcile_business_keys, quote_jobs.reconcile_compared_rows,
    quote_jobs.item_reconciliation_differences,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf_dir(spark):
    from tests.conftest import data_root

    return str(data_root() / "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pair_join(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def items_by_policy(spark, sf_dir):
    """What the job stores; its own result only reads the stored table."""
    items = read_table(spark, sf_dir, "pol_item_ins")
    return staging_snapshot(items, "item_first_load_snapshot", with_policy=True)


def test_cutoff_reaches_the_scan(spark, sf_dir):
    plan = plan_of(items_by_policy(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(pol_ver_dt,2024-03-15", plan)


def test_prefix_reaches_the_scan_and_columns_are_pruned(spark, sf_dir):
    plan = plan_of(posts.prefix_like_totals(spark, sf_dir))
    assert "StringStartsWith(username,is)" in plan
    assert re.search(r"ReadSchema: struct<username:string,like_count:bigint>", plan)


def test_rank_limit_runs_before_the_shuffle(spark, sf_dir):
    plan = plan_of(items_by_policy(spark, sf_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_cross_totals_never_join_raw_rows(spark, sf_dir):
    plan = plan_of(posts.cross_platform_totals(spark, sf_dir))
    assert "SortMergeJoin" not in plan
