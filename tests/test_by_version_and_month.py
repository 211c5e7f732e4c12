"""Snapshots stored by policy version, and reconciliation of only the months that new loads touched."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assay.plans import monthly_reconciliation, quote_jobs
from assay.plans.monthly_reconciliation import figures_by_month, loaded_months, reconcile_since
from assay.plans.schedule_items import SNAPSHOTS, QuoteSources
from assay.sources import read_table
from tests.conftest import data_root

LOADED = "quote_line_schedule_item"


def test_versions_add_up_to_the_snapshots(spark, data_dir):
    counts = {r.snapshot: r.row_count for r in quote_jobs.staging_snapshot_refresh(spark, data_dir).collect()}
    rows = quote_jobs.staging_snapshots_by_version(spark, data_dir, buckets=3).collect()
    assert len({(r.pol_no, r.pol_ver_dt) for r in rows}) == len(rows)
    columns = ["location_rows", "item_rows", "coverage_rows", "amount_rows", "recreational_rows"]
    for column, name in zip(columns, SNAPSHOTS, strict=True):
        assert sum(r[column] for r in rows) == counts[name]
    again = quote_jobs.staging_snapshots_by_version(spark, data_dir, buckets=5).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_joins_by_version_shuffle_nothing(spark):
    quote_jobs.staging_snapshots_by_version(spark, str(data_root() / "sf0.001"), buckets=4)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        items, codes = spark.table("pol_item_ins_by_version"), spark.table("pol_cov_coding_by_version")
        places = spark.table("pol_ver_planloc_by_version")
        joined = items.join(codes, ["pol_no", "pol_ver_dt", "pol_item_ins_no"]).join(places, ["pol_no", "pol_ver_dt", "pol_ver_planloc_no"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() > 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.fixture
def quotes(spark, data_dir):
    return QuoteSources.read(spark, data_dir), read_table(spark, data_dir, LOADED)


def test_months_add_up_and_equal_a_full_count(spark, quotes, tmp_path, monkeypatch):
    src, loaded = quotes
    full = {tuple(r) for r in figures_by_month(src, loaded).collect()}
    assert len({r[0] for r in full}) == len(full) > 1
    counted = []

    def watched(*args, **kwargs):
        counted.append(args[2] if len(args) > 2 else None)
        return figures_by_month(*args, **kwargs)

    monkeypatch.setattr(monthly_reconciliation, "figures_by_month", watched)
    store = str(tmp_path / "figures")
    for watermark in [dt.datetime(2024, 9, 1), dt.datetime(2024, 12, 18, 0, 44, 9), dt.datetime(2030, 1, 1)]:
        rows = reconcile_since(spark, src, loaded, watermark, store).collect()
        assert {tuple(r)[:-1] for r in rows} == full and len(rows) == len(full)
        late = set(loaded_months(src, watermark))
        assert all(r.recounted == (r.month in late) for r in rows)
    # All months once, and from then on only those with loads.
    assert counted[0] is None and None not in counted[1:]
    counted.clear()
    reconcile_since(spark, src, loaded, dt.datetime(2030, 1, 1), store).collect()
    assert counted == []


def test_late_load_changes_only_its_month(spark, tmp_path):
    folder = str(data_root() / "sf0.001")
    src, loaded = QuoteSources.read(spark, folder), read_table(spark, folder, LOADED)
    store, watermark = str(tmp_path / "figures"), dt.datetime(2030, 1, 1)
    before = {r.month: r for r in reconcile_since(spark, src, loaded, watermark, store).collect()}
    month = dt.date(2024, 10, 1)
    # Made-up late loads: every amount of October arrives once more with another limit.
    late = src.pol_cov_amts.where(F.trunc("pol_ver_dt", "month") == F.lit(month)).withColumns({
        "audit_stage_insert_time": F.lit("2030-02-01").cast("timestamp_ntz"), "cov_amt": (F.col("cov_amt") + 1).cast("decimal(15,2)"),
    })
    src.pol_cov_amts = src.pol_cov_amts.unionByName(late)
    after = {r.month: r for r in reconcile_since(spark, src, loaded, watermark, store).collect()}
    assert [m for m, r in after.items() if r.recounted] == [month]
    assert {m for m in before if before[m][:-1] != after[m][:-1]} == {month}
    assert after[month].MATCHED_RECORDS < before[month].MATCHED_RECORDS
