"""Jobs give the same rows however their tables are stored, and never overwrite their own source."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from assay.plans import posts, quote_jobs
from assay.plans.schedule_items import DEFAULT_CUTOFF, QuoteSources, run_validation, staging_snapshot
from assay.sources import read_table, replace_table
from tests.conftest import data_root


def test_streamed_snapshot_reads_a_table_of_several_files(spark, tmp_path):
    loads = read_table(spark, str(data_root() / "sf0.001"), "pol_cov_amts")
    loads.repartition(5).write.parquet(str(tmp_path / "pol_cov_amts.parquet"))
    streamed = quote_jobs.coverage_amount_snapshot_upsert(spark, str(tmp_path))
    batch = staging_snapshot(loads, "coverage_amount_latest_snapshot")
    key = ["pol_ver_dt", "pol_cov_no", "audit_stage_insert_time"]
    rows = Counter(map(tuple, streamed.select(*key).collect()))
    assert rows and rows == Counter(map(tuple, batch.select(*key).collect()))


@pytest.mark.parametrize("form", ["{}", "file:{}", "file://{}"])
def test_source_survives_a_refused_overwrite(spark, tmp_path, form):
    path = str(tmp_path / "with space")
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError):
        replace_table(spark.read.parquet(path), form.format(path))
    assert spark.read.parquet(path).count() == 5


def test_buckets_are_single_sorted_files(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        table = posts.post_table_clustered_copy(spark, str(data_root() / "sf0.001"), table="posts_in_buckets")
        files = table.inputFiles()
        assert len(files) <= 8
        for file in files:
            ids = [r.user_id for r in spark.read.parquet(file).select("user_id").coalesce(1).collect()]
            assert ids == sorted(ids, key=lambda x: (x is not None, x or 0))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_validation_keeps_loaded_rows_without_a_date(spark, tmp_path):
    folder = str(data_root() / "odd")
    loaded = read_table(spark, folder, "quote_line_schedule_item")
    result = run_validation(
        spark, QuoteSources.read(spark, folder), loaded, run_time=dt.datetime(2025, 1, 1), log_path=str(tmp_path / "log")
    )
    gis = loaded.where("Source_System_Code = 'GIS'")
    undated = gis.where("Record_Effective_Date is null").count()
    later = gis.where(f"Record_Effective_Date >= date '{DEFAULT_CUTOFF}'").count()
    assert undated > 0
    assert result.actual.count() == undated + later
    assert result.actual_null_keys.count() >= undated


def test_names_of_unknown_users_are_not_variants(spark, tmp_path):
    rows = [(None, "a"), (None, "b"), (1, "x"), (1, "X"), (2, "y"), (2, "y"), (2, None)]
    spark.createDataFrame(rows, "user_id long, username string").write.parquet(str(tmp_path / "influencer_instagram.parquet"))
    assert [tuple(r) for r in posts.user_name_variants(spark, str(tmp_path)).collect()] == [(1, 2, ["X", "x"])]


def test_missing_expiry_is_not_expired(spark, tmp_path):
    end = dt.datetime(9999, 12, 31, 23, 59, 59)
    old = dt.datetime(2024, 1, 1)
    rows = [("p", old, "GIS", end), ("p", old, "GIS", None), ("q", old, "GIS", end), ("q", old, "GIS", old)]
    schema = (
        "Quote_Policy_Number string, policy_version_date timestamp_ntz, Source_System_Code string,"
        " Record_Expiry_Date timestamp_ntz"
    )
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "quote_header.parquet"))
    found = quote_jobs.header_versions_with_expired_rows(spark, str(tmp_path)).collect()
    assert [(r.Quote_Policy_Number, r.open_rows, r.expired_rows) for r in found] == [("q", 1, 1)]
