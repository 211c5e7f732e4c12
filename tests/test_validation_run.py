"""The whole validation run, and the combined key checks on a skewed key."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from assay.operators.reconcile import reconcile
from assay.operators.audit import key_checks
from assay.plans.quote_model import BUSINESS_KEY, COMPARED_COLUMNS, MATCH_KEY, SCHEDULE_ITEM_COLUMNS
from assay.plans.schedule_items import QuoteSources, run_validation
from assay.sources import read_table


def test_key_checks_with_a_hot_null_key(spark):
    df = spark.range(0, 30000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 1000).alias("a"),
        F.lit(1).alias("b"),
    )
    got = key_checks(df, ["a", "b"])
    kinds = Counter(r.check for r in got.collect())
    assert kinds == Counter({"null_key_part": 10000, "duplicate_key": 1000 + 1})
    dup = {r.a: r.row_count for r in got.where("check = 'duplicate_key'").collect()}
    assert dup[None] == 10000 and len(dup) == 1001


def test_run_twice_logs_two_reports(spark, data_dir):
    log = tempfile.mkdtemp(prefix="assay-log-") + "/validation_log"
    src = QuoteSources.read(spark, data_dir)
    loaded = read_table(spark, data_dir, "quote_line_schedule_item")
    control = read_table(spark, data_dir, "job_last_run")
    first = run_validation(spark, src, loaded, control, executed_by="tester",
                           run_time=dt.datetime(2024, 5, 1, 8), log_path=log)
    first_counts = {r.snapshot for r in first.snapshot_counts.collect()}
    second = run_validation(spark, src, loaded, control, executed_by="tester",
                            run_time=dt.datetime(2024, 5, 2, 8), log_path=log)
    history = second.history.collect()
    assert [r.EXECUTED_DATETIME for r in history] == [dt.datetime(2024, 5, 2, 8), dt.datetime(2024, 5, 1, 8)]
    assert second.expected.columns == SCHEDULE_ITEM_COLUMNS
    assert second.actual.columns == SCHEDULE_ITEM_COLUMNS
    steps = reconcile(second.expected, second.actual, MATCH_KEY, COMPARED_COLUMNS).first()
    report = history[0]
    assert (report.QA_COUNT, report.DEV_COUNT, report.BK_MATCHED_COUNT, report.MATCHED_RECORDS) == (
        steps.QA_COUNT, steps.DEV_COUNT, steps.BK_MATCHED_COUNT, steps.MATCHED_RECORDS)
    assert report.QA_COUNT == second.expected.count()
    assert second.watermark.first()[0] is not None
    assert first_counts == {
        "planloc_first_load_snapshot", "item_first_load_snapshot", "coverage_code_latest_snapshot",
        "coverage_amount_latest_snapshot", "recreational_latest_snapshot"}
    dup = {tuple(r[:3]) for r in second.actual_duplicate_keys.collect()}
    assert dup == {tuple(r) for r in second.actual.groupBy(*BUSINESS_KEY).count()
                   .where("count > 1").select(*BUSINESS_KEY).collect()}


def test_incremental_run_uses_the_watermark_day(spark, data_dir):
    src = QuoteSources.read(spark, data_dir)
    loaded = read_table(spark, data_dir, "quote_line_schedule_item")
    control = read_table(spark, data_dir, "job_last_run")
    log = tempfile.mkdtemp(prefix="assay-log-") + "/validation_log"
    when = dt.datetime(2024, 7, 1)
    incremental = run_validation(spark, src, loaded, control, since_watermark=True, run_time=when,
                                 log_path=log)
    mark = incremental.watermark.first()[0]
    counts = {r.snapshot: r.row_count for r in incremental.snapshot_counts.collect()}
    report = incremental.history.first()
    fixed = run_validation(spark, src, loaded, control, cutoff=mark.date(), run_time=when,
                           log_path=log + "-fixed")
    assert counts == {r.snapshot: r.row_count for r in fixed.snapshot_counts.collect()}
    assert tuple(report) == tuple(fixed.history.first())
    # Rows without a date stay, for the null-key check; all others are on or after the watermark's day.
    dates = [r.Record_Effective_Date for r in fixed.actual.select("Record_Effective_Date").collect()]
    assert all(d is None or d >= dt.datetime.combine(mark.date(), dt.time()) for d in dates)
    undated = loaded.where("Source_System_Code = 'GIS' and Record_Effective_Date is null").count()
    assert dates.count(None) == undated
