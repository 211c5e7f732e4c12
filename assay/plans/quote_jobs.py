"""Jobs over the quote staging tables, the integrated quote tables and the loaded schedule items.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as ``<name>.parquet``;
scratch tables and the validation log go under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.functions import MAX_DATE, on_day, on_or_after_day, text_of
from assay.operators.audit import (
    duplicate_keys,
    key_checks,
    length_violations,
    null_keys,
    orphan_rows,
    rule_violations,
)
from assay.operators.compare import column_differences
from assay.operators.reconcile import (
    ReportMeta,
    reconcile_counts,
    reconcile_keys,
    reconcile_rows,
    unmatched_rows,
    validation_history,
    validation_report,
)
from assay.operators.staging import (
    active_flag,
    any_row_per_key,
    audit_flags,
    current_records,
    loads_after,
    read_watermark,
    since_cutoff,
    source_slice,
)
from assay.operators.surrogate import assign_surrogate_keys
from assay.operators.validity import gaps_and_overlaps
from assay.plans.monthly_reconciliation import reconcile_since
from assay.plans.quote_model import (
    BUSINESS_KEY,
    ROW_ID_COLUMNS,
    SCHEDULE_ITEM_LENGTHS,
    STAGING_ITEM_LIMITS,
    conform_schedule_items,
)
from assay.plans.schedule_items import (
    GIS,
    DEFAULT_CUTOFF,
    SNAPSHOTS,
    TEST_NAME,
    QuoteSources,
    build_schedule_items,
    refresh_snapshots,
    run_validation,
    snapshot_sources,
    staging_snapshot,
    store_snapshots_by_version,
)
from assay.session import scratch_path
from assay.sources import append_rows, read_table, replace_table
from assay.streaming import current_snapshot, start_snapshot_upsert
from assay.streaming.versions import (
    VersionedTable,
    merge_latest_loads,
    register_records,
    registered,
    stream_by_month,
    version_changes,
)

LOADED = "quote_line_schedule_item"
VERSION = ["pol_no", "pol_ver_dt"]
ITEM = ["pol_no", "pol_ver_dt", "pol_item_ins_no"]
VALIDATION_JOB = "sp_validate_quote_line_schedule"
VALIDATION_ZONE = "QA"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _loaded_gis(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_slice(_t(spark, data_dir, LOADED), GIS)


# --- quote header ------------------------------------------------------------------------------

def open_header_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote header rows whose record expiry falls on 9999-12-31 (all source systems)."""
    return current_records(_t(spark, data_dir, "quote_header"), "Record_Expiry_Date")


def header_active_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote header row with the derived active flag and a delete flag of '0'."""
    return audit_flags(_t(spark, data_dir, "quote_header"), "Record_Expiry_Date")


def header_version_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header versions (policy, version date, source) held by more than one row."""
    return duplicate_keys(
        _t(spark, data_dir, "quote_header"),
        ["Quote_Policy_Number", "policy_version_date", "Source_System_Code"],
    )


def header_validity_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times at which a quote header version has no valid row between others, or more than one."""
    version = ["Quote_Policy_Number", "policy_version_date", "Source_System_Code"]
    return gaps_and_overlaps(_t(spark, data_dir, "quote_header"), version, "Record_Effective_Date", "Record_Expiry_Date")


def policy_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item coverages that each policy version added, removed or gave another limit.

    A version is compared with the one just before it, also if either has no schedule.  Every entry is counted
    once for its own version and once, as what was there before, for the next; where the two meet, nothing or
    only the limit changed.  A coverage's limit is the largest among its rows.
    """
    policy, entry = ["Source_System_Code", "Quote_Policy_Number"], ["Quote_Line_Scheduled_Item_Unique_Key", "Quote_Line_Coverage_ID"]
    scheduled = _t(spark, data_dir, LOADED).where("Quote_Policy_Number is not null and Record_Effective_Date is not null")
    scheduled = scheduled.withColumnRenamed("Record_Effective_Date", "version")
    headers = _t(spark, data_dir, "quote_header").withColumnRenamed("policy_version_date", "version")
    versions = headers.select(*policy, "version").unionByName(scheduled.select(*policy, "version")).distinct()
    in_order = Window.partitionBy(*policy).orderBy("version")  # a policy has few versions
    versions = versions.withColumns({"before": F.lag("version").over(in_order), "after": F.lead("version").over(in_order)})
    entries = scheduled.groupBy(*policy, "version", *entry).agg(F.max("Limit_Amount").alias("limit"))

    def seen_from(version: str, previous: str, new: bool) -> Column:
        nothing = F.lit(None).cast("decimal(15,2)")
        return F.struct(
            F.col(version).alias("version_date"), F.col(previous).alias("previous_version_date"), F.lit(new).alias("new"),
            (nothing if new else F.col("limit")).alias("old_limit"), (F.col("limit") if new else nothing).alias("new_limit"),
        )

    both = F.explode(F.array(seen_from("version", "before", True), seen_from("after", "version", False))).alias("_s")
    seen = entries.join(versions, [*policy, "version"]).select(*policy, *entry, both).select(*policy, *entry, "_s.*")
    compared = seen.where("version_date is not null and previous_version_date is not null").groupBy(
        *policy, "version_date", "previous_version_date", *entry
    ).agg(F.bool_and("new").alias("added"), F.bool_and(~F.col("new")).alias("removed"), F.max("old_limit").alias("old_limit"), F.max("new_limit").alias("new_limit"))
    change = F.when(F.col("added"), "added").when(F.col("removed"), "removed").when(~F.col("old_limit").eqNullSafe(F.col("new_limit")), "limit")
    return compared.select(
        *policy, "version_date", "previous_version_date", *entry, change.alias("change"), "old_limit", "new_limit"
    ).where("change is not null")


# --- loaded schedule items ---------------------------------------------------------------------

def loaded_active_flag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded GIS rows whose audit flags disagree with the mapping's rule."""
    gis = _loaded_gis(spark, data_dir)
    ok = F.col("Audit_Is_Active_Record").eqNullSafe(
        active_flag("Policy_Transaction_Expiry_Date")
    ) & F.col("Audit_Is_Delete_Record").eqNullSafe(F.lit("0"))
    return gis.where(~ok).select(
        *ROW_ID_COLUMNS,
        "Policy_Transaction_Expiry_Date",
        "Audit_Is_Active_Record",
        "Audit_Is_Delete_Record",
    )


def loaded_derived_column_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows whose derived columns disagree with their sources in the same row."""
    loaded = _t(spark, data_dir, LOADED)
    hp, cc = text_of("Horsepower_Number"), text_of("Engine_Number")
    rules = {
        "make_name": F.col("Make_Name").eqNullSafe(text_of("Make_Year_Number")),
        "engine_cc": F.col("Recreational_Engine_CC_Number").eqNullSafe(cc),
        "engine_unit": F.col("Engine_Unit_Source_Code").eqNullSafe(F.coalesce(hp, cc)),
    }
    return rule_violations(loaded, rules, ROW_ID_COLUMNS)


def schedule_item_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded values longer than the target table declares, every source system."""
    return length_violations(_t(spark, data_dir, LOADED), SCHEDULE_ITEM_LENGTHS, ROW_ID_COLUMNS)


def schedule_item_conform(
    spark: SparkSession, data_dir: str, database: str = "intg_quote", table: str = LOADED
) -> DataFrame:
    """Loaded rows shaped to the declared target and stored as ``database.table``."""
    location = scratch_path(spark, "warehouse", database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    conformed = conform_schedule_items(_t(spark, data_dir, LOADED))
    name = f"{database}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    conformed.write.mode("overwrite").format("parquet").option(
        "path", f"{location}/{table}"
    ).saveAsTable(name)
    return spark.table(name)


def schedule_surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded row with a scheduled-item surrogate key, new ones gap-free above the largest."""
    filled = assign_surrogate_keys(
        _t(spark, data_dir, LOADED), "Policy_line_Scheduled_Item_Surrogate_key"
    )
    stored = replace_table(filled, scratch_path(spark, "schedule_items_keyed"))
    return stored.select(*ROW_ID_COLUMNS, "Policy_line_Scheduled_Item_Surrogate_key")


def loaded_source_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded GIS rows, all 50 columns, stored as the reconciliation's actual side."""
    return replace_table(_loaded_gis(spark, data_dir), scratch_path(spark, "loaded_gis_slice"))


def duplicate_business_keys_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys held by more than one loaded GIS row."""
    return duplicate_keys(_loaded_gis(spark, data_dir), BUSINESS_KEY)


def null_business_keys_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded GIS rows whose business key has a null part."""
    return null_keys(_loaded_gis(spark, data_dir), BUSINESS_KEY)


# --- referential checks between staging and integrated tables ---------------------------------

def item_without_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged items whose policy version has no GIS quote header."""
    return orphan_rows(
        _t(spark, data_dir, "pol_item_ins"),
        _t(spark, data_dir, "quote_header"),
        [("pol_no", "Quote_Policy_Number"), ("pol_ver_dt", "policy_version_date")],
        parent_filter=F.col("Source_System_Code") == GIS,
    )


def item_without_quote_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged items with no GIS quote line for their policy version and item number."""
    return orphan_rows(
        _t(spark, data_dir, "pol_item_ins"),
        _t(spark, data_dir, "quote_line"),
        [
            ("pol_no", "Quote_Policy_Number"),
            ("pol_ver_dt", "policy_version_date"),
            ("pol_item_ins_no", "Quote_Coverable_ID"),
        ],
        parent_filter=F.col("Source_System_Code") == GIS,
    )


def item_without_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged items whose policy version is missing from version staging."""
    return orphan_rows(
        _t(spark, data_dir, "pol_item_ins"),
        _t(spark, data_dir, "pol_ver"),
        [(c, c) for c in VERSION],
    )


def quote_line_without_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote lines whose policy version and source system have no header row."""
    keys = ["Quote_Policy_Number", "policy_version_date", "Source_System_Code"]
    return orphan_rows(
        _t(spark, data_dir, "quote_line"), _t(spark, data_dir, "quote_header"), [(c, c) for c in keys]
    )


def coverage_amount_without_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage amounts with no coverage-coding row of the same policy, version, item and coverage."""
    keys = [*ITEM, "pol_cov_no"]
    return orphan_rows(
        _t(spark, data_dir, "pol_cov_amts"),
        _t(spark, data_dir, "pol_cov_coding"),
        [(c, c) for c in keys],
    )


def item_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged items naming a plan location that location staging lacks for the same version."""
    keys = [*VERSION, "pol_ver_planloc_no"]
    return orphan_rows(
        _t(spark, data_dir, "pol_item_ins"),
        _t(spark, data_dir, "pol_ver_planloc"),
        [(c, c) for c in keys],
    )


def recreational_without_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreational rows with no insured item of the same policy version and item number."""
    return orphan_rows(
        _t(spark, data_dir, "ii_rec"), _t(spark, data_dir, "pol_item_ins"), [(c, c) for c in ITEM]
    )


def staging_length_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged item text longer than the target column it maps to."""
    return length_violations(
        _t(spark, data_dir, "pol_item_ins"),
        STAGING_ITEM_LIMITS,
        ["pol_no", "pol_ver_dt", "pol_item_ins_no", "audit_stage_insert_time"],
    )


def staging_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item records staged more than once, with their number of staging rows."""
    return duplicate_keys(_t(spark, data_dir, "pol_item_ins"), ITEM)


# --- snapshots and watermarks ------------------------------------------------------------------

def _stored_snapshot(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = SNAPSHOTS[name][0]
    snap = staging_snapshot(_t(spark, data_dir, table), name, DEFAULT_CUTOFF)
    return replace_table(snap, scratch_path(spark, "snapshots", name))


def planloc_first_load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-loaded plan-location row per version date and plan location number since the cutoff."""
    return _stored_snapshot(spark, data_dir, "planloc_first_load_snapshot")


def item_first_load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-loaded item row per item number and version date since the cutoff."""
    return _stored_snapshot(spark, data_dir, "item_first_load_snapshot")


def item_first_load_snapshot_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-loaded item row per policy, version date and item number since the cutoff."""
    snap = staging_snapshot(
        _t(spark, data_dir, "pol_item_ins"), "item_first_load_snapshot", DEFAULT_CUTOFF,
        with_policy=True,
    )
    return replace_table(snap, scratch_path(spark, "snapshots", "item_first_load_snapshot_by_policy"))


def coverage_code_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-loaded coverage-coding row per version date and coverage number since the cutoff."""
    return _stored_snapshot(spark, data_dir, "coverage_code_latest_snapshot")


def coverage_amount_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-loaded coverage-amount row per version date and coverage number since the cutoff."""
    return _stored_snapshot(spark, data_dir, "coverage_amount_latest_snapshot")


def recreational_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-loaded recreational row per version date and serial number since the cutoff."""
    return _stored_snapshot(spark, data_dir, "recreational_latest_snapshot")


def staging_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all five snapshots, replacing an earlier run's, and count each one's rows."""
    _, counts = refresh_snapshots(spark, QuoteSources.read(spark, data_dir), DEFAULT_CUTOFF)
    return counts


def staging_snapshots_by_version(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """Store the five snapshots bucketed alike by policy version, and count each version's rows in every one.

    Choose ``buckets`` for the tables' size; it changes no row.
    """
    stored = store_snapshots_by_version(spark, QuoteSources.read(spark, data_dir), buckets)
    columns = {
        "item_rows": "item_first_load_snapshot", "location_rows": "planloc_first_load_snapshot",
        "coverage_rows": "coverage_code_latest_snapshot", "amount_rows": "coverage_amount_latest_snapshot",
        "recreational_rows": "recreational_latest_snapshot",
    }
    held = [stored[name].select(*VERSION, F.lit(column).alias("held_in")) for column, name in columns.items()]
    return reduce(DataFrame.unionByName, held).groupBy(*VERSION).agg(
        *[F.count_if(F.col("held_in") == column).alias(column) for column in columns]
    )


def policy_version_transaction_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per policy version since the cutoff, kept when its transaction type is 22 to 24."""
    versions = since_cutoff(_t(spark, data_dir, "pol_ver"), "pol_ver_dt", DEFAULT_CUTOFF)
    one = any_row_per_key(versions, VERSION)
    return one.where(F.col("pol_tx_typ").isin("22", "23", "24"))


def read_job_watermark(
    spark: SparkSession, data_dir: str, job: str = VALIDATION_JOB, zone: str = VALIDATION_ZONE
) -> DataFrame:
    """The last extract end time of ``job`` in ``zone``, or 2011-01-01 when none is recorded."""
    return read_watermark(_t(spark, data_dir, "job_last_run"), job, zone)


def item_loads_since_watermark(
    spark: SparkSession, data_dir: str, job: str = VALIDATION_JOB, zone: str = VALIDATION_ZONE
) -> DataFrame:
    """Item staging rows loaded strictly after the job's watermark."""
    return loads_after(
        _t(spark, data_dir, "pol_item_ins"),
        "audit_stage_insert_time",
        read_job_watermark(spark, data_dir, job, zone),
    )


def _streamed(spark: SparkSession, data_dir: str, name: str, purpose: str) -> tuple[str, DataFrame, VersionedTable]:
    """The source path of a staged table, its rows, and the versioned table that its loads feed."""
    # A stream's checkpoint belongs to its source folder, so each folder feeds tables of its own.
    source_id = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    table = VersionedTable(spark, scratch_path(spark, "streams", f"{purpose}-{source_id}"))
    # A stream reads folders; as a pattern the name fits the table as one file or as a folder.
    return f"{data_dir.rstrip('/')}/{name}.parque[t]", _t(spark, data_dir, name), table


def coverage_amount_snapshot_upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month of loads inserted and replaced in the stored latest coverage amounts."""
    source, loads, table = _streamed(spark, data_dir, "pol_cov_amts", "coverage_amount_versions")
    keys, time = SNAPSHOTS["coverage_amount_latest_snapshot"][1], "audit_stage_insert_time"
    stream_by_month(spark, source, loads, time, table, merge_latest_loads(keys, time, "pol_ver_dt", DEFAULT_CUTOFF))
    return version_changes(table, loads.schema, time).select(
        F.col("month").alias("batch_month"), *keys, "change", time, "replaced_insert_time", "cov_amt", "deduct_amt"
    )


def staged_item_key_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """An integer key for every staged item record, kept whenever the record is loaded again."""
    source, loads, table = _streamed(spark, data_dir, "pol_item_ins", "item_keys")
    time = "audit_stage_insert_time"
    stream_by_month(spark, source, loads, time, table, register_records(ITEM, time, "item_key"))
    columns = [*ITEM, "item_key", "first_batch_month"]
    register = registered(table)
    if register is None:
        return loads.limit(0).select(*ITEM, F.lit(0).cast("long").alias("item_key"), F.trunc(time, "month").alias("first_batch_month"))
    return register.select(*columns)


def coverage_amount_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge coverage-amount loads, as a stream, into a stored latest-per-key snapshot."""
    schema = _t(spark, data_dir, "pol_cov_amts").schema
    # A stream's checkpoint belongs to its source folder, so each folder keeps its own snapshot.
    source_id = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    target = scratch_path(spark, "streams", f"coverage_amount_by_month-{source_id}")
    query = start_snapshot_upsert(
        # A stream reads folders; as a pattern the name fits the table as one file or as a folder.
        spark, f"{data_dir.rstrip('/')}/pol_cov_amts.parque[t]", schema, target, f"{target}/_checkpoint",
        keys=list(SNAPSHOTS["coverage_amount_latest_snapshot"][1]), cutoff=DEFAULT_CUTOFF,
    )
    query.awaitTermination()
    snap = current_snapshot(spark, target)
    if snap is None:
        return spark.createDataFrame([], schema)
    return snap.select(*schema.fieldNames())


# --- expected table and the validation run -----------------------------------------------------

def schedule_item_expected_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected GIS schedule-item table rebuilt from raw staging."""
    return build_schedule_items(QuoteSources.read(spark, data_dir), GIS)


def schedule_item_expected_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected GIS schedule-item table rebuilt from the five staging snapshots."""
    src = snapshot_sources(QuoteSources.read(spark, data_dir), DEFAULT_CUTOFF, with_policy=True)
    return build_schedule_items(src, GIS)


def expected_business_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate and null business keys of the expected table, tagged by ``check``."""
    expected = schedule_item_expected_build(spark, data_dir)
    return key_checks(expected, BUSINESS_KEY)


def schedule_item_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate and null business keys of the expected and the loaded GIS schedule items.

    One row per ``side``, ``finding`` and key with its ``row_count``; a repeated key with a null part is both.
    Loaded rows are those from the snapshots' cutoff on, or without a date.
    """
    expected = schedule_item_expected_from_snapshots(spark, data_dir)
    recent = F.col("Record_Effective_Date").isNull() | on_or_after_day("Record_Effective_Date", DEFAULT_CUTOFF)
    sides = expected.select(F.lit("expected").alias("side"), *BUSINESS_KEY).unionByName(
        _loaded_gis(spark, data_dir).where(recent).select(F.lit("loaded").alias("side"), *BUSINESS_KEY)
    )
    keys = sides.groupBy("side", *BUSINESS_KEY).agg(F.count("*").alias("row_count"))
    has_null = F.lit(False)
    for k in BUSINESS_KEY:
        has_null |= F.col(k).isNull()
    findings = F.array_compact(F.array(F.when(F.col("row_count") > 1, "duplicate"), F.when(has_null, "null")))
    return keys.select("side", F.explode(findings).alias("finding"), *BUSINESS_KEY, "row_count")


ITEM_COVERAGE = [
    "Quote_Policy_Number", "Quote_Line_Scheduled_Item_Unique_Key", "Record_Effective_Date", "Quote_Line_Coverage_ID",
]


def schedule_item_column_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item coverage both expected and loaded, the columns on which the two disagree."""
    expected = schedule_item_expected_from_snapshots(spark, data_dir)
    found = column_differences(
        expected, _loaded_gis(spark, data_dir), ITEM_COVERAGE, skip=["Audit_Is_Active_Record", "Audit_Is_Delete_Record"]
    )
    return found.withColumnRenamed("actual_values", "loaded_values")


def schedule_item_reconciliation_since_last_load(
    spark: SparkSession, data_dir: str, job: str = "sp_load_quote_line", zone: str = "INTG"
) -> DataFrame:
    """Expected against loaded GIS schedule items by month; only months with loads after the watermark are counted."""
    watermark = read_job_watermark(spark, data_dir, job, zone).first()[0]
    store = scratch_path(spark, "reconciliation_by_month", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])
    return reconcile_since(spark, QuoteSources.read(spark, data_dir), _t(spark, data_dir, LOADED), watermark, store)


def _run_time(spark: SparkSession, run_time: dt.datetime | None) -> dt.datetime:
    if run_time is not None:
        return run_time
    return spark.range(1).select(F.localtimestamp().alias("t")).first()["t"]


def schedule_item_validation_run(
    spark: SparkSession,
    data_dir: str,
    executed_by: str | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """The whole GIS schedule-item validation; returns the test's report history."""
    result = run_validation(
        spark,
        QuoteSources.read(spark, data_dir),
        _t(spark, data_dir, LOADED),
        _t(spark, data_dir, "job_last_run"),
        executed_by=executed_by,
        run_time=_run_time(spark, run_time),
    )
    return result.history


# --- reconciliation on the item stand-in -------------------------------------------------------

ITEM_COLUMNS = ["pol_no", "pol_item_ins_no", "pol_ver_dt", "sch_no", "sch_seq_no", "item_ins_typ"]
LOADED_ITEM_COLUMNS = [
    "Quote_Policy_Number",
    "Quote_Line_Scheduled_Item_Unique_Key",
    "Record_Effective_Date",
    "Schedule_Number",
    "Schedule_Sequence_Number",
    "Schedule_Item_Type_Source_Code",
]
ITEM_KEY = ["pol_item_ins_no", "pol_ver_dt"]


def item_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Expected: distinct scheduled staging items; actual: distinct loaded GIS items (six columns)."""
    expected = (
        _t(spark, data_dir, "pol_item_ins").where(F.col("sch_no") > 0).select(*ITEM_COLUMNS).distinct()
    )
    actual = _loaded_gis(spark, data_dir).select(*LOADED_ITEM_COLUMNS).distinct()
    return expected, actual


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step one: expected and actual row counts."""
    return reconcile_counts(*item_sides(spark, data_dir))


def reconcile_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step two: business keys found on both sides."""
    return reconcile_keys(*item_sides(spark, data_dir), ITEM_KEY)


def reconcile_compared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step three: whole rows found on both sides."""
    return reconcile_rows(*item_sides(spark, data_dir), ITEM_KEY)


def item_reconciliation_report(
    spark: SparkSession,
    data_dir: str,
    executed_by: str | None = None,
    run_time: dt.datetime | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """The fourteen-column report on the item stand-in, appended to the validation log."""
    e, a = item_sides(spark, data_dir)
    meta = ReportMeta(TEST_NAME, GIS, executed_by, _run_time(spark, run_time))
    computed = validation_report(e, a, ITEM_KEY, meta)
    # One row, computed once: the log and the caller get the same.
    report = spark.createDataFrame(computed.collect(), computed.schema)
    append_rows(report, log_path or scratch_path(spark, "validation_log"))
    return report


def item_reconciliation_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in rows of either side with no equal row on the other."""
    e, a = item_sides(spark, data_dir)
    return unmatched_rows(e, a, names=LOADED_ITEM_COLUMNS)


def validation_history_report(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Run the item reconciliation, then list the test's distinct log rows, newest first."""
    path = log_path or scratch_path(spark, "validation_log")
    item_reconciliation_report(spark, data_dir, log_path=path)
    return validation_history(spark.read.parquet(path), TEST_NAME)



# --- further staging and load checks ------------------------------------------------------------

def staging_late_loads(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Item loads that arrived more than ``days`` days after their version date.

    A run that selects staging by version date since its last cutoff misses such loads, so they
    are worth listing.  Output: the item's policy, version, number, load time and ``lag_days``.
    """
    items = _t(spark, data_dir, "pol_item_ins")
    lag = F.datediff(F.col("audit_stage_insert_time"), F.col("pol_ver_dt"))
    return items.where(lag > days).select(
        "pol_no", "pol_ver_dt", "pol_item_ins_no", "audit_stage_insert_time", lag.alias("lag_days")
    )


def header_versions_with_expired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """GIS header versions holding an expired row besides their open row.

    Each such version yields expected schedule items twice, once per expiry.  Output: policy,
    version, ``open_rows`` and ``expired_rows``; a row without an expiry is neither.
    """
    header = source_slice(_t(spark, data_dir, "quote_header"), GIS)
    is_open = on_day("Record_Expiry_Date", MAX_DATE)
    counts = header.groupBy("Quote_Policy_Number", "policy_version_date").agg(
        F.count(F.when(is_open, 1)).alias("open_rows"),
        F.count(F.when(~is_open, 1)).alias("expired_rows"),
    )
    return counts.where((F.col("open_rows") > 0) & (F.col("expired_rows") > 0))


def loaded_item_without_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded GIS schedule-item rows whose policy version and item have no staged item."""
    return orphan_rows(
        _loaded_gis(spark, data_dir),
        _t(spark, data_dir, "pol_item_ins"),
        [
            ("Quote_Policy_Number", "pol_no"),
            ("Record_Effective_Date", "pol_ver_dt"),
            ("Quote_Line_Scheduled_Item_Unique_Key", "pol_item_ins_no"),
        ],
    ).select(*ROW_ID_COLUMNS, "Quote_Policy_Number")
