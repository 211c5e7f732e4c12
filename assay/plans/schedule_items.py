"""Rebuild the expected schedule-item table from staging, and the full validation run.

The expected table is built from insured items (``sch_no > 0``) joined to their policy version,
quote header and quote line (existence and header values), coverage codes and amounts,
recreational detail and plan location, mapped to the 50 target columns and made distinct.

Join plan.  Version and quote-line rows supply no column, so they are existence tests against
their distinct keys, which removes their repeats before the shuffle.  Versions filter the headers
first (both narrow), so the wide item rows meet them in one join on the version key.  The
quote-line test is an inner join with distinct keys (each item row matches at most once, as in a
semi-join); a semi-join would be pushed below the header join by the optimizer and cost one more
shuffle of the wide rows.  Coverage codes and amounts are joined to each other first on the narrow
coverage columns, so the item rows are joined once on (policy, version, item) for codes, amounts,
quote line and recreational detail together.

Skew.  Every join of the item rows is a salted join: a version, item or plan location holding
more item rows than a threshold is split over several tasks, and only its rows on the other side
are replicated.  The three item-keyed joins share one salt, so they stay co-partitioned.
Adaptive execution broadcasts sides that turn out small.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.scalar import on_or_after_day
from assay.operators.audit import duplicate_keys, null_keys
from assay.operators.joins import MAX_PARTS, hot_keys, key_counts, salted_join, salted_joins
from assay.operators.reconcile import ReportMeta, validation_history, validation_report
from assay.operators.staging import (
    read_watermark,
    snapshot,
    source_slice,
)
from assay.plans.quote_model import (
    BUSINESS_KEY,
    COMPARED_COLUMNS,
    MATCH_KEY,
    apply_mapping,
)
from assay.sources import append_rows, read_table, replace_table, write_bucketed
from assay.session import scratch_path

# Version dates before this day are out of scope for the schedule-item check.
DEFAULT_CUTOFF = dt.date(2024, 3, 15)
GIS = "GIS"
TEST_NAME = "intg_quote.Quote_Line"

STAGING_TABLES = ("pol_ver", "pol_item_ins", "pol_ver_planloc", "pol_cov_coding", "pol_cov_amts", "ii_rec")
INTEGRATED_TABLES = ("quote_header", "quote_line")


@dataclass
class QuoteSources:
    """The inputs of the expected build: six staging tables and two integrated quote tables."""

    pol_ver: DataFrame
    pol_item_ins: DataFrame
    pol_ver_planloc: DataFrame
    pol_cov_coding: DataFrame
    pol_cov_amts: DataFrame
    ii_rec: DataFrame
    quote_header: DataFrame
    quote_line: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> QuoteSources:
        return cls(**{n: read_table(spark, folder, n) for n in STAGING_TABLES + INTEGRATED_TABLES})


# --- staging snapshots -----------------------------------------------------------------------

# name -> (staging table, rank key, keep the latest load rather than the first?)
SNAPSHOTS: dict[str, tuple[str, list[str], bool]] = {
    "planloc_first_load_snapshot": ("pol_ver_planloc", ["pol_ver_dt", "pol_ver_planloc_no"], False),
    "item_first_load_snapshot": ("pol_item_ins", ["pol_item_ins_no", "pol_ver_dt"], False),
    "coverage_code_latest_snapshot": ("pol_cov_coding", ["pol_ver_dt", "pol_cov_no"], True),
    "coverage_amount_latest_snapshot": ("pol_cov_amts", ["pol_ver_dt", "pol_cov_no"], True),
    "recreational_latest_snapshot": ("ii_rec", ["pol_ver_dt", "rec_serial_no"], True),
}


def staging_snapshot(
    df: DataFrame, name: str, cutoff=DEFAULT_CUTOFF, with_policy: bool = False
) -> DataFrame:
    """One named snapshot of a staging table since ``cutoff`` (rank column ``rnb`` kept).

    ``with_policy`` adds ``pol_no`` and, where the table has it, the item number to the rank key,
    so coverages or serial numbers of different policies and items never collapse into one row.
    """
    _, keys, latest = SNAPSHOTS[name]
    if with_policy:
        keys = list(dict.fromkeys(["pol_no", *keys, *({"pol_item_ins_no"} & {*df.columns})]))
    return snapshot(df, keys, "audit_stage_insert_time", latest=latest, cutoff=cutoff)


def snapshot_sources(
    src: QuoteSources, cutoff=DEFAULT_CUTOFF, with_policy: bool = True
) -> QuoteSources:
    """The sources with the five staging tables replaced by their snapshots (rank column dropped)."""
    out = dict(src.__dict__)
    for name, (table, _, _) in SNAPSHOTS.items():
        out[table] = staging_snapshot(getattr(src, table), name, cutoff, with_policy).drop("rnb")
    return QuoteSources(**out)


# --- expected build --------------------------------------------------------------------------

def build_schedule_items(
    src: QuoteSources, source: str = GIS, hot_rows: int = 1_000_000, max_parts: int = MAX_PARTS
) -> DataFrame:
    """The expected schedule-item table (50 columns, distinct rows) for one source system.

    A key (version, item, plan location or coverage) with more than ``hot_rows`` rows is split
    into parts of about ``hot_rows`` rows, at most ``max_parts`` (see :func:`salted_joins`).
    """
    items = src.pol_item_ins.where(F.col("sch_no") > 0).select(
        "pol_no", "pol_ver_dt", "pol_item_ins_no", "pol_ver_planloc_no", "sch_no", "sch_seq_no",
        "item_ins_typ", "appraisal_dt", "pol_item_desc1", "pol_item_desc2", "pol_item_desc3",
        "pol_item_desc4", "audit_stage_insert_time",
    )
    versions = src.pol_ver.select(
        F.col("pol_no").alias("v_pol_no"), F.col("pol_ver_dt").alias("v_ver")
    ).distinct()
    header = src.quote_header.where(F.col("Source_System_Code") == source).select(
        F.col("Quote_Policy_Number").alias("h_pol_no"),
        F.col("policy_version_date").alias("h_ver"),
        "Policy_Transaction_Effective_Date",
        "Record_Expiry_Date",
    ).distinct()
    lines = src.quote_line.where(F.col("Source_System_Code") == source).select(
        F.col("Quote_Policy_Number").alias("l_pol_no"),
        F.col("policy_version_date").alias("l_ver"),
        F.col("Quote_Coverable_ID").alias("l_item"),
    ).distinct()
    amounts = src.pol_cov_amts.select(
        F.col("pol_no").alias("a_pol_no"), F.col("pol_ver_dt").alias("a_ver"),
        F.col("pol_item_ins_no").alias("a_item"), F.col("pol_cov_no").alias("a_cov"),
        "cov_amt", "deduct_amt",
    ).distinct()
    coding = src.pol_cov_coding.select(
        F.col("pol_no").alias("c_pol_no"), F.col("pol_ver_dt").alias("c_ver"),
        F.col("pol_item_ins_no").alias("c_item"), "pol_cov_no",
    ).distinct()
    # Both sides are distinct, so a coverage meets its few amounts and no key can be hot.
    same_coverage = (
        (F.col("c_pol_no") == F.col("a_pol_no")) & (F.col("c_ver") == F.col("a_ver"))
        & (F.col("c_item") == F.col("a_item")) & (F.col("pol_cov_no") == F.col("a_cov"))
    )
    coverage = coding.join(amounts, same_coverage, "left").select("c_pol_no", "c_ver", "c_item", "pol_cov_no", "cov_amt", "deduct_amt")
    rec = src.ii_rec.select(
        F.col("pol_no").alias("r_pol_no"), F.col("pol_ver_dt").alias("r_ver"),
        F.col("pol_item_ins_no").alias("r_item"), "rec_yr", "rec_model", "rec_hp", "rec_max_speed",
        "rec_max_speed_unit", "rec_len", "rec_len_unit", "rec_engine_cc", "rec_inboard_ind",
        "rec_cooking_fac_ind",
    ).distinct()
    planloc = src.pol_ver_planloc.select(
        F.col("pol_no").alias("p_pol_no"), F.col("pol_ver_dt").alias("p_ver"),
        F.col("pol_ver_planloc_no").alias("p_no"), "loc_no",
    ).distinct()

    # Versions and headers are combined first: one join of the item rows on the version key.
    version_header = header.join(
        versions, (F.col("h_pol_no") == F.col("v_pol_no")) & (F.col("h_ver") == F.col("v_ver")),
        "left_semi",
    )
    # One count of the item rows gives the hot keys of every salted join.  The spread depends on
    # row values and the partition a row is read in, never on row order, so a retried task salts
    # every row as before; exact copies of one item in different partitions are still split.
    items = items.withColumn(
        "_spread", F.xxhash64("pol_item_ins_no", "audit_stage_insert_time", F.spark_partition_id())
    )
    counts = key_counts(items, ["pol_no", "pol_ver_dt", "pol_item_ins_no", "pol_ver_planloc_no"])
    spread = F.col("_spread")
    joined = salted_join(
        items, version_header, [("pol_no", "h_pol_no"), ("pol_ver_dt", "h_ver")], "inner",
        spread, hot_keys(counts, ["pol_no", "pol_ver_dt"], hot_rows, max_parts),
    )
    item_key = ["pol_no", "pol_ver_dt", "pol_item_ins_no"]
    joined = salted_joins(
        joined,
        [
            (lines, list(zip(item_key, ["l_pol_no", "l_ver", "l_item"])), "inner"),
            (coverage, list(zip(item_key, ["c_pol_no", "c_ver", "c_item"])), "left"),
            (rec, list(zip(item_key, ["r_pol_no", "r_ver", "r_item"])), "left"),
        ],
        spread, hot_keys(counts, item_key, hot_rows, max_parts),
    )
    joined = salted_join(
        joined, planloc,
        [("pol_no", "p_pol_no"), ("pol_ver_dt", "p_ver"), ("pol_ver_planloc_no", "p_no")], "left",
        spread, hot_keys(counts, ["pol_no", "pol_ver_dt", "pol_ver_planloc_no"], hot_rows, max_parts),
    )
    return apply_mapping(joined, source=source)


# --- validation run --------------------------------------------------------------------------

@dataclass
class ValidationResult:
    """Everything one validation run produces."""

    watermark: DataFrame | None
    snapshot_counts: DataFrame
    expected: DataFrame
    actual: DataFrame
    expected_duplicate_keys: DataFrame
    actual_duplicate_keys: DataFrame
    expected_null_keys: DataFrame
    actual_null_keys: DataFrame
    report: DataFrame
    history: DataFrame


def refresh_snapshots(
    spark: SparkSession, src: QuoteSources, cutoff=DEFAULT_CUTOFF, with_policy: bool = False,
    folder: str | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Store the five staging snapshots as scratch tables, replacing an earlier run's.

    Returns the stored tables read back and one row per snapshot with its stored row count.
    Every store is a separate job, so the five snapshots are written one after the other.
    """
    folder = folder or scratch_path(spark, "snapshots")
    stored: dict[str, DataFrame] = {}
    counts = []
    for name, (table, _, _) in SNAPSHOTS.items():
        df = staging_snapshot(getattr(src, table), name, cutoff, with_policy)
        stored[name] = replace_table(df, f"{folder}/{name}")
        counts.append((name, stored[name].count()))
    # The counts describe this run's tables, which a later run replaces, so they are kept as values.
    return stored, spark.createDataFrame(counts, "snapshot string, row_count bigint")


def store_snapshots_by_version(
    spark: SparkSession, src: QuoteSources, buckets: int, cutoff=DEFAULT_CUTOFF, with_policy: bool = False,
    files_per_bucket: int = 1,
) -> dict[str, DataFrame]:
    """Store the five staging snapshots as catalog tables bucketed alike by policy version.

    Joins and aggregations of these tables on the version's two columns read matching buckets together and
    shuffle nothing; for joins on more columns, an item's for example, that also takes
    ``spark.sql.requireAllClusterKeysForCoPartition=false``.  Tables are named ``<staging table>_by_version`` and
    replace an earlier run's.  Where one version holds very many rows, ``files_per_bucket`` has several tasks write
    its bucket.
    """
    stored = {}
    for name, (table, _, _) in SNAPSHOTS.items():
        rows = staging_snapshot(getattr(src, table), name, cutoff, with_policy)
        target = f"{table}_by_version"
        stored[name] = write_bucketed(
            rows, target, ["pol_no", "pol_ver_dt"], buckets, scratch_path(spark, "tables", target), files_per_bucket
        )
    return stored


def run_validation(
    spark: SparkSession,
    src: QuoteSources,
    loaded: DataFrame,
    control: DataFrame | None = None,
    *,
    job: str = "sp_validate_quote_line_schedule",
    zone: str = "QA",
    cutoff=DEFAULT_CUTOFF,
    since_watermark: bool = False,
    source: str = GIS,
    test_name: str = TEST_NAME,
    executed_by: str | None = None,
    run_time: dt.datetime | None = None,
    log_path: str | None = None,
) -> ValidationResult:
    """The whole schedule-item check for one source system.

    1. read the job's watermark; it is reported and never advanced.  The run keeps versions from
       ``cutoff`` on, or, with ``since_watermark``, from the watermark's day on (an incremental
       run that restarts where the last extract ended; ``control`` is then required);
    2. snapshot the five staging tables since the cutoff and store them (keys include the policy
       number, so policies never collapse);
    3. rebuild the expected table from the snapshots and persist it for the checks that reuse it;
    4. slice the loaded table to ``source`` with the same cutoff and store that copy;
    5. store the duplicate and null business keys of both sides;
    6. reconcile counts, keys and rows and append the report row to the validation log;
    7. return the log's history for ``test_name``.
    """
    run = uuid4().hex  # each run stores its tables in folders of its own
    watermark = None if control is None else read_watermark(control, job, zone)
    if since_watermark:
        if watermark is None:
            raise ValueError("since_watermark needs the job-control table")
        cutoff = watermark.scalar()
    stored, counts = refresh_snapshots(
        spark, src, cutoff, with_policy=True, folder=scratch_path(spark, "validation", run, "snapshots")
    )
    snap_src = QuoteSources(**dict(src.__dict__))
    for name, (table, _, _) in SNAPSHOTS.items():
        setattr(snap_src, table, stored[name].drop("rnb"))
    expected = replace_table(
        build_schedule_items(snap_src, source), scratch_path(spark, "validation", run, "expected")
    )
    actual = replace_table(
        # Rows without a date can't be told to be older, and the null-key check has to see them.
        source_slice(loaded, source).where(
            F.col("Record_Effective_Date").isNull() | on_or_after_day("Record_Effective_Date", cutoff)
        ),
        scratch_path(spark, "validation", run, "loaded"),
    )
    meta = ReportMeta(test_name, source, executed_by, run_time)
    report = validation_report(expected, actual, MATCH_KEY, meta, COMPARED_COLUMNS)
    log = append_rows(report, log_path or scratch_path(spark, "validation_log"))

    def findings(check: DataFrame, name: str) -> DataFrame:
        return replace_table(check, scratch_path(spark, "validation", run, name))

    return ValidationResult(
        watermark=watermark,
        snapshot_counts=counts,
        expected=expected,
        actual=actual,
        expected_duplicate_keys=findings(duplicate_keys(expected, BUSINESS_KEY), "expected_duplicate_keys"),
        actual_duplicate_keys=findings(duplicate_keys(actual, BUSINESS_KEY), "loaded_duplicate_keys"),
        expected_null_keys=findings(null_keys(expected, BUSINESS_KEY), "expected_null_keys"),
        actual_null_keys=findings(null_keys(actual, BUSINESS_KEY), "loaded_null_keys"),
        report=report,
        history=validation_history(log, test_name),
    )
