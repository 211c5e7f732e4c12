"""Reconcile expected and loaded schedule items by month, counting only the months that new loads have touched.

A schedule item's month is that of its policy version, and so is the month of every staged row it is built from.
A month's figures can therefore change only when a staged row of that month is loaded.  The figures of all months
are stored as of a watermark.  A report counts the months with later loads again and takes the rest from the store.
When the watermark moves on, the stored figures are brought up to it in the same way.

Changes that no staged load explains, such as a repair of the loaded table, need a new store.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions import ts_literal
from assay.functions.scalar import on_or_after_day
from assay.operators.reconcile import reconcile
from assay.operators.staging import since_cutoff, source_slice
from assay.plans.quote_model import COMPARED_COLUMNS, MATCH_KEY
from assay.plans.schedule_items import (
    DEFAULT_CUTOFF,
    GIS,
    SNAPSHOTS,
    QuoteSources,
    build_schedule_items,
    snapshot_sources,
)
from assay.sources import append_rows

LOAD_TIME = "audit_stage_insert_time"
LOADED_TABLES = [table for table, _, _ in SNAPSHOTS.values()]


def _in_months(col: str, months: list[dt.date]) -> Column:
    """Ranges, which reach the scan as a filter.  There are as many as calendar months, never as rows."""
    after = [(m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) for m in months]
    within = [(F.col(col) >= ts_literal(m)) & (F.col(col) < ts_literal(n)) for m, n in zip(months, after, strict=True)]
    return reduce(Column.__or__, within, F.lit(False))


def loaded_months(src: QuoteSources, after: dt.datetime, until: dt.datetime | None = None, cutoff=DEFAULT_CUTOFF) -> list[dt.date]:
    """Months of the versions that have staged rows loaded after one time and up to another."""
    found = []
    for table in LOADED_TABLES:
        rows = since_cutoff(getattr(src, table), "pol_ver_dt", cutoff).where(F.col(LOAD_TIME) > ts_literal(after))
        rows = rows if until is None else rows.where(F.col(LOAD_TIME) <= ts_literal(until))
        found.append(rows.select(F.trunc("pol_ver_dt", "month").alias("month")))
    return sorted(r.month for r in reduce(DataFrame.unionByName, found).distinct().collect())


def figures_by_month(
    src: QuoteSources, loaded: DataFrame, months: list[dt.date] | None = None, until: dt.datetime | None = None,
    cutoff=DEFAULT_CUTOFF, source: str = GIS,
) -> DataFrame:
    """Counts and verdicts of the three reconciliation steps for each month, or only for ``months``.

    With ``until``, staged rows loaded later are left out.  Loaded items without a date form a month of their own,
    null, which is counted only when all months are.
    """
    inputs = dict(src.__dict__)
    if until is not None:
        inputs |= {t: inputs[t].where(F.col(LOAD_TIME) <= ts_literal(until)) for t in LOADED_TABLES}
    date = F.col("Record_Effective_Date")
    actual = source_slice(loaded, source).where(date.isNull() | on_or_after_day(date, cutoff))
    if months is not None:
        dates = {"quote_header": "policy_version_date", "quote_line": "policy_version_date"}
        inputs = {t: df.where(_in_months(dates.get(t, "pol_ver_dt"), months)) for t, df in inputs.items()}
        actual = actual.where(_in_months("Record_Effective_Date", months))
    expected = build_schedule_items(snapshot_sources(QuoteSources(**inputs), cutoff), source)
    return reconcile(expected, actual, MATCH_KEY, COMPARED_COLUMNS, by=[F.trunc(date, "month").alias("month")])


def stored_figures(
    spark: SparkSession, src: QuoteSources, loaded: DataFrame, watermark: dt.datetime, store: str, cutoff=DEFAULT_CUTOFF
) -> DataFrame:
    """The figures of all months as of ``watermark``, from the table ``store``, which is brought up to it first."""
    as_of = F.col("as_of")
    try:
        held = spark.read.parquet(store).where(as_of <= ts_literal(watermark))
        last = held.agg(F.max(as_of)).first()[0]
    except AnalysisException:
        last = None  # no store yet
    if last != watermark:
        if last is None:
            figures = figures_by_month(src, loaded, until=watermark, cutoff=cutoff)
        else:
            touched = loaded_months(src, last, watermark, cutoff)
            figures = _replaced(held.where(as_of == ts_literal(last)).drop("as_of"), src, loaded, touched, watermark, cutoff)
        # One small file, so that a version is there as a whole or not at all.
        append_rows(figures.withColumn("as_of", ts_literal(watermark)).coalesce(1), store)
    return spark.read.parquet(store).where(as_of == ts_literal(watermark)).drop("as_of").distinct()


def _replaced(
    figures: DataFrame, src: QuoteSources, loaded: DataFrame, months: list[dt.date], until: dt.datetime | None, cutoff
) -> DataFrame:
    if not months:
        return figures
    kept = figures.where(F.col("month").isNull() | ~F.col("month").isin(months))
    return kept.unionByName(figures_by_month(src, loaded, months, until, cutoff))


def reconcile_since(
    spark: SparkSession, src: QuoteSources, loaded: DataFrame, watermark: dt.datetime, store: str, cutoff=DEFAULT_CUTOFF
) -> DataFrame:
    """One row of figures for each month; ``recounted`` tells which had loads after ``watermark``."""
    figures = stored_figures(spark, src, loaded, watermark, store, cutoff)
    months = loaded_months(src, watermark, cutoff=cutoff)
    recounted = F.coalesce(F.col("month").isin(months), F.lit(False)) if months else F.lit(False)
    return _replaced(figures, src, loaded, months, None, cutoff).withColumn("recounted", recounted)
