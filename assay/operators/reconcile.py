"""Reconciliation of an expected table against the loaded (actual) one.

Three steps, each a count and a verdict:

1. row counts, repeats included, must be equal;
2. every expected row's business key must be found in actual: the number of distinct keys on
   both sides must equal the expected row count (so a key repeated in expected fails the step,
   while keys found only in actual never do);
3. the number of distinct compared rows on both sides must equal the actual row count, and every
   expected row must be matched.

Matching is set intersection: values compare exactly and null equals null.

All three are computed in one pass.  Both sides are tagged, unioned and grouped by the compared
columns with a count per side (combined map-side, so repeated rows shrink before the shuffle),
then regrouped by the business key, then summed globally.  Grouping treats nulls as equal, as
``INTERSECT`` does, and compares the real values rather than a hash of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions import ts_literal

REPORT_COLUMNS = [
    "EXECUTED_DATETIME",
    "TEST_NAME",
    "SOURCE_SYSTEM",
    "QA_COUNT",
    "DEV_COUNT",
    "STEP_1_COUNT_VALIDATION",
    "BK_MATCHED_COUNT",
    "BK_NOT_MATCHED_COUNT",
    "STEP_2_BK_VALIDATION",
    "MATCHED_RECORDS",
    "NOT_MATCHED_RECORDS",
    "STEP_3_DATA_VALIDATION",
    "EXECUTED_BY",
    "REMARK",
]


@dataclass(frozen=True)
class ReportMeta:
    """Labels of one validation run."""

    test_name: str
    source_system: str
    executed_by: str | None = None
    run_time: dt.datetime | None = None  # None: the time the query runs


def _aligned(expected: DataFrame, actual: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Pair columns by position under the expected side's names; types must agree."""
    if len(expected.columns) != len(actual.columns):
        raise ValueError("expected and actual differ in column count")
    renamed = actual.toDF(*expected.columns)
    for a, b in zip(expected.schema.fields, renamed.schema.fields, strict=True):
        if a.dataType != b.dataType:
            raise TypeError(f"column {a.name}: {a.dataType} vs {b.dataType}")
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        raise ValueError(f"unknown compared columns {missing}")
    return expected, renamed


def row_sides(expected: DataFrame, actual: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct compared rows with ``_ne`` and ``_na``, their row counts in expected and actual."""
    expected, actual = _aligned(expected, actual, cols or expected.columns)
    cols = cols or expected.columns
    tagged = expected.select(*cols, F.lit(1).alias("_e")).unionByName(
        actual.select(*cols, F.lit(0).alias("_e"))
    )
    return tagged.groupBy(*cols).agg(
        F.sum("_e").cast("long").alias("_ne"),
        F.sum(1 - F.col("_e")).cast("long").alias("_na"),
    )


def reconcile(
    expected: DataFrame,
    actual: DataFrame,
    keys: list[str],
    cols: list[str] | None = None,
    by: Sequence[Column] = (),
) -> DataFrame:
    """One row of counts and verdicts for the three steps (see the module docstring).

    ``keys`` and ``cols`` name expected-side columns; actual's columns pair with them by position.
    ``keys`` must be among ``cols``.  With ``by``, named expressions over ``keys``, there is one row
    for each of their values, null included.
    """
    cols = cols or list(expected.columns)
    if not set(keys) <= set(cols):
        raise ValueError("business key columns must be compared columns")
    rows = row_sides(expected, actual, cols)
    per_key = rows.groupBy(*keys).agg(
        F.sum("_ne").alias("_ne"),
        F.sum("_na").alias("_na"),
        F.sum(F.when((F.col("_ne") > 0) & (F.col("_na") > 0), 1).otherwise(0)).alias("_rows"),
    )
    totals = per_key.groupBy(*by).agg(
        F.coalesce(F.sum("_ne"), F.lit(0)).cast("long").alias("QA_COUNT"),
        F.coalesce(F.sum("_na"), F.lit(0)).cast("long").alias("DEV_COUNT"),
        F.count(F.when((F.col("_ne") > 0) & (F.col("_na") > 0), 1)).cast("long").alias(
            "BK_MATCHED_COUNT"
        ),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("MATCHED_RECORDS"),
    )
    qa, dev = F.col("QA_COUNT"), F.col("DEV_COUNT")
    bk, rows_matched = F.col("BK_MATCHED_COUNT"), F.col("MATCHED_RECORDS")
    return totals.select(
        *totals.columns[: len(by)],
        qa,
        dev,
        F.when(qa == dev, "PASS").otherwise("FAIL").alias("STEP_1_COUNT_VALIDATION"),
        bk,
        (qa - bk).alias("BK_NOT_MATCHED_COUNT"),
        F.when((bk == qa) & (qa - bk == 0), "PASS").otherwise("FAIL").alias("STEP_2_BK_VALIDATION"),
        rows_matched,
        (qa - rows_matched).alias("NOT_MATCHED_RECORDS"),
        F.when((rows_matched == dev) & (qa - rows_matched == 0), "PASS")
        .otherwise("FAIL")
        .alias("STEP_3_DATA_VALIDATION"),
    )


def reconcile_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Step 1: ``QA_COUNT``, ``DEV_COUNT`` and the count verdict, from one pass over both."""
    sides = expected.select(F.lit(True).alias("wanted")).unionByName(actual.select(F.lit(False).alias("wanted")))
    counts = sides.agg(F.count_if("wanted").alias("QA_COUNT"), F.count_if(~F.col("wanted")).alias("DEV_COUNT"))
    same = F.when(F.col("QA_COUNT") == F.col("DEV_COUNT"), "PASS").otherwise("FAIL")
    return counts.withColumn("STEP_1_COUNT_VALIDATION", same)


def reconcile_keys(expected: DataFrame, actual: DataFrame, keys: list[str], cols=None) -> DataFrame:
    """Step 2: business keys on both sides and the key verdict."""
    return reconcile(expected, actual, keys, cols).select(
        "QA_COUNT", "BK_MATCHED_COUNT", "BK_NOT_MATCHED_COUNT", "STEP_2_BK_VALIDATION"
    )


def reconcile_rows(expected: DataFrame, actual: DataFrame, keys: list[str], cols=None) -> DataFrame:
    """Step 3: whole compared rows on both sides and the data verdict."""
    return reconcile(expected, actual, keys, cols).select(
        "QA_COUNT", "DEV_COUNT", "MATCHED_RECORDS", "NOT_MATCHED_RECORDS", "STEP_3_DATA_VALIDATION"
    )


def validation_report(
    expected: DataFrame,
    actual: DataFrame,
    keys: list[str],
    meta: ReportMeta,
    cols: list[str] | None = None,
) -> DataFrame:
    """The fourteen-column report row: run labels, the three steps' counts and verdicts."""
    run_time = F.localtimestamp() if meta.run_time is None else ts_literal(meta.run_time)
    steps = reconcile(expected, actual, keys, cols)
    return steps.select(
        run_time.cast("timestamp_ntz").alias("EXECUTED_DATETIME"),
        F.lit(meta.test_name).alias("TEST_NAME"),
        F.lit(meta.source_system).alias("SOURCE_SYSTEM"),
        "QA_COUNT",
        "DEV_COUNT",
        "STEP_1_COUNT_VALIDATION",
        "BK_MATCHED_COUNT",
        "BK_NOT_MATCHED_COUNT",
        "STEP_2_BK_VALIDATION",
        "MATCHED_RECORDS",
        "NOT_MATCHED_RECORDS",
        "STEP_3_DATA_VALIDATION",
        F.lit(meta.executed_by).cast("string").alias("EXECUTED_BY"),
        F.lit(None).cast("string").alias("REMARK"),
    )


def unmatched_rows(
    expected: DataFrame,
    actual: DataFrame,
    cols: list[str] | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Distinct rows of either side with no equal row on the other, tagged ``side``.

    Output columns: ``side`` (``'expected'`` or ``'actual'``), then the compared columns, renamed
    to ``names`` when given.
    """
    cols = cols or list(expected.columns)
    rows = row_sides(expected, actual, cols)
    side = (
        F.when(F.col("_na") == 0, F.lit("expected"))
        .when(F.col("_ne") == 0, F.lit("actual"))
        .alias("side")
    )
    out = rows.where((F.col("_ne") == 0) | (F.col("_na") == 0)).select(side, *cols)
    return out.toDF("side", *(names or cols))


def validation_history(log: DataFrame, test_name: str) -> DataFrame:
    """Distinct log rows of one test, newest run first."""
    return (
        log.where(F.col("TEST_NAME") == test_name)
        .distinct()
        .orderBy(F.col("EXECUTED_DATETIME").desc_nulls_last())
    )
