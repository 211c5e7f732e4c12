"""The eight verdict cases of the three-step reconciliation, and the one-pass plan."""

from __future__ import annotations

import datetime as dt

import pytest

from assay.operators.reconcile import ReportMeta, reconcile, unmatched_rows, validation_report

SCHEMA = "k int, v string"
CASES = {
    "identical": ([(1, "a"), (2, "b")], [(1, "a"), (2, "b")], (2, 2, 2, 0, 2, 0), "PPP"),
    "changed_value": ([(1, "a"), (2, "b")], [(1, "a"), (2, "x")], (2, 2, 2, 0, 1, 1), "PPF"),
    "missing_row": ([(1, "a"), (2, "b")], [(1, "a")], (2, 1, 1, 1, 1, 1), "FFF"),
    "extra_row": ([(1, "a"), (2, "b")], [(1, "a"), (2, "b"), (3, "c")], (2, 3, 2, 0, 2, 0), "FPF"),
    "swapped_key": ([(1, "a"), (2, "b")], [(1, "a"), (3, "c")], (2, 2, 1, 1, 1, 1), "PFF"),
    "same_duplicates": ([(1, "a"), (1, "a")], [(1, "a"), (1, "a")], (2, 2, 1, 1, 1, 1), "PFF"),
    "nulls": ([(None, "a"), (2, None)], [(None, "a"), (2, None)], (2, 2, 2, 0, 2, 0), "PPP"),
    "empty": ([], [], (0, 0, 0, 0, 0, 0), "PPP"),
}


@pytest.mark.parametrize("name", list(CASES))
def test_verdicts(spark, name):
    exp_rows, act_rows, counts, verdicts = CASES[name]
    e = spark.createDataFrame(exp_rows, SCHEMA)
    a = spark.createDataFrame(act_rows, SCHEMA)
    r = reconcile(e, a, ["k"]).first()
    got = (r.QA_COUNT, r.DEV_COUNT, r.BK_MATCHED_COUNT, r.BK_NOT_MATCHED_COUNT, r.MATCHED_RECORDS,
           r.NOT_MATCHED_RECORDS)
    assert got == counts
    steps = "".join(
        "P" if s == "PASS" else "F"
        for s in (r.STEP_1_COUNT_VALIDATION, r.STEP_2_BK_VALIDATION, r.STEP_3_DATA_VALIDATION)
    )
    assert steps == verdicts


def test_report_has_fourteen_columns_and_labels(spark):
    e = spark.createDataFrame([(1, "a")], SCHEMA)
    meta = ReportMeta("t", "S", "me", dt.datetime(2024, 1, 2, 3, 4, 5))
    row = validation_report(e, e, ["k"], meta).first()
    assert len(row) == 14
    assert (row.EXECUTED_DATETIME, row.TEST_NAME, row.SOURCE_SYSTEM, row.EXECUTED_BY, row.REMARK) == (
        dt.datetime(2024, 1, 2, 3, 4, 5), "t", "S", "me", None)


def test_unmatched_rows_both_sides(spark):
    e = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], SCHEMA)
    a = spark.createDataFrame([(1, "a"), (3, "c")], SCHEMA)
    got = sorted(tuple(r) for r in unmatched_rows(e, a).collect())
    assert got == [("actual", 3, "c"), ("expected", 2, "b")]


def test_columns_pair_by_position_and_types_must_agree(spark):
    e = spark.createDataFrame([(1, "a")], SCHEMA)
    a = spark.createDataFrame([(1, "a")], "key int, value string")
    assert reconcile(e, a, ["k"]).first().STEP_3_DATA_VALIDATION == "PASS"
    with pytest.raises(TypeError):
        reconcile(e, spark.createDataFrame([("1", "a")], "k string, v string"), ["k"])
