"""Exact checks for jobs whose inputs are chosen at run time (snapshots, the appended report)."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from assay.plans.schedule_items import QuoteSources, build_schedule_items, snapshot_sources
from assay.sources import replace_table


# Target column of the schedule items and the source column it copies, uncut in these comparisons.
COPIED = {
    "Policy_Transaction_Effective_Date": "Policy_Transaction_Effective_Date", "Policy_Transaction_Expiry_Date": "Record_Expiry_Date",
    "Quote_Policy_Number": "pol_no", "Quote_Line_Scheduled_Item_Unique_Key": "pol_item_ins_no", "Record_Effective_Date": "pol_ver_dt",
    "Quote_Line_Coverage_ID": "pol_cov_no", "Address_ID": "loc_no", "Schedule_Number": "sch_no", "Schedule_Sequence_Number": "sch_seq_no",
    "Schedule_Item_Type_Source_Code": "item_ins_typ", "Limit_Amount": "cov_amt", "Appraised_Date": "appraisal_dt",
    "Schedule_Item_Description2": "pol_item_desc2", "Make_Year_Number": "rec_yr", "Model_Name": "rec_model", "Horsepower_Number": "rec_hp",
    "Maximum_Speed_Number": "rec_max_speed", "Length_Number": "rec_len", "Engine_Number": "rec_engine_cc",
}


def rows_by(df, *keys) -> dict[tuple, list[dict]]:
    held = defaultdict(list)
    for r in df.collect():
        held[tuple(r[k] for k in keys)].append(r.asDict())
    return held


def joined_by_loops(src: QuoteSources) -> set[tuple]:
    """What each scheduled item finds in the other tables, one loop inside the other."""
    version, item = ("pol_no", "pol_ver_dt"), ("pol_no", "pol_ver_dt", "pol_item_ins_no")
    ours = "Source_System_Code = 'GIS'"
    versions, places = rows_by(src.pol_ver, *version), rows_by(src.pol_ver_planloc, *version, "pol_ver_planloc_no")
    headers = rows_by(src.quote_header.where(ours), "Quote_Policy_Number", "policy_version_date")
    lines = rows_by(src.quote_line.where(ours), "Quote_Policy_Number", "policy_version_date", "Quote_Coverable_ID")
    codes, details = rows_by(src.pol_cov_coding, *item), rows_by(src.ii_rec, *item)
    amounts = rows_by(src.pol_cov_amts.where("pol_cov_no is not null"), *item, "pol_cov_no")
    found = set()
    for i in map(lambda r: r.asDict(), src.pol_item_ins.where("sch_no > 0").collect()):
        v, k = tuple(i[c] for c in version), tuple(i[c] for c in item)
        if v not in versions or k not in lines:
            continue
        for header in headers.get(v, []):
            for place in (i["pol_ver_planloc_no"] is not None and places.get((*v, i["pol_ver_planloc_no"]))) or [{}]:
                for code in codes.get(k) or [{}]:
                    for amount in amounts.get((*k, code.get("pol_cov_no"))) or [{}]:
                        for detail in details.get(k) or [{}]:
                            row = {**detail, **amount, **code, **place, **header, **i}
                            found.add(tuple(row.get(c) for c in COPIED.values()))
    return found


@pytest.mark.parametrize("snapshots", [False, True])
def test_expected_build_equals_nested_loops(spark, data_dir, tmp_path, snapshots):
    src = QuoteSources.read(spark, data_dir)
    if snapshots:  # stored, so that both sides see the same choice among tied loads
        src = QuoteSources(**{name: replace_table(df, str(tmp_path / name)) for name, df in snapshot_sources(src).__dict__.items()})
    built = build_schedule_items(src)
    got = {tuple(r) for r in built.select(*COPIED).collect()}
    assert got and got == joined_by_loops(src)
