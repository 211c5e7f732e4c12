"""Tables fed month by month: the history of a snapshot and a register of keys, also after a stop."""

from __future__ import annotations

from collections import defaultdict

import pytest

from assay.plans import quote_jobs
from assay.sources import read_table
from assay.streaming.versions import (
    VersionedTable, merge_latest_loads, months_of, register_records, registered, stream_by_month, version_changes,
)

TIME = "audit_stage_insert_time"


def month(time):
    return time.date().replace(day=1)


def stop_after_merge(monkeypatch, number: int) -> None:
    """The ``number``th commit fails once, when the version's rows are already written."""
    commit, calls = VersionedTable.commit, []

    def stopped(self, *args):
        calls.append(args)
        if len(calls) == number:
            raise RuntimeError("stopped between merge and commit")
        commit(self, *args)

    monkeypatch.setattr(VersionedTable, "commit", stopped)


def test_history_has_every_version_once(spark, data_dir, tmp_path, monkeypatch):
    loads = read_table(spark, data_dir, "pol_cov_amts")
    table = VersionedTable(spark, str(tmp_path / "amounts"))
    keys = ["pol_ver_dt", "pol_cov_no"]
    run = (spark, f"{data_dir}/pol_cov_amts.parque[t]", loads, TIME, table, merge_latest_loads(keys, TIME, "pol_ver_dt", quote_jobs.DEFAULT_CUTOFF))
    stop_after_merge(monkeypatch, 4)
    with pytest.raises(Exception, match="stopped between"):
        stream_by_month(*run)
    assert len({c.version for c in table.commits()}) == 3
    stream_by_month(*run)
    assert len({c.version for c in table.commits()}) == len(months_of(loads, TIME))

    best, want, amounts = {}, set(), defaultdict(set)
    for r in sorted(loads.collect(), key=lambda r: r[TIME]):
        if r.pol_ver_dt.date() >= quote_jobs.DEFAULT_CUTOFF:
            best.setdefault((r.pol_ver_dt, r.pol_cov_no), {})[month(r[TIME])] = r[TIME]
            amounts[r.pol_ver_dt, r.pol_cov_no, r[TIME]].add((r.cov_amt, r.deduct_amt))
    for key, newest in best.items():
        before = None
        for m, time in newest.items():
            want.add((m, *key, "update" if before else "insert", time, before))
            before = time
    got = version_changes(table, loads.schema, TIME).collect()
    assert len(got) == len(want)
    assert {(r.month, r.pol_ver_dt, r.pol_cov_no, r.change, r[TIME], r.replaced_insert_time) for r in got} == want
    assert all((r.cov_amt, r.deduct_amt) in amounts[r.pol_ver_dt, r.pol_cov_no, r[TIME]] for r in got)
    # Earlier versions stay readable: the first one holds what its month loaded.
    first = spark.read.parquet(*table.newest(version=min(c.version for c in table.commits() if c.path)).values())
    assert first.count() == sum(m == min(w[0] for w in want) for m, *_ in want)


def test_register_keeps_keys(spark, data_dir, tmp_path, monkeypatch):
    loads = read_table(spark, data_dir, "pol_item_ins")
    table = VersionedTable(spark, str(tmp_path / "keys"))
    run = (spark, f"{data_dir}/pol_item_ins.parque[t]", loads, TIME, table, register_records(quote_jobs.ITEM, TIME, "item_key"))
    stop_after_merge(monkeypatch, 3)
    with pytest.raises(Exception, match="stopped between"):
        stream_by_month(*run)
    stream_by_month(*run)
    got = registered(table).collect()
    merge = run[-1]
    assert merge(table, loads, 99) == {}  # loading everything again adds nothing
    first = {}
    for r in loads.collect():
        key = (r.pol_no, r.pol_ver_dt, r.pol_item_ins_no)
        first[key] = min(first.get(key, month(r[TIME])), month(r[TIME]))
    assert {(r.pol_no, r.pol_ver_dt, r.pol_item_ins_no): r.first_batch_month for r in got} == first
    assert sorted(r.item_key for r in got) == list(range(1, len(first) + 1))
    in_order = [r.first_batch_month for r in sorted(got, key=lambda r: r.item_key)]
    assert in_order == sorted(in_order)
