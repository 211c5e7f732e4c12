"""The command-line runner lists every job of the two job modules."""

from __future__ import annotations

from assay.__main__ import jobs


def test_jobs_are_listed():
    names = jobs()
    assert {"cross_platform_totals", "schedule_item_validation_run", "read_job_watermark"} <= set(names)
    assert "key_checks" not in names and "item_sides" not in names
