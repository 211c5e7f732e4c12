"""The streamed coverage-amount snapshot equals the batch snapshot, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from assay.plans import quote_jobs
from assay.plans.schedule_items import SNAPSHOTS
from assay.sources import read_table
from assay.streaming import current_snapshot, start_snapshot_upsert

KEYS = SNAPSHOTS["coverage_amount_latest_snapshot"][1]
CUTOFF = dt.date(2024, 3, 15)


def _key_times(df) -> Counter:
    return Counter(tuple(r) for r in df.select(*KEYS, "audit_stage_insert_time").collect())


def _pieces(table, pieces: int):
    """The table cut into ``pieces`` arrival batches, newest loads arriving first."""
    ranked = table.withColumn(
        "_piece", F.ntile(pieces).over(Window.orderBy(F.col("audit_stage_insert_time").desc()))
    )
    return [ranked.where(F.col("_piece") == i).drop("_piece") for i in range(1, pieces + 1)]


def _run(spark, source: Path, target: str, checkpoint: str, schema):
    q = start_snapshot_upsert(spark, str(source), schema, target, checkpoint, list(KEYS),
                              cutoff=CUTOFF, max_files_per_trigger=1)
    q.awaitTermination()


def test_batches_and_restart_match_batch_snapshot(spark, data_dir):
    table = read_table(spark, data_dir, "pol_cov_amts")
    work = Path(tempfile.mkdtemp(prefix="assay-stream-"))
    source = work / "incoming"
    target, checkpoint = str(work / "snapshot"), str(work / "checkpoint")
    pieces = _pieces(table, 4)
    # The first run sees half of the loads and stops; the second resumes from the checkpoint.
    for piece in pieces[:2]:
        piece.coalesce(1).write.mode("append").parquet(str(source))
    _run(spark, source, target, checkpoint, table.schema)
    for piece in pieces[2:]:
        piece.coalesce(1).write.mode("append").parquet(str(source))
    _run(spark, source, target, checkpoint, table.schema)
    snap = current_snapshot(spark, target)
    want = _key_times(quote_jobs.coverage_amount_latest_snapshot(spark, data_dir))
    assert _key_times(snap) == want
    assert snap.count() == sum(want.values())
    # A rerun with nothing new changes nothing.
    _run(spark, source, target, checkpoint, table.schema)
    assert sorted(current_snapshot(spark, target).collect()) == sorted(snap.collect())


def test_registered_job_equals_batch_snapshot(spark, data_dir):
    got = quote_jobs.coverage_amount_snapshot_upsert(spark, data_dir)
    assert "rnb" not in got.columns
    assert _key_times(got) == _key_times(quote_jobs.coverage_amount_latest_snapshot(spark, data_dir))
