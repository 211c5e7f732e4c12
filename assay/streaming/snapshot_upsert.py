"""Keep a latest-load-per-key snapshot current as staging loads arrive.

The snapshot is stored by version month (the month of the version date, which is part of every
key, so a key never spans two months), one folder per month and batch.  Each micro-batch touches
only the months its rows belong to: for each such month the newest committed folder and the
batch's rows since the cutoff are unioned, the last-loaded row per key is kept, and the month is
written to a new folder.  A small commit log then records (batch, month, folder).  Readers take,
per month, the folder of the newest committed batch, so a reader never sees a half-written month,
and a merge costs the touched months rather than the whole snapshot.

Exactly once.  The merge of batch ``b`` always starts from folders committed by batches before
``b``.  When the stream restarts from its checkpoint and replays batch ``b``, the replay
recomputes the same months from the same inputs, so rows are neither lost nor doubled; keeping one
row per key is idempotent in any case.  A row arriving late with an older load time never replaces
a newer one, because the merge compares load times rather than arrival order.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assay.operators.rows import first_rows_per_key
from assay.operators.staging import since_cutoff

_COMMITS = "_commits"
_PERIOD = "_month"


def _commits(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{target}/{_COMMITS}")
    except AnalysisException:
        return None


def _period_folders(spark: SparkSession, target: str, before_batch: int | None) -> dict[str, str]:
    """Per version month, the folder of the newest batch committed before ``before_batch``.

    One entry per stored month: the list grows with the calendar, not with the rows.
    """
    commits = _commits(spark, target)
    if commits is None:
        return {}
    if before_batch is not None:
        commits = commits.where(F.col("batch_id") < before_batch)
    newest = commits.groupBy("month").agg(F.max_by("path", "batch_id").alias("path"))
    return {r["month"]: r["path"] for r in newest.collect()}


def current_snapshot(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest committed snapshot at ``target``, or ``None`` before the first merge."""
    folders = _period_folders(spark, target, None)
    if not folders:
        return None
    return spark.read.parquet(*folders.values())


def merge_latest(
    batch: DataFrame,
    batch_id: int,
    target: str,
    keys: list[str],
    load_time: str,
    cutoff=None,
    version_col: str = "pol_ver_dt",
) -> None:
    """Merge one batch of loads into the snapshot at ``target`` (a ``foreachBatch`` function)."""
    spark = batch.sparkSession
    rows = batch if cutoff is None else since_cutoff(batch, version_col, cutoff)
    rows = rows.withColumn(_PERIOD, F.date_format(F.col(version_col), "yyyy-MM"))
    touched = [r[_PERIOD] for r in rows.select(_PERIOD).distinct().collect()]
    if not touched:
        return
    stored = _period_folders(spark, target, batch_id)
    previous = [stored[d] for d in touched if d in stored]
    if previous:
        old = spark.read.parquet(*previous).withColumn(
            _PERIOD, F.date_format(F.col(version_col), "yyyy-MM")
        )
        rows = old.unionByName(rows)
    merged = first_rows_per_key(rows, keys, [F.col(load_time).desc()])
    base = f"{target}/v{batch_id:012d}-{uuid.uuid4().hex}"
    # The ranked rows stay spread by key, so a month holding most rows is written by many tasks.
    merged.write.partitionBy(_PERIOD).parquet(base)
    commits = spark.createDataFrame(
        [(batch_id, d, f"{base}/{_PERIOD}={d}") for d in touched],
        "batch_id long, month string, path string",
    )
    commits.coalesce(1).write.mode("append").parquet(f"{target}/{_COMMITS}")


def start_snapshot_upsert(
    spark: SparkSession,
    source_path: str,
    schema,
    target: str,
    checkpoint: str,
    keys: list[str],
    load_time: str = "audit_stage_insert_time",
    cutoff=None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Stream the Parquet loads arriving in folder ``source_path`` into the snapshot at ``target``.

    ``keys`` must include the version column.  ``file_pattern`` limits the stream to matching file
    names.  ``checkpoint`` holds the stream's progress; restarting with the same checkpoint resumes
    after the last completed batch.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: merge_latest(df, bid, target, keys, load_time, cutoff)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
