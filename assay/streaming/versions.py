"""Tables that grow by committed versions, fed month by month from a stream of loads.

Every batch writes new folders and then commits them with one small file.  Readers follow the commits, so they
never see half a version, and earlier versions stay readable.  A batch that is replayed after a stop finds its
commit and does nothing, or finds none and starts again from the versions before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions import null_safe_equal, ts_literal
from assay.operators.rows import first_rows_per_key
from assay.operators.staging import since_cutoff
from assay.operators.surrogate import assign_surrogate_keys

COMMIT = "version long, batch string, month date, period string, path string"


@dataclass(frozen=True)
class VersionedTable:
    """The versions under ``folder``.  There are as many commits as batches and periods, never as rows."""

    spark: SparkSession
    folder: str

    def commits(self) -> list:
        try:
            return self.spark.read.schema(COMMIT).parquet(f"{self.folder}/_commits").collect()
        except AnalysisException:
            return []  # nothing committed yet

    def commit(self, version: int, batch: str, month: dt.date, paths: dict[str, str]) -> None:
        """Publish ``paths``, by period, as one version.  A batch without rows is committed without a path."""
        rows = [(version, batch, month, period, path) for period, path in (paths or {"": None}).items()]
        self.spark.createDataFrame(rows, COMMIT).coalesce(1).write.mode("append").parquet(f"{self.folder}/_commits")

    def new_folder(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}-{uuid4().hex}"

    def newest(self, version: int | None = None) -> dict[str, str]:
        """The folder of each period as of ``version``, by default the last one."""
        held = sorted((c for c in self.commits() if c.path and (version is None or c.version <= version)), key=lambda c: c.version)
        return {c.period: c.path for c in held}


def months_of(loads: DataFrame, load_time: str) -> list[dt.date]:
    """The calendar months in which rows were loaded, oldest first."""
    months = loads.select(F.trunc(load_time, "month").alias("month")).distinct().where("month is not null")
    return sorted(r.month for r in months.collect())


def stream_by_month(
    spark: SparkSession, source: str, loads: DataFrame, load_time: str, table: VersionedTable,
    merge: Callable[[VersionedTable, DataFrame, int], dict[str, str]],
) -> None:
    """Stream the loads at ``source`` into ``table``, one version for each calendar month, oldest first.

    ``merge`` gets the table, a month's new loads and the version's number, and returns the folders it wrote by
    period.  Each month's stream keeps its own checkpoint under the table: a later run reads only files that
    came since, and whatever they hold becomes a version of its own.
    """
    for month in months_of(loads, load_time):
        after = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)

        def versioned(batch: DataFrame, number: int, month: dt.date = month) -> None:
            name, held = f"{month}/{number}", table.commits()
            if all(c.batch != name for c in held):
                version = max((c.version for c in held), default=0) + 1
                table.commit(version, name, month, merge(table, batch, version))

        stream = spark.readStream.schema(loads.schema).parquet(source)
        of_month = stream.where((F.col(load_time) >= ts_literal(month)) & (F.col(load_time) < ts_literal(after)))
        query = of_month.writeStream.foreachBatch(versioned).option("checkpointLocation", f"{table.folder}/_streams/{month}")
        query.trigger(availableNow=True).start().awaitTermination()


# --- the latest load of every key, with what each version changed --------------------------------

def merge_latest_loads(keys: list[str], load_time: str, version_col: str, cutoff=None):
    """A merge that keeps the newest load of every key; only months of ``version_col`` with new loads are rewritten.

    Stored rows also tell the version that wrote them, ``_version``, and the load they replaced, ``_replaced``.
    """

    def merge(table: VersionedTable, batch: DataFrame, version: int) -> dict[str, str]:
        rows = batch if cutoff is None else since_cutoff(batch, version_col, cutoff)
        newest = first_rows_per_key(rows, keys, [F.col(load_time).desc()])
        touched = [r[0] for r in rows.select(F.date_format(version_col, "yyyy-MM")).distinct().collect()]
        if not touched:
            return {}
        stored = table.newest()
        held = [stored[p] for p in touched if p in stored]
        kind = batch.withColumns({"_version": F.lit(version).cast("long"), "_replaced": F.col(load_time)}).schema
        old = table.spark.read.schema(kind).parquet(*held) if held else table.spark.createDataFrame([], kind)
        old = old.select(F.struct("*").alias("old"), *[F.col(k).alias(f"_old_{k}") for k in keys])
        new = newest.select(F.struct("*").alias("new"), *[F.col(k).alias(f"_new_{k}") for k in keys])
        same = null_safe_equal([F.col(f"_old_{k}") for k in keys], [F.col(f"_new_{k}") for k in keys])
        newer = F.col("new").isNotNull() & (F.col("old").isNull() | (F.col(f"new.{load_time}") > F.col(f"old.{load_time}")))
        merged = old.join(new, same, "full").withColumn("newer", newer).select(
            *[F.when(F.col("newer"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in batch.columns],
            F.when(F.col("newer"), F.lit(version)).otherwise(F.col("old._version")).cast("long").alias("_version"),
            F.when(F.col("newer"), F.col(f"old.{load_time}")).otherwise(F.col("old._replaced")).alias("_replaced"),
        )
        folder = table.new_folder(version)
        merged.withColumn("_period", F.date_format(version_col, "yyyy-MM")).write.partitionBy("_period").parquet(folder)
        return {period: f"{folder}/_period={period}" for period in touched}

    return merge


def version_changes(table: VersionedTable, schema, load_time: str) -> DataFrame:
    """Every row that a version wrote: its ``month``, ``change``, columns and ``replaced_insert_time``."""
    commits = table.commits()
    paths = [c.path for c in commits if c.path]
    kind = table.spark.createDataFrame([], schema).withColumns({"_version": F.lit(0).cast("long"), "_replaced": F.col(load_time)}).schema
    rows = table.spark.read.schema(kind).parquet(*paths) if paths else table.spark.createDataFrame([], kind)
    # A row is written again with its month until it is replaced; only the version that brought it counts.
    own = F.regexp_extract(F.input_file_name(), r"/v(\d+)-[0-9a-f]{32}/", 1)
    written = rows.withColumn("_own", own).where("_own <> '' and cast(_own as long) = _version")
    months = table.spark.createDataFrame(sorted({(c.version, c.month) for c in commits}), "_version long, month date")
    return written.join(F.broadcast(months), "_version").select(
        "month", F.when(F.col("_replaced").isNull(), "insert").otherwise("update").alias("change"), *schema.fieldNames(),
        F.col("_replaced").alias("replaced_insert_time"),
    )


# --- keys that records keep ----------------------------------------------------------------------

def register_records(keys: list[str], load_time: str, out: str):
    """A merge that gives records the register lacks the integers after its largest key.

    Each version stores only its new records, with the month they arrived in, so stored keys never change.
    """

    def merge(table: VersionedTable, batch: DataFrame, version: int) -> dict[str, str]:
        arrived = batch.groupBy(*keys).agg(F.trunc(F.min(load_time), "month").alias("first_batch_month"))
        known = registered(table)
        start = 1
        if known is not None:
            start = known.agg(F.max(out)).first()[0] + 1
            own = known.select(*[F.col(k).alias(f"_known_{k}") for k in keys])
            arrived = arrived.join(own, null_safe_equal([F.col(k) for k in keys], [F.col(f"_known_{k}") for k in keys]), "left_anti")
        folder = table.new_folder(version)
        assign_surrogate_keys(arrived.withColumn(out, F.lit(None).cast("long")), out, start).write.parquet(folder)
        return {} if table.spark.read.parquet(folder).isEmpty() else {f"v{version}": folder}

    return merge


def registered(table: VersionedTable) -> DataFrame | None:
    """All records of a register, or None while it is empty."""
    paths = [c.path for c in table.commits() if c.path]
    return table.spark.read.parquet(*paths) if paths else None
