"""Gap-free surrogate keys for rows that lack one, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay.session import scratch_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def assign_surrogate_keys(df: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Fill null ``key`` values with new integers, gap-free above the largest existing key.

    With ``m`` the largest existing key (``start - 1`` when there is none) and ``k`` rows lacking
    one, those rows receive ``m+1 .. m+k``, each exactly once; existing keys are kept.  Repeated
    rows get different keys.

    The rows to number are tagged with their partition and position inside it, and that tagging
    is checkpointed to the session's checkpoint directory, so counting and numbering read the same
    partitions even if a task is retried on another executor.  Per-partition counts (one row per
    partition, a bounded broadcast) give each partition its offset; no step sorts the whole table
    in one task.  On a cluster the checkpoint directory must be set.
    """
    scratch_root(df.sparkSession)  # a local session without a checkpoint folder gets one here
    kept = df.where(F.col(key).isNotNull())
    fresh = df.where(F.col(key).isNull()).withColumn("_mid", F.monotonically_increasing_id())
    fresh = fresh.withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    ).drop("_mid")
    fresh = fresh.checkpoint(eager=True)
    top = kept.agg(F.coalesce(F.max(key), F.lit(start - 1)).cast("long").alias("_top"))
    sizes = fresh.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = (
        fresh.join(F.broadcast(offsets), "_part")
        .crossJoin(F.broadcast(top))
        .withColumn(key, (F.col("_top") + F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .select(*df.columns)
    )
    return kept.unionByName(numbered)
