"""Running totals and ranks over tables of which one group may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.functions import null_safe_equal
from assay.session import scratch_root


def running_totals(df: DataFrame, groups: Sequence[str], order: Column, amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows of the same group up to this one in ``order``.

    Rows that tie in ``order`` share a total.  A window by group would sort a large group in one task; here rows
    are dealt out by ranges of group and order, each range adds up its own, and ranges before it in the group
    add one number each.  Which range a row is in is checkpointed, so a retried task keeps it.
    """
    scratch_root(df.sparkSession)  # a local session without a checkpoint folder gets one here
    ranges = df.withColumn("_order", order).repartitionByRange(*groups, "_order")
    ranges = ranges.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    names = [f"_g{i}" for i in range(len(groups))]
    sums = ranges.groupBy(*[F.col(g).alias(n) for g, n in zip(groups, names, strict=True)], F.col("_range").alias("_r")).agg(
        F.sum(amount).alias("_sum")
    )
    # One row for each group and range, or, without groups, for each range.
    before = Window.partitionBy(*(names or [F.lit(0)])).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*names, "_r", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = null_safe_equal([F.col(g) for g in groups], [F.col(n) for n in names]) & (F.col("_range") == F.col("_r"))
    within = Window.partitionBy(*groups, "_range").orderBy("_order")
    total = (F.col("_before") + F.sum(amount).over(within)).alias(out)
    return ranges.join(offsets, same).select(*df.columns, total)


def with_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: 1 plus the number of rows with a larger ``value``.  ``value`` must not be null.

    Equal values share a rank.  They are counted first, and only the distinct values are ordered.
    """
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    ranked = running_totals(counts, [], -F.col("_value"), "_n", "_total")
    ranks = ranked.select("_value", (F.col("_total") - F.col("_n") + 1).alias(out))
    return df.join(ranks, F.col(value) == F.col("_value")).select(*df.columns, out)
