"""Check periods of validity for gaps and overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.operators.running import running_totals


def gaps_and_overlaps(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """The longest stretches of time in which no row of a key is valid, between others, or more than one.

    ``keys``, ``finding`` (``'gap'`` or ``'overlap'``), ``from_time`` and ``to_time``, both included.  Rows are
    valid from ``start`` to ``end``, both included, in steps of a microsecond.  Rows without an end, or that end
    before they start, are never valid.  Null keys form a group.

    Time is swept once: every start adds a valid row and every end takes one away.  Where the number of valid
    rows passes 1 or 0 a stretch begins or ends.
    """
    tick = F.expr("interval 1 microsecond")
    valid = df.where(F.col(end) >= F.col(start))
    turns = F.array(
        F.struct(F.col(start).alias("time"), F.lit(1).alias("step")), F.struct((F.col(end) + tick).alias("time"), F.lit(-1).alias("step"))
    )
    steps = valid.select(*keys, F.explode(turns).alias("_t")).groupBy(*keys, F.col("_t.time").alias("time")).agg(
        F.sum("_t.step").alias("step")
    )
    swept = running_totals(steps.where("step <> 0"), keys, F.col("time"), "step", "now")
    now, before = F.col("now"), F.col("now") - F.col("step")
    # The first start closes a gap that never opened and the last end opens one that never closes.
    edges = F.array_compact(F.array(
        F.when((before < 2) != (now < 2), F.struct(F.lit("overlap").alias("finding"), (now >= 2).cast("int").alias("opens"))),
        F.when((before == 0) != (now == 0), F.struct(F.lit("gap").alias("finding"), (now == 0).cast("int").alias("opens"))),
    ))
    edges = swept.select(*keys, "time", F.explode(edges).alias("_e")).select(*keys, "time", "_e.*")
    numbered = running_totals(edges, [*keys, "finding"], F.col("time"), "opens", "number")
    stretches = numbered.groupBy(*keys, "finding", "number").agg(
        F.min(F.when(F.col("opens") == 1, F.col("time"))).alias("from_time"),
        (F.min(F.when(F.col("opens") == 0, F.col("time"))) - tick).alias("to_time"),
    )
    return stretches.where("from_time is not null and to_time is not null").drop("number")
