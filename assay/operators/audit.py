"""Key and constraint audits: duplicates, null key parts, orphans and over-long values.

Each audit returns the offending rows (or keys) as a DataFrame, so a failed check is data to
inspect and never an exception.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.operators.rows import repeat_rows


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Key groups held by more than one row, with their row counts; null keys form groups."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The key columns of every row in which some key part is null (one output row per row)."""
    cond = None
    for k in keys:
        term = F.col(k).isNull()
        cond = term if cond is None else cond | term
    return df.where(cond).select(*keys)


def orphan_rows(
    child: DataFrame,
    parent: DataFrame,
    on: Sequence[tuple[str, str]],
    parent_filter: Column | None = None,
) -> DataFrame:
    """Child rows whose key, every part non-null, has no parent row with an equal key.

    ``on`` pairs child and parent column names.  Keys compare exactly.  Child rows with a null key
    part are not checked (a nullable foreign key is valid).  Each table is read once; adaptive
    execution splits a child key that holds very many rows.
    """
    keys = parent if parent_filter is None else parent.where(parent_filter)
    keys = keys.select(*[F.col(p).alias(f"_pk{i}") for i, (_, p) in enumerate(on)])
    same, complete = F.lit(True), F.lit(True)
    for i, (c, _) in enumerate(on):
        same &= child[c] == keys[f"_pk{i}"]
        complete &= child[c].isNotNull()
    return child.where(complete).join(keys, same, "left_anti")


def length_violations(
    df: DataFrame,
    limits: Mapping[str, int],
    id_columns: list[str],
) -> DataFrame:
    """One row per row and column whose text is longer than its limit.

    Lengths count characters (code points), spaces included; nulls never violate.  Output:
    ``id_columns``, ``column_name``, ``value_length`` and ``max_length``.  All columns are checked in
    one pass over the table.
    """
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.length(F.col(name)).alias("value_length"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in limits.items()
    ]
    found = F.filter(F.array(*checks), lambda s: s["value_length"] > s["max_length"])
    return (
        df.select(*id_columns, F.explode(found).alias("_v"))
        .select(*id_columns, "_v.column_name", "_v.value_length", "_v.max_length")
    )


def rule_violations(
    df: DataFrame,
    rules: Mapping[str, Column],
    id_columns: list[str],
    rule_col: str = "rule",
) -> DataFrame:
    """One row per row and named rule whose condition is not true (a null condition breaks it)."""
    names = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    broken = F.filter(F.array(*names), lambda x: x.isNotNull())
    return df.select(*id_columns, F.explode(broken).alias(rule_col))


def key_checks(df: DataFrame, keys: list[str]) -> DataFrame:
    """Duplicate keys (with counts) and rows with a null key part, from one aggregation.

    Rows are counted per key and input partition (combined map-side).  A window over those counts
    (at most one row per key and partition) gives each key's total: a key with several rows yields
    one duplicate finding; a key with a null part yields one finding per row, re-expanded from the
    per-partition counts spread over (key, partition), so a null key holding many rows is never
    expanded by one task.  The table is read once.
    """
    spark = df.sparkSession
    counts = (
        df.select(*keys, F.spark_partition_id().alias("_pid"))
        .groupBy(*keys, "_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_key = Window.partitionBy(*keys)
    counts = counts.withColumns(
        {"_total": F.sum("_n").over(per_key), "_lead": F.col("_pid") == F.min("_pid").over(per_key)}
    )
    has_null = None
    for k in keys:
        term = F.col(k).isNull()
        has_null = term if has_null is None else has_null | term
    total = F.col("_total")
    findings = F.filter(
        F.array(
            F.when((total > 1) & F.col("_lead"), F.struct(
                F.lit("duplicate_key").alias("check"), total.alias("row_count"),
                F.lit(1).cast("long").alias("copies"))),
            F.when(has_null, F.struct(
                F.lit("null_key_part").alias("check"), F.lit(None).cast("long").alias("row_count"),
                F.col("_n").alias("copies"))),
        ),
        lambda f: f.isNotNull(),
    )
    exploded = counts.select(*keys, "_pid", F.explode(findings).alias("_f"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = exploded.repartition(parts, *[F.col(k) for k in keys], F.col("_pid"))
    flat = spread.select("_f.check", *keys, "_f.row_count", "_f.copies")
    return repeat_rows(flat, "copies")
