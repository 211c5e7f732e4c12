"""Load candidate rows into declared tables, in dependency order, and set aside what breaks a rule.

Parquet tables enforce no keys, so a load decides for itself: a row is accepted if it keeps every declared
rule and its parents were accepted.  Rejected rows are stored beside the accepted ones, with all the rules
they break, so they can be mended and loaded again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.operators.model import TableSpec, conform_to_model
from assay.sources import replace_table

#: Name of the rule that an identical copy of a loaded row breaks.
REPEATED = "repeated_row"


@dataclass
class ModelLoad:
    """What a load stored: accepted and rejected rows by table, and their numbers."""

    accepted: dict[str, DataFrame]
    rejected: dict[str, DataFrame]
    summary: DataFrame


def column_rules(spec: TableSpec) -> list[Column]:
    """For each rule on a single column its name where a row breaks it, else null."""
    rules = []
    for c in spec.columns:
        value = F.col(c.name)
        if not c.nullable:
            rules.append(F.when(value.isNull(), f"not_null:{c.name}"))
        if c.max_length is not None:
            rules.append(F.when(F.length(value) > c.max_length, f"length:{c.name}"))
        if c.storage_type.startswith("decimal"):
            rules.append(F.when(value.isNotNull() & value.try_cast(c.storage_type).isNull(), f"precision:{c.name}"))
    return rules


def judged_rows(candidates: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> DataFrame:
    """Each distinct candidate with its ``row_count`` and ``broken_rules``.

    Identical rows are counted before anything is shuffled, so many copies of one row cost one.  Different
    rows with one key all break the key's rule, whether or not they are valid otherwise.
    """
    rows = candidates.select(*spec.column_names).groupBy(*spec.column_names).agg(F.count("*").alias("row_count"))
    rules = column_rules(spec)
    if spec.primary_key:
        clashes = rows.groupBy(*[F.col(k).alias(f"_own_{k}") for k in spec.primary_key]).count().where("count > 1")
        own = [F.col(k) == F.col(f"_own_{k}") for k in spec.primary_key]
        rows = rows.join(clashes.withColumnRenamed("count", "_clash"), own, "left")
        rules.append(F.when(F.col("_clash").isNotNull(), f"primary_key:{','.join(spec.primary_key)}"))
    for i, fk in enumerate(spec.foreign_keys):
        # Accepted keys are unique, so no child row is multiplied.
        names = [f"_parent_{i}_{k}" for k in fk.parent_columns]
        parents = accepted[fk.parent].select(*[F.col(k).alias(n) for k, n in zip(fk.parent_columns, names, strict=True)])
        rows = rows.join(parents, [F.col(c) == F.col(n) for c, n in zip(fk.columns, names, strict=True)], "left")
        given = F.lit(True)
        for c in fk.columns:
            given &= F.col(c).isNotNull()
        rules.append(F.when(given & F.col(names[0]).isNull(), f"foreign_key:{','.join(fk.columns)}"))
    broken = F.array_compact(F.array(*rules)) if rules else F.array().cast("array<string>")
    return rows.select(*spec.column_names, "row_count", broken.alias("broken_rules"))


def _outcome(accepted: bool, rows: Column, broken: Column) -> Column:
    return F.struct(F.lit(accepted).alias("accepted"), rows.cast("long").alias("row_count"), broken.alias("broken_rules"))


def load_model(candidates: dict[str, DataFrame], specs: list[TableSpec], folder: str) -> ModelLoad:
    """Load ``candidates`` into the tables that ``specs`` declares, parents before their children.

    Each table is stored under ``folder``, replacing an earlier load's, split into accepted and rejected rows.
    Rejected rows carry ``broken_rules`` and ``row_count``, how often the row occurs.  Of identical valid rows
    one is accepted, and the others are rejected as ``repeated_row``.  ``summary`` has ``table_name``,
    ``candidate_rows``, ``accepted_rows`` and ``rejected_rows``.
    """
    accepted, rejected, counts = {}, {}, []
    waiting = list(specs)
    while waiting:
        spec = next((s for s in waiting if all(fk.parent in accepted for fk in s.foreign_keys)), None)
        if spec is None:
            raise ValueError(f"no load order: {', '.join(s.name for s in waiting)} refer to one another")
        waiting.remove(spec)
        judged = judged_rows(candidates[spec.name], spec, accepted)
        valid = F.size("broken_rules") == 0
        outcomes = F.array(
            _outcome(True, F.when(valid, 1), F.col("broken_rules")),
            _outcome(False, F.when(valid, F.col("row_count") - 1), F.array(F.lit(REPEATED))),
            _outcome(False, F.when(~valid, F.col("row_count")), F.col("broken_rules")),
        )
        split = judged.select(*spec.column_names, F.explode(outcomes).alias("_o")).select(*spec.column_names, "_o.*").where("row_count > 0")
        stored = replace_table(split, f"{folder}/{spec.name}", partition_by=["accepted"])
        accepted[spec.name] = conform_to_model(stored.where("accepted"), spec)
        rejected[spec.name] = stored.where("not accepted").drop("accepted")
        n = F.coalesce(F.sum("row_count"), F.lit(0)).alias("candidate_rows")
        good = F.coalesce(F.sum(F.when(F.col("accepted"), F.col("row_count"))), F.lit(0)).alias("accepted_rows")
        counts.append((spec.name, *stored.agg(n, good).first()))
    # The counts describe this load's tables, which a later load replaces, so they are kept as values.
    rows = [(name, n, good, n - good) for name, n, good in counts]
    schema = "table_name string, candidate_rows bigint, accepted_rows bigint, rejected_rows bigint"
    return ModelLoad(accepted, rejected, next(iter(candidates.values())).sparkSession.createDataFrame(rows, schema))
