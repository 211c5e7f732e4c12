"""Declared table models: schemas with lengths, not-null rules, primary and foreign keys.

Spark's Parquet tables store whatever they are given, so the declared rules are checked by jobs
that return the offending rows instead of being enforced on write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from assay.operators.audit import duplicate_keys, orphan_rows


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column.  ``sql_type`` is Spark SQL (``varchar(100)``, ``decimal(10,2)``...)."""

    name: str
    sql_type: str
    nullable: bool = True
    generated: bool = False  # filled from a sequence when absent (SERIAL)

    @property
    def max_length(self) -> int | None:
        t = self.sql_type.lower().replace(" ", "")
        for prefix in ("varchar(", "char("):
            if t.startswith(prefix):
                return int(t[len(prefix) : -1])
        return None

    @property
    def storage_type(self) -> str:
        """The type values are stored with: bounded text is stored as ``string``."""
        return "string" if self.max_length is not None else self.sql_type


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        parts = []
        for c in self.columns:
            parts.append(f"`{c.name}` {c.sql_type}{'' if c.nullable else ' NOT NULL'}")
        return ", ".join(parts)


def conform_to_model(df: DataFrame, spec: TableSpec, cut_text: bool = False) -> DataFrame:
    """Select the declared columns in order, cast to their storage types.

    With ``cut_text`` bounded text is cut to its declared length, as a bounded cast stores it;
    otherwise over-long values are kept for :func:`check_columns` to report.
    """
    cols = []
    for c in spec.columns:
        value = F.col(c.name).cast(c.storage_type)
        if cut_text and c.max_length is not None:
            value = F.substring(value, 1, c.max_length)
        cols.append(value.alias(c.name))
    return df.select(*cols)


def _finding(rule: str, column: str, value: Column | None) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        (F.lit(None) if value is None else value).cast("string").alias("value"),
    )


def check_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows breaking a not-null rule, a declared length or a decimal precision, in one pass.

    Output: ``table_name, rule, column_name, row_key, value`` where ``row_key`` renders the primary
    key and ``value`` the offending value as text.  A value fits a ``decimal(p,s)`` when it casts to
    it without overflow.
    """
    checks = []
    for c in spec.columns:
        col = F.col(c.name)
        if not c.nullable:
            checks.append(F.when(col.isNull(), _finding("not_null", c.name, None)))
        if c.max_length is not None:
            checks.append(F.when(F.length(col) > c.max_length, _finding("length", c.name, col)))
        declared = _decimal(c.sql_type)
        if declared is not None:
            overflow = col.isNotNull() & col.try_cast(declared).isNull()
            checks.append(F.when(overflow, _finding("precision", c.name, col)))
    if not checks:
        return _empty_findings(df.sparkSession)
    found = F.filter(F.array(*checks), lambda s: s.isNotNull())
    return df.select(_row_key(spec).alias("row_key"), F.explode(found).alias("_f")).select(
        F.lit(spec.name).alias("table_name"), "_f.rule", "_f.column_name", "row_key", "_f.value"
    )


def _decimal(sql_type: str) -> str | None:
    t = sql_type.lower().replace(" ", "")
    if t.startswith("decimal(") or t.startswith("numeric("):
        p, s = t[t.index("(") + 1 : -1].split(",")
        return DecimalType(int(p), int(s)).simpleString()
    return None


def _row_key(spec: TableSpec):
    keys = list(spec.primary_key) or spec.column_names[:1]
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def _empty_findings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "table_name string, rule string, column_name string, row_key string, value string"
    )


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Primary keys that repeat, and rows whose key has a null part, as findings."""
    keys = list(spec.primary_key)
    dup = duplicate_keys(df.select(*keys), keys, "_n").select(
        F.lit(spec.name).alias("table_name"),
        F.lit("primary_key_repeated").alias("rule"),
        F.lit(",".join(keys)).alias("column_name"),
        _row_key(spec).alias("row_key"),
        F.col("_n").cast("string").alias("value"),
    )
    cond = None
    for k in keys:
        term = F.col(k).isNull()
        cond = term if cond is None else cond | term
    nulls = df.where(cond).select(
        F.lit(spec.name).alias("table_name"),
        F.lit("primary_key_null").alias("rule"),
        F.lit(",".join(keys)).alias("column_name"),
        _row_key(spec).alias("row_key"),
        F.lit(None).cast("string").alias("value"),
    )
    return dup.unionByName(nulls)


def check_foreign_key(child: DataFrame, parent: DataFrame, spec: TableSpec, fk: ForeignKey) -> DataFrame:
    """Child rows whose non-null foreign key has no parent row, as findings."""
    orphans = orphan_rows(child, parent, list(zip(fk.columns, fk.parent_columns, strict=True)))
    return orphans.select(
        F.lit(spec.name).alias("table_name"),
        F.lit(f"foreign_key:{fk.parent}").alias("rule"),
        F.lit(",".join(fk.columns)).alias("column_name"),
        _row_key(spec).alias("row_key"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in fk.columns]).alias("value"),
    )


def audit_model(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Every column, primary-key and foreign-key finding over a set of declared tables."""
    parts = []
    for spec in specs:
        df = tables[spec.name]
        parts.append(check_columns(df, spec))
        if spec.primary_key:
            parts.append(check_primary_key(df, spec))
        for fk in spec.foreign_keys:
            parts.append(check_foreign_key(df, tables[fk.parent], spec, fk))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def provision_model(
    spark: SparkSession,
    database: str,
    location: str,
    specs: list[TableSpec],
    rows: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Create ``database`` (when absent) and its declared tables, optionally loaded with ``rows``.

    Tables are created with their declared column types, lengths and not-null rules; keys are
    recorded as table properties because Parquet tables accept no key constraints.  Tables left by
    an earlier run are replaced.  Returns one row per declared column with the table's row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for spec in specs:
        name = f"{database}.{spec.name}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        props = {"primary_key": ",".join(spec.primary_key)}
        for i, fk in enumerate(spec.foreign_keys):
            props[f"foreign_key.{i}"] = (
                f"{','.join(fk.columns)} -> {fk.parent}({','.join(fk.parent_columns)})"
            )
        prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(
            f"CREATE TABLE {name} ({spec.ddl()}) USING parquet "
            f"LOCATION '{location}/{spec.name}' TBLPROPERTIES ({prop_sql})"
        )
        if rows is not None and spec.name in rows:
            conform_to_model(rows[spec.name], spec).write.insertInto(name, overwrite=True)
    described = []
    for spec in specs:
        name = f"{database}.{spec.name}"
        count = spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        meta = spark.createDataFrame(
            [
                (spec.name, i + 1, c.name, c.sql_type, c.nullable, c.name in spec.primary_key,
                 next((f"{fk.parent}({','.join(fk.parent_columns)})" for fk in spec.foreign_keys
                       if c.name in fk.columns), None))
                for i, c in enumerate(spec.columns)
            ],
            "table_name string, ordinal int, column_name string, declared_type string, "
            "nullable boolean, primary_key boolean, references string",
        )
        described.append(meta.crossJoin(count))
    out = described[0]
    for d in described[1:]:
        out = out.unionByName(d)
    return out
