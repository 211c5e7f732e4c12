"""The pizza production model: two masters, a recipe bridge and two fact tables.

``provision`` creates the namespace and its five declared tables and loads candidate rows;
``audit`` reports candidate rows that the declared rules would reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assay.operators.model import (
    ColumnSpec,
    ForeignKey,
    TableSpec,
    audit_model,
    provision_model,
)
from assay.operators.surrogate import assign_surrogate_keys

DATABASE = "pizza_factory"


def _c(name: str, sql_type: str, nullable: bool = True, generated: bool = False) -> ColumnSpec:
    return ColumnSpec(name, sql_type, nullable, generated)


def _fk(col: str, parent: str) -> ForeignKey:
    return ForeignKey((col,), parent, (col,))


# The five declared tables: column types, lengths, not-null rules and keys.  Every first column
# is a generated (serial) primary key.
PIZZA_TABLES: list[TableSpec] = [
    TableSpec(
        "ingredient",
        (
            _c("ingredient_id", "bigint", False, True),
            _c("ingredient_name", "varchar(100)", False),
            _c("unit_cost", "decimal(10,2)", False),
            _c("unit", "varchar(10)", False),
        ),
        ("ingredient_id",),
    ),
    TableSpec(
        "pizza_type",
        (
            _c("pizza_type_id", "bigint", False, True),
            _c("pizza_name", "varchar(100)", False),
            _c("base_price", "decimal(10,2)", False),
            _c("size", "varchar(20)"),
            _c("category", "varchar(50)"),
        ),
        ("pizza_type_id",),
    ),
    TableSpec(
        "pizza_recipe",
        (
            _c("recipe_id", "bigint", False, True),
            _c("pizza_type_id", "bigint"),
            _c("ingredient_id", "bigint"),
            _c("quantity_used", "decimal(10,2)", False),
        ),
        ("recipe_id",),
        (_fk("pizza_type_id", "pizza_type"), _fk("ingredient_id", "ingredient")),
    ),
    TableSpec(
        "production_batch",
        (
            _c("batch_id", "bigint", False, True),
            _c("pizza_type_id", "bigint"),
            _c("batch_date", "date", False),
            _c("quantity_produced", "int", False),
            _c("labor_cost", "decimal(10,2)"),
            _c("energy_cost", "decimal(10,2)"),
        ),
        ("batch_id",),
        (_fk("pizza_type_id", "pizza_type"),),
    ),
    TableSpec(
        "pizza_sales",
        (
            _c("sale_id", "bigint", False, True),
            _c("pizza_type_id", "bigint"),
            _c("sale_date", "date", False),
            _c("quantity_sold", "int", False),
            _c("sale_price", "decimal(10,2)"),
        ),
        ("sale_id",),
        (_fk("pizza_type_id", "pizza_type"),),
    ),
]


def fill_generated_keys(rows: dict[str, DataFrame], specs: list[TableSpec] = PIZZA_TABLES) -> dict[str, DataFrame]:
    """Give rows without a generated key the next sequence values, as ``SERIAL`` would."""
    out = dict(rows)
    for spec in specs:
        if spec.name not in out:
            continue
        for col in spec.columns:
            if col.generated:
                out[spec.name] = assign_surrogate_keys(out[spec.name], col.name)
    return out


def provision(
    spark: SparkSession,
    location: str,
    rows: dict[str, DataFrame] | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Create the namespace and the five tables, load ``rows`` (keys generated where missing)."""
    filled = None if rows is None else fill_generated_keys(rows)
    return provision_model(spark, database, location, PIZZA_TABLES, filled)


def audit(rows: dict[str, DataFrame]) -> DataFrame:
    """Not-null, length, precision, primary-key and foreign-key findings over candidate rows.

    Rows are checked as they would be stored: a missing generated key is first filled from the
    sequence, as an insert that omits it would be.
    """
    return audit_model(fill_generated_keys(rows), PIZZA_TABLES)
