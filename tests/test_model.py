"""Declared-model checks on hand rows: each planted violation is found, valid rows pass."""

from __future__ import annotations

import datetime as dt
import tempfile

from assay.operators.model import check_columns, check_foreign_key, check_primary_key
from assay.plans.pizza_model import PIZZA_TABLES, audit, provision

SPEC = {s.name: s for s in PIZZA_TABLES}
ING = "ingredient_id int, ingredient_name string, unit_cost double, unit string"
TYPE = "pizza_type_id int, pizza_name string, base_price double, size string, category string"
SALE = "sale_id int, pizza_type_id int, sale_date date, quantity_sold int, sale_price double"


def _rules(df):
    return sorted((r.rule, r.column_name) for r in df.collect())


def test_column_rules(spark):
    # Made-up ingredient rows for the test, each breaking one declared rule.
    rows = [(1, "cheese", 1.5, "kg"), (2, None, 1.0, "kg"), (3, "ham", 1.0, "kilograms-x"),
            (4, "oil", 100000000.0, "l")]
    found = check_columns(spark.createDataFrame(rows, ING), SPEC["ingredient"])
    assert _rules(found) == [("length", "unit"), ("not_null", "ingredient_name"),
                             ("precision", "unit_cost")]


def test_primary_key_rules(spark):
    rows = [(1, "a", 1.0, "kg"), (1, "b", 1.0, "kg"), (None, "c", 1.0, "kg"), (2, "d", 1.0, "kg")]
    found = check_primary_key(spark.createDataFrame(rows, ING), SPEC["ingredient"]).collect()
    assert sorted((r.rule, r.row_key) for r in found) == [
        ("primary_key_null", "NULL"), ("primary_key_repeated", "1")]


def test_foreign_key_null_is_valid_orphan_is_not(spark):
    types = spark.createDataFrame([(1, "margherita", 9.0, "L", None)], TYPE)
    d = dt.date(2024, 1, 1)
    sales = spark.createDataFrame([(1, 1, d, 2, 18.0), (2, None, d, 1, 9.0), (3, 7, d, 1, 9.0)], SALE)
    fk = SPEC["pizza_sales"].foreign_keys[0]
    found = check_foreign_key(sales, types, SPEC["pizza_sales"], fk).collect()
    assert [(r.row_key, r.value) for r in found] == [("3", "7")]


def test_valid_rows_have_no_findings_and_provision(spark):
    d = dt.date(2024, 1, 1)
    rows = {
        "ingredient": spark.createDataFrame([(1, "cheese", 1.5, "kg")], ING),
        "pizza_type": spark.createDataFrame([(1, "margherita", 9.0, "L", "classic")], TYPE),
        "pizza_recipe": spark.createDataFrame(
            [(None, 1, 1, 0.2)], "recipe_id int, pizza_type_id int, ingredient_id int, quantity_used double"),
        "production_batch": spark.createDataFrame(
            [(None, 1, d, 10, 5.0, 1.0)],
            "batch_id int, pizza_type_id int, batch_date date, quantity_produced int, "
            "labor_cost double, energy_cost double"),
        "pizza_sales": spark.createDataFrame([(None, 1, d, 2, 18.0)], SALE),
    }
    assert audit(rows).count() == 0
    location = tempfile.mkdtemp(prefix="assay-model-")
    described = provision(spark, location, rows, database="pizza_model_test")
    counts = {r.table_name: r.row_count for r in described.collect()}
    assert counts == {s.name: 1 for s in PIZZA_TABLES}
    types = dict(spark.table("pizza_model_test.ingredient").dtypes)
    assert types["unit_cost"] == "decimal(10,2)"
    assert spark.table("pizza_model_test.pizza_sales").first().sale_id == 1
