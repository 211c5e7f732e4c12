"""Jobs over pizza production: load the declared tables and report on what they accept.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the candidate rows as ``<name>.parquet``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.operators.load import ModelLoad, load_model
from assay.operators.model import audit_model
from assay.plans import pizza_model
from assay.session import scratch_path
from assay.sources import read_table


def candidate_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Candidates for the five declared tables; the ledger holds those of batches and of sales."""
    ledger = read_table(spark, data_dir, "pizza_ledger")
    batches = ledger.where("entry = 'batch'").select(
        F.col("entry_id").alias("batch_id"), "pizza_type_id", F.col("entry_date").alias("batch_date"),
        F.col("quantity").alias("quantity_produced"), "labor_cost", "energy_cost",
    )
    sales = ledger.where("entry = 'sale'").select(
        F.col("entry_id").alias("sale_id"), "pizza_type_id", F.col("entry_date").alias("sale_date"),
        F.col("quantity").alias("quantity_sold"), "sale_price",
    )
    masters = {name: read_table(spark, data_dir, name) for name in ("ingredient", "pizza_type", "pizza_recipe")}
    return masters | {"production_batch": batches, "pizza_sales": sales}


def load_production(spark: SparkSession, data_dir: str, folder: str | None = None) -> ModelLoad:
    """Load all candidates; accepted and rejected rows are stored under ``folder``, by default a new one."""
    folder = folder or scratch_path(spark, "pizza_loads", uuid4().hex)
    return load_model(candidate_rows(spark, data_dir), pizza_model.PIZZA_TABLES, folder)


def production_model_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the five declared tables, set rejected rows aside, and count both for each table."""
    return load_production(spark, data_dir, folder).summary


def pizza_model_provisioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the production namespace with its five declared tables and the rows that their rules accept."""
    accepted = load_production(spark, data_dir).accepted
    return pizza_model.provision(spark, scratch_path(spark, "warehouse", pizza_model.DATABASE), accepted)


def pizza_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate value that breaks a declared rule, before any row is turned away."""
    return audit_model(candidate_rows(spark, data_dir), pizza_model.PIZZA_TABLES)


def _total(value: Column | str, kind: str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def pizza_profit_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each accepted pizza type earned: revenue less ingredient, labor and energy cost.

    Batches, sales and recipes are each summed by type before they meet, so none multiplies another.
    """
    rows = load_production(spark, data_dir).accepted
    made = rows["production_batch"].groupBy("pizza_type_id").agg(
        F.sum("quantity_produced").alias("units_produced"), _total("labor_cost", "decimal(38,2)").alias("labor_cost"),
        _total("energy_cost", "decimal(38,2)").alias("energy_cost"),
    )
    sold = rows["pizza_sales"].groupBy("pizza_type_id").agg(
        F.sum("quantity_sold").alias("units_sold"), _total(F.col("quantity_sold") * F.col("sale_price"), "decimal(38,2)").alias("revenue"),
    )
    priced = rows["pizza_recipe"].join(rows["ingredient"].select("ingredient_id", "unit_cost"), "ingredient_id")
    recipes = priced.groupBy("pizza_type_id").agg(F.sum(F.col("quantity_used") * F.col("unit_cost")).alias("cost_of_one"))
    by_type = rows["pizza_type"].select("pizza_type_id", "pizza_name")
    for side in (made, sold, recipes):
        by_type = by_type.join(side, "pizza_type_id", "left")

    def known(name: str, kind: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    amounts = by_type.select(
        "pizza_type_id", "pizza_name", known("units_produced", "bigint"), known("units_sold", "bigint"),
        known("revenue", "decimal(38,2)"),
        (known("units_produced", "decimal(15,0)") * known("cost_of_one", "decimal(22,4)")).cast("decimal(38,4)").alias("ingredient_cost"),
        known("labor_cost", "decimal(38,2)"), known("energy_cost", "decimal(38,2)"),
    )
    exact = [F.col(c).cast("decimal(37,4)") for c in ("revenue", "ingredient_cost", "labor_cost", "energy_cost")]
    return amounts.withColumn("profit", (exact[0] - exact[1] - exact[2] - exact[3]).cast("decimal(38,4)"))


def pizza_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsold stock of each pizza type at the end of every day with production or sales.

    Rows are summed to one for each type and day before the running total, so a type that makes up much of
    the ledger costs as many rows as it has days.
    """
    rows = load_production(spark, data_dir).accepted
    none = F.lit(0)
    made = rows["production_batch"].select("pizza_type_id", F.col("batch_date").alias("entry_date"), F.col("quantity_produced").alias("made"), none.alias("sold"))
    sold = rows["pizza_sales"].select("pizza_type_id", F.col("sale_date").alias("entry_date"), none.alias("made"), F.col("quantity_sold").alias("sold"))
    days = made.unionByName(sold).where("pizza_type_id is not null").groupBy("pizza_type_id", "entry_date").agg(
        F.sum("made").alias("units_produced"), F.sum("sold").alias("units_sold")
    )
    so_far = Window.partitionBy("pizza_type_id").orderBy("entry_date")
    return days.withColumn("closing_stock", F.sum(F.col("units_produced") - F.col("units_sold")).over(so_far))
