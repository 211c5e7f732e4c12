"""Loading a declared model: every rule, dependency order, and a second load of what was accepted."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from assay.operators.load import load_model
from assay.plans import pizza_jobs
from assay.plans.pizza_model import PIZZA_TABLES
from tests.conftest import spark_rows

SPECS = {s.name: s for s in PIZZA_TABLES}
TOO_LARGE = Decimal(100_000_000)


def broken(spec, row: dict, parents: dict[str, set]) -> bool:
    for c in spec.columns:
        value = row[c.name]
        if value is None:
            if not c.nullable:
                return True
        elif (c.max_length and len(value) > c.max_length) or (isinstance(value, Decimal) and abs(value) >= TOO_LARGE):
            return True
    return any(row[fk.columns[0]] is not None and row[fk.columns[0]] not in parents[fk.parent] for fk in spec.foreign_keys)


def expected_load(candidates: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """The accepted rows by a loop over rows in plain Python."""
    accepted, keys = {}, {}
    for name, spec in SPECS.items():
        same_key = defaultdict(set)
        for row in candidates[name]:
            same_key[row[spec.primary_key[0]]].add(tuple(row.items()))
        accepted[name] = [
            dict(rows.copy().pop()) for rows in same_key.values()
            if len(rows) == 1 and not broken(spec, dict(next(iter(rows))), keys)
        ]
        keys[name] = {row[spec.primary_key[0]] for row in accepted[name]}
    return accepted


def test_equals_a_loop_over_rows(spark, data_dir, tmp_path):
    candidates = pizza_jobs.candidate_rows(spark, data_dir)
    plain = {name: [r.asDict() for r in df.select(*SPECS[name].column_names).collect()] for name, df in candidates.items()}
    want = expected_load(plain)
    load = load_model(candidates, PIZZA_TABLES, str(tmp_path / "load"))
    for name, rows in want.items():
        assert Counter(spark_rows(load.accepted[name])) == Counter(tuple(r.values()) for r in rows)
        rejected = load.rejected[name].collect()
        assert sum(r.row_count for r in rejected) == len(plain[name]) - len(rows)
        assert all(r.broken_rules for r in rejected)
    assert {tuple(r) for r in load.summary.collect()} == {
        (name, len(plain[name]), len(rows), len(plain[name]) - len(rows)) for name, rows in want.items()
    }
    again = load_model(load.accepted, PIZZA_TABLES, str(tmp_path / "again"))
    assert all(r.rejected_rows == 0 and r.candidate_rows == r.accepted_rows for r in again.summary.collect())


def test_rejected_rows_name_every_rule(spark, tmp_path):
    # Made-up rows: one clean, one repeated, two that share a key, one that breaks several rules.
    ingredients = [(1, "salt", 1, "g"), (2, "oil", 2, "l"), (2, "oil", 2, "l"), (3, "ham", 3, "g"), (3, "ham", 4, "g"), (4, None, 10**8, "kilograms-x")]
    candidates = {s.name: spark.createDataFrame([], ", ".join(f"{c.name} {c.storage_type}" for c in s.columns)) for s in PIZZA_TABLES}
    candidates["ingredient"] = spark.createDataFrame(
        [(i, name, Decimal(cost), unit) for i, name, cost, unit in ingredients],
        "ingredient_id long, ingredient_name string, unit_cost decimal(15,2), unit string",
    )
    candidates["pizza_recipe"] = spark.createDataFrame(
        [(1, None, 1, Decimal(1)), (2, None, 3, Decimal(1)), (3, 9, None, Decimal(1))],
        "recipe_id long, pizza_type_id long, ingredient_id long, quantity_used decimal(15,2)",
    )
    load = load_model(candidates, PIZZA_TABLES, str(tmp_path / "load"))
    found = {(r.ingredient_id, r.row_count, tuple(r.broken_rules)) for r in load.rejected["ingredient"].collect()}
    assert found == {
        (2, 1, ("repeated_row",)), (3, 1, ("primary_key:ingredient_id",)),
        (4, 1, ("not_null:ingredient_name", "precision:unit_cost", "length:unit")),
    }
    # The ham is not loaded, so neither is the recipe that uses it.
    assert {(r.recipe_id, *r.broken_rules) for r in load.rejected["pizza_recipe"].collect()} == {
        (2, "foreign_key:ingredient_id"), (3, "foreign_key:pizza_type_id"),
    }


def test_profit_and_stock_equal_sums_over_accepted_rows(spark, data_dir):
    plain = {name: [r.asDict() for r in df.collect()] for name, df in pizza_jobs.candidate_rows(spark, data_dir).items()}
    rows = expected_load({n: [{c: r[c] for c in SPECS[n].column_names} for r in held] for n, held in plain.items()})
    cost = {r["ingredient_id"]: r["unit_cost"] for r in rows["ingredient"]}
    profit, stock = {}, defaultdict(lambda: [0, 0])
    for t in rows["pizza_type"]:
        key = t["pizza_type_id"]
        batches, sales, recipe = ([r for r in rows[n] if r["pizza_type_id"] == key] for n in ("production_batch", "pizza_sales", "pizza_recipe"))
        made, sold = sum(b["quantity_produced"] for b in batches), sum(s["quantity_sold"] for s in sales)
        revenue = sum((s["quantity_sold"] * (s["sale_price"] or 0) for s in sales), Decimal(0))
        one = sum((r["quantity_used"] * cost[r["ingredient_id"]] for r in recipe if r["ingredient_id"] is not None), Decimal(0))
        labor, energy = (sum((b[c] or 0 for b in batches), Decimal(0)) for c in ("labor_cost", "energy_cost"))
        profit[key] = (t["pizza_name"], made, sold, revenue, made * one, labor, energy, revenue - made * one - labor - energy)
        for b in batches:
            stock[key, b["batch_date"]][0] += b["quantity_produced"]
        for s in sales:
            stock[key, s["sale_date"]][1] += s["quantity_sold"]
    assert {r[0]: tuple(r)[1:] for r in pizza_jobs.pizza_profit_by_type(spark, data_dir).collect()} == profit
    want, left = set(), defaultdict(int)
    for (key, day), (made, sold) in sorted(stock.items()):
        left[key] += made - sold
        want.add((key, day, made, sold, left[key]))
    got = spark_rows(pizza_jobs.pizza_daily_stock(spark, data_dir))
    assert len(got) == len(want) and set(got) == want
