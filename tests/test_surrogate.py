"""Gap-free surrogate keys: every missing key filled once, above the largest existing one."""

from __future__ import annotations

from pyspark.sql import functions as F

from assay.operators.surrogate import assign_surrogate_keys
from assay.plans import quote_jobs
from assay.sources import read_table


def test_keys_fill_gap_free_above_maximum(spark):
    df = spark.createDataFrame(
        [(10, "a"), (None, "b"), (None, "b"), (3, "c"), (None, "d")], "k long, v string"
    ).repartition(3)
    out = assign_surrogate_keys(df, "k").collect()
    assert sorted(r.k for r in out) == [3, 10, 11, 12, 13]
    assert sorted(r.v for r in out) == ["a", "b", "b", "c", "d"]


def test_keys_start_at_one_without_existing(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.lit(None).cast("long").alias("k"), "id")
    out = assign_surrogate_keys(df, "k")
    assert sorted(r.k for r in out.collect()) == list(range(1, 1001))


def test_loaded_table_assignment(spark, data_dir):
    table = read_table(spark, data_dir, "quote_line_schedule_item")
    key = "Policy_line_Scheduled_Item_Surrogate_key"
    existing = [r[0] for r in table.where(F.col(key).isNotNull()).select(key).collect()]
    missing = table.where(F.col(key).isNull()).count()
    got = quote_jobs.schedule_surrogate_key_assignment(spark, data_dir).collect()
    assert len(got) == table.count()
    top = max(existing, default=0)
    assert sorted(r[key] for r in got) == sorted(existing + list(range(top + 1, top + missing + 1)))
