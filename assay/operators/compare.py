"""Tell in which columns two versions of a table disagree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_differences(expected: DataFrame, actual: DataFrame, keys: Sequence[str], skip: Sequence[str] = ()) -> DataFrame:
    """One row for each key on both sides and each column whose values differ between them.

    ``keys``, ``column_name``, ``expected_values`` and ``actual_values``.  A column differs when the set of its
    distinct values in the key's expected rows is not the set in its actual rows.  Values compare exactly, null
    is a value like any other, also in keys, and repeated rows change nothing.  Columns in ``skip`` are left out.

    Both sides are united and grouped once.  Sets are combined before the shuffle, so the many equal rows of a
    large key leave each task as one.
    """
    columns = [c for c in expected.columns if c not in {*keys, *skip}]

    def side(df: DataFrame, wanted: bool) -> DataFrame:
        return df.select(*keys, *[F.col(c).cast("string") for c in columns], F.lit(wanted).alias("_expected"))

    # A null would be left out of a set, a struct that holds it is not.
    sets = [F.collect_set(F.struct("_expected", F.col(c).alias("value"))).alias(c) for c in columns]
    both = side(expected, True).unionByName(side(actual, False)).groupBy(*keys).agg(
        *sets, F.bool_or("_expected").alias("_in_expected"), F.bool_and("_expected").alias("_only_expected")
    )

    def values(column: str, wanted: bool) -> Column:
        held = F.filter(column, lambda x: x["_expected"] == wanted)
        return F.sort_array(F.transform(held, lambda x: x["value"]))

    found = F.array(*[
        F.struct(F.lit(c).alias("column_name"), values(c, True).alias("expected_values"), values(c, False).alias("actual_values"))
        for c in columns
    ])
    differing = F.filter(found, lambda x: x["expected_values"] != x["actual_values"])
    shared = both.where("_in_expected and not _only_expected")
    return shared.select(*keys, F.explode(differing).alias("_d")).select(*keys, "_d.*")
