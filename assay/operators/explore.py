"""Exploration operators over an entity-per-row table (posts) and a second source (channels).

Orderings follow row-store database defaults unless told otherwise: nulls first when
descending, last when ascending.  Every top-k adds the grouping or row columns as tie-breaks so
that the order is total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions import day_start, days_before, order_asc, order_desc


def top_entities_by_peak(
    df: DataFrame, keys: list[str], metric: str, k: int = 2, out: str = "max_followers"
) -> DataFrame:
    """Each entity's largest ``metric``, the ``k`` highest first (an all-null peak sorts first).

    The maximum is combined map-side, so the shuffle carries one row per entity and map task, and
    the top-k runs per partition before a final merge of ``k`` rows each.
    """
    peaks = df.groupBy(*keys).agg(F.max(metric).alias(out))
    return peaks.orderBy(order_desc(out), *[order_asc(c) for c in keys]).limit(k)


def repeated_entities(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Key groups whose count of non-null ``count_col`` exceeds 1 (``HAVING COUNT(col) > 1``).

    Counting a column rather than rows means a group whose ``count_col`` is null never appears.
    """
    counts = df.groupBy(*keys).agg(F.count(count_col).alias("_n"))
    return counts.where(F.col("_n") > 1).select(*keys)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value of ``col`` once, null included."""
    return df.select(col).distinct()


def recent_top_rows(
    df: DataFrame,
    ts: str,
    metric: str,
    columns: list[str],
    as_of: dt.date | str | None = None,
    days: int = 30,
    k: int = 5,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """The ``k`` rows with the largest ``metric`` dated at or after midnight ``days`` before ``as_of``.

    ``as_of`` defaults to the current date.  There is no upper bound; null timestamps never
    qualify.  The bound folds to a literal, so it is pushed into the Parquet scan.
    """
    recent = df.where(F.col(ts) >= days_before(as_of, days))
    order = [order_desc(metric)] + [order_asc(c) for c in (tiebreak or [])]
    return recent.orderBy(*order).limit(k).select(*columns)


def truncate_to_day(df: DataFrame, ts: str) -> DataFrame:
    """Reset ``ts`` to midnight of its day, keeping it a zoneless timestamp and the column order."""
    return df.withColumn(ts, day_start(ts))


def prefix_totals(
    df: DataFrame, key: str, prefix: str, metric: str, out: str = "total_likes"
) -> DataFrame:
    """Sum of ``metric`` per ``key`` value that starts with ``prefix`` (case-sensitive), largest first.

    The prefix test is pushed into the Parquet scan as a string-prefix filter.
    """
    totals = df.where(F.col(key).startswith(prefix)).groupBy(key).agg(F.sum(metric).alias(out))
    return totals.orderBy(order_desc(out), order_asc(key))


def cross_source_totals(
    left: DataFrame,
    right: DataFrame,
    key: str,
    positive: list[str],
    left_sums: dict[str, str],
    right_sums: dict[str, str],
    k: int = 5,
    fan_out: bool = True,
) -> DataFrame:
    """Per ``key`` of the left rows with every ``positive`` column above 0, left and right sums.

    It answers ``SELECT key, SUM(l.x), COALESCE(SUM(r.y), 0) ... FROM left l LEFT JOIN right r
    USING (key) WHERE ... GROUP BY key ORDER BY key LIMIT k``.  With ``fan_out`` (the default, as
    that query computes it) a left row matching m right rows counts m times and a right row counts
    once per matching left row; without it each side is summed on its own.

    The join never materialises: both sides are aggregated first (combined map-side) and the
    multiplicities are applied as factors, so a name with many posts and many channels costs one
    row, not their product.  Since every left group survives a left join, the ``k`` first names are
    taken from the left aggregate before joining; the right aggregate comes out hash-partitioned by
    ``key``, so joining it with those ``k`` rows moves only the ``k`` rows.
    """
    cond = None
    for c in positive:
        term = F.col(c) > 0
        cond = term if cond is None else cond & term
    kept = left.where(cond) if cond is not None else left
    left_agg = kept.groupBy(key).agg(
        *[F.sum(src).alias(out) for out, src in left_sums.items()],
        F.count(F.lit(1)).alias("_left_rows"),
    )
    first = left_agg.orderBy(order_asc(key)).limit(k)
    right_agg = right.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.sum(src).alias(out) for out, src in right_sums.items()],
        F.count(F.lit(1)).alias("_right_rows"),
    )
    joined = first.join(right_agg, key, "left")
    left_factor = F.coalesce(F.col("_right_rows"), F.lit(1)) if fan_out else F.lit(1)
    right_factor = F.col("_left_rows") if fan_out else F.lit(1)
    out_cols = [key]
    out_cols += [(F.col(c) * left_factor).alias(c) for c in left_sums]
    out_cols += [F.coalesce(F.col(c) * right_factor, F.lit(0)).alias(c) for c in right_sums]
    return joined.select(*out_cols).orderBy(order_asc(key))
