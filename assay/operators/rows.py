"""Row-multiset operators that must stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = 4096


def repeat_rows(df: DataFrame, count_col: str, chunk: int = _CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count of 0 or less vanish).

    Counts are expanded in two levels of at most ``chunk`` elements, so a large count never builds
    one huge array.  The count column is dropped.
    """
    n = F.col(count_col)
    parts = F.ceil(n / F.lit(chunk)).cast("int")
    out = (
        df.where(n > 0)
        .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn(
            "_size", F.least(F.lit(chunk).cast("long"), n - F.col("_part").cast("long") * chunk)
        )
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))))
    )
    return out.drop("_part", "_size", "_copy", count_col)


def surplus_rows(
    df: DataFrame,
    keys: list[str],
    columns: list[str],
    keep: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """All rows of each ``keys`` group except ``keep`` of them, projected to ``columns``.

    This is ``SELECT columns FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY keys) rn ...) WHERE
    rn > keep`` without its weakness: a window partitioned by the key sends every row of a key to
    one task.  Here rows are first counted per key, input partition and projected value (map-side
    combined, so a hot key shrinks to one row per input partition and value), the rows to leave out
    are chosen from those counts, and the surplus is expanded again spread over (key, input
    partition).  Null keys form one group.  Which rows are left out is unspecified, as it is for an
    unordered ``ROW_NUMBER``.
    """
    spark = df.sparkSession
    extra = [c for c in columns if c not in keys]
    pid = "_pid"
    counted = (
        df.select(*keys, *extra, F.spark_partition_id().alias(pid))
        .groupBy(*keys, pid, *extra)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    order = [F.col(pid)] + [F.col(c).asc_nulls_first() for c in extra]
    before = F.sum("_c").over(
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    left_out = F.greatest(F.lit(0), F.least(F.col("_c"), F.lit(keep) - F.coalesce(before, F.lit(0))))
    surplus = counted.withColumn("_n", F.col("_c") - left_out).where(F.col("_n") > 0)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = surplus.repartition(n_parts, *[F.col(k) for k in keys], F.col(pid))
    return repeat_rows(spread.select(*keys, *extra, "_n"), "_n").select(*columns)


def first_rows_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    rank_col: str | None = None,
    n: int = 1,
) -> DataFrame:
    """Rows ranked 1..n within each key by ``order`` (``ROW_NUMBER() ... <= n``).

    Spark plans a ranking limit as a group limit applied before the shuffle as well as after it,
    so every map task forwards at most ``n`` rows per key and a heavy key cannot flood one task.
    ``rank_col`` keeps the rank as an ``int`` column.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = df.withColumn("_rank", rank).where(F.col("_rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")
