"""Table sources and sinks.

Inputs are Parquet tables addressed by folder and name.  Results that must outlive a query are
written by path: a scratch table is overwritten on each run, a log is appended to, and an
"updated" table is written next to its source rather than over it, because Parquet has no
in-place update and overwriting a path that is still being read loses the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _location(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Scheme, authority and plain path of ``path`` as the file system that holds it names them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath().rstrip("/")


def _guard_not_source(df: DataFrame, path: str) -> None:
    *store, target = _location(df.sparkSession, path)
    for f in df.inputFiles():  # qualified and percent-encoded
        source = urlsplit(f)
        held = unquote(source.path)
        if [source.scheme, source.netloc] == store and (held == target or held.startswith(target + "/")):
            raise ValueError(f"refusing to overwrite {path}: the result is computed from it")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` at ``path``, replacing what an earlier run left there, and read it back.

    This is ``DROP TABLE IF EXISTS`` followed by ``CREATE TABLE AS``.  The result must not be
    computed from the files it replaces.  Each value of the ``partition_by`` columns gets a folder.
    """
    _guard_not_source(df, path)
    df.write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)
    # The schema is given, as a table without rows has no folder to tell the partition columns.
    schema = df.select(*[c for c in df.columns if c not in partition_by], *partition_by).schema
    return df.sparkSession.read.schema(schema).parquet(path) if partition_by else df.sparkSession.read.parquet(path)


def rewrite_table(df: DataFrame, path: str) -> DataFrame:
    """Copy-on-write replacement for ``UPDATE``: store the changed rows as a new table."""
    return replace_table(df, path)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path``, creating it when absent, and read the table back.

    Columns are matched by position, as ``INSERT INTO t SELECT ...`` matches them: when the table
    exists, ``df``'s columns are renamed to the stored names in order.
    """
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).columns
    except AnalysisException:
        existing = None  # no table yet: this append creates it
    if existing is not None:
        if len(existing) != len(df.columns):
            raise ValueError(f"{path} has {len(existing)} columns, the rows have {len(df.columns)}")
        df = df.toDF(*existing)
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def write_bucketed(
    df: DataFrame,
    table: str,
    keys: list[str],
    buckets: int,
    path: str,
    files_per_bucket: int = 1,
) -> DataFrame:
    """Store ``df`` as catalog table ``table`` bucketed and sorted by ``keys``.

    Every row of a key lands in the same bucket, so later joins and aggregations on ``keys`` with
    the same bucket count need no shuffle, and point lookups read one bucket.  With
    ``files_per_bucket=1`` each bucket is one sorted file; a larger value splits every bucket over
    that many write tasks, so one very large key no longer makes one task write its whole bucket.
    The table's data lives at ``path``; an earlier table of the same name is replaced.
    """
    spark = df.sparkSession
    _guard_not_source(df, path)
    if files_per_bucket <= 1:
        staged = df.repartition(buckets, *keys)
    else:
        # Salt from the input partition: deterministic on recompute, spreads one key's rows.
        salt = F.pmod(F.spark_partition_id(), F.lit(files_per_bucket))
        staged = df.repartition(buckets * files_per_bucket, *[F.col(k) for k in keys], salt)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    (
        staged.write.mode("overwrite")
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table)
