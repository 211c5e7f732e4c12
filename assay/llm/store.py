"""Intermediate tables in the session's shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from assay.session import scratch_path


#: Rows go to Python workers in batches of at most so many bytes, however long their texts are.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 16 << 20


#: The folders that :func:`stored` made in each open :func:`passing_tables` block.
_made: ContextVar[tuple[list[str], ...]] = ContextVar("made", default=())


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at its end the tables that :func:`stored` made in this block, but for those it was told to keep.

    Nothing that is used after the block may still read them.
    """
    before, made = _made.get(), []
    _made.set((*before, made))
    try:
        yield
    finally:
        _made.set(before)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to a new folder of shared scratch storage and read it back.

    Later steps start from the files, so a lost executor costs a re-read and not the whole lineage,
    and Spark knows the table's real size when it picks a join.  With ``keep`` the table outlives the
    innermost :func:`passing_tables` block.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "llm", f"{name}-{uuid4().hex}")
    blocks = _made.get()[:-1] if keep else _made.get()
    if blocks:
        blocks[-1].append(path)
    before = spark.conf.get(BATCH_SETTING, None)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(BATCH_SETTING)
        else:
            spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)
