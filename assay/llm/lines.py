"""Drop lines that many documents share, such as menus, licences and footers.

Lines are normalised, exploded and hashed; a hash found in enough distinct documents loses its lines
everywhere, and the other lines are put together again by position.  Only hashes and positions are
shuffled by line; each text is moved once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.store import stored
from assay.sources import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The normalised lines of a text: ASCII letters in lower case, blanks cut from both ends."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def digest(value: Column) -> Column:
    return F.unhex(F.md5(value))


def row_key() -> Column:
    """Identifies a row by id and text, so rows with a repeated or null id stay apart."""
    return digest(F.concat_ws("\n", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.col("text")))


def repeated_positions(docs: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    """Positions of the lines to drop, gathered per :func:`row_key` as ``dropped``."""
    # Whole texts are hashed in a step of their own: beside posexplode they would be for every line.
    split = docs.select(
        row_key().alias("row_key"),
        F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("document"),
        line_keys(F.col("text")).alias("lines"),
    )
    keyed = split.select("row_key", "document", F.posexplode("lines").alias("position", "line")).where(
        F.char_length("line") >= min_length
    )
    lines = keyed.select("row_key", "document", "position", digest(F.col("line")).alias("line_key"))
    frequent = stored(
        lines.groupBy("line_key").agg(F.count_distinct("document").alias("documents"))
        .where(F.col("documents") >= min_documents).select("line_key"),
        "frequent-lines",
    )
    hits = lines.select("row_key", "position", "line_key").join(frequent, "line_key", "left_semi")
    return hits.groupBy("row_key").agg(F.collect_set("position").alias("dropped"))


def without_repeated_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Each row of ``docs`` as struct ``document``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line goes when its key (lower case, trimmed, at least ``min_length`` code points) is found in at
    least ``min_documents`` documents.  A null or empty text is one empty line, which stays.  Rows
    that repeat a doc_id count as one document, and so do all rows without one.
    """
    dropped = repeated_positions(docs, min_documents, min_length)
    whole = docs.select(F.struct("*").alias("document"), row_key().alias("row_key"))
    joined = whole.join(dropped, "row_key", "left")
    lines = F.split(F.coalesce(F.col("document.text"), F.lit("")), "\n")
    gone = F.coalesce(F.col("dropped"), F.array().cast("array<int>"))
    # Positions are subtracted by hash, so a text of very many repeated lines takes no longer for each line.
    # The one-element array holds the split text, which would else be split again for every position.
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    kept = F.get(F.transform(F.array(lines), lambda held: F.transform(left, lambda position: F.get(held, position))), F.lit(0))
    return joined.select(
        "document",
        F.size(lines).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
        F.when(F.size(gone) == 0, F.coalesce(F.col("document.text"), F.lit("")))
        .otherwise(F.array_join(kept, "\n")).alias("kept_text"),
    )


def line_report(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_dropped`` and the SHA-256 of what stays."""
    return without_repeated_lines(docs, min_documents, min_length).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``; rows without such lines are unchanged."""
    changed = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    columns = [changed.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    return without_repeated_lines(docs, min_documents, min_length).select(*columns)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines of ``documents`` that at least 10 documents share."""
    return line_report(read_table(spark, data_dir, "documents"))
