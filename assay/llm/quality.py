"""Keep documents that read more like trusted text than like the raw corpus.

Words and word pairs are hashed into cells.  Two multinomials over the cells are counted, one over
trusted documents and one over all documents, and a document's log-likelihood ratio per n-gram is
compared with a fixed threshold.  Before that, rules on its length and repetition apply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.samples import sampled_ids
from assay.llm.words import run_hashes, word_hashes
from assay.sources import read_table

CELLS = 1 << 17
SYMBOLS = b"#*$%&|<>"
#: A document at this ratio (natural logarithm per n-gram) or above is kept.
LEAST_RATIO = -0.3


def cells(hashes: np.ndarray) -> np.ndarray:
    """Cells of the words and the word pairs of a text."""
    return np.concatenate([run_hashes(hashes, 1), run_hashes(hashes, 2)]) >> np.uint64(64 - 17)


def cell_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every cell in trusted documents and in all; each task sends each cell once."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, CELLS), np.int64)
        for batch in batches:
            for text, trusted in zip(batch["text"].to_pylist(), batch["trusted"].to_pylist(), strict=True):
                held = np.bincount(cells(word_hashes((text or "").encode().split())).astype(np.int64), minlength=0)
                counts[1, : len(held)] += held
                if trusted:
                    counts[0, : len(held)] += held
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_pydict({"cell": used, "trusted": counts[0, used], "raw": counts[1, used]})

    each = docs.select("text", "trusted").mapInArrow(counted, "cell long, trusted long, raw long")
    return each.groupBy("cell").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw probability for every cell, each smoothed by one occurrence."""
    found = cell_counts(docs).toPandas()  # at most CELLS rows
    counts = np.ones((2, CELLS))
    counts[:, found["cell"].to_numpy(np.int64)] += found[["trusted", "raw"]].to_numpy(np.float64).T
    trusted, raw = np.log(counts / counts.sum(1, keepdims=True))
    return trusted - raw


def repeated_words(hashes: np.ndarray, window: int = 5) -> int:
    """Words inside runs of ``window`` words that occur at least twice, first occurrences included."""
    _, which, times = np.unique(run_hashes(hashes, window), return_inverse=True, return_counts=True)
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(times[which] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((edges.cumsum() > 0).sum())


def text_figures(text: str, words: list[bytes], hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    data = text.encode()
    lines = [line for line in data.split(b"\n") if line.strip()]
    blanks = len(data) - sum(map(len, words))
    return (
        len(words), len(text) - blanks, len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(hashes),
    )


def judge_quality(docs: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Per document its figures, ``base_failed``, ``kept`` and the ``ratio`` behind the verdict.

    A text fails the base rules with fewer than 10 words, or with more than a fifth of its words in
    repeated runs.  Null and empty texts have no words and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                words = (text or "").encode().split()
                hashes = word_hashes(words)
                figures = text_figures(text or "", words, hashes)
                ratio = float(table[cells(hashes)].mean()) if words else 0.0
                failed = figures[0] < 10 or 100 * figures[4] > 20 * figures[0]
                rows.append((*figures, failed, not failed and ratio >= least_ratio, ratio))
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows, strict=True))], names)

    counts = ", ".join(f"{n} long" for n in names[:6])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judged, f"{counts}, base_failed boolean, kept boolean, ratio double"
    )


def documents_judged_by_quality(spark: SparkSession, data_dir: str, trusted_docs: int = 50_000) -> DataFrame:
    """Judge all ``documents``, learning trusted text from those that ``labels`` marks as good quality.

    About ``trusted_docs`` good documents, or all if there are fewer, make up the trusted side; the raw
    side counts every document.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    trusted = sampled_ids(good, trusted_docs).withColumn("trusted", F.lit(True))
    return judge_quality(docs, log_ratios(docs.join(F.broadcast(trusted), "doc_id", "left")))
