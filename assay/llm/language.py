"""Identify languages by prediction by partial matching.

A context tree over the last three bytes holds, for each language, how often every byte followed
every context.  A byte that a context never saw is paid for by an escape and looked up in the next
shorter context.  The language whose frozen counts give a text the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from assay.sources import read_table

DEPTH = 4  # a context of up to three bytes, and the byte it predicts
CHUNK = 1 << 20  # bytes scored at once
#: Bits a byte takes uncoded.  A text that no language codes in less is in none of them.
PLAIN_BITS = 8


def grams(data: np.ndarray, length: int) -> np.ndarray:
    """Every run of ``length`` bytes as one number."""
    packed = np.zeros(max(len(data) - length + 1, 0), np.int64)
    for i in range(length):
        packed = (packed << 8) | data[i : i + len(packed)]
    return packed


def language_sample(labelled: DataFrame, documents_per_language: int) -> DataFrame:
    """About ``documents_per_language`` whole texts of each language, picked by a hash of the id."""
    sizes = labelled.groupBy("lang").count().collect()  # one row per language
    if not sizes:
        return labelled
    share = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, documents_per_language / n)])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("language"), "doc_id"), 12) / float(2**52)
    return labelled.where(draw < share[F.col("lang")])


def gram_counts(sample: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                data = np.frombuffer(text.encode().lower(), np.uint8).astype(np.int64)
                for length in range(1, DEPTH + 1):
                    gram, n = np.unique(grams(data, length), return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [lang] * len(gram), "length": pa.array([length] * len(gram), pa.int32()), "gram": gram, "n": n}
                    )

    each = sample.select("lang", "text").mapInArrow(counted, "lang string, length int, gram long, n long")
    return each.groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))


class ContextTree(NamedTuple):
    """Code lengths in bits for all languages at once.

    Node 0 means "never seen" and node 1 is the root.  ``children[node, byte]`` leads to a longer gram,
    ``bits[node]`` is the cost of a gram's last byte after the bytes before it, and ``escape[node]`` the
    cost of leaving a context.
    """

    languages: list[str]
    children: np.ndarray
    bits: np.ndarray
    escape: np.ndarray

    @classmethod
    def of(cls, languages: list[str], counts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> ContextTree:
        """``counts[length]`` has language numbers, grams and how often each was seen."""
        k = len(languages)
        ids, total = {0: np.array([0])}, 2
        first = {0: 1}
        for length in range(1, DEPTH + 1):
            ids[length] = np.unique(counts[length][1])
            first[length], total = total, total + len(ids[length])
        children = np.zeros((first[DEPTH], 256), np.int32)
        bits, escape = np.zeros((total, k), np.float32), np.zeros((total, k), np.float32)
        for length in range(1, DEPTH + 1):
            gram = ids[length]
            node = first[length] + np.arange(len(gram))
            parent = first[length - 1] + np.searchsorted(ids[length - 1], gram >> 8)
            children[parent, gram & 255] = node
            seen = np.zeros((len(gram), k))
            language, which, n = counts[length]
            seen[np.searchsorted(gram, which), language] = n
            uses, kinds = np.zeros((total, k)), np.zeros((total, k))
            np.add.at(uses, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                leave = np.where(uses > 0, -np.log2(kinds / (uses + kinds)), 0)
                here = -np.log2(seen / (uses + kinds)[parent])
            escape += leave
            shorter = gram & ((1 << 8 * (length - 1)) - 1)
            below = bits[first[length - 1] + np.searchsorted(ids[length - 1], shorter)] if length > 1 else 8.0
            bits[node] = np.where(seen > 0, here, leave[parent] + below)
        return cls(languages, children, bits, escape)

    def code_lengths(self, data: np.ndarray) -> np.ndarray:
        """Bits each byte costs in each language."""
        n = len(data)
        nodes = [np.ones(n, np.int32)]
        for _ in range(DEPTH):
            before = np.zeros(n, np.int32)
            before[1:] = nodes[-1][:-1]
            if len(nodes) == 1:
                before[:] = 1
            nodes.append(self.children[before, data])
        cost, open_ = np.zeros((n, len(self.languages)), np.float32), np.ones(n, bool)
        for length in range(DEPTH, 0, -1):
            found = open_ & (nodes[length] > 0)
            cost[found] += self.bits[nodes[length][found]]
            open_ &= ~found
            rest = np.flatnonzero(open_)
            if not len(rest):
                return cost
            context = np.ones(len(rest), np.int32)
            if length > 1:
                context = np.where(rest > 0, nodes[length - 1][rest - 1], 0)
            cost[rest] += self.escape[context]
        cost[open_] += 8
        return cost

    def total(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode().lower(), np.uint8)
        parts = (self.code_lengths(data[i : i + CHUNK]).sum(0, np.float64) for i in range(0, len(data), CHUNK))
        return sum(parts, np.zeros(len(self.languages)))


def learn_languages(labelled: DataFrame, documents_per_language: int = 500) -> ContextTree | None:
    """Count contexts in a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The counts that reach the driver are bounded by the sample, whatever the table's size.  Rows
    without text or language are passed over; None if no row is left.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    table = gram_counts(language_sample(usable, documents_per_language)).toPandas()
    if table.empty:
        return None
    languages = sorted(table["lang"].unique())
    number = table["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    counts = {}
    for length in range(1, DEPTH + 1):
        held = (table["length"] == length).to_numpy()
        counts[length] = (number[held], table["gram"].to_numpy()[held], table["n"].to_numpy()[held])
    return ContextTree.of(languages, counts)


def identify_languages(docs: DataFrame, tree: ContextTree | None) -> DataFrame:
    """Each row of ``docs`` as struct ``document``, with ``lang_pred``, ``score`` and ``bits``.

    Whole texts are scored.  ``score`` is the probability of the winner when all languages are equally
    likely beforehand, and ``bits`` what a byte costs in that language.  Texts that are null or have no
    letter are ``und`` with score 0 and null ``bits``, as is everything if there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tree and tuple(tree))

    def verdict(text: str | None, tree: ContextTree | None) -> tuple[str, float, float | None]:
        if not text or not tree or not any(map(str.isalpha, text)):
            return "und", 0.0, None
        bits = tree.total(text)
        score = float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())
        return tree.languages[int(bits.argmin())], score, float(bits.min()) / len(text.encode())

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ContextTree(*shared.value) if shared.value else None
        for batch in batches:
            verdicts = [verdict(text, tree) for text in batch["text"].to_pylist()]
            kinds = (pa.string(), pa.float64(), pa.float64())
            columns = [pa.array([v[i] for v in verdicts], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["document"], *columns], ["document", "lang_pred", "score", "bits"])

    whole = docs.select(F.struct("*").alias("document"), "text")
    schema = StructType([whole.schema["document"]]).add("lang_pred", StringType())
    return whole.mapInArrow(identified, schema.add("score", DoubleType()).add("bits", DoubleType()))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id falls in ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def documents_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all ``documents``, learning from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    tree = learn_languages(docs.where(~held_out))
    # Only the id and the text reach the prediction.
    found = identify_languages(docs.select("doc_id", "text"), tree)
    return found.select("document.doc_id", in_fold(F.col("document.doc_id"), 5, 0).alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the labelled rows teach.

    Texts without a letter go, and texts that cost at least :data:`PLAIN_BITS` a byte in every learned
    language: those are in another one, or in none.  If no row has a language there is nothing to
    judge by, and all rows stay.
    """
    tree = learn_languages(docs.select("doc_id", "text", "lang"))
    return docs if tree is None else identify_languages(docs, tree).where(F.col("bits") < PLAIN_BITS).select("document.*")
