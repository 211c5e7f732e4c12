"""Find passages that several documents share, by banded MinHash over paragraphs.

Texts are cut into paragraphs at line ends and, within long lines, at sentence ends picked by a hash of
the sentence's last word, so a passage is cut alike wherever it stands.  Paragraphs with equal shingle
sets are one class.  Classes that collide in a band are compared by exact Jaccard similarity and united
into components: each with the band's most connected class first, then those that this leaves outside its
component with the whole band.  In each component the first document keeps the passage and the others
lose it.

Short paragraphs, such as lines of verse, lists or code, repeat by chance.  They count together with the
words beside them, as the runs of a fixed number of words that begin and end with them.  Runs are so short
that one changed word makes them dissimilar, so only equal ones match and they need no bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.components import connected_components
from assay.llm.near_duplicates import SHORT_LIST, classes_apart, links_in_blocks, long_lists, ordered
from assay.llm.store import stored
from assay.llm.thinning import thinned
from assay.llm.words import ODD, run_hashes, word_hashes
from assay.sources import read_table

SHINGLE = 5
#: At a similarity of 0.8, bands of 3 values collide with probability 0.51 each, so 8 bands miss one
#: pair in 300.
BANDS, ROWS = 8, 3
#: Shorter paragraphs are looked at as runs of this many words.
LEAST_WORDS = 10


def paragraph_ends(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text (ASCII letters in lower case) and the word counts at which paragraphs end."""
    words, line_ends = [], []
    for line in text.encode().lower().split(b"\n"):
        words += line.split()
        line_ends.append(len(words))
    hashes = word_hashes(words)
    sentence_end = np.fromiter((w[-1] in b".!?" for w in words), bool, len(words))
    # Every other sentence end, and now and then a word where text has no sentences.
    cut = (sentence_end & (hashes & np.uint64(1) == 0)) | (hashes & np.uint64(127) == 0)
    return hashes, np.union1d(np.flatnonzero(cut) + 1, np.array(line_ends)).astype(np.int64)


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Word hashes, first word and number of words of each paragraph, and how many come before the runs.

    The runs stand for short paragraphs.
    """
    hashes, ends = paragraph_ends(text)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    short = (ends - starts < LEAST_WORDS) & (ends > starts)
    runs = np.union1d(starts[short], ends[short] - LEAST_WORDS)
    runs = runs[(runs >= 0) & (runs + LEAST_WORDS <= len(hashes))]
    whole = ends - starts >= LEAST_WORDS
    lengths = np.concatenate([(ends - starts)[whole], np.full(len(runs), LEAST_WORDS)])
    return hashes, np.concatenate([starts[whole], runs]).astype(np.int64), lengths.astype(np.int64), int(whole.sum())


def band_keys(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, whole: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit digest of each paragraph's shingles, and the keys of the first ``whole`` in every band."""
    shingles = run_hashes(hashes, SHINGLE)
    counts = lengths - SHINGLE + 1
    first = np.concatenate([[0], counts.cumsum()[:-1]]).astype(np.int64)
    held = shingles[np.repeat(starts - first, counts) + np.arange(counts.sum())]
    digest = np.add.reduceat((held ^ (held >> np.uint64(31))) * ODD, first)
    if not whole:
        return digest.view(np.int64), np.empty((0, BANDS), np.int64)
    held, first = held[: counts[:whole].sum()], first[:whole]
    factors = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.stack([np.minimum.reduceat((held * f) ^ ((held * f) >> np.uint64(32)), first) for f in factors])
    salts = np.arange(BANDS, dtype=np.uint64) * ODD
    keys = np.stack([run_hashes(lowest[b * ROWS : (b + 1) * ROWS], ROWS)[0] ^ salts[b] for b in range(BANDS)])
    return digest.view(np.int64), keys.T.view(np.int64)


def found_paragraphs(docs: DataFrame) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"].to_pylist()):
                hashes, starts, lengths, whole = paragraphs(text or "")
                if len(starts):
                    digest, keys = band_keys(hashes, starts, lengths, whole)
                    same = [pa.array([batch[c][row].as_py()] * len(starts), pa.int64()) for c in ("doc_id", "text_key")]
                    ends = np.minimum(np.arange(len(starts) + 1), whole) * BANDS
                    bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))
                    arrays = [*same, pa.array(starts), pa.array(lengths), pa.array(digest), bands]
                    yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["doc_id", "text_key", "start", "n_words", "class", "bands"]
    kinds = ", ".join(f"{n} long" for n in names[:5]) + ", bands array<long>"
    return keyed_texts(docs).mapInArrow(found, kinds)


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def paragraph_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The distinct shingles of the ``wanted`` paragraphs, read from whole texts again."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
                hashes = paragraph_ends(text)[0]
                sets = [np.unique(run_hashes(hashes[p["start"] : p["start"] + p["n_words"]], SHINGLE)) for p in places]
                classes = pa.array([p["class"] for p in places], pa.int64())
                yield pa.RecordBatch.from_arrays([classes, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names)

    names = ["class", "shingles"]
    by_text = wanted.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("class", "start", "n_words")).alias("places"))
    by_text = stored(by_text.withColumnsRenamed({"doc_id": "id", "text_key": "key"}), "wanted-paragraphs")
    held = thinned(keyed_texts(docs), ["doc_id", "text_key"], by_text, ["id", "key"])
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return held.join(by_text, same).select("text", "places").mapInArrow(cut, "class long, shingles array<long>").dropDuplicates(["class"])


def similar_classes(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    sides = [shingles.select(F.col("class").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab"]
    common = F.size(F.array_intersect("s_a", "s_b"))
    similar = common >= threshold * (F.size("s_a") + F.size("s_b") - common) - 1e-9
    return pairs.join(sides[0], "a").join(sides[1], "b").where(similar).select("a", "b")


def shared_passages(docs: DataFrame, threshold: float = 0.8, least_words: int = 20) -> DataFrame:
    """One row per passage that another document has too.

    ``doc_id``, ``start`` (its first word's number), ``n_words``, ``first_doc_id`` (the smallest doc_id
    with one of its paragraphs) and ``removed`` (false where the document is that first one).
    Neighbouring repeated paragraphs are one passage; passages under ``least_words`` words, such as a
    short footer, are left alone.  Null, empty and short texts have no passage.  Rows that repeat a
    doc_id count as one document.
    """
    found = stored(found_paragraphs(docs), "paragraphs")
    place = F.struct("doc_id", "text_key", "start", "n_words")
    whole = found.where(F.size("bands") > 0)
    classes = stored(whole.groupBy("class").agg(F.min(place).alias("place"), F.first("bands").alias("bands")), "paragraph-classes")
    banded = classes.select("class", F.explode("bands").alias("value"))
    crowded = stored(banded.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1"), "crowded-bands")
    lists = stored(banded.join(crowded, "value"), "band-classes")
    # An original meets more classes than its edited copies do, and is similar to more of them.
    met = lists.groupBy("class").agg(F.sum("classes").alias("met"))
    hubs = stored(
        lists.join(met, "class").groupBy("value").agg(
            F.max(F.struct("met", "class"))["class"].alias("hub"), F.first("classes").alias("classes")
        ),
        "band-hubs",
    )
    # A hash cuts paragraphs about every 128 words, so the number of classes alone bounds a block.
    lists = lists.select("value", "class", F.lit(128).alias("n"))
    near_hub = lists.join(hubs, "value").where("class <> hub")
    pairs = stored(near_hub.select(*ordered("class", "hub")).distinct(), "paragraph-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    shingles = stored(paragraph_shingles(docs, classes.join(ends, "class").select("class", "place.*")), "shingles")
    links = stored(similar_classes(pairs, shingles, threshold), "hub-links")

    # A band of two classes has no pair left.
    apart = classes_apart(lists, hubs.where("classes > 2"), connected_components(links))
    sides = [apart.where(F.col("classes") <= SHORT_LIST).select("value", F.col("class").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"]
    rest = sides[0].join(sides[1], "value").where("a < b and of_a <> of_b").select("a", "b").distinct()
    rest_links = similar_classes(rest.join(pairs, ["a", "b"], "left_anti"), shingles, threshold)
    block_links = links_in_blocks(long_lists(apart), shingles, threshold)
    groups = connected_components(links.unionByName(rest_links).unionByName(block_links)).withColumnRenamed("node", "class")

    grouped = found.drop("bands").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    owners = grouped.groupBy("component").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    repeated = stored(owners.where("first_doc_id < last_doc_id").drop("last_doc_id"), "repeated-passages")
    hits = grouped.join(repeated, "component")
    hits = hits.withColumn("end", F.col("start") + F.col("n_words"))
    within = Window.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Runs overlap their neighbours, so a passage reaches as far as any paragraph before.
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.coalesce(F.max("end").over(before) < F.col("start"), F.lit(True))
    spans = hits.withColumn("fresh", fresh.cast("int")).withColumn("passage", F.sum("fresh").over(within))
    merged = spans.groupBy("doc_id", "text_key", "passage").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("n_words"), F.min("first_doc_id").alias("first_doc_id")
    )
    return merged.where(F.col("n_words") >= least_words).select(
        "doc_id", "start", "n_words", "first_doc_id", (F.col("doc_id") != F.col("first_doc_id")).alias("removed")
    )


def documents_with_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages that several of ``documents`` share."""
    return shared_passages(read_table(spark, data_dir, "documents"))
