"""Find near-duplicate documents with bottom-k sketches from one hash function.

A document is the set of its word shingles.  Its sketch keeps the k smallest shingle hashes.  Documents
with equal sets are one class.  Inverted lists of retained values bring classes together, a sketch of
the union estimates their Jaccard similarity, and the exact value on whole texts decides.

Two classes above the threshold share most retained values, so whichever way values are ordered they
share one of the first few.  Lists are only built for those, rarest values first, which keeps passages
that thousands of unrelated documents quote out of the lists.  In each list the classes are compared
with the most typical one.  Classes that this leaves outside the typical one's component are compared
with the whole list, in blocks of bounded size, so a long list never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from assay.llm.components import connected_components
from assay.llm.store import passing_tables, stored
from assay.llm.thinning import surely_absent, thinned
from assay.llm.words import run_hashes, word_hashes
from assay.sources import read_table

#: With half as many values the lists and sketches that are shuffled are half as large; the slack below widens
#: to keep the chance of a miss.
RETAINED = 32
#: Retained values are counted by this many hash cells to order them by rarity.  Cells only steer the
#: order, which may be any; a fixed number keeps what reaches the driver bounded.
CELLS = 1 << 18
#: Standard deviations of slack wherever a sketch stands in for a whole set.
SLACK = 4.0
#: Lists up to this long are compared pair by pair, longer ones in blocks of whole sets.
SHORT_LIST = 32
BLOCK = 512
#: Shingles that a block holds on average at most, so long texts make smaller blocks.
BLOCK_SHINGLES = 1 << 20


def arrays(column: pa.ListArray) -> list[np.ndarray]:
    """The rows of a list column without a copy of their values."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text with fewer words is one shingle, without words none."""
    words = word_hashes((text or "").encode().lower().split())
    if 0 < len(words) < words_per_shingle:
        return run_hashes(words, len(words))
    return np.unique(run_hashes(words, words_per_shingle))


def sampling_error(n: np.ndarray, threshold: float) -> np.ndarray:
    """Standard deviation of the share of common values in a sketch of a union with a set of ``n``.

    The union of two sets that reach the threshold has at most ``n / threshold`` values.
    """
    left_out = np.clip(1 - RETAINED * threshold / np.maximum(n, 1), 0, 1)
    return np.sqrt(threshold * (1 - threshold) / RETAINED * left_out)


def sketched(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """Per document its set's size, digest and sketch, and a key of its text."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(text, words_per_shingle) for text in batch["text"].to_pylist())
            # The sketch is a copy: a slice would keep every whole set until the batch is done.
            rows = [(len(s), xxh3_128_digest(s.tobytes()), s[:RETAINED].view(np.int64).copy()) for s in sets]
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *columns], names)

    names = ["doc_id", "text_key", "n_shingles", "class", "sketch"]
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(
        sketches, "doc_id long, text_key long, n_shingles long, class binary, sketch array<long>"
    )


def listed_values(classes: DataFrame, threshold: float) -> DataFrame:
    """The inverted lists: ``value``, ``class``, its size ``n`` and how typical its values are."""
    cells = classes.select(F.explode("sketch").alias("value")).groupBy((F.col("value") % CELLS).alias("cell")).count()
    counts = cells.toPandas()  # at most 2 * CELLS rows
    table = np.zeros(2 * CELLS, np.int64)
    table[counts["cell"].to_numpy(np.int64) + CELLS] = counts["count"].to_numpy()
    shared = classes.sparkSession.sparkContext.broadcast(table)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in batches:
            values, classes_, sizes, typical = [], [], [], []
            for key, n, held in zip(batch["class"].to_pylist(), batch["n"].to_pylist(), arrays(batch["sketch"]), strict=True):
                uses = often[np.fmod(held, CELLS) + CELLS]
                least_common = len(held) * (threshold - SLACK * sampling_error(np.array(n), threshold))
                first = len(held) - int(np.ceil(least_common - 1e-9)) + 1
                chosen = held[np.lexsort((held, uses))[:first]]
                values.append(chosen)
                classes_ += [key] * len(chosen)
                sizes += [n] * len(chosen)
                typical += [float(np.log(uses).mean())] * len(chosen)
            if values:
                yield pa.RecordBatch.from_pydict({
                    "value": np.concatenate(values), "class": pa.array(classes_, pa.binary()),
                    "n": pa.array(sizes, pa.int64()), "typical": pa.array(typical, pa.float64()),
                })

    return classes.select("class", "n", "sketch").mapInArrow(
        listed, "value long, class binary, n long, typical double"
    )


def sizes_allow(threshold: float):
    """Sets whose sizes differ by more than the threshold can't be similar enough."""
    return F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-6


def likely_pairs(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose union sketch estimates a high enough similarity."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sizes = (batch[c].to_pylist() for c in ("n_a", "n_b"))
            for n_a, n_b, a, b in zip(*sizes, arrays(batch["sketch_a"]), arrays(batch["sketch_b"]), strict=True):
                a, b = a.view(np.uint64), b.view(np.uint64)
                union, least = np.union1d(a, b), threshold
                if max(n_a, n_b) > RETAINED:  # otherwise the sketches are the whole sets
                    union = union[:RETAINED]
                    least -= SLACK * sampling_error(np.array(min(n_a, n_b)), threshold)
                common = np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)
                keep.append(common.mean() >= least - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [classes.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(sizes_allow(threshold)).mapInArrow(
        likely, "a binary, b binary"
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame, words_per_shingle: int, threshold: float) -> DataFrame:
    """Keep the pairs whose whole texts reach the threshold exactly."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
                a, b = shingle_set(a.as_py(), words_per_shingle), shingle_set(b.as_py(), words_per_shingle)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common >= threshold * (len(a) + len(b) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [texts.select(F.col("class").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(similar, "a binary, b binary")


def class_texts(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """One whole text for each class that occurs in ``pairs``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(
        classes.select("class", "doc_id", "text_key"), "class"
    )
    wanted = stored(wanted.withColumnsRenamed({"doc_id": "id", "text_key": "key"}), "wanted-texts")
    held = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    held = thinned(held, ["doc_id", "text_key"], wanted, ["id", "key"])
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return stored(held.join(wanted, same).select("class", "text").dropDuplicates(["class"]), "class-texts")


def common_counts(sets: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets ``low`` with sets ``high``, a slice of values at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1  # values that only one set has are in no intersection
    owner, column = owner[times[value] > 1], column[value[times[value] > 1]]
    common = np.zeros((len(low), len(high)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        inside = (column >= first) & (column < first + 4096)
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[inside], column[inside] - first] = 1
        common += held[low] @ held[high].T
    return common


def shingle_sets(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words_per_shingle).view(np.int64) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["class"], pa.array(sets, pa.list_(pa.int64()))], ["class", "shingles"])

    return texts.mapInArrow(shingled, "class binary, shingles array<long>")


def classes_apart(lists: DataFrame, hubs: DataFrame, grouped: DataFrame) -> DataFrame:
    """Lists with classes outside the component of their hub: ``lists`` with ``component`` and ``outside``.

    ``hubs`` has ``value``, ``hub`` and the list's number of ``classes``, ``grouped`` the components so far.
    """
    placed = lists.join(hubs.select("value", "hub", "classes"), "value").join(
        grouped.withColumnRenamed("node", "class"), "class", "left"
    ).join(grouped.toDF("hub", "hub_component"), "hub", "left").select(
        *lists.columns, "classes", F.coalesce("component", "class").alias("component"),
        F.coalesce("hub_component", "hub").alias("hub_component"),
    ).withColumn("outside", F.col("component") != F.col("hub_component"))
    counted = placed.groupBy("value").agg(
        F.count_if("outside").alias("outsiders"), F.sum("n").alias("held"),
        F.sum(F.when(F.col("outside"), F.col("n"))).alias("held_outside"),
    ).where("outsiders > 0")
    return stored(placed.join(stored(counted, "lists-apart"), "value"), "classes-apart")


def long_lists(apart: DataFrame) -> DataFrame:
    def blocks(members: str, held: str) -> Column:
        return F.greatest(F.ceil(F.col(members) / BLOCK), F.ceil(F.col(held) / BLOCK_SHINGLES))

    return apart.where(F.col("classes") > SHORT_LIST).withColumns({
        "blocks": blocks("classes", "held"), "outside_blocks": blocks("outsiders", "held_outside"),
    })


def links_in_blocks(apart: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between the outsiders of long lists and the whole lists, thinned to what connects.

    ``apart`` has ``value``, ``class``, ``component``, ``outside`` and the list's number of ``blocks`` and
    ``outside_blocks``, ``sets`` the ``shingles`` of every ``class``.  Each task compares a block of
    outsiders with a block of the list.
    """

    def linked(table: pa.Table) -> pa.Table:
        outside = table["queried"].to_numpy()
        low, high = np.flatnonzero(outside), np.flatnonzero(~outside)
        keys, ends = table["class"].to_pylist(), ([], [])
        if len(low) and len(high):
            sets = arrays(table["shingles"].combine_chunks())
            sizes = np.array([len(s) for s in sets], np.float64)
            common = common_counts(sets, low, high)
            close = common >= threshold * (sizes[low][:, None] + sizes[high] - common) - 1e-6
            # Spread the smallest row number over links; rows that take another's are linked to it.
            root, old = np.arange(len(keys)), None
            while old is None or (root != old).any():
                old = root.copy()
                root[low] = np.minimum(root[low], np.where(close, root[high], len(keys)).min(1))
                root[high] = np.minimum(root[high], np.where(close, root[low][:, None], len(keys)).min(0))
            moved = np.flatnonzero(root != np.arange(len(keys)))
            ends = [keys[i] for i in moved], [keys[i] for i in root[moved]]
        return pa.table({name: pa.array(end, table["class"].type) for name, end in zip("ab", ends, strict=True)})

    draw = F.xxhash64("class")
    queries = apart.where("outside").select(
        "value", "class", F.lit(True).alias("queried"), F.pmod(draw, F.col("outside_blocks")).alias("row"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("column"),
    )
    members = apart.select(
        "value", "class", F.lit(False).alias("queried"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("outside_blocks") - 1)).alias("row"),
        F.pmod(draw, F.col("blocks")).alias("column"),
    )
    dealt = queries.unionByName(members).join(sets, "class")
    kind = dict(sets.dtypes)["class"]
    return dealt.groupBy("value", "row", "column").applyInArrow(linked, f"a {kind}, b {kind}")


def ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def grouped_documents(docs: DataFrame, words_per_shingle: int, threshold: float) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component``, the group, of every row of ``docs``."""
    documents = stored(sketched(docs, words_per_shingle), "sketches")
    first = F.min_by(F.struct("doc_id", "text_key", F.col("n_shingles").alias("n"), "sketch"), F.struct("doc_id", "text_key"))
    classes = stored(
        documents.where("n_shingles > 0").groupBy("class").agg(first.alias("first")).select("class", "first.*"), "classes"
    )
    lists = stored(listed_values(classes, threshold), "lists")
    hubs = stored(
        lists.groupBy("value").agg(
            F.max(F.struct("typical", "class", "n")).alias("hub"), F.count("*").alias("classes")
        ).where("classes > 1").select("value", "classes", F.col("hub.class").alias("hub"), F.col("hub.n").alias("n_b")),
        "list-hubs",
    )
    in_lists = lists.withColumnRenamed("n", "n_a")
    near_hub = in_lists.join(hubs, "value").where(F.col("class") != F.col("hub")).where(sizes_allow(threshold))
    hub_pairs = stored(
        likely_pairs(near_hub.select(*ordered("class", "hub")).distinct(), classes, threshold), "hub-pairs"
    )
    with passing_tables(docs.sparkSession):  # the texts are not needed again
        texts = class_texts(docs, classes, hub_pairs)
        hub_links = stored(similar_pairs(hub_pairs, texts, words_per_shingle, threshold), "hub-links", keep=True)
    grouped = connected_components(hub_links)

    # What the hubs left apart: classes outside the component of their list's hub.
    apart = classes_apart(lists.select("value", "class", "n"), hubs, grouped)
    short = apart.where(F.col("classes") <= SHORT_LIST).select("value", "class", "n", "component")
    sides = [short.toDF("value", f"class_{x}", f"n_{x}", f"component_{x}") for x in "ab"]
    across = sides[0].join(sides[1], "value").where("class_a < class_b and component_a <> component_b")
    rest = across.where(sizes_allow(threshold)).select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()
    rest = stored(rest.join(hub_pairs, ["a", "b"], "left_anti"), "rest-candidates")
    rest_classes = thinned(classes, ["class"], rest.select(F.explode(F.array("a", "b")).alias("class")), ["class"])
    rest_pairs = stored(likely_pairs(rest, rest_classes, threshold), "rest-pairs")
    rest_links = similar_pairs(rest_pairs, class_texts(docs, classes, rest_pairs), words_per_shingle, threshold)
    long = long_lists(apart)
    long_texts = class_texts(docs, classes, long.select(F.col("class").alias("a"), F.col("class").alias("b")))
    block_links = links_in_blocks(long, stored(shingle_sets(long_texts, words_per_shingle), "list-sets"), threshold)
    grouped = connected_components(hub_links.unionByName(rest_links).unionByName(block_links))

    return documents.drop("sketch").join(grouped.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "class").alias("component")
    )


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked at a Jaccard similarity of at least ``threshold``; ``component_id`` is the
    smallest doc_id reachable over links and ``kept`` marks the document that bears it.  Texts that
    are null or have no word are linked with nothing.  Rows that repeat a doc_id keep their own rows;
    rows without one are kept unless a document with an id is in their group.
    """
    named = grouped_documents(docs, words_per_shingle, threshold)
    smallest = stored(
        named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest-ids"
    )
    labelled = named.join(smallest, "component", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def documents_without_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all ``documents`` that share 85% of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words_per_shingle=3, threshold=0.85)


def one_of_each_group(docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without near copies: exactly one row of each group stays.

    It is the one with the smallest doc_id, rows without an id last.  Rows are told apart by id and
    text, so a text that shares its id with a copy stays, and of equal rows one does.  Texts that are
    null or have no word are in no group and all stay.
    """
    row = ["doc_id", "text_key"]
    with passing_tables(docs.sparkSession):  # only the verdicts are needed later
        members = stored(grouped_documents(docs, words_per_shingle, threshold).where("n_shingles > 0"), "group-rows")
        rows = members.groupBy("component", *row).agg(F.count("*").alias("times"))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *row)).alias("first")
        firsts = stored(rows.groupBy("component").agg(first), "group-firsts")
        is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
        verdicts = rows.join(firsts, "component").withColumn("is_first", is_first).where("not is_first or times > 1")
        verdicts = stored(verdicts.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "is_first"), "copies", keep=True)

    own = [F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_key")]
    whole = docs.select(F.struct("*").alias("document"), *own)
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key"))
    repeated = verdicts.where("is_first")
    one_each = thinned(whole, ["own_id", "own_key"], repeated, ["id", "key"]).join(repeated, same, "left_semi")
    # Only texts that may have a verdict are shuffled to look for it.
    keys = ["own_id", "own_key"], verdicts, ["id", "key"]
    alone = surely_absent(whole, *keys).unionByName(thinned(whole, *keys).join(verdicts, same, "left_anti"))
    return alone.unionByName(one_each.dropDuplicates(["own_id", "own_key"])).select("document.*")
