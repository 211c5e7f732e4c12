"""Find near-duplicate embedding vectors by sorted projection passes.

In each pass vectors are sorted by the bits of random hyperplane hashes, one after the other, so close
vectors tend to stand close; every vector is compared with its neighbours in the sorted order.  Pairs
from all passes unite into components.  Links are then counted exactly inside each component, block by
block, so a large group of close vectors loses none to the width of a window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.components import connected_components
from assay.llm.store import stored
from assay.sources import read_table

WINDOW = 256
BLOCK = 2048
BITS = 62
#: Vectors of a label that show how hash bits split it.
SAMPLE = 4096
#: Share of pairs just at the threshold that all passes together may miss.
MISSED = 0.01


def hash_codes(units: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return (units @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def passes_needed(units: np.ndarray, count: int, threshold: float, trials: int = 512) -> int:
    """Passes after which a pair at the threshold has shared a window, but for :data:`MISSED`.

    ``units`` are a sample of ``count`` vectors.  Some of them get a made partner at the threshold.  Trial
    hashes show in how many leading bits the two agree and how many vectors agree in these bits too, which
    takes more bits where vectors have a common direction and bits split them unevenly.
    """
    rng = np.random.default_rng(7)
    near = (units[:200] @ units.T >= threshold).sum(1) - 1
    probes = units[:200][near * count <= WINDOW * len(units)]  # larger groups of close vectors are chained
    if count <= WINDOW or not len(probes) or units.shape[1] < 2:
        return 2
    aside = rng.standard_normal(probes.shape)
    aside -= (aside * probes).sum(1, keepdims=True) * probes
    partners = threshold * probes + math.sqrt(1 - threshold**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    together = np.zeros(len(probes))
    for _ in range(trials):
        planes = rng.standard_normal((units.shape[1], BITS))
        codes, own = np.sort(hash_codes(units, planes)), hash_codes(probes, planes)
        differing = np.frexp((own ^ hash_codes(partners, planes)).astype(np.float64))[1].astype(np.int64)
        low = own >> differing << differing
        seen = np.searchsorted(codes, low + (1 << differing) - 1, "right") - np.searchsorted(codes, low) - 1
        # A sample does not show small groups; there the split of each bit tells their size.
        ones = (units @ planes > 0).mean(0)
        sides = np.where(probes @ planes > 0, ones, 1 - ones).cumprod(1)
        split = np.concatenate([np.ones((len(probes), 1)), sides], 1)[np.arange(len(probes)), BITS - differing]
        together += count * np.maximum(seen / len(units), split) <= WINDOW
    chance, passes = np.maximum(together, 0.5) / trials, 2
    while ((1 - chance) ** passes).mean() > MISSED:
        passes += 1
    return passes


def passes_by_label(usable: DataFrame, threshold: float) -> DataFrame:
    """``of_label``, ``of_size`` and ``passes`` of all labels that are larger than a window."""

    def measured(table: pa.Table) -> pa.Table:
        units = unit_vectors(table["embedding"].combine_chunks())
        passes = passes_needed(units, table["count"][0].as_py(), threshold)
        return table.slice(0, 1).select(["of_label", "of_size"]).append_column("passes", pa.array([passes], pa.int32()))

    large = usable.groupBy(F.col("label").alias("of_label"), F.col("size").alias("of_size")).count().where(F.col("count") > WINDOW)
    large = stored(large, "large-labels")
    same = (F.col("label") == F.col("of_label")) & (F.col("size") == F.col("of_size"))
    picked = F.pmod(F.xxhash64("key"), F.ceil(F.col("count") / SAMPLE)) == 0
    sample = usable.join(large, same).where(picked).select("of_label", "of_size", "count", "embedding")
    schema = f"of_label {dict(usable.dtypes)['label']}, of_size int, passes int"
    return stored(sample.groupBy("of_label", "of_size").applyInArrow(measured, schema), "label-passes")


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows scaled to length 1 in double precision; all rows have the same size."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # first, so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct comparable rows: ``key``, ``vec_id``, ``label``, ``size``, ``embedding``, ``times``."""
    values = F.col("embedding")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists(values, lambda x: x != 0))
    return usable.groupBy("key").agg(
        F.first("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first(F.size(values)).alias("size"),
        F.first(values).alias("embedding"), F.count("*").alias("times"),
    )


def sorted_passes(usable: DataFrame, seed: int) -> DataFrame:
    """Every vector once for each of its ``passes``, sorted by pass, label, size and hash bits."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                units, wanted = unit_vectors(rows["embedding"]), rows["passes"].to_numpy()
                for number in range(wanted.max()):
                    if wanted.min() <= number:
                        more = wanted > number
                        rows, units, wanted = rows.filter(pa.array(more)), units[more], wanted[more]
                    planes = np.random.default_rng([seed, number, int(size)]).standard_normal((int(size), BITS))
                    code = hash_codes(units, planes)
                    columns = [pa.array(np.full(len(code), number, np.int32)), rows["label"], rows["size"], pa.array(code)]
                    yield pa.RecordBatch.from_arrays([*columns, rows["key"], rows["embedding"]], names)

    names = ["pass", "label", "size", "code", "key", "embedding"]
    kinds = dict(usable.dtypes)
    schema = f"pass int, label {kinds['label']}, size int, code long, key binary, embedding {kinds['embedding']}"
    order = names[:5]
    return usable.mapInArrow(coded, schema).repartitionByRange(*order).sortWithinPartitions(*order)


def neighbour_links(rows: pa.Table, threshold: float) -> pa.Table:
    """Links between ``rows`` of equal pass, label and size, thinned to what keeps them connected."""
    group = list(zip(*(rows[c].to_pylist() for c in ("pass", "label", "size")), strict=True))
    keys, ends = rows["key"].to_pylist(), ([], [])
    for g in dict.fromkeys(group):
        held = np.array([i for i, x in enumerate(group) if x == g])
        units = unit_vectors(rows["embedding"].take(pa.array(held)).combine_chunks())
        close = units @ units.T >= threshold
        root, old = np.arange(len(held)), None
        while old is None or (root != old).any():  # spread the smallest row number over links
            old, root = root, np.where(close, root, len(held)).min(1)
            root = np.minimum(root, old)
        for end, side in zip(ends, (held, held[root]), strict=True):
            end += [keys[i] for i in side[root != np.arange(len(held))]]
    return pa.table({name: pa.array(end, pa.binary()) for name, end in zip("ab", ends, strict=True)})


def window_links(passes: DataFrame, threshold: float) -> DataFrame:
    """Links between neighbours, also where one partition ends and the next begins."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def border(rows: pa.Table, number: int) -> list[pa.RecordBatch]:
            whole = {"a": pa.nulls(len(rows), pa.binary()), "b": pa.nulls(len(rows), pa.binary())}
            whole |= {"border": pa.array(np.full(len(rows), number, np.int32))} | {c: rows[c] for c in names}
            return pa.table(whole).to_batches()

        first = before = None
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW):
                here = pa.Table.from_batches([batch.slice(start, WINDOW)])
                both = pa.concat_tables([before, here]) if before else here
                before = both.slice(max(0, len(both) - WINDOW))
                if first is None or len(first) < WINDOW:
                    first = both.slice(0, WINDOW)
                links = neighbour_links(both, threshold)
                if len(links):
                    empty = {c: pa.nulls(len(links), both.schema.field(c).type) for c in names}
                    yield from pa.table({"a": links["a"], "b": links["b"], "border": pa.nulls(len(links), pa.int32())} | empty).to_batches()
        if before:
            number = TaskContext.get().partitionId()
            yield from [*border(first, number), *border(before, number + 1)]

    names = passes.columns
    schema = ", ".join(["a binary, b binary, border int", *(f"`{name}` {kind}" for name, kind in passes.dtypes)])
    found = stored(passes.mapInArrow(linked, schema), "window-links")
    borders = found.where("border is not null").groupBy("border")
    across = borders.applyInArrow(lambda rows: neighbour_links(rows, threshold), "a binary, b binary")
    return found.where("border is null").select("a", "b").unionByName(across)


def counted_links(members: DataFrame, threshold: float) -> DataFrame:
    """Exact number of links of every member of a component, by pairs of blocks of bounded size."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(stored(sizes, "component-blocks"), "component").withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks"))
    )
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def counts(table: pa.Table) -> pa.Table:
        units = unit_vectors(table["embedding"].combine_chunks())
        times, own = table["times"].to_numpy(), table["block"].to_numpy()
        low, high = own == own.min(), own == own.max()
        n = np.zeros(len(own), np.int64)
        n[low] = (units[low] @ units[high].T >= threshold) @ times[high]
        if own.min() < own.max():
            n[high] = (units[high] @ units[low].T >= threshold) @ times[low]
        elif table["single"][0].as_py():
            n -= 1  # itself
        else:
            n[:] = 0  # the other block has no rows
        return pa.table({"key": table["key"], "n": n})

    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    dealt_out = paired.select("component", *pair, "block", "key", "embedding", "times", (F.col("block") == F.col("other")).alias("single"))
    each = dealt_out.groupBy("component", "low", "high").applyInArrow(counts, "key binary, n long")
    return each.groupBy("key").agg(F.sum("n").alias("n_links"))


def near_vector_groups(vectors: DataFrame, threshold: float = 0.93, passes: int | None = None, seed: int = 5) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label and size are linked when their cosine, in double precision, is at least
    ``threshold``.  ``component_id`` is the smallest vec_id reachable.  Vectors that are null, zero or
    hold a null or non-finite value, and those without a label, have no links.  A row that occurs
    several times is linked with its repetitions.  ``passes`` is measured for each label if not set.
    """
    both_hashes = [F.hex(F.xxhash64(F.lit(i), "vec_id", "label", "embedding")) for i in (0, 1)]
    keyed = vectors.select("vec_id", "label", "embedding", F.unhex(F.concat(*[F.lpad(h, 16, "0") for h in both_hashes])).alias("key"))
    usable = stored(usable_vectors(keyed), "vectors")
    if passes is None:
        same = (F.col("label") == F.col("of_label")) & (F.col("size") == F.col("of_size"))
        dealt = usable.join(passes_by_label(usable, threshold), same, "left").withColumn("passes", F.coalesce("passes", F.lit(2)))
    else:
        dealt = usable.withColumn("passes", F.lit(passes))
    groups = connected_components(window_links(sorted_passes(dealt, seed), threshold))
    repeated = usable.where("times > 1").select(F.col("key").alias("node"), F.col("key").alias("component"))
    groups = groups.unionByName(repeated.join(groups, "node", "left_anti")).withColumnRenamed("node", "key")
    members = stored(usable.join(groups, "key"), "linked-vectors")
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = stored(
        members.select("key", "component").join(counted_links(members, threshold), "key").join(smallest, "component"),
        "vector-links",
    ).select("key", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embeddings_without_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all ``embeddings`` of equal label at a cosine of at least 0.93."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))
