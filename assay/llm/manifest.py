"""Sign a dataset by a tree of digests, with a proof for every record.

Records are leaves, ranked within their group.  Every node is labelled with the interval of leaf ranks it
covers, and with its parent's.  Its ancestors are the nodes whose interval holds it; its siblings are what
is left of the parent's interval without its own.  The groups' roots are leaves of one more tree.

Nodes are packed by a fixed number of levels, so a pack covers a bounded interval whatever the tree's size.
Each leaf is joined with the pack that covers it, and only packs with the packs above, so a record is moved
once for its whole proof, not once for each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.store import stored
from assay.sources import read_table

LEVELS = 6
NODE = "struct<level:int, low:bigint, high:bigint, from:bigint, to:bigint, digest:string>"


def sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 over all ``columns``, each as its number of UTF-8 bytes, a colon and its text; a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return sha256(F.concat(*fields))


def leaves_in_order(records: DataFrame, group: Column, order: list[str], digest: str) -> DataFrame:
    """``record``, its ``digest``, its ``tree``, the ``size`` of that tree and its rank, ``low``, in it.

    Ranks come from a distributed sort and one count for each tree and partition.  A null group comes first.
    """
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    whole = stored(records.select(F.struct("*").alias("record"), tree.alias("tree"), F.col(digest).alias("digest")), "leaves")
    sort = ["tree", *(f"record.{c}" for c in order), "digest"]
    placed = stored(whole.orderBy(*sort).withColumn("place", F.monotonically_increasing_id()), "leaves-in-order")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("offset"),
        F.sum("n").over(of_tree).alias("size"),
    )
    ranked = placed.join(stored(offsets, "leaf-offsets"), ["tree", "part"])
    return ranked.select("record", "tree", "size", (F.col("place") + F.col("offset")).alias("low"), "digest")


def packed(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """The subtrees of :data:`LEVELS` levels above ``nodes``, which are all of one ``level``.

    ``tree``, ``size``, ``pack``, the ``top`` node and the nodes ``below`` it.  A tree that ends within the
    pack has its root as ``top``.
    """

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, belows = [], []
            for size, held in zip(batch["size"].to_pylist(), batch["held"].to_pylist(), strict=True):
                low, digests, below = held[0]["low"], [x["digest"] for x in held], []
                for depth in range(level, level + LEVELS + 1):
                    width = fanout**depth
                    nodes = []
                    for i, digest in enumerate(digests):
                        start = low + i * width
                        parent = start - start % (width * fanout)
                        nodes.append({
                            "level": depth, "low": start, "high": min(start + width, size),
                            "from": parent, "to": min(parent + width * fanout, size), "digest": digest,
                        })
                    if width >= size or depth == level + LEVELS:
                        break
                    below += nodes
                    runs = ("".join(digests[i : i + fanout]) for i in range(0, len(digests), fanout))
                    digests = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
                tops.append(nodes[0])
                belows.append(below)
            kept = [batch[c] for c in ("tree", "size", "pack")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(tops, node), pa.array(belows, pa.list_(node))], names)

    node = pa.struct([("level", pa.int32()), *((c, pa.int64()) for c in ("low", "high", "from", "to")), ("digest", pa.string())])
    names = ["tree", "size", "pack", "top", "below"]
    held = F.sort_array(F.collect_list(F.struct("low", "digest"))).alias("held")
    gathered = nodes.groupBy("tree", "size", pack_of(level, fanout).alias("pack")).agg(held)
    return gathered.mapInArrow(grown, f"tree string, size long, pack long, top {NODE}, below array<{NODE}>")


def pack_of(level: int, fanout: int) -> Column:
    return F.expr(f"low div {fanout ** (level + LEVELS)}L")


def covers(low: Column, high: Column, rank: Column) -> Column:
    return (low <= rank) & (rank < high)


def with_paths(nodes: DataFrame, largest: int, fanout: int, level: int = 0) -> DataFrame:
    """``nodes`` with the ``root`` of their tree and the ``path`` to it.

    A path has one entry for each level: the digests of the siblings ``before`` and ``after`` the node.
    ``largest`` is the size of the largest tree.
    """
    packs = stored(packed(nodes, level, fanout), "tree-packs")
    if fanout ** (level + LEVELS) < largest:
        open_tops = packs.where(F.col("top.high") - F.col("top.low") < F.col("size"))
        above = with_paths(open_tops.select("tree", "size", "top.low", "top.digest"), largest, fanout, level + LEVELS)
        above = above.select("tree", F.expr(f"low div {fanout ** (level + LEVELS)}L").alias("pack"), "root", F.col("path").alias("above"))
        packs = packs.join(above, ["tree", "pack"], "left")
    else:
        packs = packs.withColumns({"root": F.lit(None).cast("string"), "above": F.lit(None).cast("array<struct<before:string,after:string>>")})
    packs = packs.select("tree", "pack", "top", "below", F.coalesce("root", "top.digest").alias("root"), "above")

    rank = F.col("low")
    joined = nodes.withColumn("pack", pack_of(level, fanout)).join(packs, ["tree", "pack"]).where(
        covers(F.col("top.low"), F.col("top.high"), rank)
    )
    siblings = F.filter("below", lambda x: covers(x["from"], x["to"], rank) & ~covers(x["low"], x["high"], rank))

    def beside(depth: Column, chosen) -> Column:
        here = F.filter("siblings", lambda x: (x["level"] == depth) & chosen(x["low"]))
        return F.array_join(F.transform(here, lambda x: x["digest"]), "")

    def step(depth: Column) -> Column:
        return F.struct(beside(depth, lambda low: low < rank).alias("before"), beside(depth, lambda low: low > rank).alias("after"))

    depths = F.filter(F.lit(list(range(level, level + LEVELS))), lambda depth: depth < F.col("top.level"))
    path = F.concat(F.transform(depths, step), F.coalesce("above", F.array()))
    return joined.withColumn("siblings", siblings).select(*nodes.columns, "root", path.alias("path"))


def signed(leaves: DataFrame, fanout: int) -> DataFrame:
    largest = leaves.agg(F.max("size")).first()[0] or 0
    return with_paths(leaves, largest, fanout)


def dataset_manifest(records: DataFrame, digest: str, group: str, order: list[str], fanout: int = 2) -> DataFrame:
    """``records`` with the ``subroot`` of their group, the ``root`` of all and the ``path`` that proves them.

    Leaves are the values of column ``digest``, in the ``order`` of the named columns, nulls first and ties by
    digest, so row order changes nothing.  ``fanout`` consecutive nodes make one of the next level; what is
    left at its end makes one too.  Groups are ordered by their bytes, the null group first.  Repeated rows
    are leaves of their own.  An empty table gives no rows.
    """
    leaves = stored(leaves_in_order(records, F.col(group), order, digest), "ranked-leaves")
    lower = stored(signed(leaves, fanout), "leaf-paths")
    subroots = lower.where("low = 0").select("tree", F.col("root").alias("subroot"))
    upper = signed(stored(leaves_in_order(subroots, F.lit(None), ["tree"], "subroot"), "ranked-subroots"), fanout)
    upper = upper.select("record.*", "root", F.col("path").alias("upper_path"))
    return lower.drop("root").join(stored(upper, "subroot-paths"), "tree").select(
        "record.*", "subroot", "root", F.concat("path", "upper_path").alias("path")
    )


def folded(digest: str, path: str = "path") -> Column:
    """The root that a record's ``digest`` leads to along its ``path``."""
    return F.aggregate(path, F.col(digest), lambda own, step: sha256(F.concat(step["before"], own, step["after"])))


def proof_digest(path: str = "path") -> Column:
    """One digest over all siblings of a ``path``, from the leaf up."""
    return sha256(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def documents_with_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign all ``documents`` by language and check each against the root, one in seven after tampering."""
    docs = read_table(spark, data_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    records = docs.select(
        "doc_id", "lang", record_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        record_digest("doc_id", "source", "lang", n_chars, "text").alias("presented"),
    )
    proved = dataset_manifest(records, "leaf", "lang", ["doc_id"]).withColumn("folded_root", folded("presented"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
