"""Groups of nodes that links join, directly or through others."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.session import scratch_path
from assay.sources import replace_table


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group_id``, the smallest node of its group, for every node that has a link to another.

    ``links`` has two columns of one type; order, repeats, nulls and links of a node to itself change nothing.
    Two steps alternate until no link changes: a node's larger neighbours are linked to its smallest neighbour,
    then its smaller ones are.  Groups become stars around their smallest node in few turns, however long their
    chains are.  A node with very many links is only summarised by a minimum, never gathered.  Every turn is stored
    in shared scratch space, so a lost executor costs a re-read.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "connected", uuid4().hex)
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    stars = replace_table(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") > F.col("to"))).distinct(), f"{folder}/0")
    turn, before = 0, None
    while (state := _fingerprint(stars)) != before:
        before, turn = state, turn + 1
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("m")).select("node", F.least("node", "m").alias("least"))
        # Each link says of its larger end what the smallest neighbour of the smaller end is.
        larger = stars.join(least.withColumnRenamed("node", "to"), "to").select("node", F.col("least").alias("to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        stars = replace_table(smaller.where(F.col("node") > F.col("to")).distinct(), f"{folder}/{turn}")
    return stars.select("node", F.col("to").alias("group_id"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
