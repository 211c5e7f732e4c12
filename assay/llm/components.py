"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.store import passing_tables, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``).

    Every round each node points at its smallest neighbour, pointers are followed three steps, and the
    graph shrinks to links between the nodes pointed at.  Chains shrink fourfold or more a round, and
    a node with very many neighbours is only ever summarised by map-side minimums.
    """
    with passing_tables(links.sparkSession):
        return stored(_components(links), "components", keep=True)


def _components(links: DataFrame) -> DataFrame:
    links, members = stored(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        roots = stored(first.select("node", F.least("node", "b").alias("root")), "roots")
        for _ in range(2):
            upper = roots.select(F.col("node").alias("root"), F.col("root").alias("upper"))
            roots = stored(roots.join(upper, "root").select("node", F.col("upper").alias("root")), "roots")
        if members is None:
            members = roots.withColumnRenamed("root", "component")
        else:
            moved = roots.withColumnRenamed("node", "component")
            members = stored(
                members.join(moved, "component", "left").select(
                    "node", F.coalesce("root", "component").alias("component")
                ),
                "members",
            )
        ends = links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
        shrunk = ends.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
        links = stored(shrunk.where("a <> b").distinct(), "links")
    return links.toDF("node", "component") if members is None else members
