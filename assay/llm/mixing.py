"""Mix document sources to target weights by Pareto order sampling.

A source whose target is above its own size is repeated: every document gets the whole copies its
source can afford, and the rest of the target is a sample without replacement.  Pareto sampling
ranks documents by the odds of a uniform draw over their inclusion odds and takes the lowest ranks;
here the sample's fixed size is counted in words, so each source meets its target to within a small
document.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.store import stored
from assay.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Each refinement of a source's cut splits the interval of ranks it lies in into this many parts.
PARTS = 1024
#: After three refinements a part holds a billionth of a source's documents.
REFINEMENTS = 3


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform_draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A repeatable draw strictly between 0 and 1 from a document's id and text."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(2**52))


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources of ``sizes``, by code point with null last, ``weights`` in turn.

    The ranking window holds one row per source, never documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(cycle, F.pmod(rank, F.lit(len(weights)))))


def share_out(weighted: DataFrame, total_share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the total shared by weight, no source above ``max_repeats`` times its size.

    Sources are looked at by how early they hit their ceiling.  The level (words per unit of weight)
    left after the earlier ones are held at their ceilings is largest at the final solution.
    """
    by_ceiling = Window.orderBy("ceiling_level", F.col("source").asc_nulls_last())
    earlier = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    capped = weighted.withColumn("ceiling", F.col("source_size") * float(max_repeats)).withColumn(
        "ceiling_level", F.col("ceiling") / F.col("weight")
    )
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(
        F.sum("ceiling").over(earlier), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = capped.withColumn("level_here", left / weight_left)
    level = F.max("level_here").over(everything)
    return levelled.select(
        "source", "source_size", F.least("ceiling", level * F.col("weight")).alias("target")
    )


def sampling_plan(
    ranked: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    total_share: float = 1.0,
    max_repeats: int = 3,
) -> DataFrame:
    """One row per source: what decides how often each of its documents is taken.

    ``ranked`` has a row per document with ``source``, ``size`` and ``draw``.  The result has
    ``source``, ``source_size``, ``target``, ``copies`` (whole copies of every document), ``odds``
    (inclusion odds of the sampled rest), ``cut`` (documents ranked below it get one copy more) and
    ``extra`` (the draw of one more document that fills the last gap, or null).  A cut is found by
    refining a histogram of words over ranks, so no task sorts a source.
    """
    sizes = ranked.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    targets = share_out(cycled_weights(stored(sizes, "source-sizes"), weights), total_share, max_repeats)
    fraction = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(fraction + 1e-12).cast("long")
    inclusion = F.greatest(fraction - copies, F.lit(0.0))
    plan = stored(
        targets.withColumns({
            "copies": copies,
            "odds": inclusion / (1 - inclusion),
            "missing": F.greatest(F.col("target") - copies * F.col("source_size"), F.lit(0.0)),
            "cut": F.lit(0.0),
        }),
        "source-targets",
    )
    width = 1.0
    for _ in range(REFINEMENTS):
        step = width / PARTS
        inside = with_plan(ranked, plan).where(
            (F.col("rank") >= F.col("cut")) & (F.col("rank") < F.col("cut") + width)
        )
        part = F.floor((F.col("rank") - F.col("cut")) / step)
        words = inside.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("part")
        reached = words.withColumn("reached", F.sum("words").over(upto))
        # The last part that still fits whole, and the words up to its end.
        fitting = (
            reached.join(plan.select(F.col("source").alias("s"), "missing"), F.col("source").eqNullSafe(F.col("s")))
            .groupBy("s")
            .agg(
                F.max(F.when(F.col("reached") <= F.col("missing"), F.col("reached"))).alias("filled"),
                F.min(F.when(F.col("reached") > F.col("missing"), F.col("part"))).alias("stop"),
            )
        )
        moved = F.when(F.col("stop").isNotNull(), F.col("cut") + F.col("stop") * step).otherwise(
            F.when(F.col("filled").isNotNull(), F.col("cut") + width).otherwise(F.col("cut"))
        )
        plan = stored(
            plan.join(fitting, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "copies", "odds",
                (F.col("missing") - F.coalesce("filled", F.lit(0))).alias("missing"), moved.alias("cut"),
            ),
            "source-cuts",
        )
        width = step
    beyond = with_plan(ranked, plan).where((F.col("rank") >= F.col("cut")) & (F.col("size") > 0))
    gap = F.abs(F.col("size") - F.col("missing"))
    extra = (
        beyond.where((gap < F.col("missing")) & (F.col("odds") > 0))
        .groupBy(F.col("source").alias("s"))
        .agg(F.min_by("draw", F.struct(gap, F.col("draw"))).alias("extra"))
    )
    filled = plan.join(extra, F.col("source").eqNullSafe(F.col("s")), "left")
    return stored(filled.drop("s", "missing"), "source-plan")


def with_plan(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Join documents to their source's plan and add ``rank``, the Pareto rank mapped into (0, 1).

    The plan has one row per source, so Spark broadcasts it when it is small and otherwise joins by
    source, splitting large ones.
    """
    held = plan.withColumnRenamed("source", "plan_source")
    draw_odds = F.col("draw") / (1 - F.col("draw"))
    ratio = draw_odds / F.greatest(F.col("odds"), F.lit(1e-300))
    return ranked.join(held, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source").withColumn(
        "rank", F.when(ratio > 1e15, F.lit(1.0 - 2.0**-50)).otherwise(ratio / (1 + ratio))
    )


def times_taken() -> Column:
    """How often a row of :func:`with_plan` is in the mix."""
    sampled = (F.col("rank") < F.col("cut")) | F.col("draw").eqNullSafe(F.col("extra"))
    return F.col("copies") + ((F.col("odds") > 0) & sampled).cast("long")


def ranked_documents(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        uniform_draw(F.col("doc_id"), F.col("text"), seed).alias("draw"),
    )


def mix_report(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """Per document: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and ``taken``.

    ``taken`` counts the words the mix takes from the document, repeats included; it is at most
    ``max_repeats`` times its size.  Null and empty texts have size 0 and take 0 words; a null source
    is a source of its own.  Rows equal in id and text draw the same rank and are taken alike.  An
    empty table gives an empty result.
    """
    ranked = stored(ranked_documents(docs, seed), "ranked-documents")
    mixed = with_plan(ranked, sampling_plan(ranked, **shares))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken")
    )


def mix_documents(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns only.

    Documents without a word carry no weight in a mix and are kept once.
    """
    plan = sampling_plan(stored(ranked_documents(docs, seed), "ranked-documents"), **shares)
    whole = docs.select(
        F.struct("*").alias("document"), "source",
        F.when(F.coalesce(F.col("text").rlike(WORD), F.lit(False)), F.lit(1)).otherwise(0).alias("size"),
        uniform_draw(F.col("doc_id"), F.col("text"), seed).alias("draw"),
    )
    times = F.when(F.col("size") > 0, times_taken()).otherwise(F.lit(1))
    copies = F.explode(F.array_repeat(F.lit(0), times.cast("int")))
    return with_plan(whole, plan).select("document", copies).select("document.*")


def documents_mixed_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all of ``documents`` over sources weighted 1, 2, 3 in turn, up to three repeats."""
    return mix_report(read_table(spark, data_dir, "documents"))
