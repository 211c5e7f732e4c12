"""Equi-joins that stay balanced when one key holds a large share of the big side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PARTS = 4096


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key, combined map-side (column ``_rows``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def hot_keys(
    counts: DataFrame, keys: Sequence[str], hot_rows: int, max_parts: int = MAX_PARTS
) -> DataFrame:
    """Keys whose ``_rows`` (summed over any finer keys in ``counts``) exceed ``hot_rows``.

    Each hot key gets ``_parts``, the number of parts of about ``hot_rows`` rows it is split into
    (at most ``max_parts``).  A table of ``n`` rows has at most ``n / hot_rows`` hot keys, which
    bounds what a broadcast of the result costs.
    """
    per_key = counts.groupBy(*keys).agg(F.sum("_rows").alias("_rows"))
    parts = F.least(F.ceil(F.col("_rows") / F.lit(max(hot_rows, 1))), F.lit(max_parts))
    return per_key.where(F.col("_rows") > hot_rows).select(*keys, parts.cast("int").alias("_parts"))


def salted_joins(
    left: DataFrame,
    rights: Sequence[tuple[DataFrame, Sequence[tuple[str, str]], str]],
    spread: Column,
    hot: DataFrame,
    null_parts: int = MAX_PARTS,
) -> DataFrame:
    """A chain of equi-joins of ``left`` on the same left keys, split on hot keys.

    ``rights`` lists ``(right, on, how)``; every ``on`` pairs the same left key columns, in the
    same order, with that right side's columns.  ``hot`` lists the hot keys (in the order of the
    left keys) and their ``_parts``, as :func:`hot_keys` gives them.  Left rows of a hot key are
    split into ``_parts`` parts by ``spread`` (hashed; it should vary within a key and must not
    depend on row order, so a retried task places every row as before), and each right side's rows
    of that key are replicated once per part, so every task joins about the same number of rows
    however large the key.  All joins of the chain share the salt, so they stay co-partitioned and
    the left rows are shuffled once.  Other keys join as usual.  Left rows with a null key part
    match nothing; they are spread over ``null_parts`` parts.  Supported joins are ``inner``,
    ``left``, ``left_semi`` and ``left_anti``: each left row meets every right row of its key in
    its own part, so the split changes no result.
    """
    left_keys = [lk for lk, _ in rights[0][1]]
    for _, on, how in rights:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError("salted joins support inner, left, left_semi and left_anti joins")
        if [lk for lk, _ in on] != left_keys:
            raise ValueError("every join of a salted chain must use the same left keys")
    key_cols = [c for c in hot.columns if c != "_parts"]
    tagged = hot.select(
        *[F.col(c).alias(f"_hot{i}") for i, c in enumerate(key_cols)], F.col("_parts").alias("_hot_parts")
    )

    def flagged(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        cond = None
        for i, k in enumerate(keys):
            term = df[k] == tagged[f"_hot{i}"]
            cond = term if cond is None else cond & term
        return df.join(F.broadcast(tagged), cond, "left")

    any_null = None
    for k in left_keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    parts = F.col("_hot_parts")
    hashed = F.xxhash64(spread)
    salt = (
        F.when(parts.isNotNull(), F.pmod(hashed, parts))
        .when(any_null, F.pmod(hashed, F.lit(null_parts)))
        .otherwise(F.lit(0))
    )
    out = flagged(left, left_keys).select(
        *[left[c] for c in left.columns], salt.cast("int").alias("_salt")
    )
    replicas = F.when(parts.isNotNull(), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.lit(0)))
    for right, on, how in rights:
        rsalted = flagged(right, [rk for _, rk in on]).select(
            *[right[c] for c in right.columns], F.explode(replicas).alias("_rsalt")
        )
        cond = out["_salt"] == rsalted["_rsalt"]
        for lk, rk in on:
            cond = cond & (out[lk] == rsalted[rk])
        kept = [out[c] for c in out.columns]
        extra = [] if how in ("left_semi", "left_anti") else [rsalted[c] for c in right.columns]
        out = out.join(rsalted, cond, how).select(*kept, *extra)
    return out.drop("_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str,
    spread: Column,
    hot: DataFrame,
) -> DataFrame:
    """``left.join(right, left[l] == right[r] for (l, r) in on, how)`` split on hot keys.

    The one-join case of :func:`salted_joins`.
    """
    return salted_joins(left, [(right, on, how)], spread, hot)
