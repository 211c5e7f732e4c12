"""Whiten embedding vectors along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration.  The only work on the vectors are passes
that centre them and multiply their covariance with a narrow block of directions; each task returns one small
partial product.  A polynomial in the covariance, built from such passes by a three-term recurrence, damps
the unwanted end of the spectrum.  QR and Rayleigh-Ritz then rotate the block to the components, until what
the covariance does to each of them differs from a mere scaling by no more than rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.store import stored
from assay.sources import read_table

STEPS_PER_ENTRY, OFFSET = 64, 1_000_000
#: Directions besides the wanted ones; the more, the faster the wanted ones converge.
SPARE = 16
#: Degree of the filter's polynomial.
DEGREE = 8
#: Largest remainder of a component, as a share of the largest variance.
ROUNDING = 1e-14
#: Variances below this share of the largest are rounding, not spread.
LEAST_SHARE = 1e-12


class Fit(NamedTuple):
    """What all vectors share: their number, the sum of each entry and their components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``entries``, the vector in whole steps, of all usable rows.

    Vectors that are null, empty or hold a null or non-finite value are left out.  If vectors differ in
    size, those of the most frequent size are used (of the smallest such size, if there are several).
    """
    values = F.col("embedding")
    finite = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(values, lambda c: F.floor(c.cast("double") * STEPS_PER_ENTRY) + OFFSET)
    usable = stored(vectors.where((F.size(values) > 0) & finite).select("vec_id", steps.alias("entries")), "whole-vectors")
    sizes = usable.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.where(F.size("entries") == (sizes["size"] if sizes else 0))


def deviations(entries: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector's distance from the mean: whole numbers, so nothing is rounded."""
    return entries.flatten().to_numpy(zero_copy_only=False).reshape(len(entries), len(sums)) * n - sums


def covariance_times(fit: DataFrame, n: int, sums: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """One pass: the covariance of ``fit`` times the columns of ``block``, and the covariance's trace."""
    shared = fit.sparkSession.sparkContext.broadcast((sums, block))

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, block = shared.value
        total = np.zeros((len(sums) + 1, block.shape[1]))
        for batch in batches:
            centred = deviations(batch["entries"], n, sums) / n
            total[:-1] += centred.T @ (centred @ block)
            total[-1, 0] += (centred**2).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    parts = fit.select("entries").mapInArrow(product, "place long, value double")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()  # as many as the block has, whatever n is
    total = np.zeros((len(sums) + 1, block.shape[1]))
    total.flat[rows["place"].to_numpy()] = rows["value"].to_numpy()
    return total[:-1] / n, float(total[-1, 0] / n)


def filtered(times, block: np.ndarray, product: np.ndarray, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``, small on the spectrum from 0 to ``cut``.

    ``times`` multiplies with the covariance, ``product`` is that of ``block``, and the polynomial is scaled
    to about 1 at ``top``.
    """
    half = cut / 2
    scale = half / (top - half)
    first, before, now = scale, block, (product - half * block) * scale / half
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (times(now) - half * now) - scale * following * before
        scale = following
    return now


def leading_components(times, size: int, wanted: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors of the covariance with the largest variances, as columns, and these variances."""
    width = min(size, wanted + SPARE)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    best, stalled = np.inf, 0
    while True:
        product = times(block)
        variances, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        top = variances[0]
        if top <= 0:
            return block[:, :0], variances[:0]
        remainder = np.linalg.norm(product - block * variances, axis=0)[:wanted].max() / top
        # Rounding may end progress a little above the limit: twice no better than before is certified too.
        stalled = stalled + 1 if remainder > best / 2 and remainder < 1e3 * ROUNDING else 0
        best = min(best, remainder)
        if remainder <= ROUNDING or stalled == 2:
            kept = variances[:wanted] > LEAST_SHARE * top
            return block[:, :wanted][:, kept], variances[:wanted][kept]
        cut = max(variances[-1], 1e-6 * top)
        block = np.linalg.qr(filtered(times, block, product, cut, top))[0]


def fit_whitening(fit: DataFrame, components: int = 32) -> Fit:
    """Learn from all rows of ``fit`` (``entries``)."""
    entries = fit.select(F.posexplode("entries").alias("place", "entry")).groupBy("place")
    rows = entries.agg(F.count("*").alias("n"), F.sum("entry").alias("total")).orderBy("place").collect()  # one for each entry
    if not rows:
        return Fit(0, np.empty(0, np.int64), np.empty((0, 0)), np.empty(0), 0.0, 0.0)
    n, sums = rows[0]["n"], np.array([r["total"] for r in rows], np.int64)
    found, variances = leading_components(lambda block: covariance_times(fit, n, sums, block)[0], len(sums), components)
    if not len(variances):
        return Fit(n, sums, found, variances, 0.0, 0.0)
    product, trace = covariance_times(fit, n, sums, found)
    scale = np.sqrt(variances)
    whitened = found.T @ product / scale[:, None] / scale  # the covariance of the whitened vectors
    return Fit(n, sums, found, variances, trace, float(np.abs(whitened - np.eye(len(scale))).max()))


def whiten_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row for each usable vector and component: the vector's whitened coordinate.

    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` vectors in all, ``deviation`` (``n`` squared
    times the squared distance from the mean, exact, or null if a long can't hold it), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the whitened
    vectors' covariance is from the identity).  There are at most as many components as directions in which
    vectors differ, so equal vectors or a single one give no rows.  Repeated rows count each time.
    """
    whole = whole_vectors(vectors)
    fit = fit_whitening(whole, components)
    shared = vectors.sparkSession.sparkContext.broadcast(tuple(fit))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = Fit(*shared.value)
        k = len(fit.variances)
        for batch in batches:
            for start in range(0, batch.num_rows if k else 0, 1024):
                rows = batch.slice(start, 1024)
                apart = deviations(rows["entries"], fit.n, fit.sums)
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((apart**2).sum(1), mask=~fits)
                count, each = rows.num_rows, np.repeat(np.arange(rows.num_rows), k)
                yield pa.RecordBatch.from_arrays([
                    rows["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                    pa.array(np.full(count * k, fit.n)), deviation.take(pa.array(each)),
                    pa.array((apart / fit.n @ fit.components / np.sqrt(fit.variances)).ravel()),
                    pa.array(np.tile(fit.variances / fit.trace, count)), pa.array(np.full(count * k, fit.identity_error)),
                ], names)

    schema = (
        f"vec_id {dict(vectors.dtypes)['vec_id']}, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    return whole.mapInArrow(whitened, schema)


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all ``embeddings`` along their first 32 components."""
    return whiten_vectors(read_table(spark, data_dir, "embeddings"))
