"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_ids(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``labelled``, whose ``doc_id`` is unique; all of them if there are fewer.

    A hash of the id decides, so reruns pick the same rows.  The result is small enough to broadcast,
    which brings labels to the texts without shuffling any text.
    """
    share = most / max(labelled.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 12) / float(2**52)
    return labelled.where(draw < share)
