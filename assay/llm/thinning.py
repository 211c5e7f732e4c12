"""Drop rows that a join can't match before it shuffles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the table of bits: at most CELLS / 64 rows of two longs, whatever the input's size.
CELLS = 1 << 24


def _set_bits(keys: Sequence[str], wanted: DataFrame, wanted_keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """A small table with one bit for each wanted key, and whether a row's ``keys`` hit a bit that is set."""
    cell = [F.pmod(F.xxhash64(*names), F.lit(CELLS)) for names in (keys, wanted_keys)]
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_cell").bitwiseAND(63).cast("int"))
    bits = wanted.select(cell[1].alias("_cell")).groupBy(F.shiftright("_cell", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    is_set = F.getbit("_bits", cell[0].bitwiseAND(63).cast("int")) == 1
    return F.broadcast(bits), (F.shiftright(cell[0], 6) == F.col("_word")) & is_set


def thinned(df: DataFrame, keys: Sequence[str], wanted: DataFrame, wanted_keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` may be in ``wanted``: all that are, and few others.

    Every wanted key sets one bit of a small broadcast table, so wide rows without a match mostly stay
    where they are.  A join must follow.  The more keys are wanted the less this saves, never the
    fewer rows that match.  ``keys`` and ``wanted_keys`` must have the same types.
    """
    return df.join(*_set_bits(keys, wanted, wanted_keys), "left_semi")


def surely_absent(df: DataFrame, keys: Sequence[str], wanted: DataFrame, wanted_keys: Sequence[str]) -> DataFrame:
    """The other rows: those that :func:`thinned` leaves out, none of which has its ``keys`` in ``wanted``."""
    return df.join(*_set_bits(keys, wanted, wanted_keys), "left_anti")
