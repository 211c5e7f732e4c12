"""Staging operators: watermarks, cutoffs, first- and last-load snapshots, effective dating.

Staging tables hold one row per load of a source record: a business version date and a load
time.  A snapshot keeps, per key, the first or the last load on or after a cutoff day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions import MAX_DATE, on_day, on_or_after_day, ts_literal
from assay.operators.rows import first_rows_per_key

DEFAULT_WATERMARK = dt.datetime(2011, 1, 1)


def read_watermark(
    control: DataFrame,
    job: str,
    zone: str,
    default: dt.datetime = DEFAULT_WATERMARK,
    job_col: str = "stored_ProcedureName",
    zone_col: str = "Zone",
    time_col: str = "Extract_EndTime",
    out: str = "last_extract_end_time",
) -> DataFrame:
    """One row: the latest extract end time recorded for ``job`` and ``zone``, else ``default``.

    Names compare exactly.  Several matching rows resolve to their maximum and null times are
    ignored.  A global aggregate always yields exactly one row, even over no matching rows.
    """
    matching = control.where((F.col(job_col) == job) & (F.col(zone_col) == zone))
    return matching.agg(F.coalesce(F.max(time_col), ts_literal(default)).alias(out))


def since_cutoff(df: DataFrame, col: str, cutoff: dt.date | str | Column) -> DataFrame:
    """Rows whose ``col`` falls on or after the cutoff day (the date part decides).

    ``cutoff`` is a date, an ISO string or a scalar column such as a watermark subquery.
    """
    return df.where(on_or_after_day(col, cutoff))


def snapshot(
    df: DataFrame,
    keys: list[str],
    load_time: str,
    latest: bool,
    cutoff: dt.date | str | Column | None = None,
    version_col: str = "pol_ver_dt",
    rank_col: str = "rnb",
) -> DataFrame:
    """Per key, the first (``latest=False``) or last loaded row, on or after ``cutoff``.

    The result keeps every source column plus ``rank_col`` (always 1).  Nulls in a key column form
    one group.  Among rows tied on the kept load time the other columns
    decide, so reruns keep the same row.
    """
    rows = df if cutoff is None else since_cutoff(df, version_col, cutoff)
    order = F.col(load_time).desc() if latest else F.col(load_time).asc()
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in (*keys, load_time)]
    return first_rows_per_key(rows, keys, [order, *rest], rank_col=rank_col)


def any_row_per_key(
    df: DataFrame, keys: list[str], rank_col: str = "rnb"
) -> DataFrame:
    """One row per key, chosen in no particular order (``ROW_NUMBER() OVER (PARTITION BY keys)``).

    Spark needs an order for a ranking window; the remaining columns serve, which makes the pick
    repeatable.
    """
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return first_rows_per_key(df, keys, rest, rank_col=rank_col)


def current_records(df: DataFrame, expiry: str, sentinel: dt.date = MAX_DATE) -> DataFrame:
    """Rows of an effective-dated table that are still open: expiry on the sentinel day."""
    return df.where(on_day(expiry, sentinel))


def active_flag(expiry: str, sentinel: dt.date = MAX_DATE) -> Column:
    """``'1'`` when the expiry falls on the sentinel day, else ``'0'`` (null expiry included)."""
    return F.when(on_day(expiry, sentinel), F.lit("1")).otherwise(F.lit("0"))


def audit_flags(
    df: DataFrame,
    expiry: str,
    sentinel: dt.date = MAX_DATE,
    active_col: str = "Audit_Is_Active_Record",
    delete_col: str = "Audit_Is_Delete_Record",
) -> DataFrame:
    """Add the active flag derived from ``expiry`` and a delete flag fixed at ``'0'``."""
    return df.withColumns({active_col: active_flag(expiry, sentinel), delete_col: F.lit("0")})


def source_slice(df: DataFrame, source: str, col: str = "Source_System_Code") -> DataFrame:
    """Rows of one source system, compared exactly (``'GIS '`` and ``'gis'`` are not ``'GIS'``)."""
    return df.where(F.col(col) == source)


def loads_after(df: DataFrame, load_time: str, watermark: DataFrame) -> DataFrame:
    """Rows loaded strictly after the one-row, one-column ``watermark``.

    The watermark is a scalar subquery, evaluated once; rows with equal load times are in or out
    together.
    """
    return df.where(F.col(load_time) > watermark.scalar())
