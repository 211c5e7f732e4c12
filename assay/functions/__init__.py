"""Column expressions shared by the operators."""

from assay.functions.scalar import (
    MAX_DATE,
    bounded_text,
    day_of,
    day_start,
    days_before,
    first_non_null,
    null_safe_equal,
    on_day,
    on_or_after_day,
    order_asc,
    order_desc,
    text_of,
    ts_literal,
)

__all__ = [
    "MAX_DATE",
    "bounded_text",
    "day_of",
    "day_start",
    "days_before",
    "first_non_null",
    "null_safe_equal",
    "on_day",
    "on_or_after_day",
    "order_asc",
    "order_desc",
    "text_of",
    "ts_literal",
]
