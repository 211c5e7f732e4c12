"""Reading input tables and storing results."""

from assay.sources.tables import (
    append_rows,
    read_table,
    replace_table,
    rewrite_table,
    write_bucketed,
)

__all__ = ["append_rows", "read_table", "replace_table", "rewrite_table", "write_bucketed"]
