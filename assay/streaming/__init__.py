"""Incremental jobs driven by Structured Streaming."""

from assay.streaming.snapshot_upsert import (
    current_snapshot,
    merge_latest,
    start_snapshot_upsert,
)

__all__ = ["current_snapshot", "merge_latest", "start_snapshot_upsert"]
