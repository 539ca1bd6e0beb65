"""Streaming ingestion, running counts and stream scoring."""

from verdant.streaming.jobs import (
    compact_site_counts,
    current_site_counts,
    ingest_uploads,
    read_uploads,
    score_uploads,
    site_daily_counts,
)

__all__ = [
    "compact_site_counts",
    "current_site_counts",
    "ingest_uploads",
    "read_uploads",
    "score_uploads",
    "site_daily_counts",
]
