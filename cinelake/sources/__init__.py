"""Readers for the title feeds: tab-separated files, Parquet tables and landed lines."""

from cinelake.sources.feeds import (
    Feeds, load_feed_tables, read_table, scan_optional, scan_tsv,
)

__all__ = ["Feeds", "load_feed_tables", "read_table", "scan_optional", "scan_tsv"]
