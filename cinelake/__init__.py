"""cinelake: a Spark-native batch lakehouse for a film and television catalogue.

Raw tab-separated title feeds (bronze) are cleaned, joined and written as a
year-partitioned Parquet dataset (silver), then typed, key-checked and
published as the gold title table. Analytics, data-quality reports, change-feed
history and streaming ingestion are built on the same DataFrame operators.
"""

__version__ = "0.1.0"
