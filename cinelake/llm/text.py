"""Helpers shared by the text operators: table access, word caches, stage results."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans.tables import work_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(frame: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it from there.

    Later steps then neither recompute it nor lose it with an executor.
    """
    work_root(frame.sparkSession)
    return frame.checkpoint()


class WordCache(dict):
    """Remembers a function's value for every distinct word that a task has met.

    Natural text repeats its words, so nearly every lookup is one dictionary
    access. The cache starts afresh when its words and values take ``most_bytes``,
    which bounds a worker's memory whatever the vocabulary.
    """

    def __init__(self, compute: Callable, most_bytes: int = 64 << 20):
        super().__init__()
        self._compute = compute
        self._most, self._held = most_bytes, 0

    def __missing__(self, word):
        value = self._compute(word)
        # an entry of the dictionary takes about 100 bytes itself
        self._held += sys.getsizeof(word) + sys.getsizeof(value) + 100
        if self._held > self._most:
            self.clear()
            self._held = 0
        self[word] = value
        return value
