"""Bloom filters built and tested with column expressions alone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.text import keep

BITS_PER_KEY, HASHES = 12, 4
# Keys of the largest filter that travels to every task, 30 MB; callers join beyond it.
MOST_KEYS = 20_000_000


class BloomFilter(NamedTuple):
    """A one-row table with the filter's words, their number and the hash seed."""

    words: DataFrame
    size: int
    seed: int

    def bits(self, key: Column) -> list[Column]:
        """The positions of a key's bits."""
        return [F.pmod(F.xxhash64(key, F.lit(self.seed * HASHES + i)), F.lit(self.size * 64)).cast("int")
                for i in range(HASHES)]

    def passes(self, key: Column) -> Column:
        """True for every key of the filter, and for a few others."""
        words, found = self.words.scalar(), F.lit(True)
        for bit in self.bits(key):
            found = found & (F.getbit(F.get(words, F.shiftright(bit, 6)), F.pmod(bit, F.lit(64)).cast("int")) == 1)
        return found


def bloom_filter(keys: DataFrame, count: int, seed: int = 0) -> BloomFilter:
    """A filter over the ``key`` column, built by aggregating bits per word."""
    size = -(-BITS_PER_KEY * max(1, count) // 64)
    empty = BloomFilter(keys, size, seed)
    bits = keys.select(F.explode(F.array(*empty.bits(F.col("key")))).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    words = (bits.select(F.shiftright("bit", 6).alias("at"), one.alias("word"))
             .union(keys.sparkSession.range(size).select(F.col("id").cast("int"), F.lit(0).cast("long")))
             .groupBy("at").agg(F.bit_or("word").alias("word"))
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]).alias("words")))
    return BloomFilter(keep(words), size, seed)
