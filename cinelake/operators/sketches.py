"""Approximate and sampled answers: distinct counts, heavy hitters, stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.changefeed import UPDATE_IDENTITY, utc_day


def approx_distinct_per_day(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles updated per UTC day of event time.

    Sketches are built per task and merged, so a day's work is spread over the
    cluster; ``rsd`` 0.01 keeps estimates within about 3% even at three sigma.
    """
    return (updates.groupBy(utc_day("event_time").alias("day"))
            .agg(F.approx_count_distinct("tconst", rsd).alias("titles")))


def heavy_hitters(updates: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all distinct updates, with their update counts.

    Counts are exact (redeliveries removed by a partial distinct on the update
    identity), which meets any error bound; the total is a single number
    computed by Spark before the threshold is applied.
    """
    distinct = updates.select(*UPDATE_IDENTITY).distinct()
    total = distinct.count()
    counts = distinct.groupBy("tconst").agg(F.count(F.lit(1)).alias("est_updates"))
    return counts.where(F.col("est_updates") >= F.lit(share * total))


def stratified_sample(df: DataFrame, stratum: str, key: str, m: int = 100, seed: int = 0) -> DataFrame:
    """Uniform sample of ``m`` distinct keys per stratum (all keys of a smaller stratum).

    Each (stratum, key) pair gets a pseudo-random 64-bit rank from a hash of the
    seed and the pair; the ``m`` smallest ranks per stratum are a uniform
    m-subset. Ranks are deterministic for a seed, so a retried task gives the
    same sample, and the per-stratum limit is applied partially before the
    shuffle, so a large stratum is never sorted whole in one task.
    """
    pairs = df.where(F.col(key).isNotNull()).select(stratum, key).distinct()
    ranked = pairs.withColumn("r", F.xxhash64(F.lit(seed), F.col(stratum), F.col(key)))
    w = Window.partitionBy(stratum).orderBy("r", key)
    return (ranked.withColumn("n", F.row_number().over(w)).where(F.col("n") <= m)
            .select(stratum, key))
