"""Near-duplicate titles: pairs within a small edit distance, found without comparing all pairs.

Blocking follows the pigeonhole principle (as in segment-based similarity
joins): split a string of length L into ``tau + 1`` fixed segments; any string
within ``tau`` edits of it contains at least one of those segments unchanged,
starting at most ``tau`` positions away from where the segment starts. Each
title is indexed under its own segments and probes, for every length it
could be paired with, the substrings at those positions. Equal (block, length,
segment, text) keys meet in one equi-join; only those candidates are checked
with Spark's bounded Levenshtein distance. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import normalize_title


def near_duplicate_pairs(rows: DataFrame, key: str, text: str, block: list[str],
                         tau: int = 2, min_length: int = 5) -> DataFrame:
    """Pairs of distinct keys in the same block whose texts are within ``tau`` edits.

    Returns (key_a, key_b, *block, distance) with key_a < key_b and the
    smallest distance over the pair's texts.
    """
    base = (rows.where(F.col(text).isNotNull() & (F.length(text) >= min_length))
            .select(F.col(key).alias("k"), F.col(text).alias("s"), *block, F.length(text).alias("n"))
            .distinct())
    # Index side: each text under its own segments.
    seg_index = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(tau)),
        lambda i: F.struct(i.alias("seg"), _segment_text(F.col("s"), F.col("n"), i, tau).alias("piece"))))
    index = base.select("k", "s", *block, F.col("n").alias("len_s"), seg_index.alias("x")).select(
        "k", "s", *block, "len_s", "x.seg", "x.piece")
    # Probe side: for each partner length and segment, substrings at shifted starts.
    probes = F.explode(F.flatten(F.transform(
        F.sequence(F.greatest(F.col("n") - tau, F.lit(min_length)), F.col("n") + tau),
        lambda m: F.flatten(F.transform(
            F.sequence(F.lit(0), F.lit(tau)),
            lambda i: F.transform(
                F.sequence(F.lit(-tau), F.lit(tau)),
                lambda d: F.struct(m.alias("len_s"), i.alias("seg"),
                                   _probe_text(F.col("s"), F.col("n"), m, i, d, tau).alias("piece"))))))))
    probe = base.select(F.col("k").alias("pk"), F.col("s").alias("ps"), *block, probes.alias("x")).select(
        "pk", "ps", *block, "x.len_s", "x.seg", "x.piece").where(F.col("piece").isNotNull())
    cand = (index.join(probe, [*block, "len_s", "seg", "piece"])
            .where(F.col("k") != F.col("pk"))
            .select(F.least("k", "pk").alias("key_a"), F.greatest("k", "pk").alias("key_b"), *block,
                    F.when(F.col("k") < F.col("pk"), F.col("s")).otherwise(F.col("ps")).alias("sa"),
                    F.when(F.col("k") < F.col("pk"), F.col("ps")).otherwise(F.col("s")).alias("sb"))
            .distinct())
    scored = cand.withColumn("distance", F.levenshtein("sa", "sb", tau))
    return (scored.where(F.col("distance") >= 0)
            .groupBy("key_a", "key_b", *block).agg(F.min("distance").cast("int").alias("distance")))


def _segment_bounds(length, i, tau: int):
    """Start and size of segment ``i`` for a string of ``length`` (Column arithmetic)."""
    parts = tau + 1
    base = F.floor(length / parts).cast("int")
    extra = length - base * parts
    # segments at index >= parts - extra are one longer
    longer_before = F.greatest(F.lit(0), i - (F.lit(parts) - extra))
    start = F.lit(1) + i * base + longer_before
    size = base + F.when(i >= F.lit(parts) - extra, F.lit(1)).otherwise(F.lit(0))
    return start, size


def _segment_text(s, n, i, tau: int):
    start, size = _segment_bounds(n, i, tau)
    return F.call_function("substr", s, start, size)


def _probe_text(s, n, m, i, d, tau: int):
    """Substring of ``s`` where segment ``i`` of a length-``m`` partner would sit, shifted by ``d``."""
    start, size = _segment_bounds(m, i, tau)
    pos = start + d
    inside = (pos >= 1) & (pos + size - 1 <= n)
    return F.when(inside, F.call_function("substr", s, pos, size))


def near_duplicate_titles(gold: DataFrame, tau: int = 2, min_length: int = 5) -> DataFrame:
    """Non-episode titles of the same type and year whose normalized titles are within ``tau`` edits."""
    rows = (gold.where((F.col("titleType") != "tvEpisode") & F.col("titleType").isNotNull()
                       & F.col("startYear").isNotNull() & F.col("primaryTitle").isNotNull()
                       & F.col("tconst").isNotNull())
            .select("tconst", "titleType", "startYear", normalize_title("primaryTitle").alias("norm")))
    pairs = near_duplicate_pairs(rows, "tconst", "norm", ["titleType", "startYear"], tau, min_length)
    return pairs.select(F.col("key_a").alias("tconst_a"), F.col("key_b").alias("tconst_b"),
                        "titleType", "startYear", "distance")
