"""Left enrichment joins of the title feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = "_spread"


def _with_spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add 0 for rows that have every key, and a number of the input partition for the others.

    A partition's number stays the same when a lost task runs again, unlike a random one.
    """
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.withColumn(_SPREAD, F.when(has_key, F.lit(0)).otherwise(F.spark_partition_id() + 1))


def enrich_left(base: DataFrame, sides: Sequence[DataFrame], on: str | list[str]) -> DataFrame:
    """Left equi-join each side onto ``base`` in turn, keeping one copy of the key.

    Every base row survives; a repeated side key multiplies rows, a NULL key
    never matches and side rows with no base row vanish. Rows with a NULL key are
    dealt out by the partition that they come from, so however many there are, they
    never meet in one task, and the base is read once. No hint is given: both sides
    grow with the base, so Catalyst and adaptive execution choose between broadcast
    and sort-merge from the sizes they see, and chained joins reuse one partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    out = _with_spread(base, keys)
    for side in sides:
        out = out.join(_with_spread(side, keys), on=[*keys, _SPREAD], how="left")
    return out.drop(_SPREAD)
