"""Trim and null-marker cleaning of feed strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.schemas import NULL_MARKER


def clean(column: Column | str, marker: str = NULL_MARKER) -> Column:
    """Strip leading and trailing U+0020 spaces; a value equal to the marker becomes NULL.

    Tabs, non-breaking spaces, case and an embedded marker (``A\\Nb``) are kept;
    an all-space value becomes ''. NULL stays NULL. Cleaning is idempotent.
    """
    col = F.col(column) if isinstance(column, str) else column
    trimmed = F.trim(col, F.lit(" "))
    return F.when(trimmed == F.lit(marker), F.lit(None).cast("string")).otherwise(trimmed)


def clean_columns(df: DataFrame, marker: str = NULL_MARKER) -> DataFrame:
    """Clean every string column of ``df`` in one projection; other types pass through."""
    return df.select([
        clean(F.col(f"`{f.name}`"), marker).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


# DuckDB form of ``clean`` for reference SQL; ``{x}`` is the value expression.
CLEAN_SQL = "(CASE WHEN trim({x}, ' ') = '\\N' THEN NULL ELSE trim({x}, ' ') END)"


def clean_sql(x: str) -> str:
    """Reference-SQL text of ``clean`` applied to expression ``x``."""
    return CLEAN_SQL.format(x=x)


# Reference SQL (DuckDB): the basics feed with every value cleaned.
CLEAN_FEED_STRINGS_SQL = "SELECT " + ", ".join(
    f'{clean_sql(chr(34) + c + chr(34))} AS "{c}"'
    for c in ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
              "startYear", "endYear", "runtimeMinutes", "genres"]) + " FROM title_basics"
