"""Serving: named views over silver and gold, year-range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake import schemas as S
from cinelake.plans import tables
from cinelake.plans.pipeline import conform_gold, read_silver, read_silver_years


def serving_view(spark: SparkSession, name: str, silver_root: str) -> DataFrame:
    """Register every column of the served silver version as view ``name`` and return it.

    The view reads silver, not gold: repeated keys and untyped values stay, and
    ``startYear`` comes back from the folder names (NULL for the default folder).
    """
    df = read_silver(spark, silver_root)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def publish_silver(spark: SparkSession, name: str, silver_root: str) -> None:
    """Let the catalog name ``name`` stand for the served silver version.

    Every session of the catalog reads it with ``spark.table(name)`` or SQL and needs no
    set-up. The name switches to a new load at once, and a query that has begun
    keeps the version it started with. Does nothing before the first load.
    """
    version = tables.current_version(spark, silver_root)
    if version:
        tables.register_version(spark, name, version, S.SILVER_SCHEMA, S.PARTITION_COLUMN)


def filter_years(spark: SparkSession, silver_root: str, first: int, last: int) -> DataFrame:
    """Gold-typed rows with ``first <= startYear <= last`` (inclusive; NULL years excluded).

    The predicate is on the partition column, so only the matching year
    folders are listed and read.
    """
    return conform_gold(read_silver_years(spark, silver_root, first, last))


def _sql() -> tuple[str, str]:
    from cinelake.plans.pipeline import GOLD_CANDIDATES_SQL, SILVER_ROWS_SQL
    counts = f"SELECT startYear, count(*)::BIGINT AS rows FROM ({SILVER_ROWS_SQL}) GROUP BY startYear"
    years = f"SELECT * FROM ({GOLD_CANDIDATES_SQL}) WHERE startYear BETWEEN 2000 AND 2010"
    return counts, years


# Reference SQL (DuckDB): rows per silver year partition, and gold rows released 2000-2010.
SILVER_YEAR_COUNTS_SQL, TITLES_IN_YEARS_SQL = _sql()
