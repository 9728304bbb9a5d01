"""Scans of the three title feeds.

Feeds arrive either as tab-separated files with a header line or as Parquet
tables whose columns are already split into strings. Both readers declare the
schema, so no inference pass runs and the joined schema never depends on the
data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinelake import schemas as S


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             quote: str = "") -> DataFrame:
    """Read a tab-separated file with a header line.

    With a schema, the header must name exactly the schema's columns in order
    (a reordered header fails instead of mislabelling columns). Without one,
    column types are inferred from the text. Quotes are ordinary characters by
    default, so an unclosed quote cannot swallow the rest of a line; pass
    ``quote='"'`` for quoted files. Short rows are padded with NULL and long
    rows cut to the header's width.
    """
    reader = (spark.read.option("sep", "\t").option("header", True)
              .option("quote", quote).option("escape", "\\" if quote else "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err)


def scan_optional(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "tsv") -> DataFrame:
    """Read an optional feed; a missing path gives an empty table with ``schema``.

    Only a missing path is forgiven; any other read error propagates.
    """
    try:
        if fmt == "tsv":
            df = scan_tsv(spark, path, schema)
        else:
            df = spark.read.schema(schema).format(fmt).load(path)
        df.schema  # resolve now so that a missing path surfaces here
        return df
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema (only its columns are scanned)."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds as all-string DataFrames."""

    basics: DataFrame
    ratings: DataFrame
    episodes: DataFrame


def load_feed_tables(spark: SparkSession, tables_dir: str) -> Feeds:
    """Feeds delivered as Parquet tables ``title_basics``, ``title_ratings``, ``title_episode``.

    The episode table is optional: a missing one reads as empty.
    """
    root = tables_dir.rstrip("/")
    return Feeds(
        basics=read_table(spark, f"{root}/{S.BASICS_TABLE}.parquet", S.BASICS_SCHEMA),
        ratings=read_table(spark, f"{root}/{S.RATINGS_TABLE}.parquet", S.RATINGS_SCHEMA),
        episodes=scan_optional(spark, f"{root}/{S.EPISODE_TABLE}.parquet",
                               S.EPISODE_SCHEMA, fmt="parquet"),
    )


def load_feed_files(spark: SparkSession, bronze_dir: str) -> Feeds:
    """Feeds delivered as tab-separated files in one bronze folder."""
    root = bronze_dir.rstrip("/")
    return Feeds(
        basics=scan_tsv(spark, f"{root}/{S.BASICS_FILE}", S.BASICS_SCHEMA),
        ratings=scan_tsv(spark, f"{root}/{S.RATINGS_FILE}", S.RATINGS_SCHEMA),
        episodes=scan_optional(spark, f"{root}/{S.EPISODE_FILE}", S.EPISODE_SCHEMA),
    )


def infer_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Type string columns from their text, as a header-and-inference TSV read would.

    One distributed aggregation checks, per column, whether every non-NULL
    value converts to INT, then BIGINT, then DOUBLE, then BOOLEAN; each column
    takes the first type all its values fit and stays STRING otherwise.
    """
    from pyspark.sql import functions as F

    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    candidates = ["int", "bigint", "double", "boolean"]
    checks = [F.bool_and(F.col(c).isNull() | F.col(c).try_cast(t).isNotNull()).alias(f"{c}\u0001{t}")
              for c in columns for t in candidates]
    fits = df.agg(*checks).first().asDict()
    chosen = {}
    for c in columns:
        chosen[c] = next((t for t in candidates if fits[f"{c}\u0001{t}"] is not False), "string")
    return df.select(*[F.col(f.name).try_cast(chosen[f.name]).alias(f.name) if f.name in chosen
                       else F.col(f.name) for f in df.schema.fields])
