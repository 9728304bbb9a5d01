"""Bronze to silver to gold.

``bronze_to_silver`` cleans the three feeds, types the year partition key,
left-joins ratings and episodes to the titles and writes a year-partitioned
Parquet dataset. ``silver_to_gold`` types silver into the fourteen-column gold
table, checks the ``tconst`` key on what was written and publishes the load
only when the key holds. Both replace their whole dataset on each run by
writing a new version folder and committing it (see ``plans.tables``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import schemas as S
from cinelake.functions import (
    clean, clean_columns, to_boolean, to_double, to_int_rounded, year_key,
)
from cinelake.operators.enrich import enrich_left
from cinelake.plans import tables
from cinelake.sources.feeds import Feeds

SNAPPY = "snappy"


def clean_basics(basics: DataFrame) -> DataFrame:
    """The basics feed with every string cleaned and ``startYear`` typed as the INT key."""
    return (clean_columns(basics)
            .withColumn(S.PARTITION_COLUMN, year_key(clean(F.col(S.PARTITION_COLUMN)))))


def silver_rows(feeds: Feeds) -> DataFrame:
    """Cleaned titles left-joined to cleaned ratings, then to cleaned episodes.

    Columns are the thirteen cleaned strings followed by ``startYear`` INT, the
    layout of the written silver dataset.
    """
    joined = enrich_left(clean_basics(feeds.basics),
                         [clean_columns(feeds.ratings), clean_columns(feeds.episodes)],
                         on=S.GOLD_KEY)
    return joined.select(*S.SILVER_STRING_COLUMNS, S.PARTITION_COLUMN)


def conform_gold(silver: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project silver onto the gold schema, in gold column order.

    Six columns pass unchanged; the others are converted without failing:
    integers round half away from zero, the rating becomes DOUBLE and the adult
    flag BOOLEAN. Extra columns are dropped unless named in ``keep``, which
    are appended; a missing gold column is an error.
    """
    typed = {
        "isAdult": to_boolean("isAdult"),
        "endYear": to_int_rounded("endYear"),
        "runtimeMinutes": to_int_rounded("runtimeMinutes"),
        "averageRating": to_double("averageRating"),
        "numVotes": to_int_rounded("numVotes"),
        "seasonNumber": to_int_rounded("seasonNumber"),
        "episodeNumber": to_int_rounded("episodeNumber"),
    }
    cols = []
    for field in S.GOLD_SCHEMA.fields:
        expr = typed.get(field.name, F.col(field.name))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return silver.select(*cols, *(keep or []))


def gold_candidates(feeds: Feeds) -> DataFrame:
    """Candidate gold rows straight from the feeds, as one lazy plan (nothing written)."""
    return conform_gold(silver_rows(feeds))


def write_partitioned(df: DataFrame, path: str, by: str = S.PARTITION_COLUMN, laid_out: bool = False) -> None:
    """Write ``df`` as Snappy Parquet partitioned by ``by`` into a new folder.

    Rows are rebalanced by the partition column first, so each year is written
    by as few tasks as its size needs (adaptive execution splits a large year)
    instead of every task writing a small file for every year. Rows read from a
    dataset with the same partitions are ``laid_out`` already: they are written
    without a shuffle, in about as many files. NULL keys go to Spark's default
    partition folder and read back as NULL.
    """
    (df if laid_out else df.hint("rebalance", by)).write.mode("errorifexists").option(
        "compression", SNAPPY).partitionBy(by).parquet(path)


def write_version(df: DataFrame, root: str, schema: T.StructType, laid_out: bool = False) -> tuple[str, DataFrame]:
    """Write ``df`` as a new, uncommitted version of ``root``; returns its path and the rows read back.

    If the write fails or is stopped, its partial files are removed.
    """
    spark, version = df.sparkSession, tables.new_version(root)
    try:
        write_partitioned(df, version, laid_out=laid_out)
    except BaseException:
        tables.remove_version(spark, version)
        raise
    return version, spark.read.schema(schema).parquet(version).select(*schema.fieldNames())


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """The served silver version, its partition column recovered from folder names."""
    path = tables.current_version(spark, silver_root)
    if path is None:
        return spark.createDataFrame([], S.SILVER_SCHEMA)
    return spark.read.schema(S.SILVER_SCHEMA).parquet(path)


def read_silver_years(spark: SparkSession, silver_root: str, first: int, last: int) -> DataFrame:
    """Silver rows with ``first <= startYear <= last``; only those year folders are read."""
    return read_silver(spark, silver_root).where(
        F.col(S.PARTITION_COLUMN).between(F.lit(first), F.lit(last)))


def bronze_to_silver(spark: SparkSession, feeds: Feeds, silver_root: str, delivery: str | None = None) -> DataFrame:
    """Clean, join and write the feeds as a new silver version; returns it read back.

    The new version replaces the whole dataset: years absent from the feeds are
    gone from what readers see. Until the commit, readers keep the previous
    version, so a run stopped part-way leaves silver intact.
    """
    version, written = write_version(silver_rows(feeds), silver_root, S.SILVER_SCHEMA)
    tables.commit(spark, silver_root, version, rows=written.count(), delivery=delivery)
    return written


def read_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """The served gold version in gold column order (empty if nothing was published)."""
    path = tables.current_version(spark, gold_root)
    if path is None:
        return spark.createDataFrame([], S.GOLD_SCHEMA)
    return spark.read.schema(S.GOLD_SCHEMA).parquet(path).select(*S.GOLD_COLUMNS)


def declare_gold(spark: SparkSession, gold_root: str) -> None:
    """Create an empty typed gold version if the location has none yet."""
    if tables.current_version(spark, gold_root) is None:
        version = tables.new_version(gold_root)
        write_partitioned(spark.createDataFrame([], S.GOLD_SCHEMA), version)
        tables.commit(spark, gold_root, version, rows=0)


@dataclass
class GoldLoad:
    """Outcome of a gold load: the candidate rows as written, their key check and count."""

    candidates: DataFrame
    violations: DataFrame
    accepted: bool
    rows: int
    version: str


def silver_to_gold(spark: SparkSession, silver_root: str, gold_root: str,
                   view_name: str | None = None, delivery: str | None = None) -> GoldLoad:
    """Type the served silver version into gold and publish it if ``tconst`` is a key.

    The candidate load is written to a new version folder; the key is checked on
    what was written (only ``tconst`` is read back). An accepted load is
    committed and replaces all previous rows at once; a rejected one is never
    committed, so the previous gold stays served and the violations are returned.
    With ``view_name``, the served version is declared as a typed catalog table
    and the view of that name points at it. A rejected load leaves an existing
    view as it is, whatever location it reads.
    """
    declare_gold(spark, gold_root)
    load = build_gold(read_silver(spark, silver_root), gold_root)
    publish_gold(spark, load, gold_root, view_name, delivery)
    return load


def build_gold(silver: DataFrame, gold_root: str) -> GoldLoad:
    """Write silver rows as a typed, uncommitted gold version and check its key."""
    from cinelake.operators.quality import key_violations

    version, written = write_version(conform_gold(silver), gold_root, S.GOLD_SCHEMA, laid_out=True)
    violations = key_violations(written, [S.GOLD_KEY])
    # one pass over the written keys gives both the row count and the violation count
    per_key = written.groupBy(S.GOLD_KEY).agg(F.count(F.lit(1)).alias("n"))
    summary = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                          F.count_if(F.col(S.GOLD_KEY).isNull() | (F.col("n") > 1)).alias("bad")).first()
    return GoldLoad(written, violations, summary["bad"] == 0, int(summary["rows"]), version)


def publish_gold(spark: SparkSession, load: GoldLoad, gold_root: str, view_name: str | None = None,
                 delivery: str | None = None) -> None:
    """Commit an accepted load; the view, if named, then reads it."""
    if load.accepted:
        tables.commit(spark, gold_root, load.version, rows=load.rows, delivery=delivery)
    if view_name and (load.accepted or not spark.catalog.tableExists(view_name)):
        served = tables.current_version(spark, gold_root)
        tables.register_version(spark, view_name, served, S.GOLD_SCHEMA, S.PARTITION_COLUMN)


NULL_KEY, CONFLICT = "NULL key", "conflicting rows"
QUARANTINE_SCHEMA = T.StructType([*S.GOLD_SCHEMA.fields, T.StructField("reason", T.StringType(), True)])


def key_reasons(gold: DataFrame) -> DataFrame:
    """Distinct gold rows with ``reason``: why a row breaks the key, NULL if it doesn't.

    Rows equal in every column count once. Of several versions of a title none is
    chosen. Rows without a key skip the comparison, so they never meet in one task.
    """
    rows = gold.select(*S.GOLD_COLUMNS).distinct()
    versions = F.count("*").over(Window.partitionBy(S.GOLD_KEY))
    keyed = rows.where(F.col(S.GOLD_KEY).isNotNull()).withColumn("reason", F.when(versions > 1, F.lit(CONFLICT)))
    return keyed.union(rows.where(F.col(S.GOLD_KEY).isNull()).withColumn("reason", F.lit(NULL_KEY)))


@dataclass
class SoundLoad:
    """Published and quarantined rows as written, and their numbers."""

    published: DataFrame
    quarantined: DataFrame
    published_rows: int
    quarantined_rows: int


def publish_sound_gold(spark: SparkSession, gold: DataFrame, gold_root: str, quarantine_root: str,
                       delivery: str | None = None) -> SoundLoad:
    """Publish every title whose key is sound; write all other distinct rows to the quarantine.

    Both replace their previous rows as a whole. Quarantined rows carry the reason.
    """
    path = tables.fresh_dir(spark, "judged-gold")
    key_reasons(gold).write.parquet(path)
    judged = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    loads = []
    for rows, root, schema in ((judged.where("reason is null").drop("reason"), gold_root, S.GOLD_SCHEMA),
                               (judged.where("reason is not null"), quarantine_root, QUARANTINE_SCHEMA)):
        version, written = write_version(rows, root, schema)
        loads.append((root, version, written, written.count()))
    # the quarantine first: what it lacks is then still in the gold that is served
    for root, version, _, n in reversed(loads):
        tables.commit(spark, root, version, rows=n, delivery=delivery)
    (_, _, published, n), (_, _, quarantined, m) = loads
    return SoundLoad(published, quarantined, n, m)


def _silver_sql() -> str:
    from cinelake.functions.casting import YEAR_KEY_SQL
    from cinelake.functions.cleaning import clean_sql

    def cleaned(table: str, cols: list[str], year: bool = False) -> str:
        parts = []
        for c in cols:
            expr = clean_sql(f'"{c}"')
            if year and c == S.PARTITION_COLUMN:
                expr = YEAR_KEY_SQL.format(x=expr)
            parts.append(f'{expr} AS "{c}"')
        return f"SELECT {', '.join(parts)} FROM {table}"

    b = cleaned(S.BASICS_TABLE, S.BASICS_COLUMNS, year=True)
    r = cleaned(S.RATINGS_TABLE, S.RATINGS_COLUMNS)
    e = cleaned(S.EPISODE_TABLE, S.EPISODE_COLUMNS)
    cols = ", ".join(
        [f'b."{c}"' for c in S.SILVER_STRING_COLUMNS if c in S.BASICS_COLUMNS]
        + [f'r."{c}"' for c in ("averageRating", "numVotes")]
        + [f'e."{c}"' for c in ("parentTconst", "seasonNumber", "episodeNumber")]
        + ['b."startYear"'])
    return (f"SELECT {cols} FROM ({b}) b LEFT JOIN ({r}) r ON b.tconst = r.tconst "
            f"LEFT JOIN ({e}) e ON b.tconst = e.tconst")


def _gold_sql() -> str:
    from cinelake.functions.casting import BOOL_SQL, DOUBLE_SQL, INT_SQL

    conv = {"isAdult": BOOL_SQL, "averageRating": DOUBLE_SQL, "endYear": INT_SQL,
            "runtimeMinutes": INT_SQL, "numVotes": INT_SQL, "seasonNumber": INT_SQL,
            "episodeNumber": INT_SQL}
    cols = ", ".join(conv[c].format(x=f's."{c}"') + f' AS "{c}"' if c in conv else f's."{c}"'
                     for c in S.GOLD_COLUMNS)
    return f"SELECT {cols} FROM ({_silver_sql()}) s"


# Reference SQL (DuckDB, feeds registered as views under their table names):
# silver rows of bronze_to_silver and the candidate gold rows of silver_to_gold.
SILVER_ROWS_SQL = _silver_sql()
GOLD_CANDIDATES_SQL = _gold_sql()

# Distinct gold rows whose key no other one has.
GOLD_SOUND_KEYS_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({GOLD_CANDIDATES_SQL})) WHERE tconst IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY tconst) = 1"""

BRONZE_TO_SILVER_SQL = SILVER_ROWS_SQL
SILVER_TO_GOLD_SQL = GOLD_CANDIDATES_SQL
