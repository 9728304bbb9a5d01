"""Feed-level data quality reports: profiles, rejects, duplicates, conflicts, references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import clean, to_boolean, to_double, to_int_rounded, year_key
from cinelake.functions.casting import BOOL_SQL, DOUBLE_SQL, INT_SQL, YEAR_KEY_SQL
from cinelake.functions.cleaning import clean_sql
from cinelake.schemas import FEED_TABLES
from cinelake.sources.feeds import Feeds

# Feed tables and the converter each typed column must pass for gold.
TYPED_COLUMNS = {
    "title_basics": {"isAdult": "bool", "startYear": "year", "endYear": "int", "runtimeMinutes": "int"},
    "title_ratings": {"averageRating": "double", "numVotes": "int"},
    "title_episode": {"seasonNumber": "int", "episodeNumber": "int"},
}


def feed_frames(feeds: Feeds) -> dict[str, DataFrame]:
    """The three feeds by table name."""
    return {"title_basics": feeds.basics, "title_ratings": feeds.ratings,
            "title_episode": feeds.episodes}


def melt(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Long form (table_name, column_name, value) of string columns, one row per cell."""
    columns = columns or df.columns
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return (df.select(cells.alias("cell"))
            .select(F.lit(table_name).alias("table_name"), "cell.column_name", "cell.value"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def feed_profile(feeds: Feeds) -> DataFrame:
    """Per feed column: rows, NULLs, null markers, blanks, padded values, distinct cleaned values."""
    cells = _union([melt(df, name) for name, df in feed_frames(feeds).items()])
    v, c = F.col("value"), clean(F.col("value"))
    return (cells.groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(v.isNull()).alias("nulls"),
                 F.count_if(v.isNotNull() & c.isNull()).alias("markers"),
                 F.count_if(c == F.lit("")).alias("blanks"),
                 F.count_if(v.startswith(" ") | v.endswith(" ")).alias("padded"),
                 F.countDistinct(c).alias("distinct_values")))


def _typed(kind: str, value):
    return {"bool": to_boolean, "year": year_key, "int": to_int_rounded, "double": to_double}[kind](value)


def rejected_values(feeds: Feeds) -> DataFrame:
    """Quarantine rows: every feed row holding a present value that cannot be typed for gold.

    One row per (row, column) rejection with the table, column, the row's raw
    key, the raw value and its cleaned form.
    """
    frames = feed_frames(feeds)
    parts = []
    for table, cols in TYPED_COLUMNS.items():
        df = frames[table]
        for col, kind in cols.items():
            value = clean(col)
            parts.append(df.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                   F.col("tconst").alias("raw_tconst"), F.col(col).alias("raw_value"),
                                   value.alias("value"))
                         .where(F.col("value").isNotNull() & _typed(kind, F.col("value")).isNull()))
    return _union(parts)


def cast_rejects(feeds: Feeds) -> DataFrame:
    """Cleaned values present in a typed column that do not convert, with their row counts."""
    return (rejected_values(feeds).groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def exact_duplicate_rows(feeds: Feeds) -> DataFrame:
    """Feed rows occurring more than once with every raw value equal (NULL equal to NULL)."""
    parts = []
    for table, df in feed_frames(feeds).items():
        fields = F.array(*[F.col(c) for c in df.columns])
        parts.append(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") > 1)
                     .select(F.lit(table).alias("table_name"), fields.alias("fields"), "copies"))
    return _union(parts)


def conflicting_key_rows(feeds: Feeds, key: str = "tconst") -> DataFrame:
    """Keys that come with two or more distinct cleaned rows in the same feed.

    Distinct cleaned rows are counted first (partial aggregation on the whole
    row), then grouped by key, so no key's rows are ever collected.
    """
    parts = []
    for table, df in feed_frames(feeds).items():
        cleaned = df.select([clean(c).alias(c) for c in df.columns])
        versions = cleaned.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(versions.groupBy(key)
                     .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
                     .where(F.col("versions") >= 2)
                     .select(F.lit(table).alias("table_name"), F.col(key).alias("tconst"),
                             "versions", "rows"))
    return _union(parts)


def _key_counts(df: DataFrame, column: str, where=None) -> DataFrame:
    """Rows per cleaned key value (NULL one value), aggregated before any join."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(clean(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def unmatched_ratings(feeds: Feeds) -> DataFrame:
    """Ratings keys (cleaned; NULL one value) that match no title, with their row counts."""
    title_keys = feeds.basics.select(clean("tconst").alias("key")).where(F.col("key").isNotNull()).distinct()
    return (_key_counts(feeds.ratings, "tconst").join(title_keys, "key", "left_anti")
            .select(F.col("key").alias("tconst"), F.col("n").alias("rating_rows")))


def referential_integrity_report(feeds: Feeds) -> DataFrame:
    """Counts of broken references between the feeds, one row per check, zeros included.

    Each side is aggregated to one row per key before it is joined, so a
    series key shared by a large share of episodes costs one row per task.
    """
    titles = feeds.basics.select(clean("tconst").alias("key"), clean("titleType").alias("type"))
    title_keys = titles.where(F.col("key").isNotNull()).select("key").distinct()
    episode_title_keys = (titles.where(F.col("key").isNotNull() & (F.col("type") == "tvEpisode"))
                          .select("key").distinct())
    episode_keys = (feeds.episodes.select(clean("tconst").alias("key"))
                    .where(F.col("key").isNotNull()).distinct())

    def total(name: str, counts: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        kept = counts.join(keys, "key", how)
        return kept.agg(F.lit(name).alias("check_name"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))

    return _union([
        total("rating_without_title", _key_counts(feeds.ratings, "tconst"), title_keys, "left_anti"),
        total("episode_without_title", _key_counts(feeds.episodes, "tconst"), title_keys, "left_anti"),
        total("parent_without_title", _key_counts(feeds.episodes, "parentTconst"), title_keys, "left_anti"),
        total("parent_is_episode", _key_counts(feeds.episodes, "parentTconst"), episode_title_keys, "left_semi"),
        total("episode_title_without_row",
              _key_counts(feeds.basics, "tconst", clean("titleType") == "tvEpisode"),
              episode_keys, "left_anti"),
    ])



def _cells_sql() -> str:
    parts = []
    for table, cols in FEED_TABLES.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, \"{c}\" AS value FROM {table}")
    return " UNION ALL ".join(parts)


def _rejects_sql() -> str:
    conv = {"bool": BOOL_SQL, "year": YEAR_KEY_SQL, "int": INT_SQL, "double": DOUBLE_SQL}
    parts = []
    for table, cols in TYPED_COLUMNS.items():
        for c, kind in cols.items():
            v = clean_sql(f'"{c}"')
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {v} AS value FROM {table} "
                         f"WHERE {v} IS NOT NULL AND {conv[kind].format(x=v)} IS NULL")
    return ("SELECT table_name, column_name, value, count(*)::BIGINT AS rows FROM ("
            + " UNION ALL ".join(parts) + ") GROUP BY 1, 2, 3")


def _duplicates_sql() -> str:
    parts = []
    for table, cols in FEED_TABLES.items():
        quoted = ", ".join(f'"{c}"' for c in cols)
        parts.append(f"SELECT '{table}' AS table_name, [{quoted}] AS fields, count(*)::BIGINT AS copies "
                     f"FROM {table} GROUP BY ALL HAVING count(*) > 1")
    return " UNION ALL ".join(parts)


def _conflicts_sql() -> str:
    parts = []
    for table, cols in FEED_TABLES.items():
        cleaned = ", ".join(f'{clean_sql(chr(34) + c + chr(34))} AS "{c}"' for c in cols)
        parts.append(f"SELECT '{table}' AS table_name, tconst, count(DISTINCT ({', '.join(chr(34) + c + chr(34) for c in cols)}))::BIGINT AS versions, "
                     f"count(*)::BIGINT AS rows FROM (SELECT {cleaned} FROM {table}) GROUP BY tconst "
                     f"HAVING count(DISTINCT ({', '.join(chr(34) + c + chr(34) for c in cols)})) >= 2")
    return " UNION ALL ".join(parts)


# Reference SQL (DuckDB, feeds registered under their table names) for the reports above.
FEED_PROFILE_SQL = f"""
SELECT table_name, column_name, count(*)::BIGINT AS rows, count_if(value IS NULL)::BIGINT AS nulls,
       count_if(value IS NOT NULL AND {clean_sql('value')} IS NULL)::BIGINT AS markers,
       count_if({clean_sql('value')} = '')::BIGINT AS blanks,
       count_if(starts_with(value, ' ') OR ends_with(value, ' '))::BIGINT AS padded,
       count(DISTINCT {clean_sql('value')})::BIGINT AS distinct_values
FROM ({_cells_sql()}) GROUP BY 1, 2"""

CAST_REJECTS_SQL = _rejects_sql()
EXACT_DUPLICATE_ROWS_SQL = _duplicates_sql()
CONFLICTING_KEY_ROWS_SQL = _conflicts_sql()

UNMATCHED_RATINGS_SQL = f"""
SELECT {clean_sql('r.tconst')} AS tconst, count(*)::BIGINT AS rating_rows FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE {clean_sql('b.tconst')} = {clean_sql('r.tconst')})
GROUP BY 1"""

REFERENTIAL_INTEGRITY_REPORT_SQL = f"""
WITH b AS (SELECT {clean_sql('tconst')} AS k, {clean_sql('titleType')} AS t FROM title_basics),
     r AS (SELECT {clean_sql('tconst')} AS k FROM title_ratings),
     e AS (SELECT {clean_sql('tconst')} AS k, {clean_sql('parentTconst')} AS p FROM title_episode)
SELECT 'rating_without_title' AS check_name,
       (SELECT count(*) FROM r WHERE k IS NULL OR k NOT IN (SELECT k FROM b WHERE k IS NOT NULL))::BIGINT AS violations
UNION ALL SELECT 'episode_without_title',
       (SELECT count(*) FROM e WHERE k IS NULL OR k NOT IN (SELECT k FROM b WHERE k IS NOT NULL))::BIGINT
UNION ALL SELECT 'parent_without_title',
       (SELECT count(*) FROM e WHERE p IS NULL OR p NOT IN (SELECT k FROM b WHERE k IS NOT NULL))::BIGINT
UNION ALL SELECT 'parent_is_episode',
       (SELECT count(*) FROM e WHERE p IN (SELECT k FROM b WHERE k IS NOT NULL AND t = 'tvEpisode'))::BIGINT
UNION ALL SELECT 'episode_title_without_row',
       (SELECT count(*) FROM b WHERE t = 'tvEpisode'
          AND (k IS NULL OR k NOT IN (SELECT k FROM e WHERE k IS NOT NULL)))::BIGINT"""
