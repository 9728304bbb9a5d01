"""Feed, silver and gold schemas of the title catalogue.

Every title-specific column name lives here; operators elsewhere take column
names or schemas as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The feeds' null marker: a backslash followed by a capital N.
NULL_MARKER = "\\N"

# Column order of each feed file, as its header line spells it.
BASICS_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
]
RATINGS_COLUMNS = ["tconst", "averageRating", "numVotes"]
EPISODE_COLUMNS = ["tconst", "parentTconst", "seasonNumber", "episodeNumber"]

# Landed file names of the three feeds.
BASICS_FILE = "title.basics.tsv"
RATINGS_FILE = "title.ratings.tsv"
EPISODE_FILE = "title.episode.tsv"

FEED_COLUMNS = {
    BASICS_FILE: BASICS_COLUMNS,
    RATINGS_FILE: RATINGS_COLUMNS,
    EPISODE_FILE: EPISODE_COLUMNS,
}
# Basics and ratings must be landed; episodes are optional.
REQUIRED_FEEDS = {BASICS_FILE: True, RATINGS_FILE: True, EPISODE_FILE: False}

# Table names of the feeds when they are delivered as Parquet tables.
BASICS_TABLE = "title_basics"
RATINGS_TABLE = "title_ratings"
EPISODE_TABLE = "title_episode"
FEED_TABLES = {
    BASICS_TABLE: BASICS_COLUMNS,
    RATINGS_TABLE: RATINGS_COLUMNS,
    EPISODE_TABLE: EPISODE_COLUMNS,
}


def string_schema(columns: list[str]) -> T.StructType:
    """All-string schema with the given columns, as feeds are declared."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


BASICS_SCHEMA = string_schema(BASICS_COLUMNS)
RATINGS_SCHEMA = string_schema(RATINGS_COLUMNS)
EPISODE_SCHEMA = string_schema(EPISODE_COLUMNS)

# Silver: the joined feed columns kept as cleaned strings, except the integer
# partition key startYear, which Spark places last when reading the folders.
SILVER_STRING_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "endYear", "runtimeMinutes", "genres", "averageRating", "numVotes",
    "parentTconst", "seasonNumber", "episodeNumber",
]
PARTITION_COLUMN = "startYear"
SILVER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SILVER_STRING_COLUMNS]
    + [T.StructField(PARTITION_COLUMN, T.IntegerType(), True)]
)

# Gold: fourteen typed columns in table order; tconst is the key.
GOLD_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType(), True),
    T.StructField("titleType", T.StringType(), True),
    T.StructField("primaryTitle", T.StringType(), True),
    T.StructField("originalTitle", T.StringType(), True),
    T.StructField("isAdult", T.BooleanType(), True),
    T.StructField("startYear", T.IntegerType(), True),
    T.StructField("endYear", T.IntegerType(), True),
    T.StructField("runtimeMinutes", T.IntegerType(), True),
    T.StructField("genres", T.StringType(), True),
    T.StructField("averageRating", T.DoubleType(), True),
    T.StructField("numVotes", T.IntegerType(), True),
    T.StructField("parentTconst", T.StringType(), True),
    T.StructField("seasonNumber", T.IntegerType(), True),
    T.StructField("episodeNumber", T.IntegerType(), True),
])
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]
GOLD_KEY = "tconst"

# Change feed of rating snapshots.
RATING_UPDATES_TABLE = "rating_updates"
RATING_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType(), True),
    T.StructField("tconst", T.StringType(), True),
    T.StructField("averageRating", T.DoubleType(), True),
    T.StructField("numVotes", T.LongType(), True),
    T.StructField("event_time", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])

# Raw lines of landed feed files.
FEED_LINES_TABLE = "feed_lines"
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("landing", T.StringType(), True),
    T.StructField("feed", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])
