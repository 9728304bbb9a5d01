"""Series and episode structure: summaries, seasons, numbering and parent links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.plans.pipeline import GOLD_CANDIDATES_SQL

# Reference SQL (DuckDB) for the reports below, over the candidate gold rows.
_GOLD = f"WITH gold AS ({GOLD_CANDIDATES_SQL}) "

SERIES_SUMMARY_SQL = _GOLD + """
, p AS (SELECT parentTconst, count(*)::BIGINT AS episodes, count(DISTINCT seasonNumber)::BIGINT AS seasons,
               count(averageRating)::BIGINT AS rated_episodes, avg(averageRating) AS mean_episode_rating,
               min(startYear) AS first_year, max(startYear) AS last_year
        FROM gold WHERE parentTconst IS NOT NULL GROUP BY 1),
  t AS (SELECT tconst, min(primaryTitle) AS series_title FROM gold GROUP BY 1)
SELECT p.parentTconst, t.series_title, episodes, seasons, rated_episodes, mean_episode_rating,
       first_year, last_year
FROM p LEFT JOIN t ON t.tconst = p.parentTconst"""

SEASON_RATINGS_SQL = _GOLD + """
SELECT parentTconst, seasonNumber, count(*)::BIGINT AS episodes, count(averageRating)::BIGINT AS rated_episodes,
       avg(averageRating) AS mean_rating, sum(numVotes)::BIGINT AS total_votes
FROM gold WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL GROUP BY 1, 2"""

SEASON_RATING_TREND_SQL = _GOLD + """
, s AS (SELECT parentTconst, seasonNumber, avg(averageRating) AS mean_rating FROM gold
        WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND averageRating IS NOT NULL GROUP BY 1, 2)
SELECT parentTconst, seasonNumber, (row_number() OVER w)::INTEGER AS position, mean_rating,
       round(mean_rating - lag(mean_rating) OVER w, 10) AS change,
       CASE WHEN count(*) OVER p > 1 THEN round(arg_max(mean_rating, seasonNumber) OVER p
                                                - arg_min(mean_rating, seasonNumber) OVER p, 10) END AS series_change
FROM s WINDOW w AS (PARTITION BY parentTconst ORDER BY seasonNumber), p AS (PARTITION BY parentTconst)"""

SEASON_EPISODE_GAPS_SQL = _GOLD + """
SELECT * FROM (
  SELECT parentTconst, seasonNumber, count(DISTINCT episodeNumber)::BIGINT AS numbers,
         min(episodeNumber) AS min_episode, max(episodeNumber) AS max_episode,
         (max(episodeNumber) - min(episodeNumber) + 1 - count(DISTINCT episodeNumber))::BIGINT AS missing
  FROM gold WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber >= 1
  GROUP BY 1, 2) WHERE missing > 0"""

EPISODE_NUMBERING_CONFLICTS_SQL = _GOLD + """
SELECT parentTconst, seasonNumber, episodeNumber, list_sort(list(DISTINCT tconst)) AS tconsts
FROM gold WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
  AND tconst IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT tconst) >= 2"""

ORPHAN_EPISODES_SQL = _GOLD + """
SELECT DISTINCT tconst, parentTconst FROM gold g
WHERE parentTconst IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gold k WHERE k.tconst = g.parentTconst)"""

INVALID_YEAR_RANGES_SQL = _GOLD + """
SELECT DISTINCT tconst, startYear, endYear FROM gold
WHERE startYear IS NOT NULL AND endYear IS NOT NULL AND endYear < startYear"""


def series_summary(gold: DataFrame) -> DataFrame:
    """Per parent key: series title, episodes, seasons, episode ratings and year span.

    Aggregates are partial before the shuffle, so a daily show with a large
    share of all episodes costs one row per task. The series title comes from
    gold rows whose key is a parent, found by a semi-join against the parent
    keys rather than by aggregating every title.
    """
    episodes = gold.where(F.col("parentTconst").isNotNull())
    per_parent = episodes.groupBy("parentTconst").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.countDistinct("seasonNumber").alias("seasons"),
        F.count("averageRating").alias("rated_episodes"),
        F.avg("averageRating").alias("mean_episode_rating"),
        F.min("startYear").alias("first_year"),
        F.max("startYear").alias("last_year"),
    )
    parent_keys = per_parent.select(F.col("parentTconst").alias("tconst"))
    titles = (gold.select("tconst", "primaryTitle")
              .join(parent_keys, "tconst", "left_semi")
              .groupBy("tconst").agg(F.min("primaryTitle").alias("series_title"))
              .withColumnRenamed("tconst", "parentTconst"))
    return per_parent.join(titles, "parentTconst", "left").select(
        "parentTconst", "series_title", "episodes", "seasons", "rated_episodes",
        "mean_episode_rating", "first_year", "last_year")


def season_ratings(gold: DataFrame) -> DataFrame:
    """Episodes, rated episodes, mean rating and total votes per series season."""
    return (gold.where(F.col("parentTconst").isNotNull() & F.col("seasonNumber").isNotNull())
            .groupBy("parentTconst", "seasonNumber")
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.count("averageRating").alias("rated_episodes"),
                 F.avg("averageRating").alias("mean_rating"),
                 F.sum(F.col("numVotes").cast("bigint")).alias("total_votes")))


def season_rating_trend(gold: DataFrame) -> DataFrame:
    """Per series, the mean episode rating of each rated season in order and how it moves.

    change: against the rated season before; series_change: of the last rated season against
    the first, above 0 for a rising series. NULL where there is nothing to compare with.
    Episodes are averaged before the windows, which thus see one row per season.
    """
    seasons = (gold.where(F.col("parentTconst").isNotNull() & F.col("seasonNumber").isNotNull()
                          & F.col("averageRating").isNotNull())
               .groupBy("parentTconst", "seasonNumber").agg(F.avg("averageRating").alias("mean_rating")))
    in_order = Window.partitionBy("parentTconst").orderBy("seasonNumber")
    series = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    overall = F.last("mean_rating").over(series) - F.first("mean_rating").over(series)
    return seasons.select(
        "parentTconst", "seasonNumber", F.row_number().over(in_order).alias("position"), "mean_rating",
        F.round(F.col("mean_rating") - F.lag("mean_rating").over(in_order), 10).alias("change"),
        F.when(F.count("*").over(series) > 1, F.round(overall, 10)).alias("series_change"))


def season_episode_gaps(gold: DataFrame) -> DataFrame:
    """Seasons whose episode numbers (from 1 up) leave gaps between their min and max."""
    per_season = (gold.where(F.col("parentTconst").isNotNull() & F.col("seasonNumber").isNotNull()
                             & F.col("episodeNumber").isNotNull() & (F.col("episodeNumber") >= 1))
                  .groupBy("parentTconst", "seasonNumber")
                  .agg(F.countDistinct("episodeNumber").alias("numbers"),
                       F.min("episodeNumber").alias("min_episode"),
                       F.max("episodeNumber").alias("max_episode")))
    missing = (F.col("max_episode").cast("bigint") - F.col("min_episode") + 1 - F.col("numbers"))
    return per_season.withColumn("missing", missing).where(F.col("missing") > 0)


def episode_numbering_conflicts(gold: DataFrame) -> DataFrame:
    """Episode numbers held by two or more distinct episodes of one series season.

    Keys are deduplicated per slot before grouping, so the collected arrays
    hold each conflicting key once.
    """
    slot = ["parentTconst", "seasonNumber", "episodeNumber"]
    keyed = (gold.where(F.col("parentTconst").isNotNull() & F.col("seasonNumber").isNotNull()
                        & F.col("episodeNumber").isNotNull() & F.col("tconst").isNotNull())
             .select(*slot, "tconst").distinct())
    return (keyed.groupBy(*slot)
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("tconst")).alias("tconsts"))
            .where(F.col("n") >= 2).drop("n"))


def orphan_episodes(gold: DataFrame) -> DataFrame:
    """Distinct (episode, parent) pairs whose parent key is no title of gold.

    The missing parents are found first on the distinct parent keys (a small
    table); the episode rows are then semi-joined to them.
    """
    pairs = gold.where(F.col("parentTconst").isNotNull()).select("tconst", "parentTconst")
    parents = pairs.select("parentTconst").distinct()
    keys = gold.where(F.col("tconst").isNotNull()).select(F.col("tconst").alias("parentTconst"))
    missing = parents.join(keys, "parentTconst", "left_anti")
    return pairs.join(missing, "parentTconst", "left_semi").distinct().select("tconst", "parentTconst")


def invalid_year_ranges(gold: DataFrame) -> DataFrame:
    """Distinct titles whose end year lies before their start year."""
    return (gold.where(F.col("startYear").isNotNull() & F.col("endYear").isNotNull()
                       & (F.col("endYear") < F.col("startYear")))
            .select("tconst", "startYear", "endYear").distinct())
