"""Ready-to-run jobs over a folder of catalogue tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``title_basics``, ``title_ratings``, ``title_episode``, ``rating_updates``,
``feed_lines``) and returns a DataFrame. Jobs that write datasets do so below
the shared folder named by ``spark.checkpoint.dir``, in a fresh folder per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas as S
from cinelake.functions import clean, clean_columns, year_key
import datetime as _dt
from collections.abc import Sequence

from cinelake.operators import (
    changefeed, episodes, learning, lineage, metrics, profiling, quality, search, similarity, sketches,
)
from cinelake.plans import dashboard, elt, landings, pipeline, serving, tables
from cinelake.sources import landed
from cinelake.sources.feeds import infer_types, load_feed_tables, read_table


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.gold_candidates(load_feed_tables(spark, tables_dir))


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/{S.RATING_UPDATES_TABLE}.parquet",
                      S.RATING_UPDATES_SCHEMA)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/{S.FEED_LINES_TABLE}.parquet",
                      S.FEED_LINES_SCHEMA)


def _silver_written(spark: SparkSession, tables_dir: str) -> str:
    """Run bronze to silver into a fresh silver location; returns the location."""
    silver_root = tables.fresh_dir(spark, "silver")
    pipeline.bronze_to_silver(spark, load_feed_tables(spark, tables_dir), silver_root)
    return silver_root


# --- cleaning and typing -------------------------------------------------------

def clean_feed_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basics feed with every value trimmed and the null marker turned into NULL."""
    return clean_columns(load_feed_tables(spark, tables_dir).basics)


def start_year_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned key and startYear typed as the integer partition key, per basics row."""
    basics = load_feed_tables(spark, tables_dir).basics
    return basics.select(clean("tconst").alias("tconst"),
                         year_key(clean("startYear")).alias("startYear"))


def gold_typed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw value of the typed feed columns with its gold conversion."""
    return quality.typed_value_catalogue(load_feed_tables(spark, tables_dir))


# --- bronze, silver, gold --------------------------------------------------------

def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver from the feeds into a fresh location and return the rows read back."""
    silver_root = tables.fresh_dir(spark, "silver")
    return pipeline.bronze_to_silver(spark, load_feed_tables(spark, tables_dir), silver_root)


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver, type it into gold, publish it if the key holds; returns the candidate rows."""
    silver_root = _silver_written(spark, tables_dir)
    gold_root = tables.fresh_dir(spark, "gold")
    return pipeline.silver_to_gold(spark, silver_root, gold_root, view_name="titles_gold").candidates


def silver_serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver and expose every silver column as the ``titles_silver`` view."""
    return serving.serving_view(spark, "titles_silver", _silver_written(spark, tables_dir))


def silver_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year partition of the written silver dataset, NULL year included."""
    silver = pipeline.read_silver(spark, _silver_written(spark, tables_dir))
    return silver.groupBy(S.PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def titles_in_years(spark: SparkSession, tables_dir: str,
                    first_year: int = 2000, last_year: int = 2010) -> DataFrame:
    """Gold-typed titles released in an inclusive year range, read by partition pruning."""
    return serving.filter_years(spark, _silver_written(spark, tables_dir), first_year, last_year)


def gold_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold keys that are NULL or repeated, with their row counts."""
    return quality.key_violations(_gold(spark, tables_dir), [S.GOLD_KEY])


def gold_publish_sound_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every title whose key is sound and quarantine the other gold rows; returns the published ones."""
    return pipeline.publish_sound_gold(spark, _gold(spark, tables_dir), tables.fresh_dir(spark, "gold"),
                                       tables.fresh_dir(spark, "quarantine")).published


def gold_rating_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows with the newest rating and vote count that the change feed knows."""
    return changefeed.refresh_ratings(_gold(spark, tables_dir), _updates(spark, tables_dir))


def title_name_search(spark: SparkSession, tables_dir: str, searches: Sequence[str] = search.EXAMPLES) -> DataFrame:
    """Titles whose primary or original title has every word of a search."""
    return search.find(search.word_index(_gold(spark, tables_dir)), searches)


def daily_landing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job once per landing, as a daily schedule does; how each run ended and what is served."""
    return elt.run_deliveries(spark, _lines(spark, tables_dir), tables.fresh_dir(spark, "silver"),
                              tables.fresh_dir(spark, "gold"))


def shared_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after the daily runs, read by its lasting name in a session that took no part in them."""
    silver_root = tables.fresh_dir(spark, "silver")
    name = "titles_" + silver_root.rsplit("-", 1)[-1]
    elt.run_deliveries(spark, _lines(spark, tables_dir), silver_root, tables.fresh_dir(spark, "gold"), name)
    reader = spark.newSession()
    return reader.table(name) if reader.catalog.tableExists(name) else reader.createDataFrame([], S.SILVER_SCHEMA)


def quarantined_landing_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the sound landings, then replay those whose files only had their columns in another order."""
    root, lines = tables.fresh_dir(spark, "titles"), _lines(spark, tables_dir)
    landings.apply_landings(spark, lines, root)
    landings.replay_repaired(spark, lines, root)
    return landings.read_keyed_table(spark, root)


def landing_withdrawal(spark: SparkSession, tables_dir: str, withdrawn: str | None = None) -> DataFrame:
    """Apply all landings, then undo one of them (the second applied one unless named); returns the title table."""
    root, lines = tables.fresh_dir(spark, "titles"), _lines(spark, tables_dir)
    landings.apply_landings(spark, lines, root)
    if withdrawn is None:
        first_two = landings.applied_landings(spark, root).orderBy("landing").take(2)
        withdrawn = first_two[1].landing if len(first_two) == 2 else None
    if withdrawn is not None:
        landings.withdraw_landing(spark, lines, root, withdrawn)
    return landings.read_keyed_table(spark, root)


def dashboard_metrics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per release year and title type, renewed after each landing for the years that it touched."""
    titles_root, metrics_root = tables.fresh_dir(spark, "titles"), tables.fresh_dir(spark, "dashboard-metrics")
    dashboard.follow_landings(spark, _lines(spark, tables_dir), titles_root, metrics_root)
    return dashboard.read_metrics(spark, metrics_root)


# --- metrics over gold ------------------------------------------------------------

def year_type_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, rated titles, mean rating, total votes and mean runtime per year and type."""
    return metrics.year_type_metrics(_gold(spark, tables_dir))


def runtime_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and mean rating per title type and ten-minute runtime band."""
    return metrics.runtime_bands(_gold(spark, tables_dir))


def title_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title type: titles, adult and rated shares, mean rating and runtime."""
    return metrics.title_type_summary(_gold(spark, tables_dir))


def release_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per release year with the change against the year before."""
    return metrics.release_trend(_gold(spark, tables_dir))


def genre_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, rated titles, mean rating and total votes per genre."""
    return metrics.genre_metrics(_gold(spark, tables_dir))


def decade_genre_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and mean rating per decade and genre, with decade subtotals and a grand total."""
    return metrics.decade_genre_rollup(_gold(spark, tables_dir))


def genre_share_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each genre among the titles of a decade."""
    return metrics.genre_share_by_decade(_gold(spark, tables_dir))


def genre_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and mean rating for each pair of genres appearing together."""
    return metrics.genre_pair_counts(_gold(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and votes per whole-point rating band and title type."""
    return metrics.rating_distribution(_gold(spark, tables_dir))


def unrated_titles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of titles without a rating per release year."""
    return metrics.unrated_titles_by_year(_gold(spark, tables_dir))


def runtime_percentiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact runtime median, 90th percentile and maximum per title type."""
    return metrics.runtime_percentiles_by_type(_gold(spark, tables_dir))


def approx_vote_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate vote-count percentiles per title type."""
    return metrics.approx_vote_quantiles(_gold(spark, tables_dir))


def top_rated_by_type(spark: SparkSession, tables_dir: str, k: int = 10,
                      min_votes: int = 1000) -> DataFrame:
    """Top k best-rated titles per title type among those with enough votes."""
    return metrics.top_rated_by_type(_gold(spark, tables_dir), k, min_votes)


# --- series and episodes --------------------------------------------------------

def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: title, episodes, seasons, episode ratings and year span."""
    return episodes.series_summary(_gold(spark, tables_dir))


def season_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean episode rating and votes per series season."""
    return episodes.season_ratings(_gold(spark, tables_dir))


def season_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean episode rating of each season and its change, to tell rising series from falling ones."""
    return episodes.season_rating_trend(_gold(spark, tables_dir))


def season_episode_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons whose episode numbering has gaps."""
    return episodes.season_episode_gaps(_gold(spark, tables_dir))


def episode_numbering_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episode numbers used by more than one episode in a series season."""
    return episodes.episode_numbering_conflicts(_gold(spark, tables_dir))


def orphan_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes whose series key matches no title."""
    return episodes.orphan_episodes(_gold(spark, tables_dir))


def invalid_year_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose end year lies before their start year."""
    return episodes.invalid_year_ranges(_gold(spark, tables_dir))


# --- feed quality ------------------------------------------------------------------

def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, null markers, blanks, padded values and distinct values per feed column."""
    return profiling.feed_profile(load_feed_tables(spark, tables_dir))


def cast_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed values present but not convertible to their gold type."""
    return profiling.cast_rejects(load_feed_tables(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that occur more than once with every raw value equal."""
    return profiling.exact_duplicate_rows(load_feed_tables(spark, tables_dir))


def conflicting_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title keys that come with different values in the same feed."""
    return profiling.conflicting_key_rows(load_feed_tables(spark, tables_dir))


def unmatched_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings keys matching no title: the rows the enrichment join drops."""
    return profiling.unmatched_ratings(load_feed_tables(spark, tables_dir))


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of broken references between the three feeds."""
    return profiling.referential_integrity_report(load_feed_tables(spark, tables_dir))


def episode_root_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode's top-level series by following parent links, loops flagged."""
    return lineage.episode_root_series(load_feed_tables(spark, tables_dir).episodes)


def duplicate_title_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of different keys sharing a normalized title, release year and type."""
    return quality.duplicate_title_candidates(_gold(spark, tables_dir))


def stratified_title_sample(spark: SparkSession, tables_dir: str, m: int = 100,
                            seed: int = 0) -> DataFrame:
    """Uniform random sample of up to m title keys per title type."""
    return sketches.stratified_sample(_gold(spark, tables_dir), "titleType", "tconst", m, seed)


# --- change feed -------------------------------------------------------------------

def latest_rating_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rating and votes of every title in the change feed."""
    return changefeed.latest_per_title(_updates(spark, tables_dir))


def late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates that first landed more than an hour after their event time."""
    return changefeed.late_updates(_updates(spark, tables_dir))


def daily_vote_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes at day end and growth since the previous day with data, per title."""
    return changefeed.daily_vote_growth(_updates(spark, tables_dir))


def trending_titles(spark: SparkSession, tables_dir: str,
                    as_of: _dt.datetime = _dt.datetime(2024, 12, 31, tzinfo=_dt.timezone.utc), k: int = 20) -> DataFrame:
    """Top titles by vote growth over the seven days before ``as_of`` (UTC)."""
    return changefeed.trending_titles(_updates(spark, tables_dir), as_of, k)


def rating_as_of(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Each title's rating at the start of every month of ``year`` (UTC)."""
    return changefeed.rating_as_of(_updates(spark, tables_dir), changefeed.month_starts(year))


def rating_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's rating history with validity intervals."""
    return changefeed.rating_history(_updates(spark, tables_dir))


def approx_distinct_titles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct titles updated per UTC day."""
    return sketches.approx_distinct_per_day(_updates(spark, tables_dir))


def heavy_hitter_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles receiving at least one percent of all rating updates."""
    return sketches.heavy_hitters(_updates(spark, tables_dir))


# --- landings ----------------------------------------------------------------------

def feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, data rows and go/no-go of every expected feed in every landing."""
    return landings.feed_audit(_lines(spark, tables_dir))


def parse_landed_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines of files with a correct header, split into fields."""
    return landed.parse_lines(_lines(spark, tables_dir))


def landing_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Found and expected header and line endings of every landed file."""
    return landed.file_headers(_lines(spark, tables_dir))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, short, long or quote-opened data lines of accepted files."""
    return landed.malformed_lines(_lines(spark, tables_dir))


def scan_optional_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episode lines of every landing as raw columns; landings without the file add nothing."""
    parsed = landed.parse_lines(_lines(spark, tables_dir))
    return landed.feed_columns(parsed, S.EPISODE_FILE)


def scan_tsv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ratings lines with each column's type inferred from its text."""
    parsed = landed.parse_lines(_lines(spark, tables_dir))
    return infer_types(landed.feed_columns(parsed, S.RATINGS_FILE), S.RATINGS_COLUMNS)


def landing_upsert_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed title table after applying every applicable landing in name order."""
    root = tables.fresh_dir(spark, "landed-titles")
    landings.apply_landings(spark, _lines(spark, tables_dir), root)
    return landings.read_keyed_table(spark, root)


def landing_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys each applied landing inserts or changes, with the changed columns."""
    return landings.snapshot_diff(_lines(spark, tables_dir))


def run_elt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit, bronze to silver and silver to gold in one job; rows and status per layer."""
    silver_root = tables.fresh_dir(spark, "silver")
    gold_root = tables.fresh_dir(spark, "gold")
    return elt.run_elt(spark, elt.table_feeds(tables_dir), silver_root, gold_root,
                       gold_view="titles_gold").report


# --- similarity and learning -------------------------------------------------------------

def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of same-type, same-year titles whose normalized titles are within two edits."""
    return similarity.near_duplicate_titles(_gold(spark, tables_dir))


def rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings of held-out titles from type, year, runtime and genres."""
    return learning.rating_prediction(_gold(spark, tables_dir))


def title_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of titles with similar type, era, runtime and genres."""
    return learning.title_clusters(_gold(spark, tables_dir))
