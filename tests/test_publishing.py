"""Silver and gold publishing: versions, key checks, failures, reruns and pruned reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake import schemas as S
from cinelake.plans import elt, pipeline, serving, tables
from cinelake.sources.feeds import Feeds
from tests.test_golden import BASICS, EPISODES, EXPECTED_GOLD, RATINGS


def _feeds(spark, basics=BASICS, ratings=RATINGS, episodes=EPISODES):
    return Feeds(spark.createDataFrame(basics, S.BASICS_SCHEMA),
                 spark.createDataFrame(ratings, S.RATINGS_SCHEMA),
                 spark.createDataFrame(episodes, S.EPISODE_SCHEMA))


def _roots(tmp_path):
    return str(tmp_path / "silver"), str(tmp_path / "gold")


def test_silver_then_gold_publishes_when_the_key_holds(spark, tmp_path):
    silver, gold = _roots(tmp_path)
    written = pipeline.bronze_to_silver(spark, _feeds(spark), silver)
    assert written.count() == 6
    load = pipeline.silver_to_gold(spark, silver, gold, view_name="gold_titles")
    assert load.accepted and load.rows == 6
    assert {tuple(r) for r in pipeline.read_gold(spark, gold).collect()} == EXPECTED_GOLD
    assert spark.table("gold_titles").count() == 6
    assert dict(spark.table("gold_titles").dtypes)["isAdult"] == "boolean"


def test_gold_view_follows_each_accepted_load(spark, tmp_path):
    silver, gold = _roots(tmp_path)
    pipeline.bronze_to_silver(spark, _feeds(spark), silver)
    pipeline.silver_to_gold(spark, silver, gold, view_name="gold_titles_v")
    pipeline.bronze_to_silver(spark, _feeds(spark, basics=BASICS[1:]), silver)
    pipeline.silver_to_gold(spark, silver, gold, view_name="gold_titles_v")
    assert spark.table("gold_titles_v").count() == 5
    pipeline.bronze_to_silver(spark, _feeds(spark, ratings=RATINGS + [("tt2", "1.0", "1")]), silver)
    assert not pipeline.silver_to_gold(spark, silver, gold, view_name="gold_titles_v").accepted
    assert spark.table("gold_titles_v").count() == 5


def test_repeated_key_is_rejected_and_previous_gold_stays(spark, tmp_path):
    silver, gold = _roots(tmp_path)
    pipeline.bronze_to_silver(spark, _feeds(spark), silver)
    assert pipeline.silver_to_gold(spark, silver, gold).accepted
    bad = _feeds(spark, ratings=RATINGS + [("tt1", "6.0", "5")])
    pipeline.bronze_to_silver(spark, bad, silver)
    load = pipeline.silver_to_gold(spark, silver, gold)
    assert not load.accepted and load.rows == 7
    assert [tuple(r) for r in load.violations.collect()] == [("tt1", 2)]
    assert {tuple(r) for r in pipeline.read_gold(spark, gold).collect()} == EXPECTED_GOLD


def test_null_key_is_a_violation(spark, tmp_path):
    silver, gold = _roots(tmp_path)
    rows = BASICS + [("\\N",) + BASICS[0][1:]]
    pipeline.bronze_to_silver(spark, _feeds(spark, basics=rows), silver)
    load = pipeline.silver_to_gold(spark, silver, gold)
    assert not load.accepted
    assert [tuple(r) for r in load.violations.collect()] == [(None, 1)]


def test_rerun_replaces_the_whole_dataset(spark, tmp_path):
    silver, gold = _roots(tmp_path)
    pipeline.bronze_to_silver(spark, _feeds(spark), silver)
    first = sorted(tuple(r) for r in pipeline.read_silver(spark, silver).collect())
    pipeline.bronze_to_silver(spark, _feeds(spark), silver)
    assert sorted(tuple(r) for r in pipeline.read_silver(spark, silver).collect()) == first
    pipeline.bronze_to_silver(spark, _feeds(spark, basics=BASICS[1:]), silver)
    years = {r[0] for r in pipeline.read_silver(spark, silver).select("startYear").collect()}
    assert 1999 not in years and pipeline.read_silver(spark, silver).count() == 5


def test_all_null_years_read_back_as_int(spark, tmp_path):
    silver, _ = _roots(tmp_path)
    rows = [r[:5] + ("\\N",) + r[6:] for r in BASICS]
    pipeline.bronze_to_silver(spark, _feeds(spark, basics=rows), silver)
    df = pipeline.read_silver(spark, silver)
    assert dict(df.dtypes)["startYear"] == "int"
    assert df.where(F.col("startYear").isNull()).count() == 6


def test_empty_basics_gives_readable_empty_layers(spark, tmp_path):
    silver, gold = _roots(tmp_path)
    pipeline.bronze_to_silver(spark, _feeds(spark, basics=[]), silver)
    load = pipeline.silver_to_gold(spark, silver, gold)
    assert load.accepted and load.rows == 0
    assert pipeline.read_gold(spark, gold).columns == S.GOLD_COLUMNS


def test_stopped_load_leaves_previous_version_served(spark, tmp_path):
    silver, _ = _roots(tmp_path)
    pipeline.bronze_to_silver(spark, _feeds(spark), silver)
    served = tables.current_version(spark, silver)
    # a version folder written without its commit record, as a stopped run leaves it
    pipeline.write_partitioned(pipeline.silver_rows(_feeds(spark, basics=BASICS[:1])), tables.new_version(silver))
    assert tables.current_version(spark, silver) == served
    assert pipeline.read_silver(spark, silver).count() == 6


def test_year_range_reads_only_matching_partitions(spark, tmp_path):
    silver, _ = _roots(tmp_path)
    pipeline.bronze_to_silver(spark, _feeds(spark), silver)
    df = serving.filter_years(spark, silver, 2000, 2003)
    assert {r.tconst for r in df.collect()} == {"tt2", "tt3"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(startYear" in plan
    assert "startYear#" in plan and ">= 2000" in plan


def test_serving_view_reads_silver_by_name(spark, tmp_path):
    silver, _ = _roots(tmp_path)
    pipeline.bronze_to_silver(spark, _feeds(spark), silver)
    serving.serving_view(spark, "titles_silver_test", silver)
    assert spark.sql("SELECT count(*) FROM titles_silver_test WHERE startYear IS NULL").first()[0] == 2


def test_run_elt_names_every_missing_required_feed(spark, tmp_path):
    silver, gold = _roots(tmp_path)
    sources = elt.file_feeds(str(tmp_path / "bronze"))
    result = elt.run_elt(spark, sources, silver, gold)
    assert result.failure == "missing required feeds: basics, ratings"
    report = {r.layer: (r.rows, r.ok) for r in result.report.collect()}
    assert report == {"basics": (None, False), "ratings": (None, False), "episodes": (0, True),
                      "silver": (None, False), "gold": (None, False)}
    with pytest.raises(RuntimeError):
        result.raise_for_failure()


def test_run_elt_from_tsv_files(spark, tmp_path):
    bronze = tmp_path / "bronze"
    bronze.mkdir()

    def write(name, cols, rows):
        with open(bronze / name, "w", encoding="utf-8") as fh:
            fh.write("\t".join(cols) + "\n")
            for row in rows:
                fh.write("\t".join("" if v is None else v for v in row) + "\n")

    write(S.BASICS_FILE, S.BASICS_COLUMNS, BASICS)
    write(S.RATINGS_FILE, S.RATINGS_COLUMNS, RATINGS)
    silver, gold = _roots(tmp_path)
    result = elt.run_elt(spark, elt.file_feeds(str(bronze)), silver, gold)
    report = {r.layer: (r.rows, r.ok) for r in result.report.collect()}
    assert report == {"basics": (6, True), "ratings": (4, True), "episodes": (0, True),
                      "silver": (6, True), "gold": (6, True)}
    gold_rows = {r.tconst: r for r in pipeline.read_gold(spark, gold).collect()}
    assert gold_rows["tt3"].parentTconst is None and gold_rows["tt1"].numVotes == 1200


def _bronze(tmp_path, files):
    bronze = tmp_path / "bronze"
    bronze.mkdir()
    for name, (cols, rows) in files.items():
        with open(bronze / name, "w", encoding="utf-8") as fh:
            if cols is not None:
                fh.write("\t".join(cols) + "\n")
                for row in rows:
                    fh.write("\t".join("" if v is None else v for v in row) + "\n")
    return str(bronze)


def test_zero_byte_required_feed_counts_as_missing(spark, tmp_path):
    bronze = _bronze(tmp_path, {S.BASICS_FILE: (S.BASICS_COLUMNS, BASICS), S.RATINGS_FILE: (None, [])})
    silver, gold = _roots(tmp_path)
    result = elt.run_elt(spark, elt.file_feeds(bronze), silver, gold)
    assert result.failure == "missing required feeds: ratings"
    assert tables.current_version(spark, silver) is None  # nothing was written


def test_header_only_feeds_are_present_and_empty(spark, tmp_path):
    bronze = _bronze(tmp_path, {S.BASICS_FILE: (S.BASICS_COLUMNS, BASICS),
                                S.RATINGS_FILE: (S.RATINGS_COLUMNS, []),
                                S.EPISODE_FILE: (S.EPISODE_COLUMNS, [])})
    silver, gold = _roots(tmp_path)
    result = elt.run_elt(spark, elt.file_feeds(bronze), silver, gold)
    report = {r.layer: (r.rows, r.ok) for r in result.report.collect()}
    assert report == {"basics": (6, True), "ratings": (0, True), "episodes": (0, True),
                      "silver": (6, True), "gold": (6, True)}
    assert pipeline.read_gold(spark, gold).where(F.col("averageRating").isNotNull()).count() == 0
