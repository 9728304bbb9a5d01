"""The six-title golden fixture: cleaning, typing, joins and the gold rows they give."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake import schemas as S
from cinelake.functions import clean, to_boolean, to_double, to_int_rounded, year_key
from cinelake.plans.pipeline import gold_candidates, silver_rows
from cinelake.sources.feeds import Feeds

M = "\\N"  # the feeds' null marker

BASICS = [
    ("tt1", "movie", "  Harbor ", "Harbor", "0", "1999", M, "101", "Drama,Romance"),
    ("tt2", "tvSeries", "Orchard", f" {M} ", "0", "2001", "2004", M, "Comedy"),
    ("tt3", "tvEpisode", "Pilot", "Pilot", "0", "2001", M, "22.5", "Comedy"),
    ("tt4", "short", '"Unclosed', "  ", "1", M, M, "Drama", M),
    ("tt5", "movie", f"A{M}b", None, "2", "n/a", M, "2147483648", "Horror"),
    ("tt6", "tvEpisode", "Finale", "Finale", M, "2004.7", M, "45", "Comedy"),
]
RATINGS = [("tt1", "7.5", "1200"), ("tt2", "8.0", "300"), ("tt3", M, M), ("tt9", "5.0", "10")]
EPISODES = [("tt3", "tt2", "1", "1"), ("tt6", "tt8", M, "12")]

EXPECTED_GOLD = {
    ("tt1", "movie", "Harbor", "Harbor", False, 1999, None, 101, "Drama,Romance", 7.5, 1200, None, None, None),
    ("tt2", "tvSeries", "Orchard", None, False, 2001, 2004, None, "Comedy", 8.0, 300, None, None, None),
    ("tt3", "tvEpisode", "Pilot", "Pilot", False, 2001, None, 23, "Comedy", None, None, "tt2", 1, 1),
    ("tt4", "short", '"Unclosed', "", True, None, None, None, None, None, None, None, None, None),
    ("tt5", "movie", f"A{M}b", None, None, None, None, None, "Horror", None, None, None, None, None),
    ("tt6", "tvEpisode", "Finale", "Finale", None, 2004, None, 45, "Comedy", None, None, "tt8", None, 12),
}


@pytest.fixture()
def feeds(spark):
    return Feeds(spark.createDataFrame(BASICS, S.BASICS_SCHEMA),
                 spark.createDataFrame(RATINGS, S.RATINGS_SCHEMA),
                 spark.createDataFrame(EPISODES, S.EPISODE_SCHEMA))


def test_gold_rows_of_the_fixture(feeds):
    got = {tuple(r) for r in gold_candidates(feeds).collect()}
    assert got == EXPECTED_GOLD


def test_silver_layout(feeds):
    silver = silver_rows(feeds)
    assert silver.columns == S.SILVER_STRING_COLUMNS + ["startYear"]
    assert dict(silver.dtypes)["startYear"] == "int"
    assert silver.count() == 6  # tt9 has no title and is dropped


def test_repeated_side_key_multiplies_rows(spark, feeds):
    doubled = Feeds(feeds.basics, feeds.ratings.unionByName(
        spark.createDataFrame([("tt1", "6.0", "5")], S.RATINGS_SCHEMA)), feeds.episodes)
    assert silver_rows(doubled).count() == 7


@pytest.mark.parametrize("raw, want", [
    ("2004.7", 2004), ("-3.9", -3), ("+12", 12), ("1999.", 1999), (".5", None), ("1e3", None),
    ("n/a", None), ("", None), ("99999999999", None), ("2147483647", 2147483647), ("2004\n", None),
])
def test_year_key(spark, raw, want):
    assert spark.range(1).select(year_key(F.lit(raw))).first()[0] == want


@pytest.mark.parametrize("raw, want", [
    ("2.5", 3), ("-2.5", -3), ("1.4", 1), ("1e2", 100), ("1E2", 100), ("2147483648", None),
    ("abc", None), ("", None), ("1_000", None), ("0x1F", None), ("7,5", None), ("-0.5", -1),
    ("12\n", None), ("\t12", None),
])
def test_int_rounding(spark, raw, want):
    assert spark.range(1).select(to_int_rounded(F.lit(raw))).first()[0] == want


@pytest.mark.parametrize("raw, want", [
    ("7.5", 7.5), ("1e1", 10.0), ("unrated", None), ("7,5", None), ("1.5d", None), ("NaN", None),
])
def test_double(spark, raw, want):
    assert spark.range(1).select(to_double(F.lit(raw))).first()[0] == want


@pytest.mark.parametrize("raw, want", [
    ("1", True), ("TRUE", True), ("t", True), ("Yes", True), ("y", True), ("0", False),
    ("false", False), ("F", False), ("no", False), ("N", False), ("2", None), ("", None),
])
def test_boolean(spark, raw, want):
    assert spark.range(1).select(to_boolean(F.lit(raw))).first()[0] == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t \\NabcÅ", max_size=8), min_size=1, max_size=8))
def test_cleaning_is_idempotent_and_only_strips_spaces(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(clean("v").alias("once"), clean(clean("v")).alias("twice"), "v").collect()
    for r in rows:
        assert r.once == r.twice
        stripped = r.v.strip(" ")
        assert r.once == (None if stripped == M else stripped)


def test_results_do_not_depend_on_ansi_mode(spark, feeds):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        relaxed = {tuple(r) for r in gold_candidates(feeds).collect()}
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = {tuple(r) for r in gold_candidates(feeds).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert relaxed == strict == EXPECTED_GOLD
