"""Runs per delivery, the lasting silver name, sound-key publishing, repaired files and title search.

Feed lines and titles are made up for the tests.
"""

from __future__ import annotations

import os
import subprocess
import sys
import threading
import unicodedata

import pytest
from pyspark.sql import functions as F

from cinelake import jobs
from cinelake import schemas as S
from cinelake.operators import changefeed
from cinelake.plans import elt, pipeline, tables

LINES = "landing string, feed string, line_no int, line string"


def _file(landing: str, feed: str, *rows: str, columns: list[str] | None = None) -> list[tuple]:
    header = "\t".join(columns or S.FEED_COLUMNS[feed])
    return [(landing, feed, i, line) for i, line in enumerate([header, *rows], 1)]


def _title(key: str, name: str) -> str:
    return "\t".join([key, "movie", name, name, "0", "2001", "\\N", "90", "Drama"])


SWAPPED = ["tconst", "numVotes", "averageRating"]


@pytest.fixture(scope="module")
def lines(spark):
    b, r, e = S.BASICS_FILE, S.RATINGS_FILE, S.EPISODE_FILE
    rows = [
        *_file("d1", b, _title("tt1", "One"), _title("tt2", "Two")), *_file("d1", r, "tt1\t7.0\t10"), *_file("d1", e),
        *_file("d2", b, _title("tt1", "Uno")),
        *_file("d3", b, _title("tt3", "Three"), _title("tt3", "Drei")), *_file("d3", r),
        *_file("d4", b, _title("tt1", "Eins"), "", _title("tt4", "Four")), *_file("d4", r, "tt1\t99\t8.5", "tt4", columns=SWAPPED),
        *_file("d5", b, _title("tt1", "One again") + "\r\r"), *_file("d5", r), *_file("d5", e, "x", columns=["wrong"]),
    ]
    return spark.createDataFrame(rows, LINES).repartition(3)


def test_every_delivery_runs_and_reports_what_is_served(spark, lines):
    silver, gold = tables.fresh_dir(spark, "silver"), tables.fresh_dir(spark, "gold")
    first = elt.run_deliveries(spark, lines.where("landing <= 'd2'"), silver, gold, "deliveries_silver")
    assert [tuple(r) for r in first.collect()] == [("d1", None, 2, "d1", "d1"), ("d2", "feeds", None, "d1", "d1")]
    reader = spark.newSession()
    held = reader.table("deliveries_silver")
    early = held.collect()
    rest = elt.run_deliveries(spark, lines.where("landing > 'd2'"), silver, gold, "deliveries_silver")
    assert [tuple(r) for r in rest.collect()] == [
        ("d3", "gold", 2, "d3", "d1"), ("d4", "feeds", None, "d3", "d1"), ("d5", None, 1, "d5", "d5")]
    # what was opened before stays whole; the name now stands for the newest load
    assert sorted(map(str, held.collect())) == sorted(map(str, early))
    assert [r.primaryTitle for r in reader.table("deliveries_silver").collect()] == ["One again"]


def test_deliveries_are_built_at_the_same_time(spark, lines, monkeypatch):
    together, rows = threading.Barrier(3, timeout=120), pipeline.silver_rows

    def wait_for_the_others(feeds):
        together.wait()
        return rows(feeds)

    monkeypatch.setattr(pipeline, "silver_rows", wait_for_the_others)
    runs = elt.run_deliveries(spark, lines, tables.fresh_dir(spark, "silver"), tables.fresh_dir(spark, "gold"))
    assert [r.gold_landing for r in runs.collect()] == ["d1", "d1", "d1", "d1", "d5"]


def test_command_names_the_stage_and_every_missing_feed(spark, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = os.environ | {"PYTHONPATH": root, "SILVER_DIR": str(tmp_path / "silver"), "GOLD_DIR": str(tmp_path / "gold"),
                                "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
    done = subprocess.run([sys.executable, "-m", "cinelake.run", "--bronze", str(tmp_path)], env=environment,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 1
    assert "failed at feeds: missing required feeds: basics, ratings" in done.stderr


def test_stopped_write_leaves_no_files(spark, tmp_path):
    root = str(tmp_path / "silver")
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("string").alias("tconst"), F.lit(1).alias("startYear"))
    with pytest.raises(Exception, match="stopped"):
        pipeline.write_version(broken, root, S.SILVER_SCHEMA)
    assert not os.path.exists(root) or os.listdir(root) == []


def test_published_and_quarantined_rows_are_all_distinct_rows(spark, odd):
    gold = jobs._gold(spark, odd)
    load = pipeline.publish_sound_gold(spark, gold, *(tables.fresh_dir(spark, x) for x in ("gold", "quarantine")))
    rows = {tuple(r) for r in gold.collect()}
    keys = [r[0] for r in rows]
    published = [tuple(r) for r in load.published.collect()]
    quarantined = [tuple(r) for r in load.quarantined.collect()]
    assert set(published) == {r for r in rows if r[0] is not None and keys.count(r[0]) == 1}
    assert {r[:-1] for r in quarantined} == rows - set(published)
    assert {r[-1] == pipeline.NULL_KEY for r in quarantined if r[0] is None} <= {True}
    assert (load.published_rows, load.quarantined_rows) == (len(published), len(quarantined))
    assert load.published_rows and load.quarantined_rows and len(published) + len(quarantined) == len(rows)


def test_refreshing_twice_equals_once(spark, small):
    gold, updates = jobs._gold(spark, small), jobs._updates(spark, small)
    once = changefeed.refresh_ratings(gold, updates)
    twice = changefeed.refresh_ratings(once, updates.union(updates).orderBy("numVotes"))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.count() == gold.count()


def _words(text: str | None) -> set[str]:
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text or "")
    return set(kept.replace("İ", "i").lower().replace("ς", "σ").split())
