"""Physical plans: pruned scans, pushed filters, partial limits, no Python in the hot path."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.operators.enrich import enrich_left
from cinelake.plans import pipeline
from cinelake.sources.feeds import load_feed_tables
from tests.test_publishing import _feeds, _roots


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[list[str]]:
    return [m.split(",") for m in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def _names(cols: list[str]) -> set[str]:
    return {c.split("#")[0] for c in cols}


def test_metrics_read_only_the_columns_they_need(spark, small):
    scans = [_names(s) for s in _scans(_plan(jobs.year_type_metrics(spark, small)))]
    assert {"tconst", "titleType", "startYear", "runtimeMinutes"} in scans
    assert {"tconst", "averageRating", "numVotes"} in scans
    assert {"tconst"} in scans  # the episode feed only contributes its key to the join
    assert all("primaryTitle" not in s and "genres" not in s for s in scans)


def test_filters_on_published_gold_reach_the_scan(spark, tmp_path):
    silver, gold = _roots(tmp_path)
    pipeline.bronze_to_silver(spark, _feeds(spark), silver)
    pipeline.silver_to_gold(spark, silver, gold)
    plan = _plan(pipeline.read_gold(spark, gold).where(F.col("numVotes") > 100))
    assert "PushedFilters: [IsNotNull(numVotes), GreaterThan(numVotes,100)]" in plan


def test_top_k_limits_each_task_before_the_shuffle(spark, small):
    plan = _plan(jobs.top_rated_by_type(spark, small))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    plan = _plan(jobs.stratified_title_sample(spark, small))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_aggregates_combine_before_the_shuffle(spark, small):
    plan = _plan(jobs.latest_rating_per_title(spark, small))
    assert "partial_max" in plan


def test_core_plans_run_no_python(spark, small):
    for job in (jobs.silver_to_gold, jobs.year_type_metrics, jobs.feed_profile, jobs.rating_history_scd2,
                jobs.landing_upsert_gold, jobs.near_duplicate_titles):
        plan = _plan(job(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_each_feed_is_scanned_once_for_gold(spark, small):
    plan = pipeline.gold_candidates(load_feed_tables(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert len(_scans(plan)) == 3


def test_rows_without_a_key_are_dealt_out_in_the_join(spark):
    base = spark.range(0, 4000, 1, 16).select(F.lit(None).cast("string").alias("k"), "id")
    side = spark.createDataFrame([(None, 1), ("a", 2)], "k string, w int")
    joined = enrich_left(base, [side.hint("merge"), side.withColumnRenamed("w", "x").hint("merge")], "k")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(r["count"] for r in tasks) == 4000
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 2000


def test_gold_keeps_the_layout_of_silver(spark, tmp_path, small):
    silver, gold = _roots(tmp_path)
    pipeline.bronze_to_silver(spark, load_feed_tables(spark, small), silver)
    load = pipeline.silver_to_gold(spark, silver, gold)
    files = [len(list(Path(root).glob("v-*/startYear=*/*.parquet"))) for root in (silver, gold)]
    assert files[0] <= files[1] <= 1.1 * files[0] + 1
    assert load.rows == pipeline.read_silver(spark, silver).count()
