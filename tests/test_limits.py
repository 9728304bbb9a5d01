"""Extreme values and rejected loads: nothing aborts a job or takes served rows away."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake import schemas as S
from cinelake.functions import to_int_rounded
from cinelake.operators.enrich import enrich_left
from cinelake.plans import pipeline, tables


def _silver(spark, rows):
    frame = spark.createDataFrame(rows, "tconst string, startYear int, runtimeMinutes string")
    missing = [c for c in S.SILVER_STRING_COLUMNS if c not in frame.columns]
    return frame.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])


def _publish(spark, rows, name, view):
    silver, gold = tables.fresh_dir(spark, f"{name}-silver"), tables.fresh_dir(spark, f"{name}-gold")
    version = tables.new_version(silver)
    pipeline.write_partitioned(_silver(spark, rows), version)
    tables.commit(spark, silver, version)
    return pipeline.silver_to_gold(spark, silver, gold, view_name=view)


def test_huge_exponents_are_judged_from_the_text(spark):
    values = {"1e-2000000000": 0, "1e2000000000": None, "-0.0e+99999": 0, "1e2": 100, "2.5": 3, "15e-1": 2,
              "1e00002": 100, "x": None, "2147483647": 2147483647, "-2147483648": -2147483648, "2147483648": None}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", to_int_rounded("v")).collect()
    assert dict(map(tuple, rows)) == values


def test_a_rejected_load_keeps_the_served_view(spark):
    clean = _publish(spark, [("tt1", 2001, "90")], "clean", "kept_gold")
    dirty = _publish(spark, [("tt2", 2001, "90"), ("tt2", 2002, "80")], "dirty", "kept_gold")
    assert clean.accepted and not dirty.accepted
    assert [r.tconst for r in spark.table("kept_gold").collect()] == ["tt1"]


def test_null_keys_stay_and_match_nothing(spark):
    base = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "k string, v int")
    side = spark.createDataFrame([("a", 10), ("a", 11), (None, 12)], "k string, w int")
    rows = sorted((r.k or "", r.v, r.w or 0) for r in enrich_left(base, [side], "k").collect())
    assert rows == [("", 2, 0), ("", 3, 0), ("a", 1, 10), ("a", 1, 11)]
