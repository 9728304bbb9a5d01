"""Operators without reference SQL, checked against plain-Python brute force."""

from __future__ import annotations

import itertools
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from cinelake import jobs
from cinelake import schemas as S
from cinelake.operators import lineage, sketches
from cinelake.sources.feeds import read_table


def _roots_brute(pairs):
    """Follow smallest-parent links per node in Python."""
    parent = {}
    for node, par in pairs:
        if node is None:
            continue
        if par is not None and (node not in parent or parent[node] is None or par < parent[node]):
            parent[node] = par
        else:
            parent.setdefault(node, None)
    out = {}
    for node in parent:
        seen, cur, depth = {node}, node, 0
        while parent.get(cur) is not None:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                out[node] = (None, None, True)
                break
            seen.add(cur)
        else:
            out[node] = (cur, depth, False)
    return out


def test_root_series_on_made_up_chains_and_loops(spark):
    # made-up links: a chain of four, a two-node loop, a self loop and a tail into a loop
    pairs = [("e1", "e2"), ("e2", "e3"), ("e3", "e4"), ("e4", "s1"), ("a", "b"), ("b", "a"),
             ("self", "self"), ("t", "a"), ("x", None), ("y", "z"), ("y", "w"), (None, "q")]
    df = spark.createDataFrame(pairs, "tconst string, parentTconst string")
    got = {r.tconst: (r.root, r.depth, r.cyclic) for r in lineage.episode_root_series(df).collect()}
    assert got == _roots_brute(pairs)
    assert got["e1"] == ("s1", 4, False) and got["t"] == (None, None, True)


def test_root_series_on_the_episode_feed(spark, medium):
    con = duckdb.connect()
    pairs = con.sql(f"""
        SELECT CASE WHEN trim(tconst, ' ') = '\\N' THEN NULL ELSE trim(tconst, ' ') END,
               CASE WHEN trim(parentTconst, ' ') = '\\N' THEN NULL ELSE trim(parentTconst, ' ') END
        FROM read_parquet('{os.path.join(medium, "title_episode.parquet")}')""").fetchall()
    got = {r.tconst: (r.root, r.depth, r.cyclic) for r in jobs.episode_root_series(spark, medium).collect()}
    assert got == _roots_brute(pairs)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_duplicates_on_made_up_titles(spark):
    # made-up titles with one and two edits, a swap and non-ASCII letters
    titles = ["harbor lights", "harbour lights", "harbor light", "harbor nights!", "orchard",
              "orchid", "ärger im haus", "arger im haus", "ärgern im hause", "pilot", "pilots", "x"]
    df = spark.createDataFrame([(f"tt{i}", "movie", 2000, t) for i, t in enumerate(titles)],
                               "tconst string, titleType string, startYear int, primaryTitle string")
    from cinelake.operators.similarity import near_duplicate_titles
    got = {(r.tconst_a, r.tconst_b): r.distance for r in near_duplicate_titles(df).collect()}
    want = {}
    for (i, a), (j, b) in itertools.combinations(enumerate(titles), 2):
        if len(a) >= 5 and len(b) >= 5 and _lev(a, b) <= 2:
            want[tuple(sorted((f"tt{i}", f"tt{j}")))] = _lev(a, b)
    assert got == want


def _updates(spark, folder):
    return read_table(spark, os.path.join(folder, "rating_updates.parquet"), S.RATING_UPDATES_SCHEMA)


def test_approx_distinct_is_within_the_allowed_error(spark, medium):
    exact = {r.day: r.n for r in _updates(spark, medium)
             .groupBy(F.to_date("event_time").alias("day")).agg(F.countDistinct("tconst").alias("n")).collect()}
    got = {r.day: r.titles for r in jobs.approx_distinct_titles_per_day(spark, medium).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 100 else 0.03 * n)


def test_heavy_hitters_meet_their_bounds(spark, medium):
    ups = _updates(spark, medium).select("update_id", "tconst", "averageRating", "numVotes", "event_time").distinct()
    total = ups.count()
    counts = {r.tconst: r.n for r in ups.groupBy("tconst").agg(F.count("*").alias("n")).collect()}
    got = {r.tconst: r.est_updates for r in jobs.heavy_hitter_titles(spark, medium).collect()}
    for t, n in counts.items():
        if n >= 0.01 * total:
            assert t in got
        if n < 0.005 * total:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.005 * total


def test_stratified_sample_properties(spark, medium):
    gold = jobs._gold(spark, medium)
    strata = Counter(r.titleType for r in gold.where(F.col("tconst").isNotNull())
                     .select("titleType", "tconst").distinct().collect())
    pairs = {(r.titleType, r.tconst) for r in gold.select("titleType", "tconst").collect()}
    first = sketches.stratified_sample(gold, "titleType", "tconst", 100, seed=1).collect()
    again = sketches.stratified_sample(gold, "titleType", "tconst", 100, seed=1).collect()
    other = sketches.stratified_sample(gold, "titleType", "tconst", 100, seed=2).collect()
    got = Counter(r.titleType for r in first)
    assert got == Counter({t: min(100, n) for t, n in strata.items()})
    assert all((r.titleType, r.tconst) in pairs for r in first)
    assert {tuple(r) for r in first} == {tuple(r) for r in again}
    assert {tuple(r) for r in first} != {tuple(r) for r in other}


def test_sample_is_roughly_uniform(spark):
    # 20 made-up keys in one stratum, 5 drawn per seed: each key's hit rate should be near 1/4
    df = spark.createDataFrame([("s", f"k{i}") for i in range(20)], "titleType string, tconst string")
    hits = Counter()
    for seed in range(200):
        hits.update(r.tconst for r in sketches.stratified_sample(df, "titleType", "tconst", 5, seed).collect())
    assert all(25 <= hits[f"k{i}"] <= 80 for i in range(20))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_rating_prediction_beats_the_mean(spark, request, folder):
    tables = request.getfixturevalue(folder)
    from cinelake.operators.learning import is_test_key
    gold = jobs._gold(spark, tables)
    labelled = gold.where(F.col("averageRating").isNotNull() & F.col("tconst").isNotNull())
    pred = jobs.rating_prediction(spark, tables)
    assert pred.count() == labelled.where(is_test_key()).count()
    mean = labelled.where(~is_test_key()).agg(F.avg("averageRating")).first()[0]
    r = pred.agg(F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2)).alias("model"),
                 F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("mean")).first()
    assert r.model < r.mean


def test_vote_quantiles_are_present_values_near_their_ranks(spark, medium):
    import math
    gold = jobs._gold(spark, medium).where(F.col("numVotes").isNotNull())
    groups = defaultdict(list)
    for r in gold.select("titleType", "numVotes").collect():
        groups[r.titleType].append(r.numVotes)
    got = {r.titleType: r for r in jobs.approx_vote_quantiles(spark, medium).collect()}
    assert set(got) == set(groups)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert got[t].n == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)
