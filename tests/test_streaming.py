"""Streaming jobs: results independent of batch cuts and restarts, equal to batch answers."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.errors import StreamingQueryException

from cinelake import schemas as S
from cinelake.operators.changefeed import dedupe_updates, latest_per_title
from cinelake.streaming import ratings

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _made_up_updates():
    """Made-up change-feed rows: redeliveries, a late update, NULL values and shared event times."""
    rows = []
    uid = 0
    for title in ["tt1", "tt2", "tt3"]:
        for i in range(6):
            uid += 1
            ev = T0 + dt.timedelta(minutes=25 * i)
            votes = None if i == 3 else 100 + 10 * i
            rating = None if i == 4 else 5.0 + i / 10
            rows.append((uid, title, rating, votes, ev, ev + dt.timedelta(seconds=30)))
            if i % 2 == 0:  # redelivered later
                rows.append((uid, title, rating, votes, ev, ev + dt.timedelta(hours=2)))
    rows.append((999, "tt1", 9.9, 5, T0, T0 + dt.timedelta(days=3)))  # late, shares an event time
    return rows


def _stage(spark, rows, folder, cuts):
    rows = sorted(rows, key=lambda r: r[5])
    bounds = [0] + cuts + [len(rows)]
    for i in range(len(bounds) - 1):
        part = rows[bounds[i]:bounds[i + 1]]
        spark.createDataFrame(part, S.RATING_UPDATES_SCHEMA).write.parquet(f"{folder}/slice-{i:03d}")


def _run_twice(spark, tmp_path, start):
    """Run over the first half, stop, then restart over the rest."""
    rows = _made_up_updates()
    source, table, cp = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "cp")
    half = len(rows) // 2
    ordered = sorted(rows, key=lambda r: r[5])
    _stage(spark, ordered[:half], source, [5, 11])
    start(ratings.change_feed_stream(spark, f"{source}/*", 1), table, cp).awaitTermination()
    spark.createDataFrame(ordered[half:], S.RATING_UPDATES_SCHEMA).write.parquet(f"{source}/slice-900")
    start(ratings.change_feed_stream(spark, f"{source}/*", 1), table, cp).awaitTermination()
    return rows, table


def test_ingest_holds_each_update_once(spark, tmp_path):
    rows, table = _run_twice(spark, tmp_path, lambda s, t, c: ratings.ingest_updates(s, t, c, True))
    want = {tuple(r) for r in dedupe_updates(spark.createDataFrame(rows, S.RATING_UPDATES_SCHEMA)).collect()}
    got = {tuple(r) for r in ratings.read_ingested(spark, table).collect()}
    assert got == want
    assert {r[0]: r[6] for r in got}[1] == 2


def test_latest_rating_survives_restart(spark, tmp_path):
    rows, table = _run_twice(spark, tmp_path, lambda s, t, c: ratings.track_latest(s, t, c, True))
    want = {tuple(r) for r in latest_per_title(spark.createDataFrame(rows, S.RATING_UPDATES_SCHEMA)).collect()}
    assert {tuple(r) for r in ratings.read_latest(spark, table).collect()} == want


def test_hourly_votes_count_late_rows_and_redeliveries_once(spark, tmp_path):
    rows, table = _run_twice(spark, tmp_path,
                             lambda s, t, c: ratings.hourly_votes(s, t, c, available_now=True))
    windows = {}
    for uid, title, rating, votes, ev, _ in {r[:5] + (None,) for r in rows}:
        start = ev.replace(minute=0, second=0)
        w = windows.setdefault((title, start), {"ids": set(), "max": None, "last": None})
        w["ids"].add((uid, rating, votes, ev))
        if votes is not None:
            w["max"] = votes if w["max"] is None else max(w["max"], votes)
        key = (ev, uid, -1e300 if rating is None else rating, -1 if votes is None else votes)
        if w["last"] is None or key > w["last"][0]:
            w["last"] = (key, rating)
    want = {(t, s, s + dt.timedelta(hours=1), len(w["ids"]), w["max"], w["last"][1])
            for (t, s), w in windows.items()}
    got = {tuple(r) for r in ratings.read_hourly(spark, table).collect()}
    assert got == want


def test_history_maintained_incrementally_equals_the_batch_history(spark, tmp_path):
    from cinelake.operators.changefeed import apply_revisions, rating_history, revise_history
    rows, table = _run_twice(spark, tmp_path, lambda s, t, c: ratings.maintain_history(s, t, c, True))
    want = {tuple(r) for r in rating_history(spark.createDataFrame(rows, S.RATING_UPDATES_SCHEMA)).collect()}
    assert {tuple(r) for r in ratings.read_history(spark, table).collect()} == want
    # the same through the batch revision helpers, feeding the late rows last
    ordered = sorted(rows, key=lambda r: r[5])
    first = spark.createDataFrame(ordered[:20], S.RATING_UPDATES_SCHEMA)
    history = rating_history(first)
    rest = spark.createDataFrame(ordered[20:], S.RATING_UPDATES_SCHEMA)
    merged = apply_revisions(history, revise_history(history, rest))
    assert {tuple(r) for r in merged.collect()} == want


def test_watermarked_counts_emit_final_windows_and_drop_rows_after_the_watermark(spark, tmp_path):
    source, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")

    def rows(items):
        return spark.createDataFrame(
            [(uid, t, 5.0, 1, ev, ev + dt.timedelta(seconds=1)) for uid, t, ev in items], S.RATING_UPDATES_SCHEMA)

    # made-up updates: two in the 10:00 hour (one redelivered), then time moves on by a day;
    # each slice arrives in its own run, so the arrival order is fixed
    slices = [
        [(1, "tt1", T0), (2, "tt1", T0 + dt.timedelta(minutes=5)), (2, "tt1", T0 + dt.timedelta(minutes=5))],
        [(3, "tt1", T0 + dt.timedelta(days=1))],
        [(4, "tt1", T0 + dt.timedelta(minutes=30))],  # arrives after the watermark passed 11:00
        [(5, "tt1", T0 + dt.timedelta(days=2))],
    ]
    for n, items in enumerate(slices):
        rows(items).write.parquet(f"{source}/s{n}")
        ratings.hourly_counts_with_watermark(ratings.change_feed_stream(spark, f"{source}/*"), out, cp,
                                             available_now=True).awaitTermination()
    got = {(r.tconst, r.window_start, r.updates) for r in spark.read.parquet(out).collect()}
    assert ("tt1", T0, 2) in got  # final count of the 10:00 window: the late update 4 was dropped
    assert ("tt1", T0 + dt.timedelta(days=1), 1) in got


def test_a_batch_that_runs_again_counts_once(spark, tmp_path):
    rows, table = _run_twice(spark, tmp_path, lambda s, t, c: ratings.ingest_updates(s, t, c, True))
    before = {tuple(r) for r in ratings.read_ingested(spark, table).collect()}
    last = max(Path(tmp_path / "cp" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    # as if the job had stopped after writing the batch, before noting its end
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()
    ratings.ingest_updates(ratings.change_feed_stream(spark, str(tmp_path / "src" / "*"), 1), table,
                           str(tmp_path / "cp"), True).awaitTermination()
    assert {tuple(r) for r in ratings.read_ingested(spark, table).collect()} == before


def test_landing_stream_keeps_rejected_files_and_whole_landings(spark, tmp_path, monkeypatch):
    from cinelake.streaming import landings as landing_stream

    # made-up landings; the ratings file of the second has its columns in another order
    texts = {("a", S.BASICS_FILE): ["\t".join(S.BASICS_COLUMNS), "tt1\tmovie\tOne\tOne\t0\t2001\t\\N\t90\tDrama"],
             ("a", S.RATINGS_FILE): ["\t".join(S.RATINGS_COLUMNS), "tt1\t7.0\t10"],
             ("b", S.BASICS_FILE): ["\t".join(S.BASICS_COLUMNS), "tt2\tmovie\tTwo\tTwo\t0\t2001\t\\N\t90\tDrama"],
             ("b", S.RATINGS_FILE): ["numVotes\ttconst\taverageRating", "10\ttt2\t7.0"]}
    rows = [(landing, feed, n + 1, text) for (landing, feed), file in texts.items() for n, text in enumerate(file)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], S.FEED_LINES_SCHEMA)
    source, root, checkpoint = (str(tmp_path / name) for name in ("source", "state", "checkpoint"))

    def run():
        query = landing_stream.ingest_landings(landing_stream.feed_lines_stream(spark, f"{source}/*"), root, checkpoint, True)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            return False
        return True

    frame.write.parquet(f"{source}/first")
    assert run()
    assert {(r.landing, r.applied, r.reason) for r in landing_stream.read_decisions(spark, root).collect()} == {
        ("a", True, None), ("b", False, "header rejected")}
    assert [(r.landing, r.feed) for r in landing_stream.read_rejected(spark, root).collect()] == [("b", S.RATINGS_FILE)]

    # a late line comes, and the job stops while it builds the landing's rows again
    late = [(99, "a", S.BASICS_FILE, 3, "tt3\tmovie\tThree\tThree\t0\t2001\t\\N\t90\tDrama")]
    spark.createDataFrame(late, S.FEED_LINES_SCHEMA).write.parquet(f"{source}/second")
    with monkeypatch.context() as patch:
        patch.setattr(landing_stream, "rejected_files", lambda lines: 1 / 0)
        assert not run()
    assert [r.tconst for r in landing_stream.read_titles(spark, root).collect()] == ["tt1"]
    assert run()
    assert sorted(r.tconst for r in landing_stream.read_titles(spark, root).collect()) == ["tt1", "tt3"]
