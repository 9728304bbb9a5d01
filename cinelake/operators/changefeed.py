"""History of the rating change feed: dedup, latest values, as-of lookups, growth, SCD2.

Rows that share an ``update_id`` and differ only in ``landed_at`` are
redeliveries of one update; an update is identified by its id together with
its values, so a reused id with different values stays a separate update.
"Latest" means greatest ``event_time``, then greatest ``update_id``, then
the values themselves as a deterministic last resort. Per-title questions are answered with partial
aggregates (a max over a struct ordered by event time and id), so one
blockbuster title with a large share of all updates never lands in one task.
Days and hours are taken in UTC from epoch seconds, independent of the
session time zone.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.enrich import enrich_left

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


ORDER = ["event_time", "update_id", "averageRating", "numVotes"]


def _latest(*values: str) -> Column:
    """Struct ordered by (event_time, update_id) carrying ``values``; max() picks the latest."""
    return F.struct(F.col("event_time"), F.col("update_id"), *[F.col(v) for v in values])


UPDATE_VALUES = ["tconst", "averageRating", "numVotes", "event_time"]
UPDATE_IDENTITY = ["update_id", *UPDATE_VALUES]


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id: the values it landed with first, first_landed_at and deliveries (row count).

    If several rows landed first, the smallest values count, NULL being smallest.
    """
    return fold_updates(updates.select("update_id", F.col("landed_at").alias("first_landed_at"), *UPDATE_VALUES,
                                       F.lit(1).alias("deliveries")))


def fold_updates(parts: DataFrame) -> DataFrame:
    """``dedupe_updates`` of rows that are already folded in parts, in any division and order."""
    first = F.min(F.struct("first_landed_at", *UPDATE_VALUES)).alias("first")
    return (parts.groupBy("update_id").agg(first, F.sum("deliveries").cast("int").alias("deliveries"))
            .select("update_id", *[f"first.{c}" for c in UPDATE_VALUES], "first.first_landed_at", "deliveries"))


def latest_per_title(updates: DataFrame) -> DataFrame:
    """Values of each title's latest update, as given (NULLs are not filled from older ones).

    Redeliveries carry identical values, so they need no dedup before the max.
    """
    return (updates.groupBy("tconst")
            .agg(F.max(_latest("averageRating", "numVotes")).alias("u"))
            .select("tconst", "u.averageRating", "u.numVotes", "u.event_time", "u.update_id"))


def last_known(updates: DataFrame) -> DataFrame:
    """Per title, the latest averageRating and numVotes that are not NULL, each from its own update."""
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), _latest(c))).alias(c)
    return (updates.groupBy("tconst").agg(newest("averageRating"), newest("numVotes"))
            .select("tconst", F.col("averageRating")["averageRating"].alias("averageRating"),
                    F.col("numVotes")["numVotes"].alias("numVotes")))


def refresh_ratings(gold: DataFrame, updates: DataFrame) -> DataFrame:
    """``gold`` with ratings and votes brought up to date, other columns and repeats kept.

    A value that no update gives stays as it is. Refreshing again changes nothing.
    """
    known = last_known(updates).withColumnsRenamed({"averageRating": "_rating", "numVotes": "_votes"})
    fresh = {"averageRating": F.coalesce("_rating", "averageRating"),
             "numVotes": F.coalesce("_votes", F.col("numVotes").cast("long"))}
    return enrich_left(gold, [known], on="tconst").select(
        *[fresh[c].alias(c) if c in fresh else F.col(c) for c in gold.columns])


def late_updates(updates: DataFrame, threshold_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Updates whose first landing came more than ``threshold_seconds`` after their event time."""
    firsts = dedupe_updates(updates)
    delay = (F.unix_micros("first_landed_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (firsts.withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > threshold_seconds)
            .select("update_id", "tconst", "event_time", "first_landed_at", "delay_seconds"))


def daily_vote_growth(updates: DataFrame) -> DataFrame:
    """Votes at each title's day end and growth since its previous day with data.

    The per-(title, day) max runs as a partial aggregate; the lag window then
    runs over at most one row per title and day.
    """
    per_day = (updates.where(F.col("numVotes").isNotNull())
               .groupBy("tconst", utc_day("event_time").alias("day"))
               .agg(F.max(_latest("numVotes")).alias("u"))
               .select("tconst", "day", F.col("u.numVotes").cast("bigint").alias("votes_end")))
    w = Window.partitionBy("tconst").orderBy("day")
    return per_day.withColumn("growth", F.col("votes_end") - F.lag("votes_end").over(w))


def votes_at(instant: _dt.datetime) -> Column:
    """Aggregate: the latest non-NULL vote struct at or before ``instant``."""
    cond = (F.col("event_time") <= F.lit(utc(instant))) & F.col("numVotes").isNotNull()
    return F.max(F.when(cond, _latest("numVotes")))


def trending_titles(updates: DataFrame, as_of: _dt.datetime, k: int = 20,
                    window: _dt.timedelta = _dt.timedelta(days=7)) -> DataFrame:
    """Top ``k`` titles by vote growth between ``as_of - window`` and ``as_of``.

    Both vote readings come from one grouped pass; the final ordering is a
    distributed top-k (each task keeps k rows).
    """
    as_of = utc(as_of)
    readings = (updates.where(F.col("event_time") <= F.lit(as_of))
                .groupBy("tconst")
                .agg(votes_at(as_of - window).alias("then"), votes_at(as_of).alias("now"))
                .where(F.col("then").isNotNull() & F.col("now").isNotNull())
                .select("tconst", F.col("then.numVotes").cast("bigint").alias("votes_then"),
                        F.col("now.numVotes").cast("bigint").alias("votes_now"))
                .withColumn("growth", F.col("votes_now") - F.col("votes_then")))
    top = readings.orderBy(F.col("growth").desc(), F.col("tconst").asc()).limit(k)
    w = Window.orderBy(F.col("growth").desc(), F.col("tconst").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "tconst", "votes_then", "votes_now", "growth")


def utc(instant: _dt.datetime) -> _dt.datetime:
    """The instant as a UTC-aware datetime; a naive one is taken to be UTC.

    Aware datetimes become timestamp literals independent of the driver's and
    the session's time zones.
    """
    if instant.tzinfo is None:
        return instant.replace(tzinfo=_dt.timezone.utc)
    return instant.astimezone(_dt.timezone.utc)


def month_starts(year: int) -> list[_dt.datetime]:
    """00:00 UTC on the first day of each month of ``year``."""
    return [_dt.datetime(year, m, 1, tzinfo=_dt.timezone.utc) for m in range(1, 13)]


def rating_as_of(updates: DataFrame, instants: Sequence[_dt.datetime]) -> DataFrame:
    """Each title's latest update at each instant: an as-of join built from aggregates.

    Every update is assigned the first instant at or after its event time; the
    latest update per (title, instant slot) is a partial aggregate; a running
    max over a title's slots (at most one row per instant) then carries the
    value forward, and each slot is expanded to the instants up to the next
    slot with data.
    """
    instants = sorted(utc(t) for t in instants)
    n = len(instants)
    slot = F.lit(n)
    for i in range(n - 1, -1, -1):
        slot = F.when(F.col("event_time") <= F.lit(instants[i]), F.lit(i)).otherwise(slot)
    per_slot = (updates.withColumn("slot", slot).where(F.col("slot") < n)
                .groupBy("tconst", "slot")
                .agg(F.max(_latest("averageRating", "numVotes")).alias("u")))
    w = Window.partitionBy("tconst").orderBy("slot")
    carried = (per_slot
               .withColumn("u", F.max("u").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("next_slot", F.coalesce(F.lead("slot").over(w), F.lit(n))))
    instant_array = F.array(*[F.lit(t) for t in instants])
    expanded = carried.select("tconst", "u",
                              F.explode(F.sequence(F.col("slot"), F.col("next_slot") - 1)).alias("i"))
    return expanded.select("tconst", F.element_at(instant_array, F.col("i") + 1).alias("as_of"),
                           "u.update_id", "u.averageRating", "u.numVotes")


def hourly_windows(updates: DataFrame) -> DataFrame:
    """Per title and UTC hour of event time: distinct updates, largest votes, latest rating.

    Redeliveries count once. All three measures are partial aggregates over
    the update identity, so a hot title's hour is combined across tasks.
    """
    hour = F.floor(F.unix_seconds("event_time") / SECONDS_PER_HOUR)
    distinct = updates.select(*UPDATE_IDENTITY).distinct().withColumn("hour", hour)
    return (distinct.groupBy("tconst", "hour")
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.max("numVotes").alias("max_votes"),
                 F.max(_latest("averageRating", "numVotes")).alias("u"))
            .select("tconst",
                    F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("window_start"),
                    F.timestamp_seconds((F.col("hour") + 1) * SECONDS_PER_HOUR).alias("window_end"),
                    "updates", F.col("max_votes").cast("bigint").alias("max_votes"),
                    F.col("u.averageRating").alias("last_rating")))


def rating_history(updates: DataFrame) -> DataFrame:
    """Validity intervals of each title's updates (type-2 history), redeliveries counted once.

    ``valid_to`` is the next update's event time. To keep a hot title from
    being sorted in one task, the next-update lookup runs inside (title, hour)
    buckets; the last update of a bucket takes the first update of the title's
    next non-empty bucket, found on a table of one row per bucket.
    """
    distinct = updates.select(*UPDATE_IDENTITY).distinct()
    bucketed = distinct.withColumn("bucket", F.floor(F.unix_seconds("event_time") / SECONDS_PER_HOUR))
    in_bucket = Window.partitionBy("tconst", "bucket").orderBy(*ORDER)
    local = bucketed.withColumn("next_time", F.lead("event_time").over(in_bucket))
    # grouped on the window's own partitioning, so no further shuffle of the updates
    firsts = local.groupBy("tconst", "bucket").agg(F.min("event_time").alias("first_time"))
    across = Window.partitionBy("tconst").orderBy("bucket")
    next_first = firsts.select("tconst", "bucket",
                               F.lead("first_time").over(across).alias("bucket_next_time"))
    joined = local.join(next_first, ["tconst", "bucket"], "left")
    valid_to = F.coalesce(F.col("next_time"), F.col("bucket_next_time"))
    return joined.select(
        "tconst", "update_id", "averageRating", "numVotes",
        F.col("event_time").alias("valid_from"), valid_to.alias("valid_to"),
        (F.col("next_time").isNull() & F.col("bucket_next_time").isNull()).alias("is_current"))


# Reference SQL (DuckDB, session time zone UTC) for the history queries above.
_UPDATES = """WITH u AS (SELECT update_id, tconst, averageRating, numVotes, event_time,
  min(landed_at) AS first_landed_at, count(*) AS deliveries FROM rating_updates GROUP BY ALL) """
_DESC = "event_time DESC, update_id DESC, averageRating DESC NULLS LAST, numVotes DESC NULLS LAST"
_ASC = "event_time, update_id, averageRating NULLS FIRST, numVotes NULLS FIRST"

LATEST_RATING_PER_TITLE_SQL = _UPDATES + """
SELECT tconst, averageRating, numVotes, event_time, update_id FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY """ + _DESC + """) AS rn FROM u)
WHERE rn = 1"""

# Each update_id with the values that landed first.
EACH_UPDATE_ONCE_SQL = """
SELECT update_id, tconst, averageRating, numVotes, event_time, landed_at AS first_landed_at,
       (count(*) OVER (PARTITION BY update_id))::INTEGER AS deliveries
FROM rating_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY landed_at, tconst NULLS FIRST,
  averageRating NULLS FIRST, numVotes NULLS FIRST, event_time NULLS FIRST) = 1"""

LATE_UPDATE_REPORT_SQL = f"""
SELECT update_id, tconst, event_time, first_landed_at,
       (epoch_us(first_landed_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM ({EACH_UPDATE_ONCE_SQL}) WHERE epoch_us(first_landed_at) - epoch_us(event_time) > 3600 * 1e6"""

DAILY_VOTE_GROWTH_SQL = _UPDATES + """
, d AS (SELECT tconst, (event_time AT TIME ZONE 'UTC')::DATE AS day, numVotes,
               row_number() OVER (PARTITION BY tconst, (event_time AT TIME ZONE 'UTC')::DATE
                                  ORDER BY event_time DESC, update_id DESC, numVotes DESC) AS rn
        FROM u WHERE numVotes IS NOT NULL)
SELECT tconst, day, numVotes AS votes_end,
       numVotes - lag(numVotes) OVER (PARTITION BY tconst ORDER BY day) AS growth
FROM d WHERE rn = 1"""

TRENDING_TITLES_SQL = _UPDATES + """
, v AS (SELECT tconst,
          arg_max(numVotes, (event_time, update_id, numVotes)) FILTER (WHERE event_time <= TIMESTAMPTZ '2024-12-24 00:00:00+00') AS votes_then,
          arg_max(numVotes, (event_time, update_id, numVotes)) FILTER (WHERE event_time <= TIMESTAMPTZ '2024-12-31 00:00:00+00') AS votes_now
        FROM u WHERE numVotes IS NOT NULL GROUP BY tconst)
SELECT row_number() OVER (ORDER BY votes_now - votes_then DESC, tconst)::INTEGER AS rank, tconst,
       votes_then, votes_now, votes_now - votes_then AS growth
FROM v WHERE votes_then IS NOT NULL AND votes_now IS NOT NULL
ORDER BY rank LIMIT 20"""

RATING_AS_OF_SQL = _UPDATES + """
, m AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-01 00:00:00+00',
                                      INTERVAL 1 MONTH)) AS as_of),
  j AS (SELECT u.tconst, m.as_of, u.update_id, u.averageRating, u.numVotes,
               row_number() OVER (PARTITION BY u.tconst, m.as_of ORDER BY """ + _DESC + """) AS rn
        FROM u JOIN m ON u.event_time <= m.as_of)
SELECT tconst, as_of, update_id, averageRating, numVotes FROM j WHERE rn = 1"""

RATING_HISTORY_SCD2_SQL = _UPDATES + """
SELECT tconst, update_id, averageRating, numVotes, event_time AS valid_from,
       lead(event_time) OVER w AS valid_to, lead(event_time) OVER w IS NULL AS is_current
FROM u WINDOW w AS (PARTITION BY tconst ORDER BY """ + _ASC + """)"""

HEAVY_HITTER_TITLES_SQL = """
WITH d AS (SELECT DISTINCT update_id, tconst, averageRating, numVotes, event_time FROM rating_updates),
     c AS (SELECT tconst, count(*) AS n FROM d GROUP BY tconst)
SELECT tconst, n::BIGINT AS est_updates FROM c WHERE n >= 0.01 * (SELECT count(*) FROM d)"""


def _identity_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality of the update identity between two frames."""
    cond = None
    for c in UPDATE_IDENTITY:
        eq = left[c].eqNullSafe(right[c])
        cond = eq if cond is None else cond & eq
    return cond


def history_updates(history: DataFrame) -> DataFrame:
    """The updates a history table was built from (one row per history row)."""
    return history.select("update_id", "tconst", "averageRating", "numVotes",
                          F.col("valid_from").alias("event_time"))


def revise_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """History rows that are new or change when ``updates`` arrive, late ones included.

    Updates already in the history (redeliveries) change nothing. For each
    title with new updates, rows from its last update before the earliest new
    event onward are rebuilt together with the new updates; earlier rows keep
    their intervals, because their successors are unchanged.
    """
    known = history_updates(history)
    new = updates.select(*UPDATE_IDENTITY).distinct()
    new = new.join(known, _identity_match(new, known), "left_anti")
    firsts = new.groupBy("tconst").agg(F.min("event_time").alias("first_new"))
    affected = history.join(firsts, "tconst")
    cuts = (affected.where(F.col("valid_from") < F.col("first_new"))
            .groupBy("tconst").agg(F.max("valid_from").alias("cut")))
    suffix = (affected.join(cuts, "tconst", "left")
              .where(F.col("cut").isNull() | (F.col("valid_from") >= F.col("cut"))))
    rebuilt = history_updates(suffix.select(*history.columns)).unionByName(new)
    return rating_history(rebuilt)


def apply_revisions(history: DataFrame, revised: DataFrame) -> DataFrame:
    """The history with revised rows replacing their older versions."""
    keys = revised.select(*[F.col(c).alias(f"r_{c}") for c in
                            ["update_id", "tconst", "averageRating", "numVotes", "valid_from"]])
    cond = None
    for c in ["update_id", "tconst", "averageRating", "numVotes", "valid_from"]:
        eq = history[c].eqNullSafe(keys[f"r_{c}"])
        cond = eq if cond is None else cond & eq
    return history.join(keys, cond, "left_anti").unionByName(revised)


def _rating_refresh_sql() -> str:
    from cinelake import schemas as S
    from cinelake.plans.pipeline import GOLD_CANDIDATES_SQL

    last = lambda c: (f"(SELECT tconst, {c} FROM rating_updates WHERE {c} IS NOT NULL QUALIFY row_number() OVER "
                      f"(PARTITION BY tconst ORDER BY event_time DESC, update_id DESC, {c} DESC) = 1)")
    fresh = {"averageRating": "coalesce(r.averageRating, g.averageRating)",
             "numVotes": "coalesce(v.numVotes, g.numVotes)::BIGINT"}
    columns = ", ".join(f'{fresh.get(c, f"g.{c}")} AS {c}' for c in S.GOLD_COLUMNS)
    return (f"SELECT {columns} FROM ({GOLD_CANDIDATES_SQL}) g LEFT JOIN {last('averageRating')} r USING (tconst) "
            f"LEFT JOIN {last('numVotes')} v USING (tconst)")


# Gold rows with the newest rating and vote count that the change feed knows.
GOLD_RATING_REFRESH_SQL = _rating_refresh_sql()
