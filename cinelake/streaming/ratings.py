"""Streaming jobs over the rating change feed.

Each job reads a streaming DataFrame with the change-feed columns and keeps its
progress in a checkpoint folder. Every micro-batch writes its own partition, which
a batch that runs again after a stop replaces, so each batch counts once. Readers
merge the batches by an ordinary aggregation. Results do not depend on how the
stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelake import schemas as S
from cinelake.operators.changefeed import (
    UPDATE_IDENTITY, dedupe_updates, fold_updates, hourly_windows, latest_per_title, revise_history, utc_day,
)
from cinelake.plans.tables import read_parts, replace_part

INGEST_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.DoubleType()), T.StructField("numVotes", T.LongType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("first_landed_at", T.TimestampType()),
    T.StructField("deliveries", T.IntegerType()),
])
LATEST_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("averageRating", T.DoubleType()),
    T.StructField("numVotes", T.LongType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("update_id", T.LongType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("updates", T.LongType()),
    T.StructField("max_votes", T.LongType()), T.StructField("last_rating", T.DoubleType()),
])


BATCH = "batch"


def _write(rows: DataFrame, path: str, schema: T.StructType, batch_id: int, by: tuple[str, ...] = ()) -> None:
    replace_part(rows.select(*schema.fieldNames()), path, BATCH, batch_id, by)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_parts(spark, path, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))


def change_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change feed from Parquet files arriving below ``path``."""
    reader = spark.readStream.schema(S.RATING_UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, checkpoint: str, handler, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- each update once ----------------------------------------------------------------

def ingest_updates(stream: DataFrame, table_root: str, checkpoint: str,
                   available_now: bool = False) -> StreamingQuery:
    """Append each batch's updates, redeliveries folded, to the durable ingest table.

    Each batch is reduced to one row per update (first landing, delivery count)
    before it is written; readers fold updates that span batches.
    """
    return _run(stream, checkpoint, lambda df, batch_id: _write(dedupe_updates(df), table_root, INGEST_SCHEMA, batch_id),
                available_now)


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    """The ingest table: one row per update with its first landing and all its deliveries."""
    return fold_updates(_read(spark, table_root, INGEST_SCHEMA)).select(*INGEST_SCHEMA.fieldNames())


# --- keyed latest rating --------------------------------------------------------------

def track_latest(stream: DataFrame, table_root: str, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Upsert each title's latest update into the keyed table as batches arrive.

    A batch contributes only its own latest row per title; a late update wins
    only if it is later by (event_time, update_id), because the table keeps
    the maximum under that order.
    """
    return _run(stream, checkpoint, lambda df, batch_id: _write(latest_per_title(df), table_root, LATEST_SCHEMA, batch_id),
                available_now)


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    """The keyed table: one row per title with its latest update."""
    return latest_per_title(_read(spark, table_root, LATEST_SCHEMA))


def _latest_revision(parts: DataFrame, key: list[str], schema: T.StructType) -> DataFrame:
    """Per key, the row written by the greatest batch."""
    rest = [f.name for f in schema.fields if f.name not in key]
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), BATCH)
    return (parts.groupBy(*key).agg(latest.alias("r"))
            .select(*[f.name if f.name in key else F.col(f"r.{f.name}").alias(f.name)
                      for f in schema.fields]))


# --- hourly votes with revisions --------------------------------------------------------

SEEN_SCHEMA = T.StructType(INGEST_SCHEMA.fields[:5] + [T.StructField("day", T.DateType())])


def hourly_votes(stream: DataFrame, table_root: str, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Per title and UTC hour: distinct updates, largest votes and the latest rating.

    Each batch's distinct updates are appended to a durable table partitioned
    by event day. The windows the batch touched are then recomputed from that
    table, reading only the days the batch touched, and emitted as revisions;
    a late row therefore revises its window whenever it arrives, and
    redeliveries count once however far apart they land.
    """
    root = table_root.rstrip("/")

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        batch = df.select(*UPDATE_IDENTITY).distinct().withColumn("day", utc_day("event_time"))
        _write(batch, f"{root}/_seen", SEEN_SCHEMA, batch_id, by=("day",))
        days = [r[0] for r in batch.select("day").distinct().collect()]
        touched = batch.select("tconst", F.floor(F.unix_seconds("event_time") / 3600).alias("hour")).distinct()
        history = (_read(spark, f"{root}/_seen", SEEN_SCHEMA).where(F.col("day").isin(days))
                   .withColumn("hour", F.floor(F.unix_seconds("event_time") / 3600))
                   .join(touched, ["tconst", "hour"], "left_semi"))
        _write(hourly_windows(history), f"{root}/revisions", HOURLY_SCHEMA, batch_id)

    return _run(stream, checkpoint, handle, available_now)


def read_hourly(spark: SparkSession, table_root: str) -> DataFrame:
    """Each window's most recent revision."""
    parts = _read(spark, f"{table_root.rstrip('/')}/revisions", HOURLY_SCHEMA)
    return _latest_revision(parts, ["tconst", "window_start"], HOURLY_SCHEMA)


# --- final hourly counts behind a watermark ----------------------------------------------

def hourly_counts_with_watermark(stream: DataFrame, output: str, checkpoint: str,
                                 lateness: str = "1 hour", available_now: bool = False) -> StreamingQuery:
    """Hourly distinct update counts per title, each emitted once when final.

    Redeliveries are dropped within the watermark; a window is written to the
    Parquet sink (exactly once) when the watermark passes its end, and rows
    arriving after that are dropped.
    """
    counted = (stream.withWatermark("event_time", lateness)
               .dropDuplicates(UPDATE_IDENTITY)
               .groupBy(F.window("event_time", "1 hour").alias("w"), "tconst")
               .agg(F.count(F.lit(1)).alias("updates"))
               .select("tconst", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "updates"))
    writer = (counted.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- incrementally maintained rating history ---------------------------------------------

HISTORY_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("update_id", T.LongType()),
    T.StructField("averageRating", T.DoubleType()), T.StructField("numVotes", T.LongType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
])


_HISTORY_KEY = ["tconst", "update_id", "averageRating", "numVotes", "valid_from"]


def read_history(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame:
    """The history table: every row in its most recent revision, or in the last one ``before`` a batch."""
    parts = _read(spark, f"{table_root.rstrip('/')}/revisions", HISTORY_SCHEMA)
    if before is not None:
        parts = parts.where(F.col(BATCH) < before)
    return _latest_revision(parts, _HISTORY_KEY, HISTORY_SCHEMA)


def maintain_history(stream: DataFrame, table_root: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Keep each title's rating history with validity intervals up to date as updates stream in.

    Each batch writes only the rows it adds or revises (see
    ``operators.changefeed.revise_history``); a late update revises its
    predecessor's interval.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        known = read_history(df.sparkSession, table_root, before=batch_id)
        _write(revise_history(known, df), f"{table_root.rstrip('/')}/revisions", HISTORY_SCHEMA, batch_id)

    return _run(stream, checkpoint, handle, available_now)
