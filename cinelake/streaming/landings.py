"""Streaming ingestion of feed landings into the keyed title table.

Lines of landed files stream in, in any order: landings may arrive interleaved,
out of name order, and with lines that come late. Each batch's lines are kept first.
Then every landing that got lines is audited and built anew from all its lines so far,
its rejected files go to the quarantine, and a decision is recorded last. Readers take,
per landing, the batch of its newest decision, so a landing is seen as it was until its
new rows are whole. A key has the row of its latest-named landing. A batch that runs
again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelake import schemas as S
from cinelake.plans.landings import landing_decisions, landing_rows, latest_rows
from cinelake.plans.tables import read_parts, replace_part
from cinelake.sources.landed import rejected_files

BATCH = "batch"
_ROWS_SCHEMA = T.StructType([*S.GOLD_SCHEMA.fields, T.StructField("landing", T.StringType())])
_SCHEMAS = {
    "lines": S.FEED_LINES_SCHEMA,
    "rows": _ROWS_SCHEMA,
    "quarantine": T.StructType([T.StructField(c, T.StringType())
                                for c in ("landing", "feed", "found", "expected", "reason")]),
    "decisions": T.StructType([T.StructField("landing", T.StringType()), T.StructField("applied", T.BooleanType()),
                               T.StructField("reason", T.StringType()),
                               T.StructField("rejected_feeds", T.ArrayType(T.StringType()))]),
}


def feed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed feed lines from Parquet files arriving below ``path``."""
    reader = spark.readStream.schema(S.FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _read(spark: SparkSession, root: str, part: str) -> DataFrame:
    schema = T.StructType([*_SCHEMAS[part].fields, T.StructField(BATCH, T.LongType())])
    return read_parts(spark, f"{root.rstrip('/')}/{part}", schema)


def ingest_landings(stream: DataFrame, root: str, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    """Keep each batch of landed lines, then rebuild the landings that got lines."""
    def write(rows: DataFrame, part: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
        replace_part(rows, f"{root.rstrip('/')}/{part}", BATCH, batch_id, by)

    def handle(df: DataFrame, batch_id: int) -> None:
        write(df, "lines", batch_id, by=("landing",))
        kept = _read(df.sparkSession, root, "lines")
        names = [r.landing for r in kept.where(F.col(BATCH) == batch_id).select("landing").distinct().collect()]
        # a filter on names, not a join, so that only the folders of these landings are read
        lines = kept.where(F.col("landing").isin(names)).drop(BATCH)
        write(landing_rows(lines), "rows", batch_id)
        write(rejected_files(lines), "quarantine", batch_id)
        write(landing_decisions(lines), "decisions", batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _newest(spark: SparkSession, root: str, part: str) -> DataFrame:
    """Rows of ``part`` from the batch of each landing's newest decision."""
    newest = _read(spark, root, "decisions").groupBy("landing").agg(F.max(BATCH).alias(BATCH))
    return _read(spark, root, part).join(newest, ["landing", BATCH], "left_semi").drop(BATCH)


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Per landing that has come: whether it is applied, and if not, why."""
    return _newest(spark, root, "decisions")


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: landed files whose header is wrong, with the header found and the expected one."""
    return _newest(spark, root, "quarantine")


def read_titles(spark: SparkSession, root: str) -> DataFrame:
    """The keyed title table kept by ``ingest_landings``."""
    return latest_rows(_newest(spark, root, "rows")).select(*_ROWS_SCHEMA.names)
