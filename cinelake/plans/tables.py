"""Versioned table locations and the shared work folder.

A table location is a root folder. Each load writes a new version folder
below it and becomes visible only when a commit record naming it is appended
to ``<root>/_commits``. Readers take the newest committed version, so a load
that stops part-way or is rejected never disturbs the version being served,
and nothing is ever deleted: removing old versions is left to the owner of
the location.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("rows", T.LongType(), True),
    T.StructField("delivery", T.StringType(), True),
])


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be visible to the driver and to every executor. Where the session
    names none, a local session (one process) gets a temporary folder; a cluster
    is refused, since each executor would keep its files on its own disk.
    """
    spark_context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
        configured = tempfile.mkdtemp(prefix="cinelake-")
        spark_context.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/cinelake/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def new_version(root: str) -> str:
    """Folder name for a new version of the table at ``root``; nothing is created."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def replace_part(rows: DataFrame, path: str, column: str, value: object, by: Sequence[str] = ()) -> None:
    """Write ``rows`` as the part of the dataset at ``path`` where ``column`` is ``value``.

    What an earlier, stopped try has left of the part is replaced; other parts stay.
    ``by`` names further partition columns, which come first in the folder names.
    """
    (rows.withColumn(column, F.lit(value)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, column).parquet(path))


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The dataset written by ``replace_part``; no rows before its first part."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def remove_version(spark: SparkSession, version: str) -> None:
    """Delete a version folder that the calling run has made itself and could not finish."""
    path = spark._jvm.org.apache.hadoop.fs.Path(version)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def commit(spark: SparkSession, root: str, version: str, rows: int | None = None, delivery: str | None = None) -> None:
    """Make ``version`` the served version of ``root`` by appending a commit record.

    ``delivery`` names the feeds that the version was built from.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    name = version.rstrip("/").rsplit("/", 1)[-1]
    record = spark.createDataFrame([(name, now, rows, delivery)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{COMMITS}")


def _latest_commit(spark: SparkSession, root: str) -> Row | None:
    try:
        return committed_versions(spark, root).orderBy(F.desc("committed_at"), F.desc("version")).first()
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of ``root``, or None if none was committed."""
    latest = _latest_commit(spark, root)
    return f"{root.rstrip('/')}/{latest.version}" if latest else None


def served_delivery(spark: SparkSession, root: str) -> str | None:
    """Name of the delivery that the served version of ``root`` holds, if one was given."""
    latest = _latest_commit(spark, root)
    return latest.delivery if latest else None


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of ``root``: one row per committed version."""
    return spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/{COMMITS}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_version(spark: SparkSession, name: str, version: str, schema: T.StructType,
                     partition_by: str | None = None) -> str:
    """Declare an external Parquet table over one version and point view ``name`` at it.

    The table for a version is created only if absent (its partitions are
    recovered from the folder names); the view is replaced, so readers of
    ``name`` switch to the new version at once. Returns the version's table name.
    """
    suffix = version.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    table = f"{name}__{suffix}"
    partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` ({_ddl(schema)}) USING parquet{partitioned} "
              f"LOCATION '{version}'")
    if partition_by:
        spark.sql(f"ALTER TABLE `{table}` RECOVER PARTITIONS")
    columns = ", ".join(f"`{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM `{table}`")
    return table
