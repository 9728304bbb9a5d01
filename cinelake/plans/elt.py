"""One job from landed feeds to published gold, stopping at the first failure."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import schemas as S
from cinelake.plans import pipeline, serving, tables
from cinelake.sources.feeds import Feeds, is_missing_path, scan_tsv
from cinelake.sources.landed import feed_columns, parse_lines, stripped_line

FEEDS_STAGE, GOLD_STAGE = "feeds", "gold"
# Deliveries whose silver and gold are built at the same time; each alone leaves most of a cluster idle.
RUNS_AT_ONCE = 8

REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), False),
    T.StructField("rows", T.LongType(), True),
    T.StructField("ok", T.BooleanType(), False),
])


@dataclass(frozen=True)
class FeedSource:
    """Where one feed lands and how to read it.

    ``fmt`` is ``parquet`` for a table, ``tsv`` for a file, or ``lines`` for a table of the raw
    lines of several files, of which ``file`` is the feed's.
    """

    layer: str
    path: str
    schema: T.StructType
    required: bool
    fmt: str
    file: str = ""


def table_feeds(tables_dir: str) -> list[FeedSource]:
    """Feeds delivered as Parquet tables in one folder."""
    root = tables_dir.rstrip("/")
    return [
        FeedSource("basics", f"{root}/{S.BASICS_TABLE}.parquet", S.BASICS_SCHEMA, True, "parquet"),
        FeedSource("ratings", f"{root}/{S.RATINGS_TABLE}.parquet", S.RATINGS_SCHEMA, True, "parquet"),
        FeedSource("episodes", f"{root}/{S.EPISODE_TABLE}.parquet", S.EPISODE_SCHEMA, False, "parquet"),
    ]


def file_feeds(bronze_dir: str) -> list[FeedSource]:
    """Feeds delivered as tab-separated files in one bronze folder."""
    root = bronze_dir.rstrip("/")
    return [
        FeedSource("basics", f"{root}/{S.BASICS_FILE}", S.BASICS_SCHEMA, True, "tsv"),
        FeedSource("ratings", f"{root}/{S.RATINGS_FILE}", S.RATINGS_SCHEMA, True, "tsv"),
        FeedSource("episodes", f"{root}/{S.EPISODE_FILE}", S.EPISODE_SCHEMA, False, "tsv"),
    ]


def line_feeds(bronze_dir: str) -> list[FeedSource]:
    """Feeds delivered as one Parquet folder of raw lines (feed, line_no, line)."""
    return [
        FeedSource("basics", bronze_dir, S.BASICS_SCHEMA, True, "lines", S.BASICS_FILE),
        FeedSource("ratings", bronze_dir, S.RATINGS_SCHEMA, True, "lines", S.RATINGS_FILE),
        FeedSource("episodes", bronze_dir, S.EPISODE_SCHEMA, False, "lines", S.EPISODE_FILE),
    ]


@dataclass
class RunResult:
    """Rows and status per layer, and where and why the run stopped (None if it did not)."""

    report: DataFrame
    failure: str | None
    gold: pipeline.GoldLoad | None
    failed_stage: str | None = None
    silver_rows: int | None = None

    def raise_for_failure(self) -> None:
        if self.failure:
            raise RuntimeError(self.failure)


def _read(spark: SparkSession, src: FeedSource) -> DataFrame | None:
    """The feed, or None when a required feed is missing (a missing optional one is empty).

    A missing path counts as missing, and so does a tab-separated file without
    a single line (zero bytes): it has no header. A header-only file is
    present with no rows. Among raw lines, a file whose header is wrong counts as
    missing too. Any other read error propagates.
    """
    try:
        if src.fmt == "lines":
            lines = spark.read.schema("feed STRING, line_no INT, line STRING").parquet(src.path).where(
                F.col("feed") == src.file).withColumn("landing", F.lit(""))
            header = lines.where("line_no = 1").agg(F.max(stripped_line())).first()[0]
            if header == "\t".join(S.FEED_COLUMNS[src.file]):
                accepted = spark.range(1).select(F.lit("").alias("landing"), F.lit(src.file).alias("feed"))
                return feed_columns(parse_lines(lines, accepted), src.file).select(*src.schema.fieldNames())
            return None if src.required else spark.createDataFrame([], src.schema)
        if src.fmt == "parquet":
            return spark.read.schema(src.schema).parquet(src.path)
        if not spark.read.text(src.path).take(1):
            return None if src.required else spark.createDataFrame([], src.schema)
        return scan_tsv(spark, src.path, src.schema)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return None if src.required else spark.createDataFrame([], src.schema)


@dataclass
class _Run:
    """The steps of one run. Building writes new versions, which nobody sees until they are published."""

    spark: SparkSession
    silver_root: str
    gold_root: str
    delivery: str | None
    rows: list[tuple] = field(default_factory=list)
    missing: list[str] = field(default_factory=list)
    version: str | None = None
    silver: DataFrame | None = None
    silver_rows: int | None = None
    gold: pipeline.GoldLoad | None = None

    def build_silver(self, sources: list[FeedSource]) -> bool:
        """Audit the feeds and write silver; False, with nothing written, if a required feed is missing."""
        frames = {src.layer: _read(self.spark, src) for src in sources}
        self.missing = [layer for layer, df in frames.items() if df is None]
        present = [df.select(F.lit(layer).alias("layer")) for layer, df in frames.items() if df is not None]
        counts = dict(map(tuple, reduce(DataFrame.union, present).groupBy("layer").count().collect())) if present else {}
        self.rows = [(layer, None if df is None else counts.get(layer, 0), df is not None) for layer, df in frames.items()]
        if self.missing:
            return False
        feeds = Feeds(frames["basics"], frames["ratings"], frames["episodes"])
        self.version, self.silver = pipeline.write_version(pipeline.silver_rows(feeds), self.silver_root, S.SILVER_SCHEMA)
        self.silver_rows = self.silver.count()
        return True

    def publish_silver(self, name: str | None) -> None:
        tables.commit(self.spark, self.silver_root, self.version, rows=self.silver_rows, delivery=self.delivery)
        if name:
            serving.publish_silver(self.spark, name, self.silver_root)

    def build_gold(self) -> None:
        self.gold = pipeline.build_gold(self.silver, self.gold_root)

    def publish_gold(self, view: str | None = None) -> None:
        pipeline.publish_gold(self.spark, self.gold, self.gold_root, view, self.delivery)

    def result(self) -> RunResult:
        if self.missing:
            rows = [*self.rows, ("silver", None, False), ("gold", None, False)]
            failure = "missing required feeds: " + ", ".join(self.missing)
            return RunResult(self.spark.createDataFrame(rows, REPORT_SCHEMA), failure, None, FEEDS_STAGE)
        accepted = self.gold.accepted
        rows = [*self.rows, ("silver", self.silver_rows, True), ("gold", self.gold.rows, accepted)]
        failure = None if accepted else "gold key check failed: NULL or repeated tconst"
        return RunResult(self.spark.createDataFrame(rows, REPORT_SCHEMA), failure, self.gold,
                         None if accepted else GOLD_STAGE, self.silver_rows)


def run_elt(spark: SparkSession, sources: list[FeedSource], silver_root: str,
            gold_root: str, gold_view: str | None = None, silver_name: str | None = None,
            delivery: str | None = None) -> RunResult:
    """Audit the feeds, write silver, then publish or reject gold.

    A missing required feed stops the run before anything is written and the
    failure names every missing one. Silver is replaced as a whole; gold is
    published only when its key holds, otherwise the previous gold stays served
    (and, with ``gold_view``, the catalog view of that name keeps pointing at it).
    With ``silver_name``, other sessions read the new silver under that catalog name.
    ``delivery`` is recorded with what the run publishes.
    """
    run = _Run(spark, silver_root, gold_root, delivery)
    if run.build_silver(sources):
        run.publish_silver(silver_name)
        pipeline.declare_gold(spark, gold_root)
        run.build_gold()
        run.publish_gold(gold_view)
    return run.result()


def run_deliveries(spark: SparkSession, lines: DataFrame, silver_root: str, gold_root: str,
                   silver_name: str | None = None) -> DataFrame:
    """Run the job once per landing of raw feed lines, in name order, and report every run.

    Each landing's lines are written to a bronze folder of their own and go through the
    steps of ``run_elt``. Runs don't depend on each other until they publish, so several are
    built at once and then published in order. A failed run doesn't keep later ones from
    running. Columns: landing, failed_stage (``feeds``, ``gold`` or NULL), silver_rows, and
    the landings that silver and gold serve after it.
    """
    bronze = tables.fresh_dir(spark, "bronze")
    (lines.select("landing", "feed", "line_no", "line").hint("rebalance", "landing", "feed")
     .write.partitionBy("landing", "feed").parquet(bronze))
    landings = [row.landing for row in lines.select("landing").distinct().orderBy("landing").collect()]
    pipeline.declare_gold(spark, gold_root)

    def build(landing: str) -> _Run:
        run = _Run(spark, silver_root, gold_root, landing)
        if run.build_silver(line_feeds(f"{bronze}/landing={landing}")):
            run.build_gold()
        return run

    ended = []
    silver_landing, gold_landing = (tables.served_delivery(spark, root) for root in (silver_root, gold_root))
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        for landing, run in zip(landings, pool.map(build, landings)):
            failed = FEEDS_STAGE if run.missing else None if run.gold.accepted else GOLD_STAGE
            if not run.missing:
                run.publish_silver(silver_name)
                run.publish_gold()
                silver_landing = landing
            if failed is None:
                gold_landing = landing
            ended.append((landing, failed, run.silver_rows, silver_landing, gold_landing))
    return spark.createDataFrame(
        ended, "landing string, failed_stage string, silver_rows long, silver_landing string, gold_landing string")
