"""From crawled documents to packed training sequences, in five stages.

Every stage reads what the one before it has written. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import language, mixing, ngram_join, packing, pii
from cinelake.llm.text import read_table
from cinelake.plans.tables import fresh_dir

# A document whose language is less certain than this is rejected.
LEAST_CERTAINTY = 0.5
# Texts go to Python in batches of about this many bytes. Each task holds its batch several times over
# (on both sides and in between), and workers keep the memory for later stages.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the others carry the recognised one."""
    judged = language.identify(docs, language.train(docs))
    certain = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)
    return judged.where(certain).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Ids may be NULL or repeated, so a document is known by its id and text together.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull()))
    groups = ngram_join.near_duplicates(keyed, "row_key").select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = (keyed.select("row_key", "doc_id").distinct().join(groups, "row_key")
             .groupBy("component_id").agg(F.min(rank)["row_key"].alias("row_key")).select("row_key"))
    # what is left of an id and text that repeat are copies
    return keyed.join(first, "row_key", "left_semi").drop("row_key").dropDuplicates(["doc_id", "text"])


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    clean = pii.redact(docs, pii.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out sources towards flatter weights, at the same total size."""
    return mixing.mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("identify language", keep_identified),
    ("drop near-duplicates", drop_near_duplicates),
    ("redact personal data", redact_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        for name, stage in STAGES:
            path = fresh_dir(spark, name.replace(" ", "-"))
            stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
