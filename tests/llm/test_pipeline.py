"""The corpus pipeline's use of memory."""

import pyarrow as pa

import corpus_pipeline


def test_stages_get_texts_in_small_batches(spark, tmp_path, monkeypatch):
    # made-up texts, 20 MB in all
    spark.range(2000, numPartitions=1).selectExpr("id as doc_id", "repeat('word ', 2000) as text").write.parquet(
        str(tmp_path / "documents.parquet"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("measure", lambda _, docs, __: docs.mapInArrow(sizes, "bytes long"))])
    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    batches = [row.bytes for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(batches) >= 20_000_000 and max(batches) < 5_000_000
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
