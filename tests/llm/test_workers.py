import pyarrow as pa

from runlens.llm.support.workers import CHUNK_BYTES, apply_text_udf

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batches_of_long_texts_stay_near_chunk_size(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    session = spark.newSession()
    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "repeat(lpad(id, 10), 1000) AS text"
    )
    result_df = texts_df.select(
        apply_text_udf(session, lambda texts: texts, "string", "text").alias("text")
    )
    batch_sizes = result_df.mapInArrow(
        get_batch_sizes, "rows bigint, bytes bigint"
    ).collect()
    assert sum(batch.rows for batch in batch_sizes) == 2000
    assert max(batch.bytes for batch in batch_sizes) < 2 * CHUNK_BYTES


def test_preserves_configured_arrow_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_CONF, "12345678b")
    apply_text_udf(session, lambda texts: texts, "string", "text")
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "12345678b"
