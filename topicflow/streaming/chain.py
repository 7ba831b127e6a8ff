"""Jobs in a row: the topics that one stream writes are the input of the next, while they grow.

The first job normalizes purchase topics into topics of their own. It writes
through Spark's own sinks: a folder's file sink lists the files of each batch
that is complete, and a stream over that folder reads these alone, so a batch
that is repeated after a failure appears once. The second job correlates any two
streams of purchases and appends its records to a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.json_codec import decode_correlated
from topicflow.operators.quality import QUARANTINE, is_finite
from topicflow.operators.records import normalize_purchase
from topicflow.plans import correlation as corr
from topicflow.plans import purchases as pur
from topicflow.schemas import CORRELATED_FIELDS, STATUS_BAD_NUMBER, STATUS_NULL_NAME, STATUS_OK
from topicflow.session import run_dir, table_path
from topicflow.sources.topics import append_records, read_kafka_topic, read_topic, write_kafka_topic
from topicflow.streaming.jobs import use_rocksdb_state

#: An output that begins so names the brokers of a Kafka cluster; any other is the folder of a topic log.
KAFKA = "kafka://"
REJECTED = "rejected-"
NORMALIZED_TOPICS = {corr.LEFT_TOPIC: "normalized-topic-join-1", corr.RIGHT_TOPIC: "normalized-topic-join-2"}


def normalized_topics(records: DataFrame, topics: dict[str, str]) -> DataFrame:
    """Normalized purchases as envelope rows of the topic that ``topics`` gives for theirs.

    Partition and offset stay, so re-read copies can still be told. A bad
    record goes to ``rejected-<topic>`` as received, with its ``status``.
    """
    decoded = pur.decoded_purchases(records)
    defect = (
        F.when(F.col("status") != STATUS_OK, F.col("status"))
        .when(F.col("name").isNull(), F.lit(STATUS_NULL_NAME))
        .when(~is_finite(F.col("price")), F.lit(STATUS_BAD_NUMBER))
    )
    out = pur.with_json_value(normalize_purchase(decoded.withColumn("defect", defect)))
    good = F.col("defect").isNull()
    target = F.coalesce(*[F.when(F.col("topic") == source, F.lit(name)) for source, name in topics.items()])
    return out.select(
        F.col("key").cast("binary"),
        F.when(good, F.col("value")).otherwise(F.col("payload")).cast("binary").alias("value"),
        F.when(good, target).otherwise(F.concat(F.lit(REJECTED), "topic")).alias("topic"),
        "partition", "offset", F.col("event_time").alias("timestamp"), F.lit(0).alias("timestampType"), F.col("defect").alias("status"),
    )


def start_normalization(records: DataFrame, output: str, checkpoint: str, topics: dict[str, str] | None = None):
    """Normalize streaming purchase records into topics at ``output``, until stopped; returns the query."""
    rows = normalized_topics(records, topics or NORMALIZED_TOPICS)
    if output.startswith(KAFKA):
        writer = rows.select("topic", "key", "value").writeStream.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", output.removeprefix(KAFKA))
    else:
        # Topics are no subfolders here: a stream that starts before the first batch could not know of them.
        writer = rows.writeStream.format("parquet").option("path", output)
    return writer.option("checkpointLocation", checkpoint).start()


def topic_stream(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """A topic at ``source`` as a stream of records. All new files are taken at once, so none overtakes another."""
    if source.startswith(KAFKA):
        return read_kafka_topic(spark, source.removeprefix(KAFKA), topic)
    return read_topic(spark, source, topic, streaming=True, max_files_per_trigger=None)


def start_correlation(left: DataFrame, right: DataFrame, output: str, checkpoint: str, topic: str = corr.OUTPUT_TOPIC,
                      window_ms: int = corr.WINDOW_MS, lateness: str = corr.LATENESS, on_error: str = QUARANTINE):
    """Correlate two streams of purchase records until stopped; returns the query.

    Correlation records are appended to ``topic`` at ``output``. In a folder
    each appears once; a broker may get those of the last batch again after a restart.
    """
    use_rocksdb_state(left.sparkSession)
    sides = [corr.join_side(pur.decoded_purchases(side), on_error) for side in (left, right)]

    def process(batch: DataFrame, batch_id: int) -> None:
        records = corr.correlation_output(batch, topic, on_error)
        if output.startswith(KAFKA):
            write_kafka_topic(records, output.removeprefix(KAFKA))
        else:
            append_records(records, output, batch=batch_id)

    pairs = corr.correlated(*sides, window_ms, lateness)
    return pairs.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).start()


def run_chain(spark: SparkSession, left_path: str, right_path: str, run: str) -> None:
    """Both jobs side by side over two topic logs, until all that is there has gone through; later runs go on from there."""
    left, right = (read_topic(spark, p, streaming=True) for p in (left_path, right_path))
    first = start_normalization(left.unionByName(right), f"{run}/normalized", f"{run}/normalization")
    normalized = [topic_stream(spark, f"{run}/normalized", t) for t in NORMALIZED_TOPICS.values()]
    second = start_correlation(*normalized, f"{run}/correlated", f"{run}/correlation")
    try:
        first.processAllAvailable()
        second.processAllAvailable()
    finally:
        first.stop()
        second.stop()


def read_correlations(spark: SparkSession, path: str) -> DataFrame:
    """The correlation records of a topic log, decoded."""
    decoded = decode_correlated(read_topic(spark, path, corr.OUTPUT_TOPIC))
    return decoded.select("key", *CORRELATED_FIELDS, "event_time")


def normalize_then_correlate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases normalized by one stream and correlated by a second one that reads what the first writes."""
    run = run_dir(spark, "normalize_then_correlate_stream")
    run_chain(spark, table_path(tables_dir, "left_purchases"), table_path(tables_dir, "right_purchases"), run)
    return read_correlations(spark, f"{run}/correlated")
