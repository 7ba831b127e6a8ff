"""The jobs as Structured Streaming queries.

Every job reads its topics from the earliest offset with the fixed envelope
schema, keeps a stable checkpoint, and appends to its output folders. The
per-record jobs run through :func:`topicflow.streaming.runner.run_topic_stream`;
the correlation runs as a stateful stream-stream join with a lateness
allowance (24 hours by default) after which state expires.

The ``*_stream`` queries run a job over a table until all input is processed
and return what it wrote; the ``*_resume`` queries stop a job part way and
restart it on the same checkpoint, as after a failure or a deploy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.quality import FAIL, QUARANTINE
from topicflow.plans import correlation as corr
from topicflow.plans import purchases as pur
from topicflow.plans import text as txt
from topicflow.schemas import STATUS_OK
from topicflow.session import run_dir, table_path
from topicflow.sources.topics import DEFAULT_MAX_FILES_PER_TRIGGER, distinct_output, distinct_records, read_topic
from topicflow.streaming.runner import (
    Outputs,
    batch_dir,
    read_sink,
    run_to_end,
    run_topic_stream,
    stage_segments,
    start_available_now,
)

RESUME_SEGMENTS = 4


# Transforms for the micro-batch runner --------------------------------------


def text_transform(needle: str = txt.NEEDLE, on_error: str = FAIL) -> Callable[[DataFrame], Outputs]:
    def transform(fresh: DataFrame) -> Outputs:
        out = distinct_output(txt.important_text_records(fresh, needle, on_error), txt.OUTPUT_COLUMNS)
        outputs = {"output": out, "trace": txt.text_trace(distinct_records(fresh), out)}
        if on_error == QUARANTINE:
            outputs["quarantine"] = distinct_records(txt.text_quarantine(fresh))
        return outputs

    return transform


# The purchase transforms take a batch already decoded by ``DECODE``, which the
# runner applies once per batch and persists for all of the batch's outputs.
DECODE = pur.decoded_purchases


def purchase_transform(job: str, on_error: str = FAIL, threshold: float = 50.0) -> Callable[[DataFrame], Outputs]:
    """``normalize``, ``rekey`` or ``route`` over a decoded batch of new records."""

    def transform(decoded: DataFrame) -> Outputs:
        if job == "route":
            out = distinct_output(pur.price_routed(decoded, threshold, on_error), pur.ROUTED_COLUMNS, ("target_topic",))
        else:
            out = distinct_output(pur.normalized(decoded, rekey=(job == "rekey"), on_error=on_error), pur.NORMALIZED_COLUMNS)
        trace = pur.job_trace(distinct_output(decoded, pur.TRACE_INPUT_COLUMNS), job, threshold)
        outputs = {"output": out, "trace": trace}
        if on_error == QUARANTINE:
            outputs["quarantine"] = distinct_records(pur.purchase_quarantine(decoded, require_name=(job != "route")))
        return outputs

    return transform


def decode_transform(decoded: DataFrame) -> Outputs:
    return {"output": distinct_output(decoded, pur.DECODED_COLUMNS)}


def quarantine_transform(decoded: DataFrame) -> Outputs:
    ok = distinct_output(decoded, pur.DECODED_COLUMNS).where(F.col("status") == STATUS_OK)
    return {"quarantine": distinct_records(pur.purchase_quarantine(decoded)), "output": ok}


def rules_transform(rules: list[dict] | DataFrame, on_error: str = FAIL) -> Callable[[DataFrame], Outputs]:
    def transform(decoded: DataFrame) -> Outputs:
        routed = pur.rule_routed(decoded, rules, on_error)
        out = distinct_output(routed, ("rule_set", "partition", "offset", "rule_id", "target_topic", "key", "price"), ("rule_set",))
        return {"output": out}

    return transform


# Correlation stream ----------------------------------------------------------

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep join state in RocksDB (off-heap, spilled to local disk) unless the session chose a store.

    A day of both join inputs is held as state; the default store keeps it on
    the JVM heap. The choice is recorded in each new checkpoint.
    """
    current = spark.conf.get(_STATE_STORE_CONF, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default):
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)


def start_correlation_stream(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    sink: str,
    checkpoint: str,
    window_ms: int = corr.WINDOW_MS,
    lateness: str = corr.LATENESS,
    on_error: str = FAIL,
    pairs_only: bool = False,
    max_files_per_trigger: int | None = None,
    trace_sink: str | None = None,
):
    """Start the correlation as a stream-stream join; returns the started query.

    A stored backlog is taken in one micro-batch unless ``max_files_per_trigger``
    bounds it: files need not lie in event-time order, and the watermark of an
    early batch would drop punctual records of a later one.

    Each micro-batch of new pairs is written to ``<sink>/batch=N`` (and its
    trace lines to ``trace_sink``), replacing any earlier attempt of the batch.
    ``pairs_only`` writes the plain pair rows instead of correlation records.
    """
    use_rocksdb_state(spark)

    def side(path: str) -> DataFrame:
        records = read_topic(spark, path, streaming=True, max_files_per_trigger=max_files_per_trigger)
        return corr.join_side(pur.decoded_purchases(records), on_error)

    left, right = side(left_path), side(right_path)
    if pairs_only:
        out = corr.interval_pairs(left, right, window_ms, lateness)
    else:
        out = corr.with_correlated_json(corr.correlated(left, right, window_ms, lateness))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.write.mode("overwrite").parquet(batch_dir(sink, batch_id))
            if trace_sink and not pairs_only:
                corr.correlation_trace(batch).write.mode("overwrite").parquet(batch_dir(trace_sink, batch_id))
        finally:
            batch.unpersist()

    writer = out.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/query")
    return start_available_now(writer, spark)


def start_correlation_quarantine_stream(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
):
    """Start the correlation's quarantine stream; returns the started query.

    A stream-stream join has one output, so the records the correlation sets
    aside in quarantine mode (bad ones other than null keys and null values)
    are written by this companion query over both inputs, with its own
    checkpoint, exactly once per record.
    """
    def side(path: str) -> DataFrame:
        return read_topic(spark, path, streaming=True, max_files_per_trigger=max_files_per_trigger)

    def transform(decoded: DataFrame) -> Outputs:
        return {"quarantine": distinct_records(corr.join_quarantine(decoded))}

    source = side(left_path).unionByName(side(right_path))
    return run_topic_stream(source, transform, {"quarantine": sink}, checkpoint, prepare=DECODE)


# Queries over a folder of tables ------------------------------------------


def _sinks(run: str, *names: str) -> dict[str, str]:
    return {n: f"{run}/{n}" for n in names}


def _run_records_job(spark, tables_dir, table, job_name, transform, topics=None, partition_by=None, prepare=None):
    run = run_dir(spark, job_name)
    sinks = _sinks(run, "output", "trace", "quarantine")
    source = read_topic(spark, table_path(tables_dir, table), topics=topics, streaming=True)
    run_to_end(run_topic_stream(source, transform, sinks, f"{run}/checkpoint", partition_by, prepare=prepare))
    return read_sink(spark, sinks["output"])


def important_text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text job run as a stream over the text topic, with a checkpoint."""
    out = _run_records_job(spark, tables_dir, "text_log", "important_text_stream", text_transform(on_error=QUARANTINE))
    return out.select(*txt.OUTPUT_COLUMNS)


def normalize_purchases_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalize job run as a stream over ``json-topic``."""
    out = _run_records_job(spark, tables_dir, "purchase_log", "normalize_purchases_stream",
                           purchase_transform("normalize", QUARANTINE), topics=pur.NORMALIZE_TOPIC, prepare=DECODE)
    return out.select(*pur.NORMALIZED_COLUMNS)


def rekey_purchases_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalize-and-re-key job run as a stream over ``json-select-key-topic``."""
    out = _run_records_job(spark, tables_dir, "purchase_log", "rekey_purchases_stream",
                           purchase_transform("rekey", QUARANTINE), topics=pur.REKEY_TOPIC, prepare=DECODE)
    return out.select(*pur.NORMALIZED_COLUMNS)


def price_routing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price routing run as one stream writing both branch topics in one routed write."""
    out = _run_records_job(spark, tables_dir, "purchase_log", "price_routing_stream",
                           purchase_transform("route", QUARANTINE), topics=pur.BRANCH_TOPIC,
                           partition_by={"output": ["target_topic"]}, prepare=DECODE)
    return out.select(*pur.ROUTED_COLUMNS)


def decode_purchases_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase topics ingested continuously into typed rows with a status each."""
    out = _run_records_job(spark, tables_dir, "purchase_log", "decode_purchases_stream", decode_transform,
                           prepare=DECODE)
    return out.select(*pur.DECODED_COLUMNS)


def quarantine_bad_purchases_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad purchase records set aside continuously, without stopping the stream."""
    run = run_dir(spark, "quarantine_bad_purchases_stream")
    sinks = _sinks(run, "output", "quarantine")
    source = read_topic(spark, table_path(tables_dir, "purchase_log"), streaming=True)
    run_to_end(run_topic_stream(source, quarantine_transform, sinks, f"{run}/checkpoint", prepare=DECODE))
    return read_sink(spark, sinks["quarantine"]).select(
        "topic", "partition", "offset", "key", "event_time", "status", "payload"
    )


def route_by_rules_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule routing run as a stream, the rules read once as a fixed table."""
    rules = pur.load_rules(spark.read.parquet(table_path(tables_dir, "route_rules")))
    out = _run_records_job(spark, tables_dir, "purchase_log", "route_by_rules_stream",
                           rules_transform(rules, QUARANTINE), partition_by={"output": ["target_topic"]}, prepare=DECODE)
    return out.select("rule_set", "partition", "offset", "rule_id", "target_topic", "key", "price")


def _correlation_run(spark, tables_dir, name, pairs_only):
    run = run_dir(spark, name)
    q = start_correlation_stream(
        spark,
        table_path(tables_dir, "left_purchases"),
        table_path(tables_dir, "right_purchases"),
        f"{run}/output",
        f"{run}/checkpoint",
        on_error=QUARANTINE,
        pairs_only=pairs_only,
        trace_sink=f"{run}/trace",
    )
    run_to_end(q)
    if not pairs_only:
        run_to_end(start_correlation_quarantine_stream(
            spark,
            table_path(tables_dir, "left_purchases"),
            table_path(tables_dir, "right_purchases"),
            f"{run}/quarantine",
            f"{run}/quarantine-checkpoint",
        ))
    return read_sink(spark, f"{run}/output")


def correlate_purchases_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation run as a stateful stream-stream join with a 24-hour allowance."""
    return _correlation_run(spark, tables_dir, "correlate_purchases_stream", False).select(*corr.CORRELATION_COLUMNS)


def interval_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-and-window pairing run as a stateful stream-stream join."""
    out = _correlation_run(spark, tables_dir, "interval_join_stream", True)
    return out.select("key", *corr.PAIR_ID, "left_time", "right_time", "gap_ms")


# Stop and resume -------------------------------------------------------------


def _resume_records_job(spark, tables_dir, table, job_name, transform, topics=None, partition_by=None, prepare=None):
    """Run a job over the first half of a table's segments, stop, add the rest, restart."""
    run = run_dir(spark, job_name)
    staged = f"{run}/input"
    sinks = _sinks(run, "output", "trace", "quarantine")
    half = RESUME_SEGMENTS // 2
    for first, last in ((0, half - 1), (half, RESUME_SEGMENTS - 1)):
        stage_segments(spark, table_path(tables_dir, table), staged, RESUME_SEGMENTS, first, last)
        source = read_topic(spark, staged, topics=topics, streaming=True)
        run_to_end(run_topic_stream(source, transform, sinks, f"{run}/checkpoint", partition_by, prepare=prepare))
    return read_sink(spark, sinks["output"])


def important_text_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming text job stopped part way and restarted on its checkpoint."""
    out = _resume_records_job(spark, tables_dir, "text_log", "important_text_resume", text_transform(on_error=QUARANTINE))
    return out.select(*txt.OUTPUT_COLUMNS)


def normalize_purchases_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming normalize job stopped part way and restarted on its checkpoint."""
    out = _resume_records_job(spark, tables_dir, "purchase_log", "normalize_purchases_resume",
                              purchase_transform("normalize", QUARANTINE), topics=pur.NORMALIZE_TOPIC, prepare=DECODE)
    return out.select(*pur.NORMALIZED_COLUMNS)


def rekey_purchases_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming re-key job stopped part way and restarted on its checkpoint."""
    out = _resume_records_job(spark, tables_dir, "purchase_log", "rekey_purchases_resume",
                              purchase_transform("rekey", QUARANTINE), topics=pur.REKEY_TOPIC, prepare=DECODE)
    return out.select(*pur.NORMALIZED_COLUMNS)


def price_routing_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming price routing stopped part way and restarted on its checkpoint."""
    out = _resume_records_job(spark, tables_dir, "purchase_log", "price_routing_resume",
                              purchase_transform("route", QUARANTINE), topics=pur.BRANCH_TOPIC,
                              partition_by={"output": ["target_topic"]}, prepare=DECODE)
    return out.select(*pur.ROUTED_COLUMNS)


def correlate_purchases_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming correlation stopped between micro-batches and restarted on its checkpoint."""
    run = run_dir(spark, "correlate_purchases_resume")
    left_dir, right_dir = f"{run}/left", f"{run}/right"
    half = RESUME_SEGMENTS // 2
    for first, last in ((0, half - 1), (half, RESUME_SEGMENTS - 1)):
        stage_segments(spark, table_path(tables_dir, "left_purchases"), left_dir, RESUME_SEGMENTS, first, last)
        stage_segments(spark, table_path(tables_dir, "right_purchases"), right_dir, RESUME_SEGMENTS, first, last)
        q = start_correlation_stream(spark, left_dir, right_dir, f"{run}/output", f"{run}/checkpoint",
                                     on_error=QUARANTINE)
        run_to_end(q)
    return read_sink(spark, f"{run}/output").select(*corr.CORRELATION_COLUMNS)
