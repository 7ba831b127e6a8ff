"""What becomes of every input record of the five jobs: written, dropped on purpose, or bad.

The jobs are ``important_text`` over the text topic; ``normalize_purchases``,
``rekey_purchases`` and ``price_routing``, each over its topic of the purchase
log; and ``correlate_purchases`` over the two join topics. Every record is read
and decoded once and judged for the job that its topic belongs to. Only the
correlation has a verdict that needs the join: a pair whose total JSON cannot
hold makes both its records bad.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.joins import interval_join
from topicflow.operators.neighbours import with_neighbours
from topicflow.operators.quality import QUARANTINE, is_finite
from topicflow.plans import correlation as corr
from topicflow.plans import purchases as pur
from topicflow.plans import text as txt
from topicflow.schemas import RECORD_ID, STATUS_BAD_NUMBER, STATUS_NULL_NAME, STATUS_NULL_VALUE, STATUS_OK
from topicflow.session import run_dir, stored, table_path
from topicflow.sources.topics import append_records, distinct_records, output_records, read_envelope, read_topic

TEXT_JOB, NORMALIZE_JOB, REKEY_JOB, ROUTING_JOB = "important_text", "normalize_purchases", "rekey_purchases", "price_routing"
CORRELATION_JOB = "correlate_purchases"
PURCHASE_JOBS = {pur.NORMALIZE_TOPIC: NORMALIZE_JOB, pur.REKEY_TOPIC: REKEY_JOB, pur.BRANCH_TOPIC: ROUTING_JOB}
LETTER_COLUMNS = ("job", "topic", "partition", "offset", "status", "key", "value", "timestamp")


def _judged(df: DataFrame, job: Column, status: Column, written: Column, value: str) -> DataFrame:
    """Records with the job they belong to, their defect (null if none) and whether the job writes them."""
    flags = [job.alias("job"), status.alias("status"), F.coalesce(written & status.isNull(), F.lit(False)).alias("written")]
    return df.select(*RECORD_ID, "key", F.col(value).alias("value"), "event_time", *flags)


def judged_text(records: DataFrame, needle: str = txt.NEEDLE) -> DataFrame:
    """Verdict of the text job on each record."""
    value = F.col("value")
    status = F.when(value.isNull(), F.lit(STATUS_NULL_VALUE))
    return _judged(records, F.lit(TEXT_JOB), status, value.contains(needle), "value")


def judged_purchases(records: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Verdict of the normalize, re-key or routing job, by topic, on each record."""
    decoded = pur.decoded_purchases(records)
    job = F.coalesce(*[F.when(F.col("topic") == t, F.lit(j)) for t, j in PURCHASE_JOBS.items()])
    routed = F.col("topic") == pur.BRANCH_TOPIC
    written = ~routed | (F.col("price") != threshold)
    status = (
        F.when(F.col("status") != STATUS_OK, F.col("status"))
        .when(~routed & F.col("name").isNull(), F.lit(STATUS_NULL_NAME))
        .when(written & ~is_finite(F.col("price")), F.lit(STATUS_BAD_NUMBER))
    )
    return _judged(decoded, job, status, written, "payload")


def judged_join_input(decoded: DataFrame) -> DataFrame:
    """Verdict of the correlation on each record before any join: ``written`` is still open."""
    skipped = F.col("status").isin(STATUS_OK, STATUS_NULL_VALUE)
    return _judged(decoded, F.lit(CORRELATION_JOB), F.when(~skipped, F.col("status")), F.lit(False), "payload")


def paired_records(left: DataFrame, right: DataFrame, window_ms: int = corr.WINDOW_MS) -> DataFrame:
    """Ids of the decoded records that are in some pair, with status ``bad_number`` if a pair's total is not finite."""
    sides = [corr.join_side(d, QUARANTINE).select(*RECORD_ID, "key", "event_time", "price") for d in (left, right)]
    pairs = interval_join(*sides, window_ms)
    ids = F.array(*[F.struct(*[F.col(f"{s}_{c}").alias(c) for c in RECORD_ID]) for s in "lr"])
    bad = F.when(~is_finite(F.col("l_price") + F.col("r_price")), F.lit(STATUS_BAD_NUMBER))
    flat = pairs.select(F.explode(ids).alias("id"), bad.alias("status")).select("id.*", "status")
    return flat.groupBy(*RECORD_ID).agg(F.max("status").alias("status"))


def _record_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = judged_text(read_topic(spark, table_path(tables_dir, "text_log"), txt.TEXT_TOPIC))
    purchases = judged_purchases(read_topic(spark, table_path(tables_dir, "purchase_log"), list(PURCHASE_JOBS)))
    return text.unionByName(purchases)


def _join_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both join inputs, decoded once and stored, since the join and the verdicts read them."""
    tables = {"left_purchases": corr.LEFT_TOPIC, "right_purchases": corr.RIGHT_TOPIC}
    left, right = (
        stored(pur.decoded_purchases(read_topic(spark, table_path(tables_dir, t), topic)), "join_inputs") for t, topic in tables.items()
    )
    return left, right


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record at which one of the five jobs would stop, as received, with job and reason, in one table."""
    left, right = _join_inputs(spark, tables_dir)
    inputs = judged_join_input(left.unionByName(right))
    numbers = paired_records(left, right).where("status is not null").select(*RECORD_ID, F.col("status").alias("bad"))
    late = inputs.join(numbers, list(RECORD_ID)).withColumn("status", F.col("bad")).drop("bad")
    bad = _record_verdicts(spark, tables_dir).unionByName(inputs).where("status is not null").unionByName(late)
    letters = bad.select(
        "job", *RECORD_ID, "status", F.col("key").cast("binary"), F.col("value").cast("binary"), F.col("event_time").alias("timestamp")
    )
    return stored(distinct_records(letters), "dead_letters").select(*LETTER_COLUMNS)


def reconcile_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each job, topic and partition: records, surplus copies, and how many were written, dropped or bad.

    Verdicts and pairs meet in one grouping by record id, so the join's result
    needs no join back to its inputs.
    """
    left, right = _join_inputs(spark, tables_dir)
    rows = _record_verdicts(spark, tables_dir).unionByName(judged_join_input(left.unionByName(right)))
    pairs = paired_records(left, right).select(
        F.lit(CORRELATION_JOB).alias("job"), *RECORD_ID, "status", F.lit(True).alias("written"), F.lit(0).alias("copies")
    )
    verdicts = rows.select("job", *RECORD_ID, "status", "written", F.lit(1).alias("copies")).unionByName(pairs)
    records = verdicts.groupBy("job", *RECORD_ID).agg(
        F.sum("copies").alias("copies"), F.count("status").alias("defects"), F.max("written").alias("written")
    )
    bad, written = F.col("defects") > 0, F.col("written")
    return records.groupBy("job", "topic", "partition").agg(
        F.count("*").alias("records"), F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if(~bad & written).alias("written"), F.count_if(~bad & ~written).alias("dropped"), F.count_if(bad).alias("bad"),
    )


def publish_outputs(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Run the five jobs in quarantine mode and append their results to the topic log at ``path``."""

    def purchases(topic: str) -> DataFrame:
        return pur.decoded_purchases(read_topic(spark, table_path(tables_dir, "purchase_log"), topic))

    text = txt.important_text_records(read_topic(spark, table_path(tables_dir, "text_log"), txt.TEXT_TOPIC), on_error=QUARANTINE)
    left, right = (
        corr.join_side(pur.decoded_purchases(read_topic(spark, table_path(tables_dir, table), topic)), QUARANTINE)
        for table, topic in (("left_purchases", corr.LEFT_TOPIC), ("right_purchases", corr.RIGHT_TOPIC))
    )
    outputs = [
        output_records(text, txt.OUTPUT_TOPIC),
        pur.purchase_output(pur.normalized(purchases(pur.NORMALIZE_TOPIC), on_error=QUARANTINE), pur.OUTPUT_TOPIC, QUARANTINE),
        pur.purchase_output(pur.normalized(purchases(pur.REKEY_TOPIC), rekey=True, on_error=QUARANTINE), pur.OUTPUT_TOPIC, QUARANTINE),
        pur.purchase_output(pur.price_routed(purchases(pur.BRANCH_TOPIC), on_error=QUARANTINE), F.col("target_topic"), QUARANTINE),
        corr.correlation_output(corr.correlated(left, right), corr.OUTPUT_TOPIC, QUARANTINE),
    ]
    append_records(reduce(DataFrame.unionByName, outputs), path)


def publish_job_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output topics of all five jobs, as a topic reader finds them."""
    path = run_dir(spark, "publish_job_outputs")
    publish_outputs(spark, tables_dir, path)
    return read_envelope(spark, path)


def unmatched_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok purchases of both join inputs that are in no pair, with the gap to the nearest record that could have been."""
    left, right = _join_inputs(spark, tables_dir)
    return unmatched(left, right).select("side", "partition", "offset", "key", "id", "price", "event_time", "nearest_gap_ms")


def unmatched(left: DataFrame, right: DataFrame, window_ms: int = corr.WINDOW_MS) -> DataFrame:
    """Decoded records without a partner, and ``nearest_gap_ms`` to the nearest of the other side under the same key.

    A record without a key has no candidate. Time blocks spread a key that
    carries a large part of both inputs.
    """
    columns = ["side", *RECORD_ID, "key", "id", "price", "event_time"]
    sides = left.withColumn("side", F.lit("left")).unionByName(right.withColumn("side", F.lit("right")))
    rows = stored(distinct_records(sides.where(F.col("status") == STATUS_OK).select(*columns)), "unmatched_purchases")
    at = F.unix_millis("event_time")
    near = with_neighbours(
        rows.where("key is not null"), "key", "event_time", {s: F.when(F.col("side") == s, at) for s in ("left", "right")}
    )

    def gap(other: str) -> Column:
        return F.least(at - F.col(f"last_{other}"), F.col(f"next_{other}") - at)

    near = near.withColumn("nearest_gap_ms", F.when(F.col("side") == "left", gap("right")).otherwise(gap("left")))
    alone = near.where(F.col("nearest_gap_ms").isNull() | (F.col("nearest_gap_ms") > window_ms)).select(*columns, "nearest_gap_ms")
    return alone.unionByName(rows.where("key is null").withColumn("nearest_gap_ms", F.lit(None).cast("long")))
