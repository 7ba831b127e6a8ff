"""Where the jobs' default fail mode stops.

In fail mode a job stops at a bad record with an error naming its topic and
payload. Which bad record a distributed job meets first depends on task
timing, so this report lists, per job and topic partition, the first bad
record in arrival (offset) order together with the error text the job raises
for it. An empty report means every job runs through in fail mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.plans import purchases as pur
from topicflow.plans import text as txt
from topicflow.schemas import STATUS_NULL_NAME, STATUS_NULL_VALUE, STATUS_OK
from topicflow.session import table_path
from topicflow.sources.topics import read_topic

REPORT_COLUMNS = ("job", "topic", "partition", "offset", "status", "payload", "error")


def _bad_rows(job: str, df: DataFrame, bad, status) -> DataFrame:
    return df.where(bad).select(
        F.lit(job).alias("job"), "topic", "partition", "offset", status.alias("status"), "payload"
    )


def first_stops(bad: DataFrame) -> DataFrame:
    """Per job and topic partition, the bad record with the lowest offset, with its error text."""
    first = bad.groupBy("job", "topic", "partition").agg(
        F.min_by(F.struct("offset", "status", "payload"), F.col("offset")).alias("r")
    )
    out = first.select("job", "topic", "partition", "r.offset", "r.status", "r.payload")
    error = F.format_string(
        "bad record in topic %s (partition %s, offset %s): %s; payload: %s",
        "topic", F.col("partition").cast("string"), F.col("offset").cast("string"), "status",
        F.coalesce(F.col("payload"), F.lit("null")),
    )
    return out.withColumn("error", error).select(*REPORT_COLUMNS)


def fail_fast_on_bad_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bad records at which each job would stop in its default fail mode."""
    text = txt.text_records(spark, tables_dir).withColumnRenamed("value", "payload")
    parts = [_bad_rows("important_text", text, F.col("payload").isNull(), F.lit(STATUS_NULL_VALUE))]

    purchases = pur.purchase_records(spark, tables_dir)
    not_ok = F.col("status") != STATUS_OK
    named_status = F.when(not_ok, F.col("status")).otherwise(F.lit(STATUS_NULL_NAME))
    for job, topic, needs_name in (
        ("normalize_purchases", pur.NORMALIZE_TOPIC, True),
        ("rekey_purchases", pur.REKEY_TOPIC, True),
        ("price_routing", pur.BRANCH_TOPIC, False),
    ):
        rows = purchases.where(F.col("topic") == topic)
        bad = (not_ok | F.col("name").isNull()) if needs_name else not_ok
        parts.append(_bad_rows(job, rows, bad, named_status if needs_name else F.col("status")))

    for table in ("left_purchases", "right_purchases"):
        decoded = pur.decoded_purchases(read_topic(spark, table_path(tables_dir, table)))
        bad = not_ok & (F.col("status") != STATUS_NULL_VALUE)
        parts.append(_bad_rows("correlate_purchases", decoded, bad, F.col("status")))

    bad_all = parts[0]
    for p in parts[1:]:
        bad_all = bad_all.unionByName(p)
    return first_stops(bad_all)
