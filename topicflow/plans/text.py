"""The text job: keep messages containing a needle and upper-case them.

``string-topic`` → keep values containing ``important`` → upper-case →
``output-topic``, with an audit trace labelled ``input-data`` and
``output-data``. A null value is a bad record: the job stops on it by default,
or sets it aside with status ``null_value``.

Every step is a projection or a filter; the one shuffle removes re-read copies
after the filter, so it carries only output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.render import trace_line
from topicflow.operators.quality import FAIL, QUARANTINE, keep_good, quarantined
from topicflow.operators.records import upper_values
from topicflow.schemas import STATUS_NULL_VALUE
from topicflow.session import table_path
from topicflow.sources.topics import append_records, distinct_output, distinct_records, output_records, read_topic, write_topic

TEXT_TOPIC = "string-topic"
OUTPUT_TOPIC = "output-topic"
NEEDLE = "important"
OUTPUT_COLUMNS = ("partition", "offset", "key", "value", "event_time")


def _null_value(df: DataFrame):
    return F.col("value").isNull(), F.lit(STATUS_NULL_VALUE)


def text_records(spark: SparkSession, tables_dir: str, table: str = "text_log") -> DataFrame:
    """The text topic table as a record frame (copies not yet removed)."""
    return read_topic(spark, table_path(tables_dir, table))


def filter_text(records: DataFrame, needle: str = NEEDLE, on_error: str = FAIL) -> DataFrame:
    """Records whose value contains ``needle`` (exact, case-sensitive), values unchanged."""
    bad, status = _null_value(records)
    return keep_good(records, bad, status, on_error, keep=F.col("value").contains(needle))


def important_text_records(records: DataFrame, needle: str = NEEDLE, on_error: str = FAIL) -> DataFrame:
    """The text job's transform: filter by ``needle``, then upper-case the value."""
    return upper_values(filter_text(records, needle, on_error))


def text_quarantine(records: DataFrame) -> DataFrame:
    """Records the text job sets aside: those with a null value."""
    bad, status = _null_value(records)
    return quarantined(records, bad, status)


def text_trace(records: DataFrame, output: DataFrame, input_label: str = "input-data", output_label: str = "output-data") -> DataFrame:
    """Audit trace rows ``label, partition, offset, line`` for the job's inputs and outputs."""
    inputs = records.where(F.col("value").isNotNull()).select(
        F.lit(input_label).alias("label"), "partition", "offset", trace_line(input_label, F.col("key"), F.col("value")).alias("line")
    )
    outputs = output.select(
        F.lit(output_label).alias("label"), "partition", "offset", trace_line(output_label, F.col("key"), F.col("value")).alias("line")
    )
    return inputs.unionByName(outputs)


def run_text_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_topic: str = TEXT_TOPIC,
    output_topic: str = OUTPUT_TOPIC,
    needle: str = NEEDLE,
    on_error: str = FAIL,
    quarantine_path: str | None = None,
    trace_path: str | None = None,
) -> None:
    """Run the text job over a Parquet-backed topic log.

    Output records are appended under ``output_topic`` to the topic log at
    ``output_path``, for any job to read; the quarantine and trace folders are
    written when given.
    """
    records = read_topic(spark, input_path, topics=input_topic)
    out = important_text_records(records, needle, on_error)
    append_records(output_records(out, output_topic), output_path)
    if on_error == QUARANTINE and quarantine_path:
        write_topic(distinct_records(text_quarantine(records)), quarantine_path)
    if trace_path:
        write_topic(text_trace(distinct_records(records), distinct_records(out)), trace_path)


# Queries over a folder of tables -------------------------------------------


def read_text_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text topic read as UTF-8 key and value with millisecond event time, copies once."""
    return distinct_output(text_records(spark, tables_dir), ("topic", "partition", "offset", "key", "value", "event_time"))


def important_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages containing ``important``, upper-cased; null values set aside."""
    out = important_text_records(text_records(spark, tables_dir), on_error=QUARANTINE)
    return distinct_output(out, OUTPUT_COLUMNS)


def filter_important(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filter step alone: messages containing ``important``, unchanged."""
    out = filter_text(text_records(spark, tables_dir), on_error=QUARANTINE)
    return distinct_output(out, OUTPUT_COLUMNS)


def upper_case_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map step alone: every non-null value upper-cased, key and time kept."""
    records = text_records(spark, tables_dir).where(F.col("value").isNotNull())
    return distinct_output(upper_values(records), OUTPUT_COLUMNS)


def trace_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text job's audit trace: one line per input message and per output message."""
    records = distinct_records(text_records(spark, tables_dir))
    out = important_text_records(records, on_error=QUARANTINE)
    return text_trace(records, out)


# Reference SQL (DuckDB, tables registered as views under their names).
# Re-read copies are identical rows, so DISTINCT counts them once.

READ_TEXT_TOPIC_SQL = """
SELECT DISTINCT topic, partition, "offset", decode(key) AS key, decode(value) AS value,
       timestamp AS event_time
FROM text_log
"""

FILTER_IMPORTANT_SQL = """
SELECT DISTINCT partition, "offset", decode(key) AS key, decode(value) AS value,
       timestamp AS event_time
FROM text_log
WHERE value IS NOT NULL AND contains(decode(value), 'important')
"""
