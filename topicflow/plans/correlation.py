"""The correlation job: join two purchase topics by key within a time window.

``input-topic-join-1`` (left) and ``input-topic-join-2`` (right) → pairs with
equal keys whose record times are at most 1100 ms apart → one nested, totalled
correlation record per pair → ``output-topic-join``, traced as ``joined-data``.
Records with a null key or a null value are skipped; other bad records stop
the job by default or are set aside.

The join is time-binned (see :mod:`topicflow.operators.joins`), so a key that
carries a third of each input still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.json_codec import correlated_json, decode_correlated
from topicflow.functions.render import correlated_text, trace_line
from topicflow.operators.joins import correlate, interval_join
from topicflow.operators.lateness import late_records as late_record_rows
from topicflow.operators.quality import FAIL, QUARANTINE, is_finite, keep_good, quarantined
from topicflow.plans.purchases import decoded_purchases
from topicflow.schemas import PURCHASE_FIELDS, STATUS_BAD_NUMBER, STATUS_NULL_VALUE, STATUS_OK
from topicflow.session import table_path
from topicflow.sources.topics import append_records, distinct_output, distinct_records, read_topic, write_topic

LEFT_TOPIC = "input-topic-join-1"
RIGHT_TOPIC = "input-topic-join-2"
OUTPUT_TOPIC = "output-topic-join"
WINDOW_MS = 1100
LATENESS = "24 hours"

PAIR_ID = ("left_partition", "left_offset", "right_partition", "right_offset")
CORRELATION_COLUMNS = ("key",) + PAIR_ID + (
    "firstPurchaseDateTime",
    "secondPurchaseDateTime",
    "totalPrice",
    "purchases",
    "event_time",
)


def _skipped():
    """Null values and ok records without a key take no part in the join."""
    return (F.col("status") == STATUS_NULL_VALUE) | ((F.col("status") == STATUS_OK) & F.col("key").isNull())


def join_side(decoded: DataFrame, on_error: str = FAIL) -> DataFrame:
    """Ok purchases with a key; other bad records stop the job or are dropped."""
    bad = (F.col("status") != STATUS_OK) & ~_skipped()
    usable = (F.col("status") == STATUS_OK) & F.col("key").isNotNull()
    kept = keep_good(decoded, bad, F.col("status"), on_error, keep=usable, payload="payload")
    return kept.select("topic", "partition", "offset", "key", "event_time", *PURCHASE_FIELDS)


def join_quarantine(decoded: DataFrame) -> DataFrame:
    """Records the correlation job sets aside: bad ones other than null keys and values."""
    bad = (F.col("status") != STATUS_OK) & ~_skipped()
    return quarantined(decoded, bad, F.col("status"), payload="payload")


def pair_columns(joined: DataFrame) -> list:
    return [
        F.col("l_key").alias("key"),
        F.col("l_partition").alias("left_partition"),
        F.col("l_offset").alias("left_offset"),
        F.col("r_partition").alias("right_partition"),
        F.col("r_offset").alias("right_offset"),
    ]


def correlated(left: DataFrame, right: DataFrame, window_ms: int = WINDOW_MS, lateness: str = LATENESS,
               binned: bool = True, time: str = "event_time", dedup: bool = True) -> DataFrame:
    """Correlation records of two prepared join sides (see :func:`join_side`)."""
    pairs = correlate(interval_join(left, right, window_ms, time=time, binned=binned, lateness=lateness, dedup=dedup), time=time)
    return pairs.select(
        *pair_columns(pairs),
        "firstPurchaseDateTime",
        "secondPurchaseDateTime",
        "totalPrice",
        "purchases",
        F.col("pair_time").alias("event_time"),
    )


def with_correlated_json(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "value",
        correlated_json(F.col("firstPurchaseDateTime"), F.col("secondPurchaseDateTime"), F.col("totalPrice"), F.col("purchases")),
    )


def correlation_output(pairs: DataFrame, topic: str = OUTPUT_TOPIC, on_error: str = FAIL) -> DataFrame:
    """Correlation records for their topic; one whose total JSON cannot hold is bad."""
    named = with_correlated_json(pairs).withColumns(
        {"topic": F.lit(LEFT_TOPIC), "partition": F.col("left_partition"), "offset": F.col("left_offset")}
    )
    good = keep_good(named, ~is_finite(F.col("totalPrice")), F.lit(STATUS_BAD_NUMBER), on_error)
    return good.select(F.lit(topic).alias("topic"), "key", "value", "event_time")


def correlation_trace(df: DataFrame, label: str = "joined-data") -> DataFrame:
    text = correlated_text(F.col("firstPurchaseDateTime"), F.col("secondPurchaseDateTime"), F.col("totalPrice"), F.col("purchases"))
    return df.select(*PAIR_ID, trace_line(label, F.col("key"), text).alias("line"))


def run_correlation_job(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output_path: str,
    left_topic: str = LEFT_TOPIC,
    right_topic: str = RIGHT_TOPIC,
    output_topic: str = OUTPUT_TOPIC,
    window_ms: int = WINDOW_MS,
    on_error: str = FAIL,
    quarantine_path: str | None = None,
    trace_path: str | None = None,
) -> None:
    """Run the correlation job over two Parquet-backed topic logs and append its records to the one at ``output_path``."""
    left_dec = decoded_purchases(read_topic(spark, left_path, topics=left_topic))
    right_dec = decoded_purchases(read_topic(spark, right_path, topics=right_topic))
    pairs = correlated(join_side(left_dec, on_error), join_side(right_dec, on_error), window_ms)
    append_records(correlation_output(pairs, output_topic, on_error), output_path)
    if on_error == QUARANTINE and quarantine_path:
        bad = join_quarantine(left_dec).unionByName(join_quarantine(right_dec))
        write_topic(distinct_records(bad), quarantine_path)
    if trace_path:
        write_topic(correlation_trace(pairs), trace_path)


# Queries over a folder of tables -------------------------------------------


def _sides(spark: SparkSession, tables_dir: str):
    left = decoded_purchases(read_topic(spark, table_path(tables_dir, "left_purchases")))
    right = decoded_purchases(read_topic(spark, table_path(tables_dir, "right_purchases")))
    return join_side(left, QUARANTINE), join_side(right, QUARANTINE)


def correlate_purchases_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the correlation job sets aside in quarantine mode, from both join inputs.

    Bad payloads of either side, with their status; null values and ok
    records without a key are skipped by the join rather than set aside, so
    they are not listed. One row per delivered record.
    """
    left = join_quarantine(decoded_purchases(read_topic(spark, table_path(tables_dir, "left_purchases"))))
    right = join_quarantine(decoded_purchases(read_topic(spark, table_path(tables_dir, "right_purchases"))))
    return distinct_records(left.unionByName(right))


def correlate_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One correlation record per left and right purchase within 1100 ms on the same key."""
    left, right = _sides(spark, tables_dir)
    return correlated(left, right).select(*CORRELATION_COLUMNS)


def interval_join_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left and right purchase records with equal keys at most 1100 ms apart, many to many."""
    left, right = _sides(spark, tables_dir)
    return interval_pairs(left, right, WINDOW_MS)


def interval_pairs(left: DataFrame, right: DataFrame, window_ms: int, lateness: str = LATENESS) -> DataFrame:
    """Pair rows ``key, left/right partition and offset, left/right time, gap_ms``."""
    pairs = interval_join(left, right, window_ms, lateness=lateness)
    return pairs.select(
        *pair_columns(pairs),
        F.col("l_event_time").alias("left_time"),
        F.col("r_event_time").alias("right_time"),
        "gap_ms",
    )


def encode_correlated_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation records as compact nested JSON for the output topic."""
    left, right = _sides(spark, tables_dir)
    pairs = correlated(left, right).where(~F.isnan("totalPrice"))  # the total of two opposite infinities has no JSON
    return with_correlated_json(pairs).select("key", *PAIR_ID, "value")


def trace_joined_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation job's audit trace, one line per correlation record."""
    left, right = _sides(spark, tables_dir)
    return correlation_trace(correlated(left, right))


#: The last millisecond whose distance to any other in a join window still fits in a timestamp.
_LAST_MILLIS = (2**63 - 1) // 1000 - WINDOW_MS


def _payload_time():
    """The payload's own time; null, which pairs with nothing, where no timestamp can hold it."""
    millis = F.when(F.col("timestamp").between(-_LAST_MILLIS, _LAST_MILLIS), F.col("timestamp"))
    return F.timestamp_millis(millis)


def correlate_by_payload_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation matched on the payloads' own timestamps instead of record times."""
    left, right = _sides(spark, tables_dir)
    left = left.withColumn("payload_time", _payload_time())
    right = right.withColumn("payload_time", _payload_time())
    return correlated(left, right, time="payload_time").select(*CORRELATION_COLUMNS)


def decode_correlated_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation records read back from their topic, decoded and classified."""
    records = read_topic(spark, table_path(tables_dir, "correlated_log"))
    decoded = decode_correlated(records.withColumnRenamed("value", "payload"), value="payload")
    return distinct_output(decoded, (
        "topic", "partition", "offset", "key", "event_time", "status",
        "firstPurchaseDateTime", "secondPurchaseDateTime", "totalPrice", "purchases",
    ))


def unnest_correlated_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per purchase inside each ok correlation record, with its position."""
    records = read_topic(spark, table_path(tables_dir, "correlated_log"))
    decoded = decode_correlated(records.withColumnRenamed("value", "payload"), value="payload")
    ok = decoded.where(F.col("status") == STATUS_OK).select("topic", "partition", "offset", "key", "purchases")
    flat = ok.select(
        "topic", "partition", "offset", "key", F.posexplode("purchases").alias("position", "p")
    ).where(F.col("p").isNotNull())
    out = flat.select(
        "topic", "partition", "offset", F.col("position").cast("int").alias("position"), "key",
        *[F.col("p").getField(f).alias(f) for f in PURCHASE_FIELDS],
    )
    return distinct_output(out, ("partition", "offset", "position", "key", *PURCHASE_FIELDS), ("position",))


def late_join_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join input records more than 24 hours behind their partition's stream time."""
    left = read_topic(spark, table_path(tables_dir, "left_purchases"))
    right = read_topic(spark, table_path(tables_dir, "right_purchases"))
    return late_record_rows(left.unionByName(right))


# Reference SQL (DuckDB, tables registered as views under their names): the
# running maximum over each whole topic partition, as the definition states it.

LATE_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, partition, "offset", timestamp AS event_time FROM left_purchases
  UNION
  SELECT DISTINCT topic, partition, "offset", timestamp AS event_time FROM right_purchases
), s AS (
  SELECT *, max(event_time) OVER (
           PARTITION BY topic, partition ORDER BY "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM r
)
SELECT topic, partition, "offset", event_time, max_seen,
       epoch_ms(max_seen) - epoch_ms(event_time) AS lateness_ms
FROM s
WHERE epoch_ms(max_seen) - epoch_ms(event_time) > 86400000
"""
