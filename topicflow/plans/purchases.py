"""Purchase jobs over the JSON purchase topics.

* normalize: ``json-topic`` → upper-case the name, clear the currency → ``output-topic``;
* re-key: ``json-select-key-topic`` → normalize, key by purchase id → ``output-topic``;
* price routing: ``json-branch-topic`` → below 50 to ``output-less-50-topic``,
  above 50 to ``output-above-50-topic``, exactly 50 nowhere;
* rule routing: the same idea driven by an ordered rules table.

Decoding and routing are projections; the only shuffle removes re-read copies
once the rows are narrowed to what the job outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.json_codec import decode_purchases, purchase_json, purchase_struct
from topicflow.functions.render import purchase_text, trace_line
from topicflow.operators.quality import FAIL, QUARANTINE, is_finite, keep_good, quarantined
from topicflow.operators.records import (
    ABOVE,
    BELOW,
    branch_by_price,
    normalize_purchase,
    route_by_rules,
    route_by_rules_at_scale,
    select_key_by_id,
)
from topicflow.schemas import PURCHASE_FIELDS, RECORD_ID, STATUS_BAD_NUMBER, STATUS_NULL_NAME, STATUS_OK
from topicflow.session import stored, table_path
from topicflow.sources.topics import (
    append_records,
    distinct_output,
    distinct_records,
    output_records,
    publish_table,
    read_topic,
    write_topic,
)

NORMALIZE_TOPIC = "json-topic"
REKEY_TOPIC = "json-select-key-topic"
BRANCH_TOPIC = "json-branch-topic"
OUTPUT_TOPIC = "output-topic"
BELOW_TOPIC = "output-less-50-topic"
ABOVE_TOPIC = "output-above-50-topic"
RULES_TOPIC = "route-rules"
# Rules tables up to this size are collected and routed by CASE expressions (a
# projection, no shuffle); larger ones by the distributed block join
# (``load_rules``). Expression routing slows steeply with the rule count (about
# 7x at 1,000 rules and 40x at 3,000 against the join), while the two are even
# near 100.
MAX_RULES = 100

DECODED_COLUMNS = ("topic", "partition", "offset", "key", "event_time", "status") + PURCHASE_FIELDS
NORMALIZED_COLUMNS = ("partition", "offset", "key") + PURCHASE_FIELDS + ("event_time", "value")
ROUTED_COLUMNS = ("target_topic",) + NORMALIZED_COLUMNS
TRACE_INPUT_COLUMNS = ("topic", "partition", "offset", "key", "event_time", "status") + PURCHASE_FIELDS


def decoded_purchases(records: DataFrame) -> DataFrame:
    """Record frame → decoded purchases; the raw text is kept as ``payload``."""
    return decode_purchases(records.withColumnRenamed("value", "payload"), value="payload")


def purchase_records(spark: SparkSession, tables_dir: str, topics=None, table: str = "purchase_log") -> DataFrame:
    """Decoded purchases of a topic table (copies not yet removed)."""
    return decoded_purchases(read_topic(spark, table_path(tables_dir, table), topics))


def _not_ok():
    return F.col("status") != STATUS_OK


def purchase_quarantine(decoded: DataFrame, require_name: bool = False) -> DataFrame:
    """Bad purchases with their status; with ``require_name`` a missing name is ``null_name``."""
    bad, status = _bad_purchase(require_name)
    return quarantined(decoded, bad, status, payload="payload")


def _bad_purchase(require_name: bool):
    if not require_name:
        return _not_ok(), F.col("status")
    bad = _not_ok() | F.col("name").isNull()
    status = F.when(_not_ok(), F.col("status")).otherwise(F.lit(STATUS_NULL_NAME))
    return bad, status


def good_purchases(decoded: DataFrame, on_error: str = FAIL, require_name: bool = False) -> DataFrame:
    """Ok purchases; bad ones stop the job or are dropped (to be quarantined)."""
    bad, status = _bad_purchase(require_name)
    return keep_good(decoded, bad, status, on_error, payload="payload")


def with_json_value(df: DataFrame) -> DataFrame:
    """Add ``value``: the purchase as compact JSON, fields in model order, nulls left out."""
    return df.withColumn("value", purchase_json(purchase_struct()))


def normalized(decoded: DataFrame, rekey: bool = False, keep_currency: bool = False, on_error: str = FAIL) -> DataFrame:
    """The normalize (and optionally re-key) transform over decoded purchases."""
    out = normalize_purchase(good_purchases(decoded, on_error, require_name=True), keep_currency)
    if rekey:
        out = select_key_by_id(out)
    return with_json_value(out)


def purchase_output(out: DataFrame, topic, on_error: str = FAIL, source: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """A purchase job's output as records for its topic; a price that JSON cannot hold makes a record bad."""
    good = keep_good(out, _bad_number(), F.lit(STATUS_BAD_NUMBER), on_error, payload="payload")
    return output_records(good, topic, source)


def _bad_number():
    return ~is_finite(F.col("price"))


def price_routed(decoded: DataFrame, threshold: float = 50.0, on_error: str = FAIL,
                 below_topic: str = BELOW_TOPIC, above_topic: str = ABOVE_TOPIC) -> DataFrame:
    """Ok purchases priced below or above ``threshold`` with their ``target_topic``."""
    good = branch_by_price(good_purchases(decoded, on_error), threshold)
    target = F.when(F.col("branch") == BELOW, F.lit(below_topic)).when(F.col("branch") == ABOVE, F.lit(above_topic))
    return with_json_value(good.where(F.col("branch").isNotNull()).withColumn("target_topic", target))


def load_rules(rules: DataFrame, limit: int = MAX_RULES) -> list[dict] | DataFrame:
    """A routing rules table, collected when it has at most ``limit`` rows.

    A small table becomes a list, routed by CASE expressions with no join.
    A larger one is returned as the table itself and routed by a distributed
    block join, so no rules table of any size passes through the driver.
    """
    rows = rules.limit(limit + 1).collect()
    if len(rows) > limit:
        return rules
    return [r.asDict() for r in rows]


def rule_routed(decoded: DataFrame, rules: list[dict] | DataFrame, on_error: str = FAIL) -> DataFrame:
    """Ok purchases routed by ordered rules; only the rules' source topics are read.

    ``rules`` is what ``load_rules`` gives: a list (CASE expressions, and the
    topic filter reaches the scan) or a large table (``route_by_rules_at_scale``).
    Records of topics that no rule names are left out before bad records count.
    """
    if isinstance(rules, DataFrame):
        topics = rules.select(F.col("source_topic").alias("topic")).distinct()
        return route_by_rules_at_scale(good_purchases(decoded.join(topics, "topic", "left_semi"), on_error), rules)
    sources = sorted({r["source_topic"] for r in rules})
    good = good_purchases(decoded.where(F.col("topic").isin(sources)), on_error)
    return route_by_rules(good, rules)


def purchase_trace(df: DataFrame, label) -> DataFrame:
    """Trace rows ``label, partition, offset, line`` for purchases; ``label`` is a string or column."""
    label_col = F.lit(label) if isinstance(label, str) else label
    return df.select(
        label_col.alias("label"),
        "partition",
        "offset",
        trace_line(label_col, F.col("key"), purchase_text(purchase_struct())).alias("line"),
    )


def run_purchase_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    job: str = "normalize",
    input_topic: str | None = None,
    output_topic: str = OUTPUT_TOPIC,
    threshold: float = 50.0,
    on_error: str = FAIL,
    quarantine_path: str | None = None,
    trace_path: str | None = None,
) -> None:
    """Run ``normalize``, ``rekey`` or ``route`` over a Parquet-backed topic log.

    Output records are appended to the topic log at ``output_path``, under
    ``output_topic`` or both branch topics, for any job to read. The input is
    decoded once, however many outputs are asked for.
    """
    default_topic = {"normalize": NORMALIZE_TOPIC, "rekey": REKEY_TOPIC, "route": BRANCH_TOPIC}[job]
    decoded = decoded_purchases(read_topic(spark, input_path, topics=input_topic or default_topic))
    if quarantine_path or trace_path:
        decoded = stored(decoded, f"{job}_purchases")
    if job == "route":
        out, topic = price_routed(decoded, threshold, on_error), F.col("target_topic")
    else:
        out, topic = normalized(decoded, rekey=(job == "rekey"), on_error=on_error), output_topic
    append_records(purchase_output(out, topic, on_error), output_path)
    if on_error == QUARANTINE and quarantine_path:
        bad = purchase_quarantine(decoded, require_name=(job != "route"))
        numbers = quarantined(out, _bad_number(), F.lit(STATUS_BAD_NUMBER), payload="payload")
        write_topic(distinct_records(bad.unionByName(numbers)), quarantine_path)
    if trace_path:
        write_topic(job_trace(distinct_output(decoded, TRACE_INPUT_COLUMNS), job, threshold), trace_path)


def run_rule_routing_job(
    spark: SparkSession,
    input_path: str,
    rules_path: str,
    output_path: str,
    on_error: str = FAIL,
    quarantine_path: str | None = None,
) -> None:
    """Route a Parquet-backed purchase log by a rules table.

    One read of each source topic feeds all of its targets; every rule set
    that routes a record appends it to its target topic at ``output_path``.
    """
    rules = load_rules(spark.read.parquet(rules_path))
    sources = None if isinstance(rules, DataFrame) else sorted({r["source_topic"] for r in rules})
    decoded = decoded_purchases(read_topic(spark, input_path, topics=sources))
    routed = with_json_value(rule_routed(decoded, rules, on_error))
    append_records(purchase_output(routed, F.col("target_topic"), on_error, (*RECORD_ID, "rule_set")), output_path)
    if on_error == QUARANTINE and quarantine_path:
        write_topic(distinct_records(purchase_quarantine(decoded)), quarantine_path)


def publish_rules(spark: SparkSession, rules_path: str, topic_path: str, topic: str = RULES_TOPIC) -> None:
    """Append the rules table to a topic folder as ``rule_id`` keyed JSON records."""
    records = publish_table(spark.read.parquet(rules_path), topic, "rule_id")
    append_records(records.withColumn("event_time", F.current_timestamp()), topic_path)


def job_trace(decoded: DataFrame, job: str, threshold: float = 50.0) -> DataFrame:
    """Audit trace of a purchase job: every ok input, and every output under its label."""
    inputs = purchase_trace(decoded.where(F.col("status") == STATUS_OK), "input-data")
    if job == "route":
        routed = price_routed(decoded, threshold, on_error=QUARANTINE)
        label = F.when(F.col("branch") == BELOW, F.lit("output-less-50-data")).otherwise(F.lit("output-above-50-data"))
        return inputs.unionByName(purchase_trace(routed, label))
    out = normalized(decoded, rekey=(job == "rekey"), on_error=QUARANTINE)
    return inputs.unionByName(purchase_trace(out, "output-data-with-key" if job == "rekey" else "output-data"))


# Queries over a folder of tables -------------------------------------------


def decode_purchase_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase record decoded with the model's defaults and classified."""
    return distinct_output(purchase_records(spark, tables_dir), DECODED_COLUMNS)


def quarantine_bad_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase record that cannot be decoded, with its status and payload."""
    return distinct_records(purchase_quarantine(purchase_records(spark, tables_dir)))


def decode_purchases_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and payload status, how many records the decoder classified so.

    The same figures the decoder publishes as observed metrics, as a table a
    monitoring job can store: ``topic, status, records``, each delivered
    record counted once. Copy removal shuffles only the record identity and
    the status, and the count is a hash aggregate with a map-side partial.
    """
    decoded = distinct_output(purchase_records(spark, tables_dir), ("topic", "status"))
    return decoded.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("records"))


def encode_purchases_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok purchases re-encoded as compact JSON, key kept."""
    good = good_purchases(purchase_records(spark, tables_dir), on_error=QUARANTINE)
    return distinct_output(with_json_value(good), ("topic", "partition", "offset", "key", "value"))


def normalize_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized purchases of ``json-topic``: name upper-cased, currency cleared."""
    out = normalized(purchase_records(spark, tables_dir, NORMALIZE_TOPIC), on_error=QUARANTINE)
    return distinct_output(out, NORMALIZED_COLUMNS)


def normalize_purchases_keep_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized purchases of ``json-topic`` that keep their decoded currency."""
    out = normalized(purchase_records(spark, tables_dir, NORMALIZE_TOPIC), keep_currency=True, on_error=QUARANTINE)
    return distinct_output(out, NORMALIZED_COLUMNS)


def rekey_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized purchases of ``json-select-key-topic`` keyed by purchase id."""
    out = normalized(purchase_records(spark, tables_dir, REKEY_TOPIC), rekey=True, on_error=QUARANTINE)
    return distinct_output(out, NORMALIZED_COLUMNS)


def price_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of ``json-branch-topic`` routed below or above 50, values unchanged."""
    out = price_routed(purchase_records(spark, tables_dir, BRANCH_TOPIC), on_error=QUARANTINE)
    return distinct_output(out, ROUTED_COLUMNS)


def normalize_purchase_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalize step over all purchase topics: ok records with a name."""
    good = good_purchases(purchase_records(spark, tables_dir), on_error=QUARANTINE, require_name=True)
    out = normalize_purchase(good)
    return distinct_output(out, ("topic", "partition", "offset", "key", *PURCHASE_FIELDS))


def select_key_by_id_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The re-key step over all purchase topics: key replaced by the purchase id."""
    good = good_purchases(purchase_records(spark, tables_dir), on_error=QUARANTINE)
    out = select_key_by_id(good, keep_previous="previous_key")
    return distinct_output(out, ("topic", "partition", "offset", "previous_key", "key", *PURCHASE_FIELDS))


def branch_by_price_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch step over all purchase topics: ``below``, ``above`` or null for 50."""
    good = good_purchases(purchase_records(spark, tables_dir), on_error=QUARANTINE)
    return distinct_output(branch_by_price(good), ("topic", "partition", "offset", "price", "branch"))


def route_by_rules_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases routed by the ordered rules table, one row per rule set and routed record."""
    rules = load_rules(spark.read.parquet(table_path(tables_dir, "route_rules")))
    sources = None if isinstance(rules, DataFrame) else sorted({r["source_topic"] for r in rules})
    out = rule_routed(purchase_records(spark, tables_dir, sources), rules, on_error=QUARANTINE)
    return distinct_output(out, ("rule_set", "partition", "offset", "rule_id", "target_topic", "key", "price"), ("rule_set",))


def publish_rules_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routing rules as ``route-rules`` topic records: rule id key, JSON value."""
    rules = spark.read.parquet(table_path(tables_dir, "route_rules"))
    return publish_table(rules, RULES_TOPIC, "rule_id")


def trace_routing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-routing job's audit trace."""
    decoded = distinct_output(purchase_records(spark, tables_dir, BRANCH_TOPIC), TRACE_INPUT_COLUMNS)
    return job_trace(decoded, "route")


def trace_rekey_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The re-key job's audit trace."""
    decoded = distinct_output(purchase_records(spark, tables_dir, REKEY_TOPIC), TRACE_INPUT_COLUMNS)
    return job_trace(decoded, "rekey")
