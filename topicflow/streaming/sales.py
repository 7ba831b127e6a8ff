"""Hourly sales, kept up to date while the purchase topics stream in.

Each micro-batch adds what its new purchases change: how many, and how much, for
every hour and currency. A purchase that was sent again, or a record that was
read again, is known by a digest of its topic, key, value and time; digests are
stored by day, and a batch looks only at the days that its own records fall in.
A batch that is repeated after a failure replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.quality import is_finite
from topicflow.plans.purchases import decoded_purchases
from topicflow.schemas import STATUS_OK
from topicflow.session import run_dir, table_path
from topicflow.sources.topics import read_topic
from topicflow.streaming.runner import batch_dir, run_to_end

_SEEN = "digest binary, batch long, day date"
_CHANGES = "hour timestamp, currency string, purchases long, amount decimal(38,10), large double, batch long"
#: Prices below this are added up as decimals, so that their order makes no difference.
_LARGE = 1e17


def _digest() -> Column:
    """Known for each purchase: every part is preceded by its length, and a missing one by none."""

    def part(c: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))

    millis = F.unix_millis("event_time").cast("string")
    return F.unhex(F.sha2(F.concat(part(F.col("topic")), part(F.col("key")), part(millis), part(F.col("value"))), 256))


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int | None) -> DataFrame:
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return rows if batch_id is None else rows.where(F.col("batch") < batch_id)


def start_hourly_sales(records: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep the sales at ``path`` up to date from streaming purchase records; returns the started query.

    Bad records, among them prices that are not finite, are written to
    ``<path>/bad`` with their status.
    """
    spark = records.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        sent = batch.withColumns({"digest": _digest(), "day": F.to_date("event_time")}).dropDuplicates(["digest"]).persist()
        try:
            days = [r.day for r in sent.select("day").distinct().collect()]  # a value for each day
            seen = _earlier(spark, f"{path}/seen", _SEEN, batch_id).where(F.col("day").isin(days)) if days else None
            new = sent if seen is None else sent.join(seen.select("digest"), "digest", "left_anti")
            decoded = decoded_purchases(new).persist()
            try:
                good = (F.col("status") == STATUS_OK) & is_finite(F.col("price"))
                bad = decoded.where(~F.coalesce(good, F.lit(False)))
                status = F.when(F.col("status") == STATUS_OK, F.lit("bad_number")).otherwise(F.col("status"))
                bad = bad.select("topic", "partition", "offset", "key", "event_time", status.alias("status"), "payload")
                bad.write.mode("overwrite").parquet(batch_dir(f"{path}/bad", batch_id))
                small = F.abs("price") < _LARGE
                changes = decoded.where(good).groupBy(F.date_trunc("hour", "event_time").alias("hour"), "currency").agg(
                    F.count("*").alias("purchases"),
                    F.sum(F.when(small, F.col("price").cast("decimal(28,10)"))).cast("decimal(38,10)").alias("amount"),
                    F.sum(F.when(~small, F.col("price"))).alias("large"),
                )
                changes.write.mode("overwrite").parquet(batch_dir(f"{path}/changes", batch_id))
                digests = decoded.select("digest", "day").repartition("day")
                digests.write.mode("overwrite").partitionBy("day").parquet(batch_dir(f"{path}/seen", batch_id))
            finally:
                decoded.unpersist()
        finally:
            sent.unpersist()

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_hourly_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales so far, also while the stream runs: ``hour, currency, purchases, revenue``."""
    changes = _earlier(spark, f"{path}/changes", _CHANGES, None)
    revenue = F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("large"), F.lit(0.0))
    return changes.groupBy("hour", "currency").agg(F.sum("purchases").alias("purchases"), revenue.alias("revenue"))


def hourly_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by hour and currency of all purchase topics, read as a stream; each purchase counts once."""
    run = run_dir(spark, "hourly_sales_stream")
    records = read_topic(spark, table_path(tables_dir, "purchase_log"), streaming=True)
    run_to_end(start_hourly_sales(records, f"{run}/sales", f"{run}/checkpoint"))
    return read_hourly_sales(spark, f"{run}/sales")
