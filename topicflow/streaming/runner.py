"""Exactly-once micro-batch runner for topic streams.

Each micro-batch goes through ``foreachBatch``:

1. Records that an earlier batch has delivered are dropped. A record above its
   topic partition's high-water mark is new. One at or below it may be a
   re-read copy, or may come from a file that was read late; it is looked up
   among the ranges of offsets that earlier batches delivered. Marks and ranges
   are stored beside the checkpoint as ``offsets/batch=N`` and
   ``delivered/batch=N``, whole for every batch, so only the last one is read.
2. The job's transform turns the new records into named outputs; copies
   inside one batch are removed there, after narrowing.
3. Each output is written to ``<sink>/batch=N``, replacing whatever a failed
   earlier attempt of the same batch left, so a replayed batch writes the
   same rows again instead of adding them twice.

Stream-stream joins do not go through this runner; they keep Spark's own join
state (see :mod:`topicflow.operators.joins`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Outputs = dict[str, DataFrame]
_STATE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("high_offset", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
_RANGES = T.StructType(
    [*_STATE_SCHEMA.fields[:2], T.StructField("low", T.LongType()), T.StructField("high", T.LongType())]
)
# Offset marks are one row per topic partition (tens of bytes each); up to this
# many are broadcast to the batch, more are joined by a shuffle.
MAX_TOPIC_PARTITIONS = 100_000


_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


def start_available_now(writer, spark: SparkSession):
    """Start ``writer`` as an available-now query that skips the trailing empty batch.

    A stateful query normally runs one extra micro-batch with no input once the
    watermark has moved, only to evict expired state. In an available-now run
    that batch is pure cost: the next run's first batch evicts with the same
    watermark, because a batch's watermark depends only on event times seen
    before it. Every record within the lateness allowance joins exactly as
    before; a record already behind the watermark, which Spark may drop, can
    stay joinable for one more batch, and any pair it forms is still a pair of
    the batch join. The setting is captured when the query starts, so the
    session's own value is restored right after.
    """
    before = spark.conf.get(_NO_DATA_BATCHES_CONF)
    spark.conf.set(_NO_DATA_BATCHES_CONF, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(_NO_DATA_BATCHES_CONF, before)


def batch_dir(sink: str, batch_id: int) -> str:
    return f"{sink}/batch={batch_id}"


def _read_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    """High-water marks after the previous batch.

    Each batch stores the cumulative marks, so only the previous batch's
    folder is read. Batch ids are consecutive and a batch starts only after
    the previous one committed, so that folder exists unless this is the
    first batch.
    """
    if batch_id == 0:
        return None
    try:
        state = spark.read.schema(_STATE_SCHEMA).parquet(batch_dir(state_dir, batch_id - 1))
    except AnalysisException as err:
        raise RuntimeError(f"offset state of batch {batch_id - 1} is missing under {state_dir}") from err
    return state.select("topic", "partition", "high_offset")


def _delivered(spark: SparkSession, delivered_dir: str, batch_id: int) -> DataFrame | None:
    """Ranges of the offsets that all batches before this one delivered."""
    return None if batch_id == 0 else spark.read.schema(_RANGES).parquet(batch_dir(delivered_dir, batch_id - 1))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets, ``low`` to ``high``, with those joined that overlap or touch.

    Ranges never cross a block of a million offsets, so that no topic partition
    is merged by one task. A range given must lie within a block.
    """
    block = ["topic", "partition", _block("low").alias("block")]
    ordered = Window.partitionBy("topic", "partition", "block").orderBy("low", "high")
    before = F.max("high").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    rows = ranges.select(*block, "low", "high").withColumn("new", F.when(F.col("low") <= before + 1, 0).otherwise(1))
    rows = rows.withColumn("run", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("topic", "partition", "block", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).select(*_RANGES.names)


def _block(offset: str):
    return F.shiftright(offset, 20)


def new_records(batch: DataFrame, marks: DataFrame | None, delivered: DataFrame | None = None) -> DataFrame:
    """Records of ``batch`` that no earlier batch has delivered.

    ``delivered`` holds the ranges of earlier records. It is only read when some
    record lies at or below its partition's mark. Without it, all of those
    count as delivered.
    """
    if marks is None:
        return batch
    # One mark per topic partition: broadcast while that is within the bound,
    # otherwise an ordinary shuffle join on (topic, partition).
    small = marks.limit(MAX_TOPIC_PARTITIONS + 1).count() <= MAX_TOPIC_PARTITIONS
    joined = batch.join(F.broadcast(marks) if small else marks, ["topic", "partition"], "left")
    below = F.coalesce(F.col("offset") <= F.col("high_offset"), F.lit(False))
    above = joined.where(~below).drop("high_offset")
    if delivered is None:
        return above
    late = joined.where(below).drop("high_offset")
    if late.isEmpty():
        return above
    ranges = delivered.select(*[F.col(c).alias(f"seen_{c}") for c in _RANGES.names])
    seen = (
        (F.col("topic") == F.col("seen_topic")) & (F.col("partition") == F.col("seen_partition"))
        & (_block("offset") == _block("seen_low")) & F.col("offset").between(F.col("seen_low"), F.col("seen_high"))
    )
    return above.unionByName(late.join(ranges, seen, "left_anti"))


def run_topic_stream(
    source: DataFrame,
    transform: Callable[[DataFrame], Outputs],
    sinks: dict[str, str],
    checkpoint: str,
    partition_by: dict[str, list[str]] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
):
    """Start a streaming query that feeds every micro-batch through ``transform``.

    ``source`` is a streaming record frame; ``transform`` maps the batch's new
    records to named outputs, and ``sinks`` names a folder per output.
    ``prepare`` (such as decoding) runs once per batch before ``transform``
    and its result is persisted for the batch, so several outputs read it
    without repeating the work. With ``available_now`` the query processes
    what is there and stops; otherwise it runs on ``processing_time``.
    Returns the started query.
    """
    spark = source.sparkSession
    state_dir = f"{checkpoint}/offsets"
    delivered_dir = f"{checkpoint}/delivered"
    layout = partition_by or {}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            previous = _read_state(spark, state_dir, batch_id)
            delivered = _delivered(spark, delivered_dir, batch_id)
            fresh = new_records(batch, previous, delivered)
            prepared = prepare(fresh).persist() if prepare else fresh
            try:
                for name, out in transform(prepared).items():
                    writer = out.write.mode("overwrite")
                    if layout.get(name):
                        writer = writer.partitionBy(*layout[name])
                    writer.parquet(batch_dir(sinks[name], batch_id))
            finally:
                if prepare:
                    prepared.unpersist()
            ranges = batch.select("topic", "partition", F.col("offset").alias("low"), F.col("offset").alias("high"))
            ranges = merged_ranges(ranges if delivered is None else ranges.unionByName(delivered))
            ranges.write.mode("overwrite").parquet(batch_dir(delivered_dir, batch_id))
            marks = batch.select("topic", "partition", F.col("offset").alias("high_offset"))
            if previous is not None:
                marks = marks.unionByName(previous)
            marks = marks.groupBy("topic", "partition").agg(F.max("high_offset").alias("high_offset"))
            marks.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
                batch_dir(state_dir, batch_id)
            )
        finally:
            batch.unpersist()

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/query")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def read_sink(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches written to a sink folder, without the batch column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(sink)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch")


def stage_segments(
    spark: SparkSession,
    table: str,
    target: str,
    segments: int,
    first: int = 0,
    last: int | None = None,
) -> None:
    """Append a topic dump to ``target`` as arrival-ordered segments ``first`` to ``last``.

    Each topic partition's offset range is cut into ``segments`` equal
    spans; segment *i* holds span *i* of every partition, with each topic
    partition in one file, so a stream over ``target`` sees every partition
    in offset order whatever its batch size. Segments are written one after
    another, so later segments are newer files; more segments make each
    file, and the task writing it, smaller.
    """
    raw = spark.read.parquet(table)
    spans = raw.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    seg = F.least(
        F.lit(segments - 1),
        F.floor((F.col("offset") - F.col("lo")) * segments / (F.col("hi") - F.col("lo") + 1)),
    )
    tagged = raw.join(spans, ["topic", "partition"]).withColumn("__segment", seg)
    stop = segments - 1 if last is None else last
    for i in range(first, stop + 1):
        part = tagged.where(F.col("__segment") == i).drop("lo", "hi", "__segment")
        part.repartition("topic", "partition").write.mode("append").parquet(target)
