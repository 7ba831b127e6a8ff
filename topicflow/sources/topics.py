"""Topic sources and sinks.

A topic is either a Kafka topic or a folder of Parquet files holding topic dump
rows (the envelope in :mod:`topicflow.schemas`). Readers return *record frames*
with the columns ``topic, partition, offset, key, value, event_time``: key and
value as UTF-8 text, event time as the record timestamp in milliseconds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.schemas import ENVELOPE_SCHEMA, RECORD_ID
from topicflow.session import stored

RECORD_COLUMNS = ("topic", "partition", "offset", "key", "value", "event_time")
# Files per micro-batch of a streaming read, so a large backlog is taken in bounded batches.
DEFAULT_MAX_FILES_PER_TRIGGER = 256
# Partitions of a topic that a job writes.
DEFAULT_PARTITIONS = 12
# Subfolder with the next free offsets of a topic log; readers of the log skip names that begin with an underscore.
_NEXT_OFFSETS = "_next_offsets"


def to_record_frame(raw: DataFrame, *extra: str) -> DataFrame:
    """Envelope rows to record rows: bytes become text, the timestamp becomes event time.

    Text is the bytes read as UTF-8, verbatim; null bytes stay null. Columns
    named in ``extra`` are kept.
    """
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("event_time"),
        *extra,
    )


def read_topic(
    spark: SparkSession,
    path: str,
    topics: list[str] | tuple[str, ...] | str | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a Parquet-backed topic dump as a record frame.

    ``path`` is a Parquet file or a folder of them. ``topics`` keeps only those
    topics; the filter reaches the Parquet scan. A streaming read starts from
    the earliest file, always uses the fixed envelope schema, and takes at most
    ``max_files_per_trigger`` files per micro-batch.
    """
    if streaming:
        folder, pattern = _stream_location(spark, path)
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.parquet(folder)
    else:
        raw = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    if topics is not None:
        wanted = [topics] if isinstance(topics, str) else list(topics)
        raw = raw.where(F.col("topic").isin(wanted))
    return to_record_frame(raw)


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str] | str,
    streaming: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read Kafka topics from the earliest offset as a record frame.

    Needs the Spark Kafka connector on the classpath.
    """
    names = ",".join([topics] if isinstance(topics, str) else topics)
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", names)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return to_record_frame(reader.load())


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders; a single file is read through a name filter."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        return place.getParent().toString(), place.getName()
    return path, None


def distinct_records(df: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per delivered record.

    Re-read copies of a record repeat its topic, partition and offset and are
    identical in every column, so any deterministic per-row transform commutes
    with this step. Jobs therefore apply it after their filters and
    projections, where the shuffle carries the fewest bytes. ``extra_keys`` may
    add columns that are functions of the record (they leave the result
    unchanged) so that the step can reuse an existing partitioning.
    """
    keys = list(extra_keys) + [c for c in RECORD_ID if c not in extra_keys]
    return group_identical(df, keys)


def distinct_output(df: DataFrame, columns, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """``columns`` of ``df``, one row per delivered record.

    Projects to the output columns (plus the record identity) before removing
    copies, so the shuffle carries only what the job returns.
    """
    cols = list(columns)
    keep = list(dict.fromkeys(list(extra_keys) + list(RECORD_ID) + cols))
    return distinct_records(df.select(*keep), extra_keys).select(*cols)


def _has_floating(dt: T.DataType) -> bool:
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_floating(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_floating(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_floating(dt.keyType) or _has_floating(dt.valueType)
    return False


def group_identical(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` value, for frames whose rows with equal keys are identical.

    Since such rows agree on every column, the other columns can join the
    grouping keys, which lets Spark use a hash aggregate. Columns holding
    floating-point values are carried with ``any_value`` instead, because
    grouping would normalize ``-0.0`` to ``0.0``. (A grouping rather than
    ``dropDuplicates``: the optimizer mishandles a ``dropDuplicates`` whose
    key columns are projected away before a later aggregation such as
    ``exceptAll``.)
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    carried = [c for c in df.columns if c not in keys and _has_floating(types[c])]
    grouped = keys + [c for c in df.columns if c not in keys and c not in carried]
    if not carried:
        return df.groupBy(*grouped).agg(F.count(F.lit(1)).alias("__n")).select(*df.columns)
    return df.groupBy(*grouped).agg(*[F.any_value(c).alias(c) for c in carried]).select(*df.columns)


def write_topic(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_by: list[str] | None = None,
) -> None:
    """Append a record frame to a Parquet-backed topic folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def output_records(df: DataFrame, topic: Column | str, source: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """A job's output rows as ``topic, key, value, event_time`` records, one for each value of ``source`` and topic."""
    target = F.lit(topic) if isinstance(topic, str) else topic
    rows = df.select(F.struct(*source).alias("source"), target.alias("topic"), "key", "value", "event_time")
    return group_identical(rows, ["source", "topic"]).drop("source")


def read_envelope(spark: SparkSession, path: str) -> DataFrame:
    """A topic log as it lies there: key and value bytes, topic, partition, offset, timestamp and its type."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_SCHEMA.names)


def append_records(records: DataFrame, path: str, partitions: int = DEFAULT_PARTITIONS, batch: int | None = None) -> None:
    """Append ``topic, key, value, event_time`` records to the topic log at ``path``.

    The log is a folder that :func:`read_topic` reads, so one job's output is
    another's input. Equal keys of a topic share a partition; records without
    a key are spread. Offsets go on from the log's last ones. No topic
    partition is numbered by one task: every task's records of a partition
    form a block, the blocks' sizes are added up, and each record is numbered
    within its block. One writer at a time may append to a log.

    A stream gives the number of its micro-batch as ``batch``; a batch that is
    written again replaces what it wrote before.
    """
    mode, part = ("append", "") if batch is None else ("overwrite", f"/batch={batch}")
    spark = records.sparkSession
    spread = F.when(F.col("key").isNull(), F.xxhash64("value", "event_time")).otherwise(F.xxhash64("key"))
    placed = records.select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), "topic",
        F.pmod(spread, F.lit(partitions)).cast("int").alias("partition"),
        F.col("event_time").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    ordered = placed.sortWithinPartitions("topic", "partition").withColumn("place", F.monotonically_increasing_id())
    staged = stored(ordered, "append_records").withColumn("block", F.shiftright("place", 33))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = staged.groupBy("topic", "partition", "block").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    blocks = blocks.join(_next_offsets(spark, path, batch), ["topic", "partition"], "left").withColumn(
        "start", F.coalesce("next_offset", F.lit(0)) + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    )
    blocks = stored(blocks.drop("next_offset"), "append_records")
    # Taken before the records are written: a failed write leaves a gap, never an offset that is given twice.
    ends = blocks.groupBy("topic", "partition").agg(F.max(F.col("start") + F.col("size")).alias("next_offset"))
    ends.coalesce(1).write.mode(mode).parquet(f"{path}/{_NEXT_OFFSETS}{part}")
    numbered = staged.join(blocks, ["topic", "partition", "block"]).withColumn("offset", F.col("start") + F.col("place") - F.col("first"))
    numbered.select(*ENVELOPE_SCHEMA.names).write.mode(mode).partitionBy("topic").parquet(f"{path}{part}")


def _next_offsets(spark: SparkSession, path: str, batch: int | None = None) -> DataFrame:
    """The first free offset of every topic partition of a log, which may not exist yet; for a batch, those before it."""
    try:
        taken = spark.read.parquet(f"{path}/{_NEXT_OFFSETS}")
        taken = taken if batch is None or "batch" not in taken.columns else taken.where(F.col("batch") < batch)
    except AnalysisException:
        try:
            taken = read_envelope(spark, path).withColumn("next_offset", F.col("offset") + 1)
        except AnalysisException:
            taken = spark.createDataFrame([], "topic string, partition int, next_offset long")
    return taken.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def write_kafka_topic(df: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Write ``key`` and ``value`` text columns to Kafka.

    Without ``topic`` each row goes to the topic in its ``topic`` column, so one
    write can feed several topics. Needs the Spark Kafka connector.
    """
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if topic is None:
        cols.append(F.col("topic"))
    writer = df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def publish_table(df: DataFrame, topic: str, key: Column | str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """A table as topic records: the key column as text, the other columns as compact JSON.

    JSON fields follow the table's column order; null columns are left out.
    Returns ``topic, key, value`` rows ready for :func:`write_topic` or
    :func:`write_kafka_topic`.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    skip = set(exclude) | ({key} if isinstance(key, str) else set())
    fields = [F.col(c) for c in df.columns if c not in skip]
    return df.select(
        F.lit(topic).alias("topic"),
        key_col.cast("string").alias("key"),
        F.to_json(F.struct(*fields)).alias("value"),
    )
