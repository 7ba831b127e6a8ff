"""Late-record detection over topic partitions.

Within a topic partition records arrive in offset order. A record's *stream
time* is the greatest record time among the records before it (lower offsets)
in the same partition; the record is late when its own time is more than the
allowance below that. A stream join with that allowance may drop such records.

A running maximum over a whole topic partition would put the partition in one
task, and one partition may hold a large share of a topic. Instead each
partition is cut into offset blocks: a running maximum inside each block, plus
the maximum of all earlier blocks from a small per-block table, gives the
exact stream time with work spread over blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.sources.topics import distinct_records

DEFAULT_BLOCK_ROWS = 1_000_000


def late_records(
    records: DataFrame,
    allowance_ms: int = 24 * 3600 * 1000,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Records more than ``allowance_ms`` behind their partition's stream time.

    ``records`` needs ``topic, partition, offset, event_time``; re-read copies
    count once. Returns ``topic, partition, offset, event_time, max_seen,
    lateness_ms``. ``block_rows`` only sets how work is split.
    """
    base = records.select("topic", "partition", "offset", "event_time")
    tp = ["topic", "partition"]
    # Block width per topic partition, from a table with one row per partition
    # (small, so adaptive execution broadcasts it by its measured size).
    spans = base.groupBy(*tp).agg(
        F.min("offset").alias("lo"),
        F.max("offset").alias("hi"),
        F.count(F.lit(1)).alias("n"),
    )
    spans = spans.select(
        *tp,
        "lo",
        F.greatest(
            F.lit(1).cast("bigint"),
            F.ceil((F.col("hi") - F.col("lo") + 1) / F.greatest(F.lit(1), F.ceil(F.col("n") / block_rows))),
        ).alias("width"),
    )
    blocked = base.join(spans, tp).select(
        *tp, "offset", "event_time", F.floor((F.col("offset") - F.col("lo")) / F.col("width")).alias("block")
    )
    tpb = tp + ["block"]
    distinct = distinct_records(blocked.repartition(*tpb), ("block",))
    ms = F.unix_millis(F.col("event_time"))
    inside = Window.partitionBy(*tpb).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = distinct.withColumn("__ms", ms).withColumn("__before", F.max("__ms").over(inside))
    # Greatest time of all earlier blocks of the same partition.
    block_max = distinct.groupBy(*tpb).agg(F.max(ms).alias("__bmax"))
    earlier = Window.partitionBy(*tp).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select(*tpb, F.max("__bmax").over(earlier).alias("__prior"))
    seen = rows.join(prior, tpb).withColumn("__seen", F.greatest("__before", "__prior"))
    late = seen.where(F.col("__seen") - F.col("__ms") > F.lit(int(allowance_ms)))
    return late.select(
        "topic",
        "partition",
        "offset",
        "event_time",
        F.timestamp_millis(F.col("__seen")).alias("max_seen"),
        (F.col("__seen") - F.col("__ms")).alias("lateness_ms"),
    )
