"""Random shards of a table by a two-pass external shuffle.

Pass one scatters the records by seeded hashes into buckets that fit in memory;
pass two shuffles each bucket by Fisher and Yates. A bucket is a uniform sample
of its shard and its order is uniform, so the buckets of a shard, one after the
other, are a uniform permutation of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BUCKET_BYTES = 16 << 20


def record_size(text: Column) -> Column:
    """Bytes a record counts for: its UTF-8 text (null: none) and 16 for the rest."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """Shard with the highest seeded hash for the key.

    Each shard's hash is independent of the others, so with one shard more a
    key either stays or moves to the new shard.
    """
    votes = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), s, key.cast("string")).alias("vote"), s.alias("shard")),
    )
    return F.array_max(votes)["shard"]


def _shuffle_bucket(seed: int):
    def shuffled(key: tuple, bucket: pa.Table) -> pa.Table:
        shard, part = (int(k.as_py()) for k in key)
        # The fetch order may differ when a task runs again, so start from a sorted bucket.
        order = pc.sort_indices(bucket.select(["key", "tie"]), [("key", "ascending"), ("tie", "ascending")]).to_numpy()
        order = np.random.default_rng([seed, shard, part]).permutation(order)  # Fisher-Yates
        return bucket.take(pa.array(order)).append_column("at", pa.array(np.arange(len(order)), pa.int64()))

    return shuffled


def shuffle_into_shards(
    records: DataFrame, key: str, text: str, shards: int, seed: int = 17, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deal every record to a shard and to a slot there.

    Returns `record` (the input row as a struct, so that no column name can
    clash), `shard` from 0, `slot` gapless from 0 within the shard, and
    `grown_shard`, the shard with one shard more. Key and shard count alone
    decide the shard; rows with equal or null keys share one. An empty table
    gives an empty result.
    """
    total = records.agg(F.sum(record_size(F.col(text)))).first()[0] or 0
    parts = max(1, -(-total // (shards * bucket_bytes)))
    id_ = F.col(key)
    keyed = records.select(
        F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record"),
        id_.cast("string").alias("key"),
        F.xxhash64(*[F.col(f"`{c}`") for c in (key, text)]).alias("tie"),
        shard_of(id_, shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), id_.cast("string")), F.lit(parts)).cast("int").alias("part"),
    )
    schema = StructType([*keyed.schema, StructField("at", LongType())])
    shuffled = keyed.groupBy("shard", "part").applyInArrow(_shuffle_bucket(seed), schema)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    return shuffled.join(offsets, ["shard", "part"]).select(
        "record",
        "shard",
        (F.col("first") + F.col("at")).alias("slot"),
        shard_of(F.col("key"), shards + 1, seed).alias("grown_shard"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the records as one folder per shard, in slot order within each file."""
    (
        sharded.select("record.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
        .sortWithinPartitions("_shard", "_slot")
        .write.partitionBy("_shard")
        .parquet(path)
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, with size and checksum of its text as it arrived there."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    text = F.col("record.text")
    return shuffle_into_shards(documents, "doc_id", "text", shards).select(
        "record.doc_id",
        record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
