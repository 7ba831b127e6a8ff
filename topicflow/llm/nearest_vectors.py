"""Exact top-k search by inner product: tiled matrix products, partial selection, tree merging."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
SHARD_ROWS = 8192
FAN_IN = 64
#: Groups that tiles of one vector length are dealt to; every group gets a copy of the query blocks.
GROUPS = 32
_EXACT = 2.0**53
_PACKED = "tile long, dims int, ids binary, vectors binary"


def _pack(rows_per_tile: int, scale: float):
    """Pack rows (id, vector) into matrices of whole numbers, one set per vector length."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def tile(dims: int) -> pa.RecordBatch:
            parts = waiting.pop(dims)
            ids, vectors = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            order = np.argsort(ids, kind="stable")
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[order[0]]], pa.int64()), pa.array([dims], pa.int32()), pa.array([ids[order].tobytes()]), pa.array([vectors[order].tobytes()])],
                ["tile", "dims", "ids", "vectors"],
            )

        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for dims in np.unique(sizes):
                at = np.flatnonzero(sizes == dims)
                for first in range(0, len(at), rows_per_tile):
                    some = at[first : first + rows_per_tile]
                    matrix = values[starts[some][:, None] + np.arange(dims)]
                    waiting.setdefault(int(dims), []).append((ids[some], np.floor(scale * matrix)))
                    if sum(len(p[0]) for p in waiting[int(dims)]) >= rows_per_tile:
                        yield tile(int(dims))
        for dims in list(waiting):
            yield tile(dims)

    return packed


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as longs; beyond what doubles hold exactly, in whole-number arithmetic, held to the range of a long."""
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), np.int64)
    if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    scores = exact(queries) @ exact(vectors).T
    return np.clip(scores, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def _best_of_tile(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                queries, vectors = (np.frombuffer(row[c], np.float64).reshape(len(i), row["dims"]) for c, i in (("queries", query_ids), ("vectors", ids)))
                found = []
                for first in range(0, len(query_ids), 128):
                    own = query_ids[first : first + 128]
                    scores = _products(queries[first : first + 128], vectors)
                    scores[own[:, None] == ids[None, :]] = -(2**63)
                    least = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                    q, v = np.nonzero((scores >= least[:, None]) & (scores > -(2**63)))
                    s = scores[q, v]
                    order = np.lexsort((ids[v], -s, q))
                    q, v, s = q[order], v[order], s[order]
                    place = np.arange(len(q)) - np.searchsorted(q, q)
                    keep = place < k
                    found.append((own[q[keep]], ids[v[keep]], s[keep]))
                columns = [np.concatenate([f[i] for f in found]) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (*columns, np.full(len(columns[0]), row["tile"]))], ["query_id", "vec_id", "score", "tile"]
                )

    return best


def tile_pairs(shards: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every tile of vectors with every query block of its vector length, spread over tasks also if all have one length."""
    shards = shards.withColumn("group", F.pmod(F.xxhash64("tile"), F.lit(GROUPS)).cast("int"))
    blocks = blocks.select("dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    blocks = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    return shards.join(blocks, ["dims", "group"]).drop("group")


def top_k(candidates: DataFrame, queries: DataFrame, k: int, scale: float = 1024.0) -> DataFrame:
    """The k candidates with the highest inner product for each query, ties to the smaller id.

    Both tables hold `id` (long) and `vector` (array). Components count as
    floor(scale * x). Vectors that are null or hold null, NaN or infinite
    components take no part, nor do those with a component that is infinite once scaled; vectors meet only those of their own length, and a
    query never meets its own id. Returns query_id, rank, vec_id, score; a query
    without candidates has no rows.
    """

    def usable(table: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < float("inf")))
        cast = table.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector"))
        return cast.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & whole).dropDuplicates(["id"])

    shards = usable(candidates).mapInArrow(_pack(SHARD_ROWS, scale), _PACKED)
    blocks = usable(queries).mapInArrow(_pack(QUERY_BLOCK, scale), _PACKED)
    best = tile_pairs(shards, blocks).mapInArrow(_best_of_tile(k), "query_id long, vec_id long, score long, tile long")
    order = [F.desc("score"), F.asc("vec_id")]
    for group in (["query_id", F.pmod("tile", F.lit(FAN_IN))], ["query_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k nearest embeddings of every hundredth one, among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_k(vectors, vectors.filter(F.col("id") % 100 == 0), k)
