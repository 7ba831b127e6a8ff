"""Toxicity of texts from subword embeddings.

A text is the average of the embeddings of all its words and of the character
n-grams inside them; a linear softmax on that average gives the probability.
Embeddings and softmax are trained together. A misspelling never seen in
training still shares most n-grams, and so most of its vector, with the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import arrow_text
from topicflow.llm.language_id import remainder

BUCKETS = 1 << 18
DIMENSIONS = 4
GRAMS = (4, 5, 6)
#: About so many texts labelled 1 are used for training.
TRAINING_TEXTS = 3000
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def subwords(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every character n-gram; a letter run counts with one space on either side."""
    low = np.where(_LETTER[raw], _LOWER[raw], np.uint64(32))
    inner = low != 32
    word = np.zeros(len(low) + 1, np.int64)
    np.cumsum(~inner, out=word[1:])
    buckets, places = [], []
    code = np.zeros(len(low), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        code = (code[:-1] if n > 1 else code) * np.uint64(0x100000001B3) + (low[n - 1 :] + np.uint64(1))
        if n in GRAMS:
            # A space may stand at either end, not within.
            inside = word[n - 1 : len(low)] - word[1 : max(1, len(low) - n + 2)] == 0
            keep = np.flatnonzero(inside & (inner[: len(inside)] | inner[n - 1 :]))
            buckets.append((arrow_text.mix(code[keep]) >> np.uint64(64 - 18)).astype(np.int32))
            places.append(keep)
    bucket, place = np.concatenate(buckets), np.concatenate(places)
    return bucket, np.searchsorted(at, place, "right") - 1


@dataclass
class Model:
    """What an n-gram adds to the log odds of label 1, and the odds without any."""

    weights: np.ndarray
    bias: float


def train(texts: pa.Array, labels: np.ndarray, steps: int = 1200, rate: float = 0.5, batch: int = 64, seed: int = 5) -> Model:
    """Fit embeddings and softmax by stochastic gradient descent with a step size for each n-gram."""
    random = np.random.default_rng(seed)
    vectors = (random.standard_normal((BUCKETS, DIMENSIONS)) * 0.1).astype(np.float32)
    squares = np.full(BUCKETS, 1e-8, np.float32)
    softmax = (random.standard_normal((DIMENSIONS, 2)) * 0.1).astype(np.float32)
    softmax_squares, bias = np.full((DIMENSIONS, 2), 1e-8), np.zeros(2)
    features = []
    for first in range(0, len(texts), batch):
        raw, at = arrow_text.spaced(texts[first : first + batch])
        bucket, row = subwords(raw, at)
        pairs, uses = np.unique(row.astype(np.int64) << 18 | bucket, return_counts=True)
        row, bucket = pairs >> 18, (pairs & (BUCKETS - 1)).astype(np.int32)
        size = np.maximum(np.bincount(row, uses, min(batch, len(texts) - first)), 1)
        features.append((bucket, row.astype(np.int32), (uses / size[row]).astype(np.float32), np.eye(2)[labels[first : first + batch]]))
    for _ in range(max(6, -(-steps // len(features)))):
        for i in random.permutation(len(features)):
            bucket, row, share, wanted = features[i]
            n = len(wanted)
            mean = np.stack([np.bincount(row, share * vectors[bucket, d], n) for d in range(DIMENSIONS)], axis=1)
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True) - wanted
            own, place = np.unique(bucket, return_inverse=True)
            back = error @ softmax.T
            step = np.stack([np.bincount(place, share * back[row, d], len(own)) for d in range(DIMENSIONS)], axis=1)
            squares[own] += (step**2).mean(axis=1)
            vectors[own] -= rate * step / np.sqrt(squares[own])[:, None]
            slope = mean.T @ error / n
            softmax_squares += slope**2
            softmax -= 0.1 * slope / np.sqrt(softmax_squares)
            bias -= 0.05 * error.mean(axis=0)
    across = softmax[:, 1] - softmax[:, 0]
    return Model((vectors @ across).astype(np.float32), float(bias[1] - bias[0]))


def probabilities(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of label 1 for each text.

    Averaging and the softmax's logits are both linear, so the average of what
    each n-gram adds is the same as the logits of the average embedding.
    """
    raw, at = arrow_text.spaced(texts)
    bucket, row = subwords(raw, at)
    n = len(at) - 1
    mean = np.bincount(row, model.weights[bucket], n) / np.maximum(np.bincount(row, minlength=n), 1)
    return 1 / (1 + np.exp(-np.clip(mean + model.bias, -500, 500)))


def fit(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> Model:
    """Train on about TRAINING_TEXTS texts labelled 1 and three times as many labelled 0, chosen by a hash of the key.

    Without texts of both labels the model knows their shares alone.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, TRAINING_TEXTS / counts.get(1, 1)).otherwise(3 * TRAINING_TEXTS / counts.get(0, 1))
    chosen = known.filter(place < share).limit(5 * TRAINING_TEXTS)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    sample = rows.toArrow().sort_by("key")
    wanted = sample.column("label").to_numpy().astype(int)
    if len(set(wanted)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), float(np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))))
    order = np.random.default_rng(3).permutation(len(wanted))
    return train(sample.column("text").combine_chunks().take(pa.array(order)), wanted[order])


def _score(model: Model):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(probabilities(part.column("text"), model))], ["key", "score"])

    return scored


def score(documents: DataFrame, key: str, text: str, model: Model) -> DataFrame:
    """`key` and `score`, the probability of label 1, of every text; null counts as empty."""
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_score(model), rows.select("key").schema.add("score", "double"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit(documents, labels.filter(remainder(F.col("doc_id"), 5) != 0), "doc_id", "text", "toxic")
    scored = score(documents, "doc_id", "text", model)
    return scored.select(
        F.col("key").alias("doc_id"),
        (remainder(F.col("key"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
