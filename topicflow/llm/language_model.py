"""Log-likelihood of documents under a gated recurrent language model.

The network sees the frequent words, the more the larger the corpus; every other
word is one token to it and gets its share of that token's probability from counts
over the whole corpus. The output softmax is factored into classes of words, so a
token costs two small softmaxes. Training truncates backpropagation in time;
scoring carries the state through the whole document.

A small sample gives the network its start. Then every task fits it to all its
documents, and the tasks' weights are averaged, so each document is learned from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import arrow_text
from topicflow.llm.components import stored
from topicflow.llm.language_id import remainder

HIDDEN = 16
#: The network's words in a small corpus, besides the token for all others and the end of a document.
FREQUENT = 1520
#: Documents that the network starts from, before it is fitted to all.
STARTING_DOCUMENTS = 1500
#: Parts of the corpus between which the tasks' weights are averaged; each document is in one.
ROUNDS = 2
STEPS = 24
#: Texts that a task learns from side by side, and the tokens it gathers for that.
STREAMS = 512
STREAM_TOKENS = 1 << 20
WEIGHT_BLOCK = 1 << 16
#: Tasks whose weights are averaged at a time.
FAN_IN = 64
PACKET_WORDS = 3 << 20
RANGE_BYTES = 48 << 20
#: Words of the vocabulary for each range of hashes that is counted by a task.
RANGE_WORDS = 1 << 12
_OTHER, _END = 0, 1
_MESSAGE = "range long, packet long, words binary, counts binary, docs binary"


@dataclass
class Model:
    """Frequent words (sorted hashes, with token ids and counts) and the network's weights."""

    hashes: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray
    weights: dict[str, np.ndarray]

    def token_ids(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.tokens[at], _OTHER)


def vocabulary_size(n_bytes: int) -> int:
    """Words the network knows: as many as the root of the corpus's words, since distinct words grow about so."""
    return max(FREQUENT, math.isqrt(n_bytes // 7))


def class_and_place(tokens: np.ndarray, class_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each token, and its place there. The first two tokens are classes of their own."""
    words = tokens - 2
    return np.where(tokens < 2, tokens, words // class_words + 2), np.where(tokens < 2, 0, words % class_words)


def _initial(counts: np.ndarray, seed: int = 11) -> dict[str, np.ndarray]:
    """Small random weights around the words' frequencies; counts are by token id."""
    random = np.random.default_rng(seed)

    def small(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.1).astype(np.float32)

    # As many classes as words in a class keep both softmaxes small.
    class_words = math.isqrt(len(counts) - 3) + 1
    group, place = class_and_place(np.arange(len(counts)), class_words)
    classes = int(group.max()) + 1
    inner = np.full((classes, class_words), 1e-9)
    inner[group, place] = counts + 0.5
    return {
        "embed": small(len(counts), 2 * HIDDEN), "turn": small(HIDDEN, 2 * HIDDEN),
        "class": small(HIDDEN, classes), "class_bias": np.log(inner.sum(1) / inner.sum()).astype(np.float32),
        "word": small(classes, HIDDEN, class_words), "word_bias": np.log(inner / inner.sum(1, keepdims=True)).astype(np.float32),
    }


def _step(weights: dict, state: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New state, gate and candidate after one token for each row."""
    sums = weights["embed"][tokens] + state @ weights["turn"]
    gate = 0.5 + 0.5 * np.tanh(0.5 * sums[:, :HIDDEN])
    candidate = np.tanh(sums[:, HIDDEN:])
    return state + gate * (candidate - state), gate, candidate


def _softmax_at(x: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Log probability of one place in each row of scores, and what `_slopes_at` needs; overwrites the scores."""
    rows = np.arange(len(x))
    x -= x.max(axis=1, keepdims=True)
    found = x[rows, place]
    np.exp(x, out=x)
    total = x.sum(axis=1)
    return found - np.log(total), (x, total)


def _slopes_at(softmax: tuple[np.ndarray, np.ndarray], place: np.ndarray) -> np.ndarray:
    """Slopes of the negative log probability by the scores."""
    x, total = softmax
    x /= total[:, None]
    x[np.arange(len(x)), place] -= 1
    return x


def _outputs(weights: dict, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each target after its state; with `slopes`, also adds up gradients and returns those of the states."""
    classes, _, class_words = weights["word"].shape
    group, place = class_and_place(targets, class_words)
    found, softmax = _softmax_at(states @ weights["class"] + weights["class_bias"], group)
    back = None
    if slopes is not None:
        error = _slopes_at(softmax, group)
        slopes["class"] += states.T @ error
        slopes["class_bias"] += error.sum(0)
        back = error @ weights["class"].T
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(classes + 1))
    for c in range(2, classes):
        own = order[edges[c] : edges[c + 1]]
        if not len(own):
            continue
        inner, softmax = _softmax_at(states[own] @ weights["word"][c] + weights["word_bias"][c], place[own])
        found[own] += inner
        if slopes is not None:
            error = _slopes_at(softmax, place[own])
            slopes["word"][c] += states[own].T @ error
            slopes["word_bias"][c] += error.sum(0)
            back[own] += error @ weights["word"][c].T
    return found, back


class Trainer:
    """Fits weights in place by backpropagation through STEPS tokens, with steps scaled by running moments."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.updates = weights, rate, 0
        self.first, self.second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def learn(self, streams: np.ndarray) -> None:
        """Go once through rows of token ids; the state is carried on between the steps."""
        weights = self.weights
        state = np.zeros((len(streams), HIDDEN), np.float32)
        for begin in range(0, streams.shape[1] - 1, STEPS):
            window = streams[:, begin : begin + STEPS + 1]
            slopes = {k: np.zeros_like(v) for k, v in weights.items() if k != "embed"}
            past = []
            for t in range(window.shape[1] - 1):
                # A new document starts from an empty state.
                before = np.where((window[:, t] == _END)[:, None], np.float32(0), state)
                state, gate, candidate = _step(weights, before, window[:, t])
                past.append((before, gate, candidate, state))
            states = np.concatenate([p[3] for p in past])
            _, back = _outputs(weights, states, window[:, 1:].T.ravel(), slopes)
            back = back.reshape(len(past), len(streams), HIDDEN)
            carried = np.zeros_like(state)
            sums = np.empty((len(past), len(streams), 2 * HIDDEN), np.float32)
            for t in range(len(past) - 1, -1, -1):
                before, gate, candidate, _ = past[t]
                slope = back[t] + carried
                sums[t, :, :HIDDEN] = slope * (candidate - before) * gate * (1 - gate)
                sums[t, :, HIDDEN:] = slope * gate * (1 - candidate**2)
                slopes["turn"] += before.T @ sums[t]
                carried = slope * (1 - gate) + sums[t] @ weights["turn"].T
                carried[window[:, t] == _END] = 0
            self.updates += 1
            for k, slope in slopes.items():
                self._move(k, slice(None), slope / len(states))
            # Only the words of these steps have slopes in the embedding.
            tokens = window[:, :-1].T.ravel()
            order = np.argsort(tokens, kind="stable")
            heads = np.flatnonzero(np.append(True, np.diff(tokens[order]) > 0))
            self._move("embed", tokens[order][heads], np.add.reduceat(sums.reshape(len(tokens), -1)[order], heads) / len(states))

    def _move(self, name: str, at: slice | np.ndarray, slope: np.ndarray) -> None:
        first = self.first[name][at] * 0.9 + 0.1 * slope
        second = self.second[name][at] * 0.99 + 0.01 * slope**2
        self.first[name][at], self.second[name][at] = first, second
        self.weights[name][at] -= self.rate * (first / (1 - 0.9**self.updates)) / (np.sqrt(second / (1 - 0.99**self.updates)) + 1e-8)


def train(streams: np.ndarray, counts: np.ndarray, epochs: int = 4, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit a new network to rows of token ids."""
    trainer = Trainer(_initial(counts), rate)
    for _ in range(epochs):
        trainer.learn(streams)
    return trainer.weights


def _streams(tokens: np.ndarray, most: int) -> np.ndarray:
    """One run of tokens as up to `most` rows of equal length, each long enough to learn from.

    Rows overlap by a token, so every token is predicted; the last row is filled up with ends.
    """
    width = max(1, min(most, len(tokens) // (4 * STEPS)))
    length = -(-(len(tokens) - 1) // width)
    filled = np.append(tokens, np.full(width * length + 1 - len(tokens), _END))
    return filled[np.arange(width)[:, None] * length + np.arange(length + 1)]


def _token_run(model: Model, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Token ids of the texts, each after an end."""
    words = arrow_text.words(*arrow_text.utf8(texts), lower=True)
    return np.insert(model.token_ids(words.hash), words.row[:-1], _END)


def _learn(model: Model, rate: float):
    """Fit the weights to a task's documents; gives blocks of the weights times the tokens learned from."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer({k: v.copy() for k, v in model.weights.items()}, rate)
        waiting, held, seen = [], 0, 0
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                waiting.append(_token_run(model, part.column("text")))
                held += len(waiting[-1])
                if held >= STREAM_TOKENS:
                    trainer.learn(_streams(np.append(np.concatenate(waiting), _END), STREAMS))
                    waiting, held, seen = [], 0, seen + held
        if held:
            trainer.learn(_streams(np.append(np.concatenate(waiting), _END), STREAMS))
            seen += held
        if seen:
            flat = np.concatenate([w.ravel() for w in trainer.weights.values()])
            for block, first in enumerate(range(0, len(flat), WEIGHT_BLOCK)):
                part = flat[first : first + WEIGHT_BLOCK]
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_pydict({"block": [block], "branch": [task // FAN_IN], "tokens": [seen], "weights": [part.tobytes()]})

    return learned


def _average(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, tokens = 0.0, 0
    for batch in batches:
        for n, part in zip(batch.column("tokens").to_pylist(), batch.column("weights"), strict=True):
            total = total + n * np.frombuffer(part.as_buffer(), np.float32).astype(float)
            tokens += n
    average = (total / tokens).astype(np.float32).tobytes()
    yield pa.RecordBatch.from_pydict({"block": [key[0].as_py()], "branch": [key[1].as_py() // FAN_IN], "tokens": [tokens], "weights": [average]})


def _fit_to_all(model: Model, rows: DataFrame, rate: float = 0.003) -> None:
    """Fit the model's weights to every document, in ROUNDS parts; after each, the tasks' weights are averaged, FAN_IN at a time."""
    schema = "block long, branch long, tokens long, weights binary"
    for part in range(ROUNDS):
        own = rows.filter(F.pmod(F.xxhash64("doc"), F.lit(ROUNDS)) == part)
        blocks, tasks = own.mapInArrow(_learn(model, rate), schema), own.rdd.getNumPartitions()
        while True:
            blocks = blocks.groupBy("block", "branch").applyInArrow(_average, schema)
            if tasks <= FAN_IN:
                break
            tasks = -(-tasks // FAN_IN)
        blocks = blocks.collect()
        if blocks:
            flat = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(blocks, key=lambda r: r.block)])
            ends = np.cumsum([w.size for w in model.weights.values()])
            model.weights = {k: w.reshape(model.weights[k].shape) for k, w in zip(model.weights, np.split(flat, ends[:-1]), strict=True)}


def score_texts(weights: dict[str, np.ndarray], tokens: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each row of token ids and its end. Rows run side by side, longest first."""
    lengths = np.diff(row) + 1
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = row[:-1][order], lengths[order]
    total = np.zeros(len(lengths))
    state = np.zeros((len(lengths), HIDDEN), np.float32)
    last = np.full(len(lengths), _END)
    tokens = np.append(tokens, _END)
    states, targets, owners, held = [], [], [], 0
    for t in range(int(sizes[0]) if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -t, "left"))
        state, last = _step(weights, state[:n], last[:n])[0], np.where(sizes[:n] == t + 1, _END, tokens[np.minimum(starts[:n] + t, len(tokens) - 1)])
        states.append(state)
        targets.append(last)
        owners.append(order[:n])
        held += n
        if held * weights["class"].shape[1] >= 5 << 19 or t + 1 == sizes[0]:
            found, _ = _outputs(weights, np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(owners), found, len(total))
            states, targets, owners, held = [], [], [], 0
    return total


def _tally(ranges: int):
    """Counts of each few million words, by range of hashes; range -1 has the numbers of words and documents."""

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, documents = [], 0, 0

        def counted() -> pa.RecordBatch:
            word, count = np.unique(np.concatenate(waiting), return_counts=True)
            target = (word % np.uint64(ranges)).astype(np.int64)
            out = [(-1, None, np.array([held, documents]).tobytes())]
            out += [(r, word[target == r].tobytes(), count[target == r].tobytes()) for r in range(ranges)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["range", "words", "counts"])

        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                waiting.append(arrow_text.words(*arrow_text.utf8(part.column("text")), lower=True).hash)
                held, documents = held + len(waiting[-1]), documents + len(part)
                if held >= PACKET_WORDS:
                    yield counted()
                    waiting, held, documents = [], 0, 0
        if documents:
            yield counted()

    return tallied


def _most(size: int):
    """The most frequent words of a range with their counts; for range -1, the totals in rows 0 and 1."""

    def summed(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for word, count in zip(batch.column("words"), batch.column("counts"), strict=True):
                new = np.frombuffer(word.as_buffer(), np.uint64) if word.is_valid else np.arange(2, dtype=np.uint64)
                words, place = np.unique(np.append(words, new), return_inverse=True)
                counts = np.bincount(place, np.append(counts, np.frombuffer(count.as_buffer(), np.int64)), len(words)).astype(np.int64)
        top = np.lexsort((words, -counts))[:size]
        total = np.full(len(top), key[0].as_py() < 0)
        yield pa.RecordBatch.from_arrays([pa.array(total), pa.array(arrow_text.as_long(words[top])), pa.array(counts[top])], ["total", "word", "count"])

    return summed


def fit(rows: DataFrame) -> tuple[Model, int, int]:
    """The model of the texts in `rows`, their number of words, and of documents."""
    size = vocabulary_size(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    # Distinct words grow about as the root of all words, and so do the ranges that count them.
    tally = rows.mapInArrow(_tally(1 + size // RANGE_WORDS), "range long, words binary, counts binary")
    top = stored(tally.groupBy("range").applyInArrow(_most(size), "total boolean, word long, count long"), "likelihoods")
    n_words, n_documents = ([r["count"] for r in top.filter("total").orderBy("word").collect()] or [0, 0])[:2]
    chosen = top.filter("not total").orderBy(F.desc("count"), "word").limit(size).collect()
    hashes = np.array([r.word for r in chosen], np.int64).view(np.uint64)
    counts = np.array([r["count"] for r in chosen], np.int64)[np.argsort(hashes)]
    hashes = np.sort(hashes)
    tokens = np.empty(len(hashes), np.int64)
    tokens[np.argsort(-counts, kind="stable")] = np.arange(2, len(hashes) + 2)
    if not len(hashes):
        hashes, tokens, counts = np.zeros(1, np.uint64), np.array([_OTHER]), np.zeros(1, np.int64)
    model = Model(hashes, tokens, counts, {})
    by_token = np.zeros(size + 2)
    by_token[tokens] = counts
    by_token[_OTHER], by_token[_END] = n_words - counts.sum(), n_documents
    share = F.pmod(F.xxhash64("doc"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.filter(share < STARTING_DOCUMENTS / max(1, n_documents)).limit(2 * STARTING_DOCUMENTS).toArrow().sort_by("doc")
    model.weights = train(_streams(np.append(_token_run(model, sample.column("text")), [_END, _END]), 64), by_token)
    _fit_to_all(model, rows)
    return model, n_words, n_documents


def _score(model: Model, ranges: int, n_documents: int):
    """Score packets of documents by the network, and send their other words to the ranges that count them."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packet = TaskContext.get().partitionId() << 32
        parts: list[pa.RecordBatch] = []
        held = 0
        known_logs = np.append(np.log10(model.counts + 1.0), 0)

        def send() -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts)
            words = arrow_text.words(*arrow_text.utf8(rows.column("text")), lower=True)
            tokens = model.token_ids(words.hash)
            n, document = rows.num_rows, np.repeat(np.arange(rows.num_rows), words.counts)
            frequent = tokens != _OTHER
            at = np.searchsorted(model.hashes, words.hash[frequent])
            logs = np.bincount(document[frequent], known_logs[at], n) + np.log10(n_documents + 1.0)
            known = np.bincount(document[frequent], minlength=n) + (n_documents > 0)
            likelihood = score_texts(model.weights, tokens, words.row) / np.log(10)
            others = np.bincount(document[~frequent], minlength=n)
            docs = np.stack([rows.column("doc").to_numpy().astype(np.int64).view(float), words.counts + 1.0, others, logs, likelihood])
            out = [(-1 - packet % ranges, packet, None, np.stack([logs, known]).tobytes(), docs.tobytes())]
            other, document = words.hash[~frequent], document[~frequent]
            learned = rows.column("learned").to_numpy()
            target = (other % np.uint64(ranges)).astype(np.int64)
            order = np.lexsort((document, target))
            edge = np.searchsorted(target[order], np.arange(ranges + 1))
            for r in range(ranges):
                mine = order[edge[r] : edge[r + 1]]
                if len(mine):
                    counts = np.bincount(document[mine], minlength=n).astype("<i4")
                    out.append((r, packet, other[mine].tobytes(), counts.tobytes(), np.packbits(learned).tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), *3 * [pa.binary()]), strict=True)],
                ["range", "packet", "words", "counts", "docs"],
            )

        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                parts.append(part)
                held += part.column("text").nbytes
                if held >= 5 * PACKET_WORDS:
                    yield send()
                    packet, held = packet + 1, 0
                    parts.clear()
        if parts:
            yield send()

    return scored


def _count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each packet, what a range's words add to its documents: sums of log10(count + 1), and known words.

    A row without packet has the number of distinct words learned in place of its range.
    """
    rows = [row for batch in batches for row in batch.to_pylist()]
    if key[0].as_py() >= 0:
        words = [np.frombuffer(row["words"], np.uint64) for row in rows]
        owners = [np.repeat(np.arange(len(n)), n) for n in (np.frombuffer(row["counts"], "<i4") for row in rows)]
        learned = [np.unpackbits(np.frombuffer(row["docs"], np.uint8)).astype(bool)[o] for row, o in zip(rows, owners, strict=True)]
        known, counts = np.unique(np.concatenate([w[m] for w, m in zip(words, learned, strict=True)]), return_counts=True)
        sizes = [len(row["counts"]) // 4 for row in rows]
        rows = [
            {"range": row["range"], "packet": row["packet"], "counts": _sums(w, o, n, known, counts).tobytes()}
            for row, w, o, n in zip(rows, words, owners, sizes, strict=True)
        ]
        rows.append({"range": len(known), "packet": None, "counts": None})
    binary = [(name, pa.binary()) for name in ("words", "counts", "docs")]
    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("range", pa.int64()), ("packet", pa.int64()), *binary]))


def _sums(words: np.ndarray, owner: np.ndarray, n: int, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros((2, n))
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    count = np.where(known[at] == words, counts[at], 0)
    return np.stack([np.bincount(owner, np.log10(count + 1.0), n), np.bincount(owner[count > 0], minlength=n)])


def _add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, docs = 0.0, None
    for batch in batches:
        for row in batch.to_pylist():
            sums = sums + np.frombuffer(row["counts"]).reshape(2, -1)
            docs = docs if row["docs"] is None else np.frombuffer(row["docs"]).reshape(5, -1)
    doc, n_tokens, n_other, frequent_logs, network = docs
    columns = [doc.view(np.int64), n_tokens.astype(np.int64), sums[1].astype(np.int64), n_other, sums[0], sums[0] - frequent_logs, network]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "n_tokens", "n_known", "n_other", "logs", "other_logs", "network"])


_SUMMED = "doc long, n_tokens long, n_known long, n_other double, logs double, other_logs double, network double"


def likelihoods(documents: DataFrame, key: str, text: str, learned: str) -> DataFrame:
    """Log10 likelihood of every whole text and its end, learned from the rows where `learned` holds.

    Returns `doc` (the integer key), `n_tokens` (words and the end), `n_known`
    (those seen in learning), `train_tokens`, `base_score` (single words, each
    count raised by one) and `score` (the network's). Words are told apart with
    A-Z as a-z. A null text is empty; rows without a key are left out.
    """
    rows = documents.select(
        F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(learned), F.lit(False)).alias("learned")
    ).filter("doc is not null")
    model, n_words, n_documents = fit(rows.filter("learned"))
    ranges = 1 + n_words // (RANGE_BYTES // 8)
    answers = stored(rows.mapInArrow(_score(model, ranges, n_documents), _MESSAGE).groupBy("range").applyInArrow(_count, _MESSAGE), "likelihoods")
    distinct_others = answers.filter("packet is null").agg(F.sum("range")).first()[0] or 0
    distinct = distinct_others + int((model.counts > 0).sum()) + (n_documents > 0)
    total = n_words + n_documents
    other_total = n_words - int(model.counts.sum()) + distinct_others + 1
    summed = answers.filter("packet is not null").groupBy("packet").applyInArrow(_add_up, _SUMMED)
    return summed.select(
        "doc",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("network") + F.col("other_logs") - F.col("n_other") * float(np.log10(other_total))).alias("score"),
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = likelihoods(documents.withColumn("learned", remainder(F.col("doc_id"), 7) != 2), "doc_id", "text", "learned")
    return scored.select(F.col("doc").alias("doc_id"), (remainder(F.col("doc"), 7) == 2).alias("held_out"), *scored.columns[1:])
