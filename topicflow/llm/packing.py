"""Pack tokenized documents into fixed windows with next to no padding.

Each task packs blocks of its own documents, so no token is shuffled. Within a
block, whole windows are cut off first. For the rests, shallow combinations of
lengths that fill a window exactly are enumerated, non-negative least squares
finds how often to repeat each against the histogram of lengths, and the
rounded counts are packed. What is left is packed greedily, cut where a window
ends, so only the last window of a block has padding.
"""

from __future__ import annotations

import array
import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import arrow_text

WINDOW = 2048
BLOCK_TOKENS = 4 << 20
END_ID = 1
#: Tokens of the vocabulary that are found whole inside texts.
_WHOLE_TOKENS = {"<|endoftext|>": 50256}
#: The split pattern that belongs to the byte-level vocabulary.
_PATTERN = r"""'(?:[stmd]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space too long for the pattern's backtracking; it is one piece, so it can be encoded by itself.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def tokenizer(ranks_path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit numbers."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=_WHOLE_TOKENS)

    def encode(text: str) -> bytes:
        ids, at = array.array("I"), 0
        for space in _LONG_SPACE.finditer(text):
            # The pattern leaves the last character to the word that follows, if one does.
            ends = space.end() == len(text) or text.startswith(tuple(_WHOLE_TOKENS), space.end())
            end = space.end() - (not ends)
            ids.extend(encoding.encode(text[at : space.start()], allowed_special="all"))
            ids.extend(encoding._encode_single_piece(text[space.start() : end]))
            at = end
        ids.extend(encoding.encode(text[at:], allowed_special="all"))
        return np.array(ids, "<u4").tobytes()

    return encode


def fill_patterns(histogram: np.ndarray, window: int, step: int = 8) -> np.ndarray:
    """Pairs and triples of present lengths that add up to the window, a row each; a pair has a 0 first.

    The shortest part of a triple is a multiple of `step`, which keeps the patterns few.
    """
    present = histogram > 0
    present[0] = True
    lengths = np.flatnonzero(present)
    first, second = (x.ravel() for x in np.meshgrid(lengths[lengths % step == 0], lengths[1:], indexing="ij"))
    keep = first <= second
    first, second = first[keep], second[keep]
    third = window - first - second
    keep = third >= second
    first, second, third = first[keep], second[keep], third[keep]
    keep = (third < window) & present[np.minimum(third, window - 1)]
    return np.stack([first[keep], second[keep], third[keep]], axis=1)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 60) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram, by accelerated projected gradient."""
    n = len(histogram)
    weight = (patterns > 0).astype(float)
    uses = np.bincount(patterns.ravel(), weight.ravel(), n)
    rate = 1.0 / max(1.0, 3.0 * uses.max())  # the norm of the pattern matrix is at most its column sum times its row sum
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        surplus = np.bincount(patterns.ravel(), (weight * ahead[:, None]).ravel(), n) - histogram
        surplus[0] = 0
        new = np.maximum(0.0, ahead - rate * surplus[patterns].sum(axis=1))
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / after * (new - x)
        x, momentum = new, after
    return x


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that place every token of documents of these lengths."""
    pieces = []
    sequence = 0
    for document in np.flatnonzero(lengths >= window):
        for start in range(0, int(lengths[document]) // window * window, window):
            pieces.append((int(document), start, window, sequence, 0))
            sequence += 1
    rests = lengths % window
    waiting: dict[int, list[int]] = {}
    for document in np.flatnonzero(rests):
        waiting.setdefault(int(rests[document]), []).append(int(document))
    histogram = np.bincount(rests, minlength=window).astype(float)
    histogram[0] = 0

    def place(document: int, skip: int, length: int, offset: int) -> None:
        start = int(lengths[document] - rests[document]) + skip
        pieces.append((document, start, length, sequence, offset))

    patterns = fill_patterns(histogram, window)
    if len(patterns):
        counts = repeat_counts(patterns, histogram)
        order = np.argsort(-counts, kind="stable")
        for pattern, count in zip(patterns[order].tolist(), np.ceil(counts[order] - 1e-3).astype(int).tolist(), strict=True):
            if count <= 0:
                break
            parts = [p for p in pattern if p]
            while count and all(len(waiting[p]) >= parts.count(p) for p in parts):
                offset = 0
                for part in parts:
                    place(waiting[part].pop(), 0, part, offset)
                    offset += part
                sequence += 1
                count -= 1
    offset = 0
    for length in sorted(waiting, reverse=True):
        for document in waiting[length]:
            skip = 0
            while skip < length:
                some = min(length - skip, window - offset)
                place(document, skip, some, offset)
                skip, offset = skip + some, offset + some
                if offset == window:
                    sequence, offset = sequence + 1, 0
    return pieces


def _pack_task(ranks_path: str, window: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks_path)
        end = np.array([END_ID], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 36
        ids: list[bytes] = []
        keys: list[pa.Array] = []
        held = 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal base, held
            key = pa.concat_arrays(keys)
            lengths = np.array([len(i) // 4 for i in ids], np.int64)
            pieces = np.array(pack_lengths(lengths, window), np.int64)
            for first in range(0, len(pieces), 4096):
                document, start, length, sequence, offset = pieces[first : first + 4096].T
                tokens = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length, strict=True)]
                columns = [key.take(pa.array(document)), start, length, tokens, lengths[document], base + sequence, offset]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                    ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            base += int(pieces[:, 3].max()) + 1
            ids.clear()
            keys.clear()
            held = 0

        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                keys.append(part.column("key"))
                for text in part.column("text").to_pylist():
                    ids.append(encode(text or "") + end)
                    held += len(ids[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield from block()
        if ids:
            yield from block()

    return packed


def pack(documents: DataFrame, key: str, text: str, ranks_path: str, window: int = WINDOW) -> DataFrame:
    """Tokenize the texts, end each with id 1, and pack them into sequences of at most `window` tokens.

    Returns a row per piece: `key`, `start` and `length` in the document's
    tokens, `ids` (little-endian unsigned 32-bit), `doc_tokens`, `sequence_id`
    and `offset` in the sequence. A null or empty text is its end id alone.
    """
    schema = documents.select(F.col(key).alias("key")).schema
    for name, kind in (("start", "long"), ("length", "long"), ("ids", "binary"), ("doc_tokens", "long"), ("sequence_id", "long"), ("offset", "long")):
        schema = schema.add(name, kind)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_pack_task(ranks_path, window), schema)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into 2048-token sequences: a row per piece, with a checksum of its ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return digest(pack(documents, "doc_id", "text", ranks_file(tokenizer_dir)))


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizers, TOKENIZER_DIR unless given."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def digest(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
