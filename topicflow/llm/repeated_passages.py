"""Passages that an earlier document already holds, found by joining hashes of all passages.

Every passage of `length` words is compared with those of all documents with
smaller ids. Anchors, the smallest word n-grams of a sliding window, bring equal
passages together: a passage always holds an anchor that any other copy of it
holds too. Neighbouring passages that share their anchor travel as one run.
Overlapping repeated passages make up longer ones, so their ends are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import arrow_text

LENGTH = 50
ANCHOR_WORDS = 8
#: Bytes kept of a passage's hash; it is only compared between passages with the same 64-bit anchor.
_TAIL = 6
_INDEX = "anchor long, doc long, start int, size int, passages binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive values."""
    size = len(values) - width + 1
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[:size], values[width - covered : width - covered + size])


def _passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each slice of documents, runs of neighbouring passages that share their anchor."""
    for batch in batches:
        for part in arrow_text.slices(batch, "text"):
            found = arrow_text.words(*arrow_text.utf8(part.column("text")))
            if len(found.hash) < length:
                continue
            passage = arrow_text.ngram_hashes(found.hash, length)
            anchor = _sliding_minimum(arrow_text.ngram_hashes(found.hash, ANCHOR_WORDS), length - ANCHOR_WORDS + 1)
            document = np.repeat(np.arange(len(part)), found.counts)[: len(passage)]
            whole = np.arange(len(passage)) + length <= found.row[document + 1]
            new = np.ones(len(passage), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1]) | (whole[1:] != whole[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(passage))
            kept = whole[first]
            first, last = first[kept], last[kept]
            ids = part.column("doc").to_numpy(zero_copy_only=False)[document[first]]
            yield anchor[first], ids, first - found.row[document[first]], passage, first, last


def _index(length: int):
    """Runs of passages to compare. A run that an earlier document of the slice repeats word for word needs
    no comparison; it is known to be a copy and has no passages, so a hot passage sends one run per slice."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, ids, start, passage, first, last in _passages(batches, length):
            # A run is known by the sum over all its passages, so equal runs hold the same ones.
            total = np.append(np.uint64(0), np.cumsum(arrow_text.mix(passage)))
            run = arrow_text.mix(total[last] - total[first] + arrow_text.mix((last - first).astype(np.uint64)))
            order = np.lexsort((ids, run, anchor))
            same = (anchor[order][1:] == anchor[order][:-1]) & (run[order][1:] == run[order][:-1])
            group = np.append(0, np.cumsum(~same))[: len(order)]
            copy = np.zeros(len(order), bool)
            copy[order] = ids[order] > ids[order][np.searchsorted(group, group)]
            tails = passage.view(np.uint8).reshape(-1, 8)[:, :_TAIL]
            data = [None if c else tails[i:j].tobytes() for c, i, j in zip(copy.tolist(), first.tolist(), last.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(arrow_text.as_long(anchor)),
                    pa.array(ids),
                    pa.array(start.astype(np.int32)),
                    pa.array((last - first).astype(np.int32)),
                    pa.array(data, pa.binary()),
                ],
                ["anchor", "doc", "start", "size", "passages"],
            )

    return indexed


def _factors(length: int):
    """Words that some earlier document holds in the same passage; takes the index sorted by anchor and document."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What the anchor at the end of the last batch has shown so far: passages and their first document.
        held_anchor, held_keys, held_docs = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            anchor, doc, start, size = (batch.column(i).to_numpy() for i in range(4))
            copy = batch.column("passages").is_null().to_numpy(zero_copy_only=False)
            spans = [(doc[copy], start[copy], start[copy] + size[copy] + length - 1)]
            at = np.flatnonzero(~copy)
            if len(at):
                passages = batch.column("passages").take(pa.array(at))
                raw = np.frombuffer(b"".join(passages.to_pylist()), np.uint8).reshape(-1, _TAIL)
                keys = np.zeros((len(raw), 8), np.uint8)
                keys[:, :_TAIL] = raw
                keys = keys.view(np.uint64).ravel()
                row = np.repeat(at, size[at])
                keys = arrow_text.mix(keys + arrow_text.mix(anchor[row].view(np.uint64)))
                more = len(held_keys) if held_anchor == anchor[at[0]] else 0
                all_keys, all_docs = np.append(held_keys[:more], keys), np.append(held_docs[:more], doc[row])
                order = np.lexsort((all_docs, all_keys))
                same = all_keys[order][1:] == all_keys[order][:-1]
                head = np.flatnonzero(np.append(True, ~same))
                earliest = np.repeat(all_docs[order][head], np.diff(np.append(head, len(order))))
                repeated = np.zeros(len(order), bool)
                repeated[order] = all_docs[order] > earliest
                repeated = repeated[more:]
                position = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(size[at]) - size[at], size[at])
                hit = np.flatnonzero(repeated)
                if len(hit):
                    new = np.append(True, (np.diff(hit) > 1) | (row[hit][1:] != row[hit][:-1]))
                    begin, end = hit[new], hit[np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)]
                    spans.append((doc[row[begin]], position[begin], position[end] + length))
                last = anchor[at[-1]]
                if held_anchor != last:
                    more = 0
                mine = np.append(np.ones(more, bool), anchor[row] == last)
                held = np.append(held_keys[:more], keys)[mine], np.append(held_docs[:more], doc[row])[mine]
                held_keys, where = np.unique(held[0], return_index=True)
                held_anchor, held_docs = last, held[1][where]
            doc, first, last = (np.concatenate(c) for c in zip(*spans, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["doc", "first", "last"])

    return found


def repeated_spans(documents: DataFrame, key: str, text: str, length: int = LENGTH) -> DataFrame:
    """Spans of words (`doc`, `first`, `last`, the last not included) that an earlier document holds too.

    A span may be given in overlapping parts. Only documents with an integer id
    take part; documents with equal ids are no earlier than each other.
    """
    if length <= ANCHOR_WORDS:
        raise ValueError(f"passages must have more than {ANCHOR_WORDS} words")
    rows = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).filter("doc is not null and text is not null")
    index = rows.mapInArrow(_index(length), _INDEX)
    return index.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(_factors(length), "doc long, first int, last int")


def _cut(tidy: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                kept, counts, removed = [], [], []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans"), strict=True):
                    words = text.encode().split() if text else []  # splits at the same six characters as the index
                    counts.append(len(words))
                    whole = not (spans.is_valid and len(spans))
                    if not whole:
                        keep = np.zeros(len(words) + 1, np.int32)
                        first, last = (spans.values.field(i).to_numpy() for i in range(2))
                        np.add.at(keep, first, 1)
                        np.add.at(keep, last, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(keep[:-1]) == 0)]
                    removed.append(counts[-1] - len(words))
                    kept.append(text if whole and not tidy else b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("others"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                    ["key", "others", "kept", "n_words", "n_removed"],
                )

    return cut


def drop_repeats(documents: DataFrame, key: str, text: str, length: int = LENGTH, others: tuple[str, ...] = (), tidy: bool = True) -> DataFrame:
    """Every document without the passages of `length` words or more that an earlier one holds.

    Returns `key`, `kept` (the words left, joined by one space), `n_words` and
    `n_removed`. A null text has no words. Columns named in `others` come along
    as the fields of a struct `others`, so that no join needs to fetch them. A
    text that loses nothing is left as it is if not `tidy`.
    """
    spans = repeated_spans(documents, key, text, length)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    carried = F.struct(*[F.col(c) for c in others]) if others else F.struct(F.lit(None).cast("int").alias("none"))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), carried.alias("others"))
    joined = rows.join(spans, F.col("key").cast("long") == F.col("doc"), "left").select("key", "others", "text", "spans")
    schema = rows.select("key", "others").schema.add("kept", "string").add("n_words", "long").add("n_removed", "long")
    cut = joined.mapInArrow(_cut(tidy), schema)
    return cut if others else cut.drop("others")


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as counts and a digest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeats(documents, "doc_id", "text").select(
        F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
