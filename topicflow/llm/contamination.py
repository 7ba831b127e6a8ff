"""Benchmark items inside documents, also when their numbers, names or units were changed.

Numbers, names and units become typed placeholders, one for a name of several
words. Windows of such templates are hash-joined between benchmark and documents.
An item may be found in parts, with words added, left out or changed between them.
The replaced values must be consistent: one value in the item stands for one value
in the document throughout. Items without windows to compare are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from topicflow.llm import arrow_text

WINDOW = 4
#: Shorter items are in any text.
LEAST_WORDS = 4
#: Share of an item's words that a document must hold.
COVERED = 0.5
BLOCK_BYTES = 8 << 20
UNITS = "mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hours days years mph kmh w kw v hz c f k percent dollars euros cents".split()

_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (101, 102, 103))
_DIGIT, _UPPER, _LOWER_CASE, _STOP = (np.zeros(256, bool) for _ in range(4))
_DIGIT[48:58] = _UPPER[65:91] = _LOWER_CASE[97:123] = True
_STOP[[ord(c) for c in ".!?:"]] = True
#: Bytes that count: letters, digits, everything beyond ASCII, and white space between words.
_COUNTS = _DIGIT | _UPPER | _LOWER_CASE | (np.arange(256) >= 128) | ~arrow_text.IS_WORD_BYTE


#: First bytes of characters in scripts without spaces: kana and Han. Each counts as a word.
_UNSPACED = np.zeros(256, bool)
_UNSPACED[0xE3:0xEA] = True


def _spaced_characters(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same rows with a space on both sides of every character of a script without spaces."""
    first = _UNSPACED[raw]
    # Thai, Lao, Burmese and Khmer share their first byte with spaced scripts.
    second = np.append(raw[1:], np.zeros(min(1, len(raw)), np.uint8))
    first |= (raw == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    first |= (raw == 0xE1) & (((second >= 0x80) & (second <= 0x82)) | (second == 0x9E) | (second == 0x9F))
    places = np.flatnonzero(first)
    if not len(places):
        return raw, at
    places = np.sort(np.concatenate([places, places + 3]))
    # A space at a row's edge belongs to the row before it.
    return np.insert(raw, places, 32), at + np.searchsorted(places, at, "right")


@dataclass
class Template:
    """Words without punctuation, as they are and as a template, with each row's first word."""

    literal: np.ndarray
    typed: np.ndarray
    row: np.ndarray

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window at each word, and whether it may be compared: within one row and half of it plain words."""
        hashes = arrow_text.ngram_hashes(self.typed, WINDOW)
        plain = np.append(0, np.cumsum(self.typed == self.literal))
        row = np.repeat(np.arange(len(self.row) - 1), np.diff(self.row))[: len(hashes)]
        start = np.arange(len(hashes))
        return hashes, (start + WINDOW <= self.row[row + 1]) & (2 * (plain[start + WINDOW] - plain[start]) >= WINDOW)


def _hash_words(texts: pa.Array) -> arrow_text.Words:
    return arrow_text.words(*arrow_text.utf8(texts), lower=True)


def template(texts: pa.Array) -> Template:
    """Replace words with a digit, names (capitalised within a sentence) and units after a number by placeholders."""
    raw, at = _spaced_characters(*arrow_text.utf8(texts))
    counts = _COUNTS[raw]
    before = np.append(0, np.cumsum(counts))
    found = arrow_text.words(raw, at)
    kept = before[found.end] > before[found.start]
    start, end = found.start[kept], found.end[kept]
    digits = np.append(0, np.cumsum(_DIGIT[raw]))
    number = digits[end] > digits[start]
    second = raw[np.minimum(start + 1, max(0, len(raw) - 1))] if len(raw) else raw[:0]
    opens = np.ones(len(start), bool)
    opens[1:] = _STOP[raw[end[:-1] - 1]]
    opens[np.searchsorted(start, at[:-1])[np.searchsorted(start, at[:-1]) < len(start)]] = True
    name = _UPPER[raw[start]] & _LOWER_CASE[second] & ~opens if len(start) else opens
    plain = arrow_text.words(raw[counts], before[at], lower=True)
    unit = np.isin(plain.hash, _hash_words(pa.array(UNITS)).hash)
    unit[1:] &= number[:-1]
    unit[:1] = False
    typed = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, plain.hash)))
    # Neighbouring words of one name or number are one value.
    new = np.ones(len(typed), bool)
    new[1:] = (typed[1:] != typed[:-1]) | ~(number | name)[1:]
    new[plain.row[:-1][plain.row[:-1] < len(typed)]] = True
    head = np.flatnonzero(new)
    place = np.arange(len(typed)) - np.repeat(head, np.diff(np.append(head, len(typed))))
    value = np.where(place > 0, arrow_text.mix(plain.hash + place.astype(np.uint64)), plain.hash)
    literal = np.add.reduceat(value, head) if len(head) else value
    return Template(literal, typed[head], np.searchsorted(head, plain.row))


class _Items:
    """Windows of a block of benchmark items, ready for lookup."""

    def __init__(self, texts: pa.Array):
        self.template = template(texts)
        hashes, usable = self.template.windows()
        at = np.flatnonzero(usable)
        self.place = at[np.argsort(hashes[at], kind="stable")]
        self.hash = hashes[self.place]
        self.item = np.searchsorted(self.template.row, self.place, "right") - 1
        self.words = np.diff(self.template.row)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.hash >> np.uint64(44)).astype(np.int64)] = True
        whole = np.flatnonzero((np.bincount(self.item, minlength=len(texts)) == 0) & (self.words >= LEAST_WORDS))
        #: Items without windows, by the largest power of two in their length: two runs of so many words cover each.
        self.whole = []
        for width in np.unique(1 << np.log2(self.words[whole]).astype(np.int64)).tolist():
            items = whole[(self.words[whole] >= width) & (self.words[whole] < 2 * width)]
            runs = arrow_text.ngram_hashes(self.template.literal, width)
            begin = self.template.row[items]
            order = np.argsort(runs[begin], kind="stable")
            items, begin = items[order], begin[order]
            self.whole.append((width, items, runs[begin], runs[begin + self.words[items] - width]))

    def _pairs(self, hashes: np.ndarray, at: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a text and in a sorted list of hashes that are equal."""
        first, last = (np.searchsorted(sought, hashes[at], side) for side in ("left", "right"))
        n = last - first
        return np.repeat(at, n), np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, bool]]:
        """Row, item, share of the item's words and whether a value was replaced."""
        own = template(texts)
        for width, items, begins, ends in self.whole:
            runs = arrow_text.ngram_hashes(own.literal, width)
            here, which = self._pairs(runs, np.arange(len(runs)), begins)
            row, end = np.searchsorted(own.row, here, "right") - 1, here + self.words[items[which]]
            held = end <= own.row[row + 1]
            held[held] = runs[end[held] - width] == ends[which[held]]
            for r, i in np.unique(np.stack([row[held], items[which[held]]], axis=1), axis=0).tolist():
                yield r, i, 1.0, False
        hashes, usable = own.windows()
        at = np.flatnonzero(self.filter[(hashes >> np.uint64(44)).astype(np.int64)] & usable)
        here, which = self._pairs(hashes, at, self.hash)
        there, item = self.place[which], self.item[which]
        row = np.searchsorted(own.row, here, "right") - 1
        order = np.lexsort((there, item, row))
        here, there, item, row = here[order], there[order], item[order], row[order]
        if not len(row):
            return
        new = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]))
        # Words that each window adds to those before it: an upper bound of what the document holds of the item.
        added = np.where(new, WINDOW, np.minimum(WINDOW, np.append(0, np.diff(there))))
        heads = np.flatnonzero(new)
        enough = np.add.reduceat(added, heads) >= COVERED * self.words[item[heads]]
        for a, b in zip(heads[enough].tolist(), np.append(heads[1:], len(row))[enough].tolist(), strict=True):
            for share, replaced in self._places(own, here[a:b], there[a:b], int(self.words[item[a]])):
                yield int(row[a]), int(item[a]), share, replaced

    def _places(self, own: Template, here: np.ndarray, there: np.ndarray, size: int) -> Iterator[tuple[float, bool]]:
        """Places of one item in one document, from its equal windows: parts no further apart than the item is long."""
        shift = here - there
        order = np.argsort(shift, kind="stable")
        shifts, first = np.unique(shift[order], return_index=True)
        parts = np.split(here[order], first[1:])
        left = np.ones(len(parts), bool)
        for main in np.argsort([-len(p) for p in parts], kind="stable").tolist():
            low, high = np.searchsorted(shifts, [shifts[main] - size, shifts[main] + size + 1]).tolist()
            near = [i for i in range(low, high) if left[i]]
            if not left[main] or WINDOW * sum(len(parts[i]) for i in near) < COVERED * size:
                continue
            covered: set[int] = set()
            values: dict[int, int] = {}
            used, replaced = [], False
            for i in sorted(near, key=lambda i: (i != main, -len(parts[i]), abs(int(shifts[i] - shifts[main])))):
                words = np.unique(parts[i][:, None] + np.arange(WINDOW))
                theirs = words - shifts[i]
                if covered.issuperset(theirs.tolist()):
                    continue
                slots = own.typed[words] != own.literal[words]
                pairs = set(zip(self.template.literal[theirs[slots]].tolist(), own.literal[words[slots]].tolist(), strict=True))
                if len({a for a, _ in pairs}) < len(pairs) or any(values.get(a, b) != b for a, b in pairs):
                    if i == main:
                        break
                    continue
                values.update(pairs)
                covered.update(theirs.tolist())
                used.append(i)
                replaced |= any(a != b for a, b in pairs)
            if len(covered) >= COVERED * size:
                left[used] = False
                yield len(covered) / size, replaced


def _find(texts: list[str], ids: list):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(pa.array(texts, pa.string()))
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                if hits := list(items.matches(part.column("text"))):
                    row, item, share, replaced = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key").take(pa.array(row)), pa.array([ids[i] for i in item]), pa.array(share), pa.array(replaced)],
                        ["key", "item", "share", "replaced"],
                    )

    return found


def contaminated(documents: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, verbatim or with other values.

    Returns `key`, `item`, `share` of the item's words and `replaced` (whether
    values differ), a row for each place. Items too short for windows, or mostly
    of names and numbers, must be there whole and verbatim. Items of fewer than
    LEAST_WORDS words never match, since any text may hold those. The benchmark is taken in blocks of bounded size, with a
    pass over the documents for each.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).dropna(subset=["text"])
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    schema = StructType([rows.schema["key"], StructField("item", items.schema["item"].dataType)]).add("share", "double").add("replaced", "boolean")
    found = None
    for block in range(blocks):
        held = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        hits = rows.mapInArrow(_find([r.text for r in held], [r.item for r in held]), schema)
        found = hits if found is None else found.unionByName(hits)
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = contaminated(documents, "doc_id", "text", benchmark, "item_id", "text")
    return found.groupBy(F.col("key").alias("doc_id"), F.col("item").alias("item_id")).agg(F.max("share").alias("share"), F.min("replaced").alias("replaced"))
