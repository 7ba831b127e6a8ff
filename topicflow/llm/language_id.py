"""Language of texts that may mix languages.

Every word gets a score for each learned language from the byte trigrams inside
it. The scripts that a language was seen with narrow the candidates. A Viterbi
pass with a penalty for switching then labels the words, so a language change
needs more evidence than one odd word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from topicflow.llm import arrow_text

UNKNOWN = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
#: Languages that a model tells apart; each takes some 300 kB.
MOST_LANGUAGES = 255
SPANS = ArrayType(StructType().add("start", "long").add("end", "long").add("language", "string"))
_BLOCK = 4096
_IMPOSSIBLE = -1e6

#: Scripts by the first byte of a letter in UTF-8: Latin, Greek, Cyrillic, Armenian and Hebrew,
#: Arabic, Indic and South-East Asian, Ethiopic to Khmer, Tifinagh and others, kana and Han, Hangul, beyond the first plane.
SCRIPT_RANGES = [
    (0x41, 0x5A), (0x61, 0x7A), (0xC2, 0xCC), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7),
    (0xD8, 0xDF), (0xE0, 0xE0), (0xE1, 0xE1), (0xE3, 0xE9), (0xEA, 0xED), (0xF0, 0xF4), (0xE2, 0xE2),
]
_SCRIPT_NUMBERS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
SCRIPTS = max(_SCRIPT_NUMBERS) + 1
_SCRIPT = np.zeros(256, np.uint8)
for (_first, _last), _number in zip(SCRIPT_RANGES, _SCRIPT_NUMBERS, strict=True):
    _SCRIPT[_first : _last + 1] = _number
_ASCII_SCRIPT = np.where(np.arange(256) < 128, _SCRIPT, 0).astype(np.uint8)


@cache
def _letter_scripts() -> np.ndarray:
    """Script of every code point that is a letter by its Unicode category, 0 for others."""
    out = np.zeros(0x110000, np.uint8)
    for point in range(0x80, len(out)):
        letter = chr(point)
        if unicodedata.category(letter)[0] == "L":
            # Presentation forms and full-width letters belong to the script of the letter they stand for.
            plain = unicodedata.normalize("NFKC", letter).strip()[:1] if 0xF900 <= point <= 0xFFFF else letter
            out[point] = _SCRIPT[plain.encode()[0]] or SCRIPTS - 1
    return out


def _scripts(raw: np.ndarray) -> np.ndarray:
    """Script of the letter that begins at each byte, 0 where none does."""
    out = _ASCII_SCRIPT[raw]
    at = np.flatnonzero(raw >= 0xC2)
    if len(at):
        lead = raw[at].astype(np.int32)
        second, third, fourth = (raw[np.minimum(at + n, len(raw) - 1)].astype(np.int32) & 0x3F for n in (1, 2, 3))
        two, three = (lead & 0x1F) << 6 | second, (lead & 0x0F) << 12 | second << 6 | third
        four = (lead & 0x07) << 18 | second << 12 | third << 6 | fourth
        out[at] = _letter_scripts()[np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))]
    return out


_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _trigrams(raw: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes around each byte, A-Z as a-z."""
    low = np.full(len(raw) + 2, 32, np.uint32)
    low[1:-1] = _LOWER[raw]
    return ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def _word_scripts(raw: np.ndarray, found: arrow_text.Words) -> np.ndarray:
    """Script of each word: the highest number among its bytes, 0 for none."""
    if not len(found.start):
        return np.zeros(0, np.uint8)
    return np.maximum.reduceat(_scripts(raw), found.start)


@dataclass
class Model:
    """Log probabilities of trigram buckets by language, and the scripts each language was seen with."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in arrow_text.slices(batch, "text"):
            for language in pc.unique(part.column("language")).to_pylist():
                raw, at = arrow_text.spaced(part.filter(pc.equal(part.column("language"), language)).column("text"))
                own = counts.setdefault(language, np.zeros(BUCKETS + _BLOCK, np.int64))
                own[:BUCKETS] += np.bincount(_trigrams(raw)[_scripts(raw) > 0], minlength=BUCKETS)
                own[BUCKETS : BUCKETS + SCRIPTS] += np.bincount(_word_scripts(raw, arrow_text.words(raw, at)), minlength=SCRIPTS)
    for language, own in counts.items():
        for block, part in enumerate(own.reshape(-1, _BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"language": [language], "block": [block], "counts": [part.tobytes()]})


def _add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_BLOCK, np.int64)
    for batch in batches:
        for part in batch.column("counts"):
            total += np.frombuffer(part.as_py(), np.int64)
    yield pa.RecordBatch.from_pydict({"language": [key[0].as_py()], "block": [key[1].as_py()], "counts": [total.tobytes()]})


def fit(labelled: DataFrame, text: str, language: str) -> Model:
    """Count trigrams and scripts of every labelled text; the model's size depends on the number of languages alone.

    Of more than MOST_LANGUAGES labels, as a dirty column may hold, those with the most texts are learned.
    """
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    common = rows.groupBy("language").count().orderBy(F.desc("count"), "language").limit(MOST_LANGUAGES).collect()
    rows = rows.filter(F.col("language").isin([r.language for r in common]))
    schema = "language string, block long, counts binary"
    blocks = rows.mapInArrow(_count, schema).groupBy("language", "block").applyInArrow(_add, schema)
    totals: dict[str, np.ndarray] = {}
    for row in blocks.toLocalIterator():
        totals.setdefault(row.language, np.zeros((BUCKETS // _BLOCK + 1, _BLOCK)))[row.block] = np.frombuffer(row.counts, np.int64)
    languages = sorted(totals)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((SCRIPTS, 0), bool))
    counts = np.array([totals[x].ravel() for x in languages]).reshape(len(languages), -1)
    grams = counts[:, :BUCKETS] + 0.5
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    seen = counts[:, BUCKETS : BUCKETS + SCRIPTS]
    # A script with under a thousandth of a language's words is a quotation rather than its own.
    scripts = seen > 0.001 * seen.sum(axis=1, keepdims=True)
    return Model(languages, np.ascontiguousarray(scores.T), scripts.T)


def word_scores(raw: np.ndarray, found: arrow_text.Words, model: Model) -> np.ndarray:
    """Score of each word for each language; words without letters score 0 for all."""
    out = np.zeros((len(found.start), len(model.languages)), np.float32)
    first = 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(found.end, found.start[first] + (1 << 19), "right")))
        lo, hi = found.start[first], found.end[last - 1]
        letters = _scripts(raw[lo:hi]) > 0
        scores = model.scores[_trigrams(raw[lo:hi])]
        scores[~letters] = 0
        out[first:last] = np.add.reduceat(scores, found.start[first:last] - lo, axis=0)
        first = last
    scripts = _word_scripts(raw, found)
    known = model.scripts.any(axis=1)
    out[~model.scripts[scripts] & (known[scripts] & (scripts > 0))[:, None]] += _IMPOSSIBLE
    return out


def viterbi(scores: np.ndarray, row: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best label of each word, all rows side by side: the sum of the scores less a penalty for each switch."""
    lengths = np.diff(row)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = row[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(longest), "right")
    labels = np.zeros(len(scores), np.int64)
    switched = np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.int64)
    state = np.zeros((len(lengths), scores.shape[1]))
    for t in range(longest):
        n = active[t]
        at = starts[:n] + t
        before = state[:n]
        best = before.argmax(axis=1)
        change = before[np.arange(n), best] - penalty
        leader[at] = best
        switched[at] = before < change[:, None]
        state[:n] = np.maximum(before, change[:, None]) + scores[at]
    label = state.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = label[:n]
        label[:n] = np.where(switched[at, label[:n]], leader[at], label[:n])
    return labels


def _label(model: Model):
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*model.languages, UNKNOWN]
        for batch in batches:
            for part in arrow_text.slices(batch, "text", 4 << 20):
                raw, at = arrow_text.spaced(part.column("text"))
                found = arrow_text.words(raw, at)
                scores = word_scores(raw, found, model)
                labels = viterbi(scores, found.row)
                letters = np.zeros(len(raw) + 1, np.int64)
                np.cumsum(_scripts(raw) > 0, out=letters[1:])
                weight = letters[found.end] - letters[found.start]
                document = np.repeat(np.arange(len(part)), found.counts)
                shares = np.zeros((len(part), len(names)))
                np.add.at(shares, (document, labels), weight)
                total = shares.sum(axis=1)
                best = np.where(total > 0, shares.argmax(axis=1), len(names) - 1)
                score = np.where(total > 0, shares.max(axis=1) / np.maximum(total, 1), 0.0)
                new = np.ones(len(labels), bool)
                new[1:] = (labels[1:] != labels[:-1]) | (document[1:] != document[:-1])
                first = np.flatnonzero(new)
                ends = np.append(first[1:], len(labels))
                begin = found.row[:-1][document[first]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(first - begin), pa.array(ends - begin), pa.array(names).take(pa.array(labels[first]))], ["start", "end", "language"]
                )
                offsets = np.searchsorted(document[first], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(c for c, n in zip(part.columns, part.schema.names, strict=True) if n != "text"), pa.array(names).take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                    [*(n for n in part.schema.names if n != "text"), "language", "score", "spans"],
                )

    return labelled


def identify(documents: DataFrame, key: str, text: str, model: Model) -> DataFrame:
    """Language spans of every text, and the language that holds most of its letters.

    Returns `key`, `language` (`und` for a null text or one without letters),
    `score` (its share of the letters) and `spans` (start and end word, language).
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if not model.languages:
        return rows.select("key", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(None).cast(SPANS).alias("spans"))
    schema = rows.select("key").schema.add("language", "string").add("score", "double").add("spans", SPANS)
    return rows.mapInArrow(_label(model), schema)


def remainder(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = fit(documents.filter(~held_out), "text", "lang")
    found = identify(documents, "doc_id", "text", model)
    return found.select(
        F.col("key").alias("doc_id"), (remainder(F.col("key"), 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )
