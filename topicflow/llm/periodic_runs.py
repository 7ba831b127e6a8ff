"""Stretches of a text that repeat a few words over and over, as crawled menus and stuck generators do.

A run is a longest stretch of words in which words `period` apart are equal,
`period` being the smallest such distance. Runs are found with an enhanced
suffix array of each text's words: wherever two neighbouring suffixes agree on
their first q words only, each suffix on the smaller side of that place is
tried against the suffix q words before and after it. If that one lies on the
other side, the two make a square (q words given twice) that ends where the
run of period q ends; moved to the left as far as it goes, it gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm import arrow_text

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Pairs of suffixes tried at a time, which bounds memory.
_PAIRS = 1 << 20
_RUNS = "array<struct<start:int,length:int,period:int>>"


def _dense(values: np.ndarray) -> np.ndarray:
    """Ranks from 1 in the order of the values."""
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), np.int32)
    new[1:] = values[order][1:] != values[order][:-1]
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(new)
    return ranks


def _names(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: the rank of the 2^k words from each position on, until all ranks differ.

    A shorter rest comes before all that go on; 0 stands for nothing.
    """
    levels = [_dense(words)]
    while levels[-1].max(initial=0) < len(words):
        width = 1 << (len(levels) - 1)
        after = np.zeros(len(words), np.int64)
        after[:-width] = levels[-1][width:]
        levels.append(_dense((levels[-1].astype(np.int64) << 32) | after))
    return levels


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from positions a and b on are equal; with `back`, how many before them."""
    size = len(levels[0])
    found = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        width = 1 << k
        if back:
            x, y = a - found - width, b - found - width
            inside = np.minimum(x, y) >= 0
        else:
            x, y = a + found, b + found
            inside = np.maximum(x, y) < size
        equal = np.zeros(len(a), bool)
        equal[inside] = levels[k][x[inside]] == levels[k][y[inside]]
        found[equal] += width
    return found


def _nearest_less(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the nearest place before with a smaller value, and the nearest after with one no larger."""
    minima = [lcp]
    while 2 << (len(minima) - 1) <= len(lcp):
        width = 1 << (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-width], minima[-1][width:]))
    before, after = np.arange(len(lcp)), np.arange(len(lcp))
    for k in range(len(minima) - 1, -1, -1):
        width = 1 << k
        start = before - width
        step = start >= 0
        step[step] = minima[k][start[step]] >= lcp[step]
        before[step] -= width
        start = after + 1
        step = start + width <= len(lcp)
        step[step] = minima[k][start[step]] > lcp[step]
        after[step] += width
    return before - 1, after + 1


def runs(words: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Runs of an integer sequence as rows of start, length and period, by start and period.

    Only runs of `least` words or more that hold their period `repeats` times or more; `repeats` is 2 at least.
    """
    if len(words) < max(least, 2):
        return np.zeros((0, 3), np.int64)
    levels = _names(words)
    place = levels[-1].astype(np.int64) - 1
    suffixes = np.empty(len(words), np.int64)
    suffixes[place] = np.arange(len(words))
    lcp = np.append(-1, _common(levels, suffixes[:-1], suffixes[1:]))  # lcp[j]: suffixes j - 1 and j
    left, right = _nearest_less(lcp)
    # Suffixes left..j-1 and j..right-1 are the two sides of place j: they agree on lcp[j] words and no more.
    at = np.flatnonzero((lcp > 0) & (lcp <= len(words) // repeats))
    small_left = at - left[at] <= right[at] - at
    first, last = np.where(small_left, left[at], at), np.where(small_left, at, right[at])
    other_first, other_last = np.where(small_left, at, left[at]), np.where(small_left, right[at], at)
    ends = np.cumsum(last - first)
    found, done = [np.zeros((0, 3), np.int64)], 0
    while done < len(at):
        base = ends[done - 1] if done else 0
        upto = max(done + 1, int(np.searchsorted(ends, base + _PAIRS, "right")))
        some = slice(done, upto)
        sizes = (last - first)[some]
        which = np.repeat(np.arange(done, upto), sizes)
        suffix = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[which]]
        period = lcp[at[which]]
        for start, partner in ((suffix, suffix + period), (suffix - period, suffix - period)):
            inside = (partner >= 0) & (partner < len(words))
            where = place[partner[inside]]
            square = np.zeros(len(which), bool)
            square[inside] = (where >= other_first[which[inside]]) & (where < other_last[which[inside]])
            begin, q = start[square], period[square]
            moved = _common(levels, begin, begin + q, back=True)
            found.append(np.stack([begin - moved, moved + 2 * q, q], axis=1))
        done = upto
    all_runs = np.concatenate(found)
    all_runs = all_runs[all_runs[:, 1] >= np.maximum(least, repeats * all_runs[:, 2])]
    # Periods that are multiples of the smallest one give the same stretch again.
    all_runs = all_runs[np.lexsort((all_runs[:, 2], all_runs[:, 1], all_runs[:, 0]))]
    new = np.ones(len(all_runs), bool)
    new[1:] = (all_runs[1:, :2] != all_runs[:-1, :2]).any(axis=1)
    all_runs = all_runs[new]
    return all_runs[np.lexsort((all_runs[:, 2], all_runs[:, 0]))]


def _may_repeat(found: arrow_text.Words, least: int, repeats: int) -> np.ndarray:
    """Rows in which some n words occur twice, n being what any run has in common with itself one period on."""
    n = max(1, -(-least * (repeats - 1) // repeats))
    grams = arrow_text.ngram_hashes(found.hash, n)
    row = np.repeat(np.arange(len(found.counts)), found.counts)
    whole = row[: len(grams)] == row[n - 1 :]
    row = row[: len(grams)][whole]
    grams = np.sort(arrow_text.mix(grams[whole] + row.astype(np.uint64)) & ~np.uint64(0xFFFF) | (row.astype(np.uint64) & np.uint64(0xFFFF)))
    return np.unique((grams[1:][grams[1:] == grams[:-1]] & np.uint64(0xFFFF)).astype(np.int64))


def _collapse(least: int, repeats: int):
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in arrow_text.slices(batch, "text"):
                for part in (some.slice(i, 1 << 16) for i in range(0, len(some), 1 << 16)):
                    found = arrow_text.words(*arrow_text.utf8(part.column("text")))
                    texts = [b" ".join(t.encode().split()) if t else b"" for t in part.column("text").to_pylist()]
                    listed = [[] for _ in texts]
                    for row in _may_repeat(found, least, repeats).tolist():
                        mine = runs(found.hash[found.row[row] : found.row[row + 1]], least, repeats)
                        keep = np.zeros(found.row[row + 1] - found.row[row] + 1, np.int64)
                        np.add.at(keep, mine[:, 0] + mine[:, 2], 1)
                        np.add.at(keep, mine[:, 0] + mine[:, 1], -1)
                        if len(mine):
                            words = texts[row].split(b" ")
                            texts[row] = b" ".join([words[i] for i in np.flatnonzero(np.cumsum(keep[:-1]) == 0)])
                            listed[row] = [dict(zip(("start", "length", "period"), r, strict=True)) for r in mine.tolist()]
                    kind = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "length", "period")]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key"), pa.array(found.counts, pa.int64()), pa.array(listed, kind), pa.array([t.decode() for t in texts], pa.string())],
                        ["key", "n_words", "runs", "collapsed"],
                    )

    return collapsed


def periodic_runs(documents: DataFrame, key: str, text: str, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Every document with its runs, and its words without what a run repeats.

    Returns `key`, `n_words`, `runs` (`start` in words, `length` and `period`, by start and period) and
    `collapsed`: the words that no run holds after its first period, joined by one space. A null text has
    no words. Documents are taken one by one, whole, with some 4 bytes of memory a word for each doubling
    of their longest repeated stretch.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key").schema.add("n_words", "long")
    return rows.mapInArrow(_collapse(least, repeats), f"{schema['key'].name} {schema['key'].dataType.simpleString()}, n_words long, runs {_RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Columns of :func:`periodic_runs` with the run that repeats most, and digests of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(line, "\n"), F.lit("\n"))).otherwise(F.lit(""))

    def by_repeats(a, b):
        # Runs come by start and period; the sort keeps that order among equals by asking for it.
        more = a["length"].cast("long") * b["period"] - b["length"].cast("long") * a["period"]
        tie = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.when(more > 0, -1).when(more < 0, 1).otherwise(F.signum(tie).cast("int"))

    top = F.try_element_at(F.array_sort("runs", by_repeats), F.lit(1))
    return found.withColumn("top", F.when(F.size("runs") > 0, top)).select(
        "key", F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"top.{c}").cast("long").alias(c) for c in ("start", "length", "period")],
        F.expr("1000L * top.length div top.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
