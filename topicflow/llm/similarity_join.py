"""Exact similarity join of documents on the Jaccard index of their word n-grams.

1. A document can only be linked if most of its n-grams occur elsewhere. Packets
   of documents send their n-grams to ranges of the hash space and get back how
   many of each document's were seen in another one.
2. The documents left are collapsed to one per set of n-grams. Their n-grams are
   ordered rare-first, and linked documents must share one within their prefixes
   and be of like length, so those lists bound where links can be.
3. Documents connected through such lists meet in tiles of bounded size. There
   they are joined on their prefixes; length, positional and suffix filters
   leave few pairs, and each is verified once, by the exact intersection. A tile
   returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.llm import arrow_text
from topicflow.llm.components import connected_components, small, stored

WORDS = 5
PERCENT = 80
PACKET_NGRAMS = 1 << 20
RANGE_BYTES = 24 << 20
TILE_DOCUMENTS = 1024
COPY_PARTS = 1000
#: About so many documents of a large group are compared with all others of it first.
HUBS = 64
#: Ranges of n-grams in which the suffix filter compares what two documents have left.
SUFFIX_RANGES = 16
_MESSAGE = "range long, packet long, ngrams binary, counts binary, docs binary"


def ngram_sets(part: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a text with fewer words has its whole sequence as one."""
    found = arrow_text.words(*arrow_text.utf8(part.column("text")), lower=True)
    hashes = arrow_text.ngram_hashes(found.hash, words)
    sets = []
    for first, last in zip(found.row[:-1].tolist(), found.row[1:].tolist(), strict=True):
        if last - first >= words:
            sets.append(np.unique(hashes[first : last - words + 1]))
        else:
            sets.append(arrow_text.ngram_hashes(found.hash[first:last], last - first) if last > first else np.zeros(0, np.uint64))
    return sets


def _ask(words: int, ranges: int):
    """Send each n-gram of a packet of documents once to its range; n-grams that several of them hold are known to be shared."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packet = TaskContext.get().partitionId() << 32
        docs: list[np.ndarray] = []
        sets: list[np.ndarray] = []
        held = 0

        def send() -> pa.RecordBatch:
            sizes = np.array([len(s) for s in sets], np.int64)
            ngram, where, count = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
            owner = np.repeat(np.arange(1, len(sets) + 1), sizes)
            shared = np.isin(np.concatenate(sets), ngram[count > 1], assume_unique=False)
            known = np.bincount(owner[shared], minlength=len(sets) + 1)
            owner = np.where(count > 1, 0, owner[where])  # no one needs an answer for a shared n-gram
            target = (ngram % np.uint64(ranges)).astype(np.int64)
            order = np.lexsort((owner, target))
            edge = np.searchsorted(target[order], np.arange(ranges + 1))
            codes = (ngram >> np.uint64(32)).astype("<u4")
            rows = [(-1 - packet % ranges, packet, sizes.astype("<u4").tobytes(), known.astype("<u4").tobytes(), np.concatenate(docs).astype("<i8").tobytes())]
            for r in range(ranges):
                mine = order[edge[r] : edge[r + 1]]
                if len(mine):
                    counts = np.bincount(owner[mine], minlength=len(sets) + 1).astype("<u4")
                    rows.append((r, packet, codes[mine].tobytes(), counts.tobytes(), None))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), *3 * [pa.binary()]), strict=True)],
                ["range", "packet", "ngrams", "counts", "docs"],
            )

        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                docs.append(part.column("doc").to_numpy())
                sets.extend(ngram_sets(part, words))
                held += sum(map(len, sets[-len(part) :]))
                if held >= PACKET_NGRAMS:
                    yield send()
                    packet, held = packet + 1, 0
                    docs.clear()
                    sets.clear()
        if sets:
            yield send()

    return asked


def _answer(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each packet, how many n-grams of each document in this range occur in another document.

    Ranges compare 32 bits besides the range, so a few n-grams too many may count as shared, never too few.
    """
    rows = [row for batch in batches for row in batch.to_pylist()]
    if key[0].as_py() < 0:
        yield pa.RecordBatch.from_pylist(rows, schema=_arrow_message())
        return
    codes = [np.frombuffer(row["ngrams"], "<u4") for row in rows]
    counts = [np.frombuffer(row["counts"], "<u4") for row in rows]
    every = np.concatenate(codes)
    several = np.concatenate([np.arange(len(c)) < n[0] for c, n in zip(codes, counts, strict=True)])
    ordered = np.sort(np.concatenate([every, every[several]]))
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    for row, code, count in zip(rows, codes, counts, strict=True):
        at = np.minimum(np.searchsorted(shared, code), max(0, len(shared) - 1))
        hit = shared[at] == code if len(shared) else np.zeros(len(code), bool)
        owner = np.repeat(np.arange(len(count)), count)
        known = np.bincount(owner[hit & (owner > 0)], minlength=len(count)).astype("<u4")
        yield pa.RecordBatch.from_pylist(
            [{"range": row["range"], "packet": row["packet"], "ngrams": None, "counts": known.tobytes(), "docs": None}], schema=_arrow_message()
        )


def _arrow_message() -> pa.Schema:
    return pa.schema([("range", pa.int64()), ("packet", pa.int64()), ("ngrams", pa.binary()), ("counts", pa.binary()), ("docs", pa.binary())])


def _sum_up(percent: int):
    def summed(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                known = known + np.frombuffer(row["counts"], "<u4").astype(np.int64)
                own = row if row["docs"] is not None else own
        sizes = np.frombuffer(own["ngrams"], "<u4").astype(np.int64)
        enough = (known[1:] >= -(-percent * sizes // 100)) & (sizes > 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(own["docs"], "<i8")), pa.array(sizes), pa.array(enough)], ["doc", "size", "likely"])

    return summed


def likely_documents(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's number of n-grams (`size`), and whether enough of them occur in another document for a link."""
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    asked = rows.mapInArrow(_ask(words, 1 + total // RANGE_BYTES), _MESSAGE)
    answers = asked.groupBy("range").applyInArrow(_answer, _MESSAGE)
    return answers.groupBy("packet").applyInArrow(_sum_up(percent), "doc long, size long, likely boolean")


def _sets(words: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                sets = ngram_sets(part, words)
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                prints = [(int(s.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(arrow_text.mix(s)))) for s in sets]
                prints = np.array(prints, np.uint64).reshape(-1, 2)
                ngrams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(arrow_text.as_long(np.concatenate(sets))))
                columns = [part.column("doc"), *(pa.array(arrow_text.as_long(np.ascontiguousarray(p))) for p in prints.T), ngrams]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "print_a", "print_b", "ngrams"])

    return listed


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Documents (`node`) that may be linked, directly or through others, with a common `component`."""
    each = sets.select("doc", F.size("ngrams").alias("size"), F.explode("ngrams").alias("ngram"))
    common = each.groupBy("ngram").agg(F.count("*").alias("uses")).filter("uses > 1")
    own = Window.partitionBy("doc")
    # N-grams of one document alone come first in every prefix and link nothing.
    lone = F.col("size") - F.count("*").over(own)
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    place = F.row_number().over(own.orderBy("uses", "ngram"))
    # Linked documents are in the same or in neighbouring classes of length.
    length = F.floor(F.log("size") / (1.0001 * math.log(100 / percent))) if percent < 100 else F.col("size")
    lists = stored(
        each.join(common, "ngram")
        .withColumn("keep", place + lone <= prefix)
        .filter("keep")
        .select("doc", "ngram", F.explode(F.array(length, length + 1)).alias("length")),
        "similar_groups",
    )
    first = lists.groupBy("ngram", "length").agg(F.min("doc").alias("b"), F.count("*").alias("members")).filter("members > 1")
    return connected_components(lists.join(first, ["ngram", "length"]).select(F.col("doc").alias("a"), "b").distinct())


class _Tile:
    """A join of the documents of one tile on their rarest n-grams, shorter documents first.

    N-grams are numbered rare-first, so two linked documents share one within
    their prefixes. What a pair shares there bounds what it can share in all:
    by the n-grams left after the last shared one (positional filter), and by
    those left in each of a few ranges of numbers (suffix filter).
    """

    def __init__(self, ngrams: pa.ListArray, percent: int):
        self.percent = percent
        self.sizes = np.diff(ngrams.offsets.to_numpy()).astype(np.int64)
        self.start = np.append(0, np.cumsum(self.sizes))
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        _, code, uses = np.unique(ngrams.flatten().to_numpy(), return_inverse=True, return_counts=True)
        number = np.empty(len(uses), np.int64)
        number[np.argsort(uses, kind="stable")] = np.arange(len(uses))
        self.ngram = number[code]
        self.ngram = self.ngram[np.lexsort((self.ngram, owner))]
        self.marked = np.zeros(len(uses), bool)

        place = np.arange(len(owner)) - self.start[owner]
        prefix = self.sizes + percent * -self.sizes // 100 + 1  # the size, less its least share in common, and one
        entry = np.flatnonzero(place < prefix[owner])
        self.prefix_start = np.searchsorted(entry, self.start)
        by_ngram = np.argsort(self.ngram[entry], kind="stable")
        listed = self.ngram[entry][by_ngram]
        self.holder, self.place = owner[entry][by_ngram], place[entry][by_ngram]
        # For each n-gram of a prefix: where its list begins, and how many earlier documents are on it.
        self.list_start, self.earlier = np.empty(len(entry), np.int64), np.empty(len(entry), np.int64)
        self.list_start[by_ngram] = np.searchsorted(listed, listed)
        self.earlier[by_ngram] = np.arange(len(entry)) - np.searchsorted(listed, listed)

        bounds = np.sort(self.ngram)[np.linspace(0, max(0, len(owner) - 1), SUFFIX_RANGES + 1).astype(np.int64)[1:-1]] if len(owner) else []
        below = [np.bincount(owner[self.ngram < b], minlength=len(self.sizes)) for b in bounds]
        self.cuts = np.stack([np.zeros_like(self.sizes), *below, self.sizes], axis=1)

    def candidates(self, x: int, allowed: np.ndarray) -> np.ndarray:
        """Documents before `x` among the `allowed` ones that no filter can tell from a linked one."""
        own = slice(self.prefix_start[x], self.prefix_start[x + 1])
        n = self.earlier[own]
        at = np.arange(n.sum()) + np.repeat(self.list_start[own] - np.cumsum(n) + n, n)
        holder = self.holder[at]
        common = np.bincount(holder, minlength=len(self.sizes))
        last = np.zeros(len(self.sizes), np.int64)
        last[holder] = np.arange(len(at))  # the last of equal ones stays
        found = np.flatnonzero((common > 0) & allowed & (100 * self.sizes >= self.percent * self.sizes[x]))
        i, j = np.repeat(np.arange(len(n)), n)[last[found]] + 1, self.place[at[last[found]]] + 1

        def enough(rest: np.ndarray) -> np.ndarray:
            return self.linked(x, found, common[found] + rest)

        near = enough(np.minimum(self.sizes[x] - i, self.sizes[found] - j))
        found, i, j = found[near], i[near], j[near]
        left = np.diff(np.maximum(self.cuts[x], i[:, None]), axis=1)
        right = np.diff(np.maximum(self.cuts[found], j[:, None]), axis=1)
        return found[enough(np.minimum(left, right).sum(axis=1))]

    def linked(self, x: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Whether `x` and each of the others are alike if they have so many n-grams in common."""
        return 100 * common >= self.percent * (self.sizes[x] + self.sizes[others] - common)

    def verified(self, x: int, others: np.ndarray) -> np.ndarray:
        """Those of the others that are linked with `x`, by the exact sizes of the intersections."""
        if not len(others):
            return others
        own = self.ngram[self.start[x] : self.start[x + 1]]
        self.marked[own] = True
        n = self.sizes[others]
        ends = np.cumsum(n)
        common = np.add.reduceat(self.marked[self.ngram[np.arange(ends[-1]) + np.repeat(self.start[others] - ends + n, n)]], ends - n, dtype=np.int64)
        self.marked[own] = False
        return others[self.linked(x, others, common)]


def _links(percent: int):
    """Spanning forest of the links within a tile, or between its two parts.

    A pair is verified once at most, and not at all if its documents are
    connected already (`known`) or have met in another tile (equal `met`).
    """

    def linked(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        across = key[1].as_py() != key[2].as_py()
        rows = pa.Table.from_batches(batches)
        rows = rows.take(pa.array(np.lexsort((rows.column("doc").to_numpy(), pc.list_value_length(rows.column("ngrams")).to_numpy()))))
        docs, part, met, known = (rows.column(c).to_numpy() for c in ("doc", "part", "met", "known"))
        tile = _Tile(rows.column("ngrams").combine_chunks(), percent)
        root = np.unique(known, return_inverse=True)[1]
        edges = []
        for x in range(1, len(docs)):
            allowed = (root != root[x]) & ((met != met[x]) | (met < 0))
            if across:
                allowed &= part != part[x]
            near = tile.candidates(x, allowed)
            # One document of each connected set first: its link makes the others needless.
            one = near[np.unique(root[near], return_index=True)[1]]
            for first in (True, False):
                others = one if first else np.setdiff1d(near, one)
                for y in tile.verified(x, others[root[others] != root[x]]):
                    if root[y] != root[x]:
                        edges.append((docs[x], docs[y]))
                        root[root == root[y]] = root[x]
        if edges:
            a, b = np.array(edges, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return linked


def _in_tiles(sets: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    tiles = sets.select("doc", "ngrams").join(small(placed), "doc").groupBy("tile", "low", "high")
    return stored(tiles.applyInArrow(_links(percent), "a long, b long"), "similar_groups")


def _first_tiles(groups: DataFrame) -> DataFrame:
    """Where each document of the groups is verified first.

    Small groups share tiles. A large one is dealt to several, and some of its
    documents, its hubs, go to all of them, so that near copies of each other
    become connected at a cost in proportion to their number.
    """
    bins = 1 + groups.count() // TILE_DOCUMENTS
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    parts = F.ceil(F.col("members") / TILE_DOCUMENTS).cast("int")
    hubs = F.ceil(F.col("members") / HUBS)
    return (
        groups.join(sizes, "component")
        .withColumn("large", parts > 1)
        .withColumn("home", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("hub", F.col("large") & (F.pmod(F.xxhash64("node", F.lit("hub")), hubs) == 0))
        .withColumn("low", F.explode(F.when(F.col("hub"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array("home"))))
        .select(
            F.col("node").alias("doc"), "component", "large", "home", "hub",
            F.when(F.col("large"), F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bins))).alias("tile"),
            "low", F.col("low").alias("high"), F.lit(0).alias("part"),
            F.when(F.col("hub") & (F.col("low") > 0), 0).otherwise(-1).alias("met"),  # hubs meet each other in the first tile
            F.col("node").alias("known"),
        )
    )


def _further_tiles(placed: DataFrame, connected: DataFrame) -> DataFrame:
    """Tiles for the pairs of large groups that have not met and are not connected yet.

    Documents of a group's largest connected set need no comparison with each
    other, only with the rest of the group.
    """
    known = connected.select(F.col("node").alias("doc"), F.col("component").alias("known"))
    left = placed.filter("large and not hub").select("doc", F.col("component").alias("tile"), F.col("home").alias("met")).join(known, "doc", "left")
    left = left.withColumn("known", F.coalesce("known", "doc"))
    sets = left.groupBy("tile", "known").agg(F.count("*").alias("n"))
    largest = sets.groupBy("tile").agg(F.max_by("known", F.struct("n", "known")).alias("largest"), F.max("n").alias("main"), F.sum("n").alias("n"))
    rest, main = F.ceil((F.col("n") - F.col("main")) / TILE_DOCUMENTS).cast("int"), F.ceil(F.col("main") / TILE_DOCUMENTS).cast("int")
    deal = F.xxhash64("doc", F.lit("further"))
    inside = F.col("known") == F.col("largest")
    return (
        left.join(largest.filter("n > main"), "tile")
        .withColumn("part", F.when(inside, rest + F.pmod(deal, main)).otherwise(F.pmod(deal, rest)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(inside, rest - 1).otherwise(rest + main - 1))))
        .select("doc", "tile", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "met", "known")
    )


def _verified_components(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """`node` and `component` of all documents with links, among groups that hold all links."""
    placed = stored(_first_tiles(groups), "similar_groups")
    links = _in_tiles(sets, placed.drop("component", "large", "home", "hub"), percent)
    connected = connected_components(links)
    further = _further_tiles(placed, connected)
    if further.isEmpty():
        return connected
    return connected_components(links.unionByName(_in_tiles(sets, further, percent)))


def similar_groups(documents: DataFrame, key: str, text: str, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by similar texts, directly or through others.

    Two texts are linked when 100 * intersection >= percent * union of their
    distinct word n-grams (A-Z as a-z). Returns `doc` (the integer key), `size`
    (its n-grams) and `component`, the smallest key of its group. Null and empty
    texts have no n-grams and no links; rows without a key are left out.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).filter("doc is not null")
    profile = stored(likely_documents(rows, words, percent), "similar_groups")
    likely = profile.filter("likely").select("doc").distinct()
    every = stored(rows.join(small(likely), "doc").mapInArrow(_sets(words), "doc long, print_a long, print_b long, ngrams array<long>"), "similar_groups")
    prints = ["print_a", "print_b"]
    # Copies of one text are dealt to many parts, so that no task gets all of them.
    copies = every.select("doc", *prints, F.pmod(F.xxhash64("doc"), F.lit(COPY_PARTS)).alias("copies"))
    parts = copies.groupBy(*prints, "copies").agg(F.min("doc").alias("first"))
    classes = parts.groupBy(*prints).agg(F.min("first").alias("first"))
    firsts = parts.drop("first").join(classes, prints)
    members = copies.join(firsts, [*prints, "copies"]).groupBy("doc").agg(F.min("first").alias("first"))
    first = classes.withColumnRenamed("first", "doc")
    sets = stored(every.join(small(first), ["doc", *prints], "left_semi").dropDuplicates(["doc", *prints]), "similar_groups")
    linked = _verified_components(sets, _candidate_groups(sets, percent), percent)
    known = members.join(linked, F.col("first") == F.col("node"), "left").select("doc", F.coalesce("component", "first").alias("component"))
    return profile.join(known, "doc", "left").select("doc", "size", F.coalesce("component", "doc").alias("component"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with at least nine tenths of their three-word n-grams in common."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    groups = similar_groups(documents, "doc_id", "text", words=3, percent=90)
    return groups.select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
