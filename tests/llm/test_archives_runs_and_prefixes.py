"""Periodic runs, web archives and shared beginnings against plain Python versions, on small made-up rows."""

import base64
import collections
import hashlib
import random
import struct

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from topicflow.llm import conversation_trie, periodic_runs, web_archives


def runs_of(words, least, repeats):
    """Runs by comparing the words with themselves one period on, for every period."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        equal = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + q >= max(least, repeats * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(600):
        size, letters, period = rng.randint(0, 60), rng.choice([1, 2, 3, 5]), rng.randint(1, 8)
        words = [rng.randrange(letters) for _ in range(size)]
        if size and rng.random() < 0.5:
            words = words[:5] + [words[i % period % size] for i in range(size)] + words[-5:]
        least, repeats = rng.choice([(24, 3), (4, 2), (6, 3), (2, 2)])
        assert [tuple(r) for r in periodic_runs.runs(np.array(words, np.int64), least, repeats).tolist()] == runs_of(words, least, repeats)


def test_texts_lose_what_their_runs_repeat(spark):
    """Null, empty and very long texts, runs that touch, repeated rows, and columns named like the operator's own."""
    menu, other = "home about contact ", "spam "
    texts = [None, "", " \t\n", "one", menu * 9, "x " + menu * 9 + other * 30 + "end", " ".join(map(str, range(60000))), menu * 20000, menu * 9]
    rows = [(i, t, "key", 7) for i, t in enumerate(texts)]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, key string, runs int").repartition(3), "doc_id", "text")
    digests = {r.key: r for r in periodic_runs.run_digests(found).collect()}
    for r in found.collect():
        words = (texts[r.key] or "").split()
        want = runs_of(words, 24, 3) if len(words) < 1000 else [(0, 60000, 3)] if r.key == 7 else []
        repeated = {i for s, n, q in want for i in range(s + q, s + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), want)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        d, top = digests[r.key], min(want, key=lambda x: (-x[1] / x[2], *x), default=None)
        assert (d.start, d.length, d.period) == (top or (None,) * 3) and d.n_runs == len(want)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in want).encode()).hexdigest()
        assert d.exponent_milli == (top and 1000 * top[1] // top[2])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(empty, "doc_id", "text")).count() == 0


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: null and empty ones, copies in a small and a large group, one longer than a read, odd addresses."""
    rows = [(i, f"http://a.example/{i}?q=ü x\r\ny", f"<p>page {i % 50}</p>" * (i % 7)) for i in range(300)]
    rows += [(1000, None, None), (1001, "", ""), (1002, "u", "é" * 200_000), (1003, "u", "\r\n\r\nWARC/1.1\r\n\r\n")]
    return spark.createDataFrame([(*r, "key") for r in rows], "page_id long, url string, html string, payload string").repartition(3)


@pytest.mark.parametrize("large_group", [1000, 5])
def test_archives_give_back_every_page(spark, pages, scratch_dir, monkeypatch, large_group):
    monkeypatch.setattr(web_archives, "LARGE_GROUP", large_group)
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 100_000)
    web_archives.write_archives(pages, f"{scratch_dir}/a", "page_id", "url", "html", least=1)
    got = {int(r.page_id): r for r in web_archives.read_archives(spark, f"{scratch_dir}/a").collect()}
    texts = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    original = {t: i for i, t in sorted(texts.items()) if t}
    assert set(got) == set(texts) and not any(r.problem for r in got.values())
    for i, text in texts.items():
        first = original.get(text, i)
        assert got[i].refers_to == (None if first == i else str(first))
        assert bytes(got[first].payload) == text and (got[i].payload is None) == (first != i)
        assert got[i].payload_bytes == len(text)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(text).digest()).decode()


def test_archives_of_no_pages(spark, pages, scratch_dir):
    web_archives.write_archives(pages.limit(0), f"{scratch_dir}/a", "page_id", "url", "html")
    assert web_archives.read_archives(spark, f"{scratch_dir}/a").count() == 0


def test_a_foreign_archive_with_a_compressed_dictionary():
    """As other writers make them: the dictionary is compressed, and frames follow each other directly."""
    records = [web_archives._record(str(i), "http://a.example/", f"<p>number {i} of many pages</p>".encode() * 9, None) for i in range(400)]
    known = zstandard.train_dictionary(4096, records, k=64, d=8)
    packed = zstandard.ZstdCompressor().compress(known.as_bytes())
    archive = struct.pack("<II", 0x184D2A5D, len(packed)) + packed
    archive += b"".join(zstandard.ZstdCompressor(dict_data=known).compress(r) for r in records)
    assert list(web_archives._frames(archive)) == records
    with pytest.raises(ValueError, match="ends within"):
        list(web_archives._frames(archive[:-5]))


def test_damaged_records_are_named():
    good = web_archives._record("1", None, b"<p>text</p>", None)
    assert web_archives.parse_record(good)["problem"] is None
    for damaged, problem in [
        (good[9:], "no WARC header"), (good.replace(b"WARC-Date", b"X-Date"), "no warc-date"), (good[:-1], "length"),
        (good.replace(b"text</p>", b"best</p>"), "digest"), (good.replace(b"\nContent-Length: 11", b"\nContent-Length: 12"), "length"),
    ]:
        assert problem in web_archives.parse_record(damaged)["problem"]


def tree_of(conversations):
    """Every beginning with its figures, from all beginnings of all conversations."""
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((len(node), min(members[node]), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1 << 20, 40])
def test_prefix_tree_equals_brute_force(spark, monkeypatch, shard_turns):
    """With conversations without turns, many equal ones, long ones, nulls, and more shards than one node fits in."""
    monkeypatch.setattr(conversation_trie, "WIDTH", 3)
    rng = random.Random(5)
    conversations = {c: tuple((rng.choice("ab"), "é" * rng.randint(0, 2)) for _ in range(rng.choice([0, 1, 2, 5, 9]))) for c in range(300)}
    conversations |= {c: (("a", "hot"),) * 4 for c in range(300, 420)}
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c in conversations if c % 2 or not conversations[c]] + [(None, 1, "a", "b", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(5)
    found = conversation_trie.prefix_tree(frame, "conv_id", "turn", "role", "text", shard_turns)
    assert sorted((tuple(r) for r in found.collect()), key=str) == tree_of(conversations)
    assert conversation_trie.prefix_tree(frame.filter("false"), "conv_id", "turn", "role", "text").count() == 0
    assert frame.filter(F.col("conv_id").isNull()).count() == 1
