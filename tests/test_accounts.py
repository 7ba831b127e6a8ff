"""Ledger, dead letters, reconciliation and job outputs, against rows computed in plain Python from the raw tables."""

import collections
import datetime as dt
import json
import math
import os

import duckdb
import pytest

from helpers import BASE_MS, envelope_rows, stdlib_decode, ts
from topicflow.plans import accounts
from topicflow.schemas import ENVELOPE_SCHEMA
from topicflow.sources.topics import append_records, read_envelope

JOBS = {"string-topic": "important_text", "json-topic": "normalize_purchases", "json-select-key-topic": "rekey_purchases",
        "json-branch-topic": "price_routing", "input-topic-join-1": "correlate_purchases", "input-topic-join-2": "correlate_purchases"}
PURCHASE_TOPICS = {"json-topic", "json-select-key-topic", "json-branch-topic"}


def _rows(folder):
    """Every delivered row of the four topic tables: topic, partition, offset, key, value, time in ms."""
    con = duckdb.connect()
    out = []
    for t in ("text_log", "purchase_log", "left_purchases", "right_purchases"):
        out += con.sql(f"SELECT topic, partition, \"offset\", key, value, epoch_ms(timestamp) FROM '{os.path.join(folder, t + '.parquet')}'").fetchall()
    return out


def _pairs(records):
    """Left and right ids within 1100 ms under one key, found by comparing within the key."""
    sides = collections.defaultdict(lambda: ([], []))
    for (topic, p, o), (key, value, at) in records.items():
        if topic.startswith("input-") and key is not None:
            status, f = stdlib_decode(value)
            if status == "ok":
                sides[key][topic.endswith("2")].append(((topic, p, o), at, f))
    return [(l, r) for ls, rs in sides.values() for l in ls for r in rs if abs(l[1] - r[1]) <= 1100], sides


@pytest.fixture(scope="module")
def cases(spark, sf001, tmp_path_factory):
    """The given tables, with a few records added whose numbers JSON cannot hold (made up for the test)."""
    folder = str(tmp_path_factory.mktemp("tables"))
    extra = {
        "purchase_log": [("json-topic", 0, 10**12, "a", '{"name":"x","price":1e999}', BASE_MS), ("json-branch-topic", 0, 10**12, None, '{"price":-1e999}', BASE_MS)],
        "left_purchases": [("input-topic-join-1", 0, 10**12, "big", '{"price":1e308}', BASE_MS), ("input-topic-join-1", 0, 10**12 + 1, "alone", '{"price":1e999}', BASE_MS)],
        "right_purchases": [("input-topic-join-2", 0, 10**12, "big", '{"price":1.7e308}', BASE_MS + 1100)],
        "text_log": [],
    }
    for table, rows in extra.items():
        given = spark.read.schema(ENVELOPE_SCHEMA).parquet(os.path.join(sf001, f"{table}.parquet"))
        given.unionByName(spark.createDataFrame(envelope_rows(rows), ENVELOPE_SCHEMA)).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
        (one,) = [f for f in os.listdir(f"{folder}/{table}.parquet") if f.endswith(".parquet")]
        os.makedirs(f"{folder}/files", exist_ok=True)
        os.link(f"{folder}/{table}.parquet/{one}", f"{folder}/files/{table}.parquet")
    rows = _rows(f"{folder}/files")
    return f"{folder}/files", rows, {r[:3]: r[3:] for r in rows}


@pytest.fixture(scope="module")
def verdicts(cases):
    """By job and record id: a defect, ``written`` or ``dropped``."""
    _, _, records = cases
    out = {}
    for (topic, p, o), (key, value, at) in records.items():
        if topic == "string-topic":
            v = "null_value" if value is None else "written" if b"important" in value else "dropped"
        else:
            status, f = stdlib_decode(value)
            v = status
            if topic.startswith("input-"):
                v = "dropped" if status in ("ok", "null_value") else status
            elif status == "ok":
                if topic != "json-branch-topic" and f["name"] is None:
                    v = "null_name"
                elif topic == "json-branch-topic" and f["price"] == 50:
                    v = "dropped"
                else:
                    v = "written" if math.isfinite(f["price"]) else "bad_number"
        out[topic, p, o] = v
    for (l, _, lf), (r, _, rf) in _pairs(records)[0]:
        for i in (l, r):
            if out[i] != "bad_number":
                out[i] = "written" if math.isfinite(lf["price"] + rf["price"]) else "bad_number"
    return out


def test_dead_letters(spark, cases, verdicts):
    folder, _, records = cases
    rows = accounts.dead_letters(spark, folder).collect()
    got = {(r.topic, r.partition, r.offset): (r.job, r.status, r.key and bytes(r.key), None if r.value is None else bytes(r.value)) for r in rows}
    assert len(rows) == len(got)
    want = {i: (JOBS[i[0]], v, *records[i][:2]) for i, v in verdicts.items() if v not in ("written", "dropped")}
    assert got == want
    assert collections.Counter(v[1] for v in want.values())["bad_number"] == 4


def test_reconciliation(spark, cases, verdicts):
    folder, rows, _ = cases
    want = collections.defaultdict(collections.Counter)
    for (topic, p, _), v in verdicts.items():
        want[JOBS[topic], topic, p][v if v in ("written", "dropped") else "bad"] += 1
    delivered = collections.Counter((JOBS[r[0]], r[0], r[1]) for r in rows)
    got = accounts.reconcile_jobs(spark, folder).collect()
    assert {(r.job, r.topic, r.partition) for r in got} == set(want)
    for r in got:
        w = want[r.job, r.topic, r.partition]
        assert (r.written, r.dropped, r.bad, r.records) == (w["written"], w["dropped"], w["bad"], sum(w.values()))
        assert r.records + r.repeats == delivered[r.job, r.topic, r.partition]


def test_published_outputs_read_back_as_topics(spark, cases, verdicts):
    folder, _, records = cases
    rows = accounts.publish_job_outputs(spark, folder).collect()
    assert len({(r.topic, r.partition, r.offset) for r in rows}) == len(rows)
    places = collections.defaultdict(set)
    for r in rows:
        if r.key is not None:
            places[r.topic, bytes(r.key)].add(r.partition)
    assert all(len(p) == 1 for p in places.values())
    want = collections.Counter()
    for i, v in verdicts.items():
        if v != "written" or i[0].startswith("input-"):
            continue
        key, value, at = records[i]
        topic = "output-topic"
        if i[0] == "string-topic":
            out = value.decode().upper()
        else:
            f = stdlib_decode(value)[1]
            if i[0] == "json-branch-topic":
                topic = "output-less-50-topic" if f["price"] < 50 else "output-above-50-topic"
            else:
                f = f | {"name": f["name"].upper(), "currency": None}
                key = key if i[0] == "json-topic" else (None if f["id"] is None else str(f["id"]).encode())
            out = json.dumps({k: v for k, v in f.items() if v is not None}, sort_keys=True)
        want[topic, key and bytes(key), out, at] += 1
    for (_, lt, lf), (_, rt, rf) in (p for p in _pairs(records)[0] if math.isfinite(p[0][2]["price"] + p[1][2]["price"])):
        want["output-topic-join", None, round(lf["price"] + rf["price"], 6), max(lt, rt)] += 1
    got = collections.Counter()
    for r in rows:
        value, key, at = bytes(r.value).decode(), r.key and bytes(r.key), round(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        if r.topic == "output-topic-join":
            key, value = None, round(json.loads(value)["totalPrice"], 6)
        elif value.startswith("{"):
            value = json.dumps(json.loads(value), sort_keys=True)
        got[r.topic, key, value, at] += 1
    assert got == want


def test_unmatched_purchases(spark, cases):
    folder, _, records = cases
    _, sides = _pairs(records)
    want = {}
    for ls, rs in sides.values():
        for name, own, other in (("left", ls, rs), ("right", rs, ls)):
            for i, at, f in own:
                gap = min((abs(at - t) for _, t, _ in other), default=None)
                if gap is None or gap > 1100:
                    want[name, *i[1:]] = gap
    for i, (key, value, _) in records.items():
        if i[0].startswith("input-") and key is None and stdlib_decode(value)[0] == "ok":
            want["right" if i[0].endswith("2") else "left", *i[1:]] = None
    rows = accounts.unmatched_purchases(spark, folder).collect()
    assert {(r.side, r.partition, r.offset): r.nearest_gap_ms for r in rows} == want and len(rows) == len(want)


def _ledger(records):
    groups = collections.defaultdict(list)
    for (topic, p, o), (key, value, at) in records.items():
        if topic != "string-topic":
            groups[topic, key, value, at].append((p, o))
    decoded = ((k, v, stdlib_decode(k[2])) for k, v in groups.items())
    return {(k[0], *min(v)): (len(v), k[3], f["price"], f["currency"]) for k, v, (status, f) in decoded if status == "ok"}


def test_appended_records_get_new_offsets_from_many_tasks(spark, scratch_dir):
    # Made-up records; one key holds most of them.
    rows = [("t", "hot" if i % 3 else None, f"v{i}", ts(BASE_MS + i)) for i in range(3000)]
    records = spark.createDataFrame(rows, "topic string, key string, value string, event_time timestamp").repartition(8)
    for _ in range(2):
        append_records(records, f"{scratch_dir}/log", partitions=2)
    got = read_envelope(spark, f"{scratch_dir}/log").collect()
    assert collections.Counter(bytes(r.value) for r in got) == {r[2].encode(): 2 for r in rows}
    by_partition = collections.defaultdict(list)
    for r in got:
        by_partition[r.partition].append(r.offset)
    assert all(sorted(o) == list(range(len(o))) for o in by_partition.values())
