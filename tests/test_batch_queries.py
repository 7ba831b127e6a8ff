"""Single-step and trace queries against rows made in plain Python from the raw tables."""

import collections
import json
import os

import duckdb
import pytest

from helpers import FIELDS, stdlib_decode, stdlib_decode_correlated
from topicflow.plans import correlation, purchases, text


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _records(folder, table):
    """Key, value and time of every record, by topic, partition and offset."""
    path = os.path.join(folder, f"{table}.parquet")
    rows = duckdb.sql(f'SELECT DISTINCT topic, partition, "offset", decode(key), value, epoch_ms(timestamp) FROM \'{path}\'').fetchall()
    return {tuple(r[:3]): r[3:] for r in rows}


@pytest.fixture(scope="module")
def ok(folder):
    """Key and decoded fields of every ok purchase of the purchase log."""
    found = {i: (key, stdlib_decode(value)) for i, (key, value, _) in _records(folder, "purchase_log").items()}
    return {i: (key, fields) for i, (key, (status, fields)) in found.items() if status == "ok"}


def _by_id(frame):
    rows = frame.collect()
    out = {(r.topic, r.partition, r.offset): r for r in rows}
    assert len(out) == len(rows)
    return out


def _fields(row):
    return tuple(row[f] for f in FIELDS)


def test_normalized_values(spark, folder, ok):
    got = {i: (r.key, *_fields(r)) for i, r in _by_id(purchases.normalize_purchase_values(spark, folder)).items()}
    want = {i: (key, f["id"], f["name"].upper(), f["price"], None, f["timestamp"]) for i, (key, f) in ok.items() if f["name"] is not None}
    assert got == want


def test_keys_by_id(spark, folder, ok):
    got = {i: (r.previous_key, r.key, *_fields(r)) for i, r in _by_id(purchases.select_key_by_id_all(spark, folder)).items()}
    assert got == {i: (key, f["id"], *[f[n] for n in FIELDS]) for i, (key, f) in ok.items()}


def test_branches(spark, folder, ok):
    got = {i: (r.price, r.branch) for i, r in _by_id(purchases.branch_by_price_all(spark, folder)).items()}
    assert got == {i: (f["price"], "below" if f["price"] < 50 else "above" if f["price"] > 50 else None) for i, (_, f) in ok.items()}


def test_upper_cased_texts(spark, folder):
    got = {(r.partition, r.offset): (r.key, r.value) for r in text.upper_case_values(spark, folder).collect()}
    want = {i[1:]: (key, value.decode().upper()) for i, (key, value, _) in _records(folder, "text_log").items() if value is not None}
    assert got == want


def test_text_trace(spark, folder):
    want = collections.Counter()
    for (_, p, o), (key, value, _) in _records(folder, "text_log").items():
        if value is not None:
            shown = "null" if key is None else key
            want["input-data", p, o, f"[input-data]: {shown}, {value.decode()}"] += 1
            if b"important" in value:
                want["output-data", p, o, f"[output-data]: {shown}, {value.decode().upper()}"] += 1
    assert collections.Counter(tuple(r) for r in text.trace_text_lines(spark, folder).collect()) == want


def test_rekey_trace_has_a_line_for_each_record_in_and_out(spark, folder, ok):
    rows = purchases.trace_rekey_lines(spark, folder).collect()
    mine = {i[1:]: (key, f) for i, (key, f) in ok.items() if i[0] == "json-select-key-topic"}
    want = {("input-data", *i): f"[input-data]: {key or 'null'}, Purchase(id={f['id'] or 'null'}, name={f['name'] or 'null'}, " for i, (key, f) in mine.items()}
    want |= {("output-data-with-key", *i): f"[output-data-with-key]: {f['id'] or 'null'}, Purchase(id={f['id'] or 'null'}, name={f['name'].upper()}, "
             for i, (_, f) in mine.items() if f["name"] is not None}
    got = {(r.label, r.partition, r.offset): r.line for r in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    assert not [i for i, line in got.items() if not line.startswith(want[i])]


def test_correlation_records_read_back(spark, folder):
    records = _records(folder, "correlated_log")
    got = _by_id(correlation.decode_correlated_log(spark, folder))
    assert set(got) == set(records)
    flat = {}
    for i, (key, value, _) in records.items():
        status, fields = stdlib_decode_correlated(value)
        assert (got[i].status, got[i].key) == (status, key)
        if fields:
            purchases_ = [None if p is None else _fields(p) for p in got[i].purchases]
            assert purchases_ == [p and tuple(p[f] for f in FIELDS) for p in fields["purchases"]]
            assert (got[i].firstPurchaseDateTime, got[i].totalPrice) == (fields["firstPurchaseDateTime"], fields["totalPrice"])
            flat |= {(*i[1:], n): (key, *[p[f] for f in FIELDS]) for n, p in enumerate(fields["purchases"]) if p}
    rows = correlation.unnest_correlated_purchases(spark, folder).collect()
    assert {(r.partition, r.offset, r.position): (r.key, *_fields(r)) for r in rows} == flat and len(rows) == len(flat)


def test_correlation_trace_and_json_belong_to_the_pairs(spark, folder):
    ids = correlation.PAIR_ID
    pairs = {tuple(r[c] for c in ids): r for r in correlation.correlate_purchases(spark, folder).collect()}
    lines = {tuple(r[c] for c in ids): r.line for r in correlation.trace_joined_data(spark, folder).collect()}
    values = {tuple(r[c] for c in ids): json.loads(r.value) for r in correlation.encode_correlated_json(spark, folder).collect()}
    assert set(lines) == set(pairs) == set(values) and pairs
    for i, r in pairs.items():
        assert lines[i].startswith(f"[joined-data]: {r.key}, CorrelatePurchase(firstPurchaseDateTime={r.firstPurchaseDateTime}, ")
        assert values[i]["totalPrice"] == r.totalPrice == r.purchases[0].price + r.purchases[1].price
        assert [p.get("id") for p in values[i]["purchases"]] == [p.id for p in r.purchases]


def test_rules_as_records(spark, folder):
    rules = {str(r.rule_id): r.asDict() for r in spark.read.parquet(os.path.join(folder, "route_rules.parquet")).collect()}
    got = {r.key: json.loads(r.value) for r in purchases.publish_rules_table(spark, folder).collect()}
    assert got == {k: {n: v for n, v in r.items() if n != "rule_id" and v is not None} for k, r in rules.items()}
