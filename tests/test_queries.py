"""Queries over the sf0.01 tables: independent decoding, data laws, brute force and SQL."""

import collections
import json
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import FIELDS, stdlib_decode
from topicflow.plans import correlation, purchases, stops, text



@pytest.fixture(scope="module")
def raw_purchases(sf001):
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT DISTINCT topic, partition, \"offset\", value FROM '{os.path.join(sf001, 'purchase_log.parquet')}'"
    ).fetchall()
    return {(t, p, o): v for t, p, o, v in rows}


def test_decode_matches_stdlib_reader(spark, sf001, raw_purchases):
    got = {(r.topic, r.partition, r.offset): r for r in purchases.decode_purchase_log(spark, sf001).collect()}
    assert set(got) == set(raw_purchases)
    mismatches = []
    for k, raw in raw_purchases.items():
        status, fields = stdlib_decode(raw)
        r = got[k]
        if r.status != status:
            mismatches.append((k, raw, r.status, status))
            continue
        if fields:
            for f in FIELDS:
                a, b = r[f], fields[f]
                same = (a == b) or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
                if isinstance(a, float) and a == 0 and same:
                    same = math.copysign(1, a) == math.copysign(1, b)
                if not same:
                    mismatches.append((k, raw, f, a, b))
    assert not mismatches, mismatches[:5]


def test_quarantine_and_ok_partition_all_records(spark, sf001, raw_purchases):
    bad = {(r.topic, r.partition, r.offset) for r in purchases.quarantine_bad_purchases(spark, sf001).collect()}
    ok = {(r.topic, r.partition, r.offset) for r in purchases.decode_purchase_log(spark, sf001).where("status = 'ok'").collect()}
    assert not (bad & ok)
    assert bad | ok == set(raw_purchases)


def test_status_counts_match_stdlib_reader(spark, sf001, raw_purchases):
    want = collections.Counter((t, stdlib_decode(raw)[0]) for (t, _, _), raw in raw_purchases.items())
    got = {(r.topic, r.status): r.records for r in purchases.decode_purchases_metrics(spark, sf001).collect()}
    assert got == dict(want)


def test_correlation_quarantine_matches_stdlib_reader(spark, sf001):
    con = duckdb.connect()
    want = {}
    for table in ("left_purchases", "right_purchases"):
        rows = con.sql(
            f"SELECT DISTINCT topic, partition, \"offset\", value FROM '{os.path.join(sf001, table + '.parquet')}'"
        ).fetchall()
        for t, p, o, v in rows:
            status = stdlib_decode(v)[0]
            if status not in ("ok", "null_value"):
                want[(t, p, o)] = (status, v)
    got = {(r.topic, r.partition, r.offset): (r.status, r.payload)
           for r in correlation.correlate_purchases_quarantine(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (status, raw) in want.items():
        assert got[k][0] == status, (k, raw, got[k])
        try:
            text_value = raw.decode("utf-8")
        except UnicodeDecodeError:
            continue
        assert got[k][1] == text_value, (k, raw, got[k])


def test_encoded_json_decodes_back(spark, sf001):
    enc = purchases.encode_purchases_json(spark, sf001)
    dec = purchases.decode_purchase_log(spark, sf001).where("status = 'ok'")
    back = purchases.decoded_purchases(enc.withColumn("event_time", F.lit(None).cast("timestamp")))
    j = back.alias("b").join(dec.alias("d"), ["topic", "partition", "offset"])
    bad = j.where(
        "b.status <> 'ok' OR NOT (b.id <=> d.id) OR NOT (b.name <=> d.name) OR NOT (b.price <=> d.price) "
        "OR NOT (b.timestamp <=> d.timestamp) OR NOT (b.currency <=> coalesce(d.currency, 'RUR'))"
    )
    assert j.count() == dec.count() and bad.count() == 0


def test_price_routing_laws(spark, sf001):
    routed = purchases.price_routing(spark, sf001).collect()
    assert all((r.price < 50) == (r.target_topic == "output-less-50-topic") for r in routed)
    assert all(r.price != 50 for r in routed)
    ok = purchases.decode_purchase_log(spark, sf001).where("status = 'ok' AND topic = 'json-branch-topic'")
    at_50 = ok.where("price = 50").count()
    assert len(routed) + at_50 == ok.count()
    for r in routed[:50]:
        assert json.loads(r.value)["price"] == r.price


def test_rekey_and_normalize_laws(spark, sf001):
    rows = purchases.rekey_purchases(spark, sf001).collect()
    assert rows and all(r.key == r.id and r.currency is None and r.name == r.name.upper() for r in rows)
    assert all("currency" not in json.loads(r.value) for r in rows)
    keep = purchases.normalize_purchases_keep_currency(spark, sf001).collect()
    assert any(r.currency == "RUR" for r in keep) and any(r.currency is None for r in keep)


def _brute_pairs(left, right, w):
    by_key = collections.defaultdict(list)
    for r in right:
        by_key[r.key].append(r)
    out = set()
    for l in left:
        for r in by_key.get(l.key, []):
            gap = round((r.event_time - l.event_time).total_seconds() * 1000)
            if abs(gap) <= w:
                out.add((l.key, l.partition, l.offset, r.partition, r.offset, gap))
    return out


def test_interval_join_equals_brute_force(spark, sf001):
    left, right = correlation._sides(spark, sf001)
    expected = _brute_pairs(left.distinct().collect(), right.distinct().collect(), 1100)
    got = correlation.interval_join_purchases(spark, sf001).collect()
    assert len(got) == len(expected)
    assert {(r.key, r.left_partition, r.left_offset, r.right_partition, r.right_offset, r.gap_ms) for r in got} == expected


def test_correlation_records(spark, sf001):
    rows = correlation.correlate_purchases(spark, sf001).collect()
    assert rows
    for r in rows:
        l, rr = r.purchases
        assert r.totalPrice == l.price + rr.price
        assert (r.firstPurchaseDateTime, r.secondPurchaseDateTime) == (l.timestamp, rr.timestamp)
    enc = correlation.encode_correlated_json(spark, sf001).collect()
    assert len(enc) == len(rows)
    assert all(list(json.loads(e.value)) == ["firstPurchaseDateTime", "secondPurchaseDateTime", "totalPrice", "purchases"] for e in enc)


@pytest.mark.parametrize(
    "query, sql",
    [
        (text.read_text_topic, text.READ_TEXT_TOPIC_SQL),
        (text.filter_important, text.FILTER_IMPORTANT_SQL),
        (correlation.late_join_records, correlation.LATE_RECORDS_SQL),
    ],
)
def test_queries_equal_reference_sql(spark, sf001, query, sql):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(sf001, f)}'")
    expected = collections.Counter(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r)
                                   for r in con.sql(sql).fetchall())
    got = collections.Counter(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r)
                              for r in query(spark, sf001).collect())
    assert got == expected


def test_trace_lines_cover_inputs_and_outputs(spark, sf001):
    lines = purchases.trace_routing_lines(spark, sf001).collect()
    routed = purchases.price_routing(spark, sf001).count()
    labels = collections.Counter(r.label for r in lines)
    assert labels["output-less-50-data"] + labels["output-above-50-data"] == routed
    assert all(r.line.startswith(f"[{r.label}]: ") and ", Purchase(id=" in r.line for r in lines)


def test_fail_fast_report_names_first_bad_record(spark, sf001):
    report = stops.fail_fast_on_bad_record(spark, sf001).collect()
    jobs = {r.job for r in report}
    assert {"important_text", "normalize_purchases", "price_routing", "correlate_purchases"} <= jobs
    assert all(r.topic in r.error and r.status in r.error for r in report)
