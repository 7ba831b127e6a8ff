import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import BASE_MS, records
from topicflow.operators.quality import QUARANTINE
from topicflow.operators.records import (
    branch,
    branch_by_price,
    price_order_key,
    route_by_rules,
    route_by_rules_at_scale,
    rule_blocks,
    select_key_by_id,
)
from topicflow.plans import text as txt


def test_text_job_filter_and_upper(spark):
    rows = [
        (0, 1, "k1", "unimportant", BASE_MS),
        (0, 2, "k2", "straße important", BASE_MS),
        (0, 3, "k3", "Important", BASE_MS),
        (0, 4, "k4", "IMPORTANT", BASE_MS),
        (0, 5, None, "", BASE_MS),
        (0, 6, None, "importantly ﬁ ı ς\ttab", BASE_MS),
        (0, 7, "k7", "ｉｍｐｏｒｔａｎｔ im portant", BASE_MS),
        (0, 2, "k2", "straße important", BASE_MS),  # a re-read copy
        (1, 2, "k2", "straße important", BASE_MS + 5),  # a retry: new offset
    ]
    out = txt.important_text_records(records(spark, rows), on_error=QUARANTINE)
    got = sorted((r.partition, r.offset, r.key, r.value) for r in txt.distinct_records(out).collect())
    assert got == [
        (0, 1, "k1", "UNIMPORTANT"),
        (0, 2, "k2", "STRASSE IMPORTANT"),
        (0, 6, None, "IMPORTANTLY FI I Σ\tTAB"),
        (1, 2, "k2", "STRASSE IMPORTANT"),
    ]


def test_text_job_null_value_fails_or_is_quarantined(spark):
    rows = [(0, 1, "k", "important", BASE_MS), (3, 9, "kk", None, BASE_MS)]
    df = records(spark, rows, topic="string-topic")
    with pytest.raises(PySparkException, match="string-topic"):
        txt.important_text_records(df).collect()
    q = txt.text_quarantine(df).collect()
    assert [(r.partition, r.offset, r.status, r.payload) for r in q] == [(3, 9, "null_value", None)]
    assert txt.important_text_records(df, on_error=QUARANTINE).count() == 1


def test_branch_at_threshold(spark):
    prices = [-1.0, 49.999, 0.0, -0.0, 50.0, 50.001, float("nan"), 5.0e1, 1e300]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "i int, price double")
    got = {r.i: r.branch for r in branch_by_price(df).collect()}
    assert [got[i] for i in range(len(prices))] == ["below", "below", "below", "below", None, "above", None, None, "above"]


def test_branch_first_match_wins(spark):
    df = spark.createDataFrame([(5.0,), (15.0,), (None,)], "price double")
    out = branch(df, [("a", F.col("price") > 1), ("b", F.col("price") > 10)]).collect()
    assert [r.branch for r in out] == ["a", "a", None]


def test_select_key_by_id_overwrites(spark):
    df = spark.createDataFrame([("old", "x"), (None, None), ("old", "x")], "key string, id string")
    out = select_key_by_id(df, keep_previous="previous_key").collect()
    assert [(r.previous_key, r.key) for r in out] == [("old", "x"), (None, None), ("old", "x")]


RULES = [
    dict(rule_id=1, rule_set="s", source_topic="t", rule_order=2, target_topic="b", lower=0.0, lower_inclusive=True,
         upper=100.0, upper_inclusive=True),
    dict(rule_id=2, rule_set="s", source_topic="t", rule_order=1, target_topic="a", lower=None, lower_inclusive=False,
         upper=10.0, upper_inclusive=False),
    dict(rule_id=3, rule_set="u", source_topic="t", rule_order=1, target_topic="c", lower=50.0, lower_inclusive=False,
         upper=None, upper_inclusive=False),
    dict(rule_id=4, rule_set="v", source_topic="other", rule_order=1, target_topic="d", lower=None, lower_inclusive=False,
         upper=None, upper_inclusive=False),
]


def test_route_by_rules_first_match_per_set(spark):
    rows = [("t", 1, -0.0), ("t", 2, 10.0), ("t", 3, 100.0), ("t", 4, 100.5), ("t", 5, 50.0), ("other", 6, 1.0)]
    df = spark.createDataFrame(rows, "topic string, offset int, price double")
    got = sorted((r.rule_set, r.offset, r.rule_id, r.target_topic) for r in route_by_rules(df, RULES).collect())
    assert got == [
        ("s", 1, 2, "a"),
        ("s", 2, 1, "b"),
        ("s", 3, 1, "b"),
        ("s", 5, 1, "b"),
        ("u", 3, 3, "c"),
        ("u", 4, 3, "c"),
        ("v", 6, 4, "d"),
    ]


def _brute_route(rows, rules):
    """Plain-Python routing: per rule set, the first rule by (order, id) whose bounds hold the price."""
    def holds(p, r):
        if p is None or p != p:
            return False
        lo, hi = r["lower"], r["upper"]
        if lo is not None and not ((p >= lo) if r["lower_inclusive"] else (p > lo)):
            return False
        if hi is not None and not ((p <= hi) if r["upper_inclusive"] else (p < hi)):
            return False
        return True

    out = []
    for t, off, p in rows:
        for s in sorted({r["rule_set"] for r in rules}):
            cands = sorted((r["rule_order"], r["rule_id"], r["target_topic"]) for r in rules
                           if r["rule_set"] == s and r["source_topic"] == t and holds(p, r))
            if cands:
                out.append((s, off, cands[0][1], cands[0][2]))
    return sorted(out)


RULE_COLUMNS = ("rule_id bigint, rule_set string, source_topic string, rule_order int, target_topic string, "
                "lower double, lower_inclusive boolean, upper double, upper_inclusive boolean")


def _rules_frame(spark, rules):
    keys = [c.split()[0] for c in RULE_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(r[k] for k in keys) for r in rules], RULE_COLUMNS)


def test_route_by_rules_at_scale_matches_expressions(spark):
    rows = [("t", 1, -0.0), ("t", 2, 10.0), ("t", 3, 100.0), ("t", 4, 100.5), ("t", 5, 50.0), ("other", 6, 1.0),
            ("t", 7, None), ("t", 8, float("nan")), ("t", 9, float("-inf")), ("other", 10, float("inf"))]
    df = spark.createDataFrame(rows, "topic string, offset int, price double")
    got = sorted((r.rule_set, r.offset, r.rule_id, r.target_topic)
                 for r in route_by_rules_at_scale(df, _rules_frame(spark, RULES)).collect())
    assert got == sorted((r.rule_set, r.offset, r.rule_id, r.target_topic) for r in route_by_rules(df, RULES).collect())
    assert got == _brute_route(rows, RULES)


def test_route_by_rules_at_scale_random_rules(spark):
    rng = random.Random(7)
    edges = [None, -1e300, -50.0, -0.0, 0.0, 0.5, 10.0, 49.99, 50.0, 50.01, 1e6, float("inf"), float("-inf")]
    rules = []
    for i in range(60):
        lo, hi = rng.choice(edges), rng.choice(edges)
        rules.append(dict(rule_id=i, rule_set=rng.choice("xyz"), source_topic=rng.choice(["t", "u"]),
                          rule_order=rng.randint(0, 5), target_topic=f"out-{i}", lower=lo,
                          lower_inclusive=rng.random() < 0.5, upper=hi, upper_inclusive=rng.random() < 0.5))
    prices = [e for e in edges if e is not None] + [None, float("nan"), 5e-324, -5e-324, 1.7976931348623157e308]
    prices += [round(rng.uniform(-100, 100), 2) for _ in range(80)]
    rows = [(rng.choice(["t", "u", "w"]), i, p) for i, p in enumerate(prices)]
    rows += [(t, off + 1000, p) for t, off, p in rows[:20]]  # repeated prices on other offsets
    df = spark.createDataFrame(rows, "topic string, offset int, price double")
    got = sorted((r.rule_set, r.offset, r.rule_id, r.target_topic)
                 for r in route_by_rules_at_scale(df, _rules_frame(spark, rules)).collect())
    assert got == _brute_route(rows, rules)
    assert got == sorted((r.rule_set, r.offset, r.rule_id, r.target_topic) for r in route_by_rules(df, rules).collect())


def test_rule_blocks_cover_each_key_once(spark):
    rules = [dict(rule_id=1, rule_set="s", source_topic="t", rule_order=1, target_topic="a", lower=lo,
                  lower_inclusive=li, upper=hi, upper_inclusive=ui)
             for lo, li, hi, ui in [(None, False, None, False), (-3.5, True, 7.25, False), (0.0, False, 0.0, True),
                                    (1.0, True, 1.0, True), (float("inf"), True, None, False)]]
    frame = _rules_frame(spark, rules)
    blocks = rule_blocks(frame.withColumn("rule_id", F.monotonically_increasing_id())).collect()
    per_rule = {}
    for b in blocks:
        per_rule.setdefault(b.rule_id, []).append((b.level, b.block))
    assert all(len(v) <= 126 for v in per_rule.values())
    # Blocks of one rule never overlap: no block is an ancestor of another.
    for v in per_rule.values():
        s = set(v)
        for lvl, blk in v:
            assert not any((lvl + d, blk >> d) in s for d in range(1, 64 - lvl))


def test_price_order_key_orders_like_spark(spark):
    rng = random.Random(11)
    values = [0.0, -0.0, 5e-324, -5e-324, 2.2250738585072014e-308, -2.2250738585072014e-308, 1.0, -1.0,
              1.7976931348623157e308, -1.7976931348623157e308, float("inf"), float("-inf"), float("nan"), 49.99, 50.0]
    values += [rng.uniform(-1e6, 1e6) for _ in range(200)] + [rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(200)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    rows = df.select("i", "x", price_order_key(F.col("x")).alias("k")).orderBy("x", "i").collect()
    keys = [r.k for r in rows]
    assert keys == sorted(keys)
    for a, b in zip(rows, rows[1:]):
        same = (a.x == b.x) or (a.x != a.x and b.x != b.x)
        assert (a.k == b.k) == same, (a.x, b.x, a.k, b.k)
