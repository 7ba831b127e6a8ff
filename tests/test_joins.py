import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import BASE_MS, records
from topicflow.operators.joins import correlate, correlate_pair, interval_join
from topicflow.operators.lateness import late_records


def _brute(left, right, w):
    out = set()
    for lp, lo, lk, _, lt in left:
        for rp, ro, rk, _, rt in right:
            if lk is not None and lk == rk and abs(rt - lt) <= w:
                out.add((lk, lp, lo, rp, ro, rt - lt))
    return out


def _pairs(df):
    return {(r.l_key, r.l_partition, r.l_offset, r.r_partition, r.r_offset, r.gap_ms) for r in df.collect()}


def test_window_ends_and_null_keys(spark):
    left = [(0, 1, "a", "L1", BASE_MS), (0, 2, None, "L2", BASE_MS)]
    right = [(1, o, k, "R", BASE_MS + d) for o, (k, d) in enumerate(
        [("a", -1101), ("a", -1100), ("a", 0), ("a", 1100), ("a", 1101), ("b", 0), (None, 0), ("A", 0), ("a ", 0)])]
    for binned in (True, False):
        got = _pairs(interval_join(records(spark, left), records(spark, right), 1100, binned=binned))
        assert got == {("a", 0, 1, 1, 1, -1100), ("a", 0, 1, 1, 2, 0), ("a", 0, 1, 1, 3, 1100)}


@pytest.mark.parametrize("window", [0, 1, 1100, 3600_000])
def test_binned_join_equals_brute_force(spark, window):
    rng = random.Random(window)
    keys = ["hot"] * 6 + ["k1", "k2", "k3", None]
    left = [(rng.randrange(3), o, rng.choice(keys), "v", BASE_MS + rng.randrange(-5000, 5000)) for o in range(300)]
    right = [(rng.randrange(3), o, rng.choice(keys), "v", BASE_MS + rng.randrange(-5000, 5000)) for o in range(300)]
    # Re-read copies on both sides count once.
    got = _pairs(interval_join(records(spark, left + left[:20]), records(spark, right + right[-20:]), window))
    assert got == _brute(left, right, window)


def test_correlate_pair_fields(spark):
    from pyspark.sql import functions as F

    # The recorded correlation: one left record between two right ones, 1001 ms either side.
    left = records(spark, [(0, 1, "purchase", "x", 1726460808255)]).select(
        "*", F.lit("aded815d").alias("id"), F.lit("cola").alias("name"), F.lit(138.073235152939).alias("price"),
        F.lit("RUR").alias("currency"), F.lit(1726460808255).cast("bigint").alias("timestamp"))
    right = records(spark, [(0, 1, "purchase", "x", 1726460807254), (0, 2, "purchase", "x", 1726460809256)]).select(
        "*", F.when(F.col("offset") == 1, "95891918").otherwise("57331195").alias("id"), F.lit("Smartphone").alias("name"),
        F.when(F.col("offset") == 1, 135608.72701402463).otherwise(169082.51740936795).alias("price"),
        F.lit("RUR").alias("currency"), F.unix_millis("event_time").alias("timestamp"))
    rows = sorted(correlate(interval_join(left, right, 1100)).collect(), key=lambda r: r.r_offset)
    assert [(r.firstPurchaseDateTime, r.secondPurchaseDateTime, r.totalPrice) for r in rows] == [
        (1726460808255, 1726460807254, 135746.80024917756),
        (1726460808255, 1726460809256, 169220.59064452088),
    ]
    assert [p.id for p in rows[0].purchases] == ["aded815d", "95891918"]


def test_late_records_matches_running_max(spark):
    rng = random.Random(3)
    rows, expected = [], set()
    for p in range(3):
        seen = None
        for o in range(200):
            t = BASE_MS + o * 60_000 - (rng.choice([0, 0, 0, 25, 30, 72]) * 3600_000)
            if o == 57:
                t = BASE_MS + o * 60_000 - 24 * 3600_000  # exactly the allowance: not late
            rows.append((p, o * 10, None, None, t))
            if seen is not None and seen - t > 24 * 3600_000:
                expected.add((p, o * 10, seen - t))
            seen = t if seen is None else max(seen, t)
    df = records(spark, rows + rows[:15])
    for block_rows in (7, 1_000_000):
        got = {(r.partition, r.offset, r.lateness_ms) for r in late_records(df, block_rows=block_rows).collect()}
        assert got == expected


def test_correlate_pair_with_missing_sides(spark):
    purchase = "struct<id:string,name:string,price:double,currency:string,timestamp:bigint>"
    rows = [
        (("a", "x", 1.5, "RUR", 10), ("b", "y", 2.25, None, 20)),
        (("a", "x", -0.0, "RUR", 10), None),
        (None, ("b", "y", 7.0, "USD", 20)),
        (None, None),
    ]
    df = spark.createDataFrame(rows, f"l {purchase}, r {purchase}")
    got = [r.c for r in df.select(correlate_pair(F.col("l"), F.col("r")).alias("c")).collect()]
    assert [(c.firstPurchaseDateTime, c.secondPurchaseDateTime, c.totalPrice) for c in got] == [
        (10, 20, 3.75), (10, 0, -0.0), (0, 20, 7.0), (0, 0, 0.0)]
    assert math.copysign(1, got[1].totalPrice) == -1
    assert [[p.id for p in c.purchases] for c in got] == [["a", "b"], ["a"], ["b"], []]


def test_payload_times_near_the_last_timestamp_pair(spark, scratch_dir):
    from helpers import envelope_rows
    from topicflow.plans import correlation
    from topicflow.schemas import ENVELOPE_SCHEMA

    # Made-up purchases; the last time is beyond any timestamp.
    times = [9_100_000_000_000_000, 9_100_000_000_001_101, 9_007_199_254_740_993, 9_223_372_036_854_775_807]
    for table, topic in (("left", "input-topic-join-1"), ("right", "input-topic-join-2")):
        rows = [(topic, 0, i, "k", f'{{"timestamp":{t}}}', 0) for i, t in enumerate(times)]
        spark.createDataFrame(envelope_rows(rows), ENVELOPE_SCHEMA).write.parquet(f"{scratch_dir}/{table}_purchases.parquet")
    pairs = correlation.correlate_by_payload_time(spark, scratch_dir).select("left_offset", "right_offset").collect()
    assert sorted(tuple(p) for p in pairs) == [(0, 0), (1, 1), (2, 2)]
