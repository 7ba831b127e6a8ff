"""Streams that feed each other, and totals that later batches update, over made-up purchases that come in pieces."""

import collections
import json
import random

from helpers import BASE_MS, envelope_rows
from topicflow.schemas import ENVELOPE_SCHEMA
from topicflow.sources.topics import read_topic
from topicflow.streaming import chain, sales
from topicflow.streaming.runner import run_to_end


def _append(spark, path, rows):
    spark.createDataFrame(envelope_rows(rows), ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _purchase(i, price=None, **fields):
    return json.dumps({"id": f"p{i}", "name": "straße", "price": i if price is None else price, "currency": "USD", "timestamp": i} | fields)


def test_chained_streams_pair_across_batches_and_restarts(spark, scratch_dir):
    left = [("input-topic-join-1", 0, i, f"k{i % 3}", _purchase(i), BASE_MS + 700 * i) for i in range(12)]
    right = [("input-topic-join-2", 1, i, f"k{i % 3}", _purchase(i), BASE_MS + 700 * i + 1100) for i in range(12)]
    left[4] = (*left[4][:4], _purchase(4, name=None), left[4][5])  # deliberately without a name
    right[5] = (*right[5][:4], _purchase(5).replace('"price": 5', '"price": 1e999'), right[5][5])  # deliberately infinite
    left[6] = (*left[6][:4], '{"broken', left[6][5])
    for part in (slice(0, 5), slice(3, 12)):  # the second piece brings some records again
        _append(spark, f"{scratch_dir}/left", left[part])
        _append(spark, f"{scratch_dir}/right", right[part][::-1])
        chain.run_chain(spark, f"{scratch_dir}/left", f"{scratch_dir}/right", f"{scratch_dir}/run")
    want = sorted(
        (a[3], a[2], b[2]) for a in left for b in right
        if a[3] == b[3] and abs(a[5] - b[5]) <= 1100 and a[2] not in (4, 6) and b[2] != 5
    )
    rows = chain.read_correlations(spark, f"{scratch_dir}/run/correlated").collect()
    assert sorted((r.key, r.firstPurchaseDateTime, r.secondPurchaseDateTime) for r in rows) == want and want
    assert {(p.name, p.currency) for r in rows for p in r.purchases} == {("STRASSE", "RUR")}
    written = read_topic(spark, f"{scratch_dir}/run/correlated").collect()
    assert len({(r.partition, r.offset) for r in written}) == len(written)
    rejected = spark.read.parquet(f"{scratch_dir}/run/normalized").where("status is not null").select("topic", "offset", "status").distinct()
    assert {tuple(r) for r in rejected.collect()} == {
        ("rejected-input-topic-join-1", 4, "null_name"), ("rejected-input-topic-join-1", 6, "malformed"), ("rejected-input-topic-join-2", 5, "bad_number")
    }


def test_hourly_sales_count_each_purchase_once_in_any_order(spark, scratch_dir):
    rng = random.Random(7)
    sent = [("json-topic", i % 2, i, rng.choice([None, "k", "K"]), _purchase(i, price=0.1 * i), BASE_MS + 600_000 * (i % 40)) for i in range(60)]
    sent.append(("json-topic", 0, 100, "k", '{"price":1e999}', BASE_MS))
    sent += [(t, p, o + 1000, *rest) for t, p, o, *rest in rng.sample(sent[:60], 20)]  # sent again
    sent += rng.sample(sent, 10)  # read again
    want = collections.defaultdict(set)
    for _, _, _, key, value, at in sent:
        if "1e999" not in value:
            want[at // 3_600_000].add((key, value, at))
    results = []
    for order in range(2):
        rng.shuffle(sent)
        folder = f"{scratch_dir}/{order}"
        for first in range(0, len(sent), 46):
            _append(spark, f"{folder}/in", sent[first : first + 23])
            _append(spark, f"{folder}/in", sent[first + 23 : first + 46])
            records = read_topic(spark, f"{folder}/in", streaming=True, max_files_per_trigger=1)
            run_to_end(sales.start_hourly_sales(records, f"{folder}/sales", f"{folder}/checkpoint"))
        rows = sales.read_hourly_sales(spark, f"{folder}/sales").collect()
        results.append({(r.hour, r.currency): (r.purchases, r.revenue) for r in rows})
    assert results[0] == results[1]
    assert sorted(n for n, _ in results[0].values()) == sorted(len(v) for v in want.values())
    total = sum(json.loads(value)["price"] for group in want.values() for _, value, _ in group)
    assert abs(sum(revenue for _, revenue in results[0].values()) - total) < 1e-6
