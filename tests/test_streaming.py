import collections
import json
import os

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from helpers import BASE_MS, envelope_rows
from topicflow.operators.quality import QUARANTINE
from topicflow.plans import text as txt
from topicflow.schemas import ENVELOPE_SCHEMA
from topicflow.sources.topics import distinct_records, read_topic
from topicflow.streaming import jobs, runner
from topicflow.streaming.runner import read_sink, run_to_end, run_topic_stream

H = 3600_000


def _write_file(spark, folder, rows):
    spark.createDataFrame(envelope_rows(rows), ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _text_batches():
    b1 = [("string-topic", 0, 1, "a", "x important", BASE_MS), ("string-topic", 1, 1, "b", "nothing", BASE_MS)]
    b2 = [("string-topic", 0, 2, "c", "important ß", BASE_MS + 1), ("string-topic", 0, 1, "a", "x important", BASE_MS)]
    b3 = [("string-topic", 1, 2, None, "importantly", BASE_MS - 30 * H), ("string-topic", 0, 2, "c", "important ß", BASE_MS + 1)]
    b4 = [("string-topic", 1, 3, "d", "Important", BASE_MS), ("string-topic", 1, 4, "e", "unimportant", BASE_MS + 2)]
    return [b1, b2, b3, b4]


EXPECTED_TEXT = {(0, 1, "a", "X IMPORTANT"), (0, 2, "c", "IMPORTANT SS"), (1, 2, None, "IMPORTANTLY"), (1, 4, "e", "UNIMPORTANT")}


def _run_text(spark, src, run, on_error=QUARANTINE):
    sinks = {k: f"{run}/{k}" for k in ("output", "trace", "quarantine")}
    source = read_topic(spark, src, streaming=True, max_files_per_trigger=1)
    run_to_end(run_topic_stream(source, jobs.text_transform(on_error=on_error), sinks, f"{run}/checkpoint"))
    return read_sink(spark, sinks["output"])


def test_stream_copies_across_batches_count_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    for b in _text_batches():
        _write_file(spark, src, b)
    out = _run_text(spark, src, os.path.join(scratch_dir, "run"))
    got = [(r.partition, r.offset, r.key, r.value) for r in out.collect()]
    assert sorted(got, key=str) == sorted(EXPECTED_TEXT, key=str)
    # The same rows as the batch job over all files together.
    batch = distinct_records(txt.important_text_records(read_topic(spark, src), on_error=QUARANTINE))
    assert {(r.partition, r.offset, r.key, r.value) for r in batch.collect()} == EXPECTED_TEXT


def test_stream_restart_resumes_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    run = os.path.join(scratch_dir, "run")
    batches = _text_batches()
    for b in batches[:2]:
        _write_file(spark, src, b)
    _run_text(spark, src, run)
    for b in batches[2:]:
        _write_file(spark, src, b)
    out = _run_text(spark, src, run)
    got = [(r.partition, r.offset, r.key, r.value) for r in out.collect()]
    assert len(got) == len(EXPECTED_TEXT) and set(got) == EXPECTED_TEXT


def test_stream_fail_mode_stops_on_null_value(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _write_file(spark, src, [("string-topic", 0, 1, "a", None, BASE_MS)])
    with pytest.raises((StreamingQueryException, PySparkException)):
        _run_text(spark, src, os.path.join(scratch_dir, "run"), on_error="fail")


def _purchase(topic, p, o, key, t, pid):
    """A made-up purchase record for the test."""
    return (topic, p, o, key, '{"id":"%s","name":"n","price":1.0,"timestamp":%d}' % (pid, t), t)


def test_stream_join_late_data_and_expiry(spark, scratch_dir):
    """Five micro-batches with a 1100 ms window and a 24-hour allowance."""
    left_dir, right_dir = os.path.join(scratch_dir, "l"), os.path.join(scratch_dir, "r")
    L, R = "input-topic-join-1", "input-topic-join-2"
    batches = [
        ([("L1", "a", 0), ("L2", None, 0)],
         [("R1", "a", -1101), ("R2", "a", -1100), ("R3", "a", 0), ("R4", "a", 1100), ("R5", "a", 1101), ("R6", "b", 0), ("R7", None, 0)]),
        ([("L3", "z", H)], [("R8", "y", H)]),
        ([], [("R9", "a", 500)]),
        ([("L4", "z", 48 * H)], [("R10", "y", 48 * H)]),
        ([], [("R11", "a", 600)]),
    ]
    lo = ro = 0
    for lefts, rights in batches:
        lrows = [_purchase(L, 0, (lo := lo + 1), k, BASE_MS + d, pid) for pid, k, d in lefts]
        rrows = [_purchase(R, 0, (ro := ro + 1), k, BASE_MS + d, pid) for pid, k, d in rights]
        # An empty side still gets a file, so both sides advance one file per batch.
        _write_file(spark, left_dir, lrows or [(L, 1, lo + 1000, "none", None, BASE_MS + (48 * H if lo >= 4 else H))])
        _write_file(spark, right_dir, rrows)
    run = os.path.join(scratch_dir, "run")
    q = jobs.start_correlation_stream(spark, left_dir, right_dir, f"{run}/out", f"{run}/cp",
                                      on_error=QUARANTINE, max_files_per_trigger=1)
    run_to_end(q)
    out = read_sink(spark, f"{run}/out")
    pairs = {(p[0].id, p[1].id) for p in (r.purchases for r in out.collect())}
    # Pairs within the allowance must appear, across micro-batches; R11 arrives
    # after the watermark passed it, so its pair may or may not be emitted.
    assert {("L1", "R2"), ("L1", "R3"), ("L1", "R4"), ("L1", "R9")} <= pairs
    assert pairs <= {("L1", "R2"), ("L1", "R3"), ("L1", "R4"), ("L1", "R9"), ("L1", "R11")}
    assert out.count() == out.select("left_partition", "left_offset", "right_partition", "right_offset").distinct().count()


def test_batch_job_runners_write_outputs(spark, scratch_dir):
    from topicflow.plans import purchases as pur

    src = os.path.join(scratch_dir, "in")
    # Made-up purchases for the test; offset 4 is deliberately bad and offset 3 is re-read.
    rows = [
        ("json-branch-topic", 0, 1, None, '{"id":"a","name":"x","price":10}', BASE_MS),
        ("json-branch-topic", 0, 2, "k", '{"id":"b","name":"y","price":50.0}', BASE_MS),
        ("json-branch-topic", 0, 3, "k", '{"id":"c","price":5.0E2,"currency":null}', BASE_MS),
        ("json-branch-topic", 0, 4, "k", '{"id":"d","price":"abc"}', BASE_MS),
        ("json-branch-topic", 0, 3, "k", '{"id":"c","price":5.0E2,"currency":null}', BASE_MS),
    ]
    _write_file(spark, src, rows)
    out, quarantine, trace = (os.path.join(scratch_dir, n) for n in ("out", "q", "t"))
    pur.run_purchase_job(spark, src, out, job="route", on_error=QUARANTINE, quarantine_path=quarantine, trace_path=trace)
    routed = {(r.topic, json.loads(r.value)["id"]) for r in read_topic(spark, out).where("event_time is not null").collect()}
    assert routed == {("output-less-50-topic", "a"), ("output-above-50-topic", "c")}
    assert [(r.offset, r.status) for r in spark.read.parquet(quarantine).collect()] == [(4, "bad_type")]
    labels = collections.Counter(r.label for r in spark.read.parquet(trace).collect())
    assert labels == {"input-data": 3, "output-less-50-data": 1, "output-above-50-data": 1}
    with pytest.raises(PySparkException, match="json-branch-topic"):
        pur.run_purchase_job(spark, src, os.path.join(scratch_dir, "out2"), job="route")


def test_rule_routing_job_and_rules_publishing(spark, sf001, scratch_dir):
    from topicflow.plans import purchases as pur

    out = os.path.join(scratch_dir, "routed")
    pur.run_rule_routing_job(spark, os.path.join(sf001, "purchase_log.parquet"),
                             os.path.join(sf001, "route_rules.parquet"), out, on_error=QUARANTINE)
    written = collections.Counter(r.topic for r in read_topic(spark, out).collect())
    assert written == collections.Counter(r.target_topic for r in pur.route_by_rules_table(spark, sf001).collect())
    topic_dir = os.path.join(scratch_dir, "rules-topic")
    pur.publish_rules(spark, os.path.join(sf001, "route_rules.parquet"), topic_dir)
    pur.publish_rules(spark, os.path.join(sf001, "route_rules.parquet"), topic_dir)
    assert spark.read.parquet(topic_dir).count() == 2 * spark.read.parquet(os.path.join(sf001, "route_rules.parquet")).count()


def test_correlation_job_runner_writes_pairs_and_trace(spark, sf001, scratch_dir):
    from topicflow.plans import correlation as corr

    out, trace = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "trace")
    for _ in range(2):
        corr.run_correlation_job(spark, os.path.join(sf001, "left_purchases.parquet"),
                                 os.path.join(sf001, "right_purchases.parquet"), out,
                                 on_error=QUARANTINE, trace_path=trace)
    expected = corr.correlate_purchases(spark, sf001).count()
    assert spark.read.parquet(out).count() == 2 * expected
    assert spark.read.parquet(trace).count() == 2 * expected
    assert spark.read.parquet(trace).where("line NOT LIKE '[joined-data]: %'").count() == 0


def test_text_job_runner_outputs_and_fail_mode(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    for b in _text_batches():
        _write_file(spark, src, b)
    _write_file(spark, src, [("string-topic", 2, 1, "n", None, BASE_MS)])
    out, q, trace = (os.path.join(scratch_dir, n) for n in ("out", "q", "t"))
    txt.run_text_job(spark, src, out, on_error=QUARANTINE, quarantine_path=q, trace_path=trace)
    written = read_topic(spark, out, "output-topic").where("event_time is not null").collect()
    assert sorted((str(r.key), r.value) for r in written) == sorted((str(key), value) for _, _, key, value in EXPECTED_TEXT)
    assert {r.topic for r in spark.read.parquet(out).collect()} == {"output-topic"}
    assert [(r.partition, r.status) for r in spark.read.parquet(q).collect()] == [(2, "null_value")]
    labels = collections.Counter(r.label for r in spark.read.parquet(trace).collect())
    assert labels == {"input-data": 6, "output-data": 4}
    with pytest.raises(PySparkException, match="string-topic"):
        txt.run_text_job(spark, src, os.path.join(scratch_dir, "out2"))


def test_correlation_quarantine_stream(spark, sf001, scratch_dir):
    from topicflow.plans import correlation as corr
    from topicflow.plans import purchases as pur

    sink, cp = os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "cp")
    left, right = (os.path.join(sf001, f"{t}.parquet") for t in ("left_purchases", "right_purchases"))
    run_to_end(jobs.start_correlation_quarantine_stream(spark, left, right, sink, cp))
    got = {(r.topic, r.partition, r.offset, r.status) for r in read_sink(spark, sink).collect()}
    expected = set()
    for path in (left, right):
        bad = corr.join_quarantine(pur.decoded_purchases(read_topic(spark, path)))
        expected |= {(r.topic, r.partition, r.offset, r.status) for r in bad.collect()}
    assert got == expected and got
    assert not {s for *_, s in got} & {"ok", "null_value"}


def test_new_records_same_with_broadcast_or_shuffle(spark, monkeypatch):
    batch = spark.createDataFrame(
        [("a", 0, 5), ("a", 0, 6), ("a", 1, 1), ("b", 0, 9), ("c", 2, 0), ("a", 0, 6)],
        "topic string, partition int, offset long")
    marks = spark.createDataFrame([("a", 0, 5), ("b", 0, 9), ("a", 1, 0)], "topic string, partition int, high_offset long")
    want = [("a", 0, 6), ("a", 0, 6), ("a", 1, 1), ("c", 2, 0)]
    assert sorted(tuple(r) for r in runner.new_records(batch, marks).collect()) == want
    monkeypatch.setattr(runner, "MAX_TOPIC_PARTITIONS", 1)
    assert sorted(tuple(r) for r in runner.new_records(batch, marks).collect()) == want


def test_available_now_start_restores_the_session_setting(spark, scratch_dir):
    rows = envelope_rows([("t", 0, i, "k", f"v{i}", BASE_MS + i) for i in range(5)])
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{scratch_dir}/in")
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    spark.conf.set(key, "true")
    source = read_topic(spark, f"{scratch_dir}/in", streaming=True)
    writer = source.writeStream.format("parquet").option("path", f"{scratch_dir}/out").option(
        "checkpointLocation", f"{scratch_dir}/checkpoint")
    query = runner.start_available_now(writer, spark)
    assert spark.conf.get(key) == "true"
    run_to_end(query)
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 5


def test_rule_routing_stream_with_a_large_rules_table(spark, sf001, scratch_dir):
    """A rules table past the collect bound is routed by the block join inside each micro-batch."""
    from topicflow.plans import purchases as pur

    table = spark.read.parquet(os.path.join(sf001, "route_rules.parquet"))
    rules = pur.load_rules(table, limit=0)
    assert rules is table
    sinks = {"output": os.path.join(scratch_dir, "out")}
    source = read_topic(spark, os.path.join(sf001, "purchase_log.parquet"), streaming=True)
    run_to_end(run_topic_stream(source, jobs.rules_transform(rules, QUARANTINE), sinks, os.path.join(scratch_dir, "cp"),
                                prepare=jobs.DECODE))
    cols = ["rule_set", "partition", "offset", "rule_id", "target_topic", "key", "price"]
    got = read_sink(spark, sinks["output"]).select(cols)
    want = pur.route_by_rules_table(spark, sf001).select(cols)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_no_record_is_lost_whatever_the_order_of_files(spark, sf001, scratch_dir):
    """Two files a batch, dealt at random: later batches hold lower offsets, and some re-read copies."""
    source = f"{scratch_dir}/text_log.parquet"
    raw = spark.read.parquet(f"{sf001}/text_log.parquet")
    raw.repartition(6, F.xxhash64("value", "offset")).write.parquet(source)
    raw.limit(50).coalesce(1).write.mode("append").parquet(source)
    query = runner.run_topic_stream(
        read_topic(spark, f"file://{source}", streaming=True, max_files_per_trigger=2),
        lambda new: {"output": new.select("topic", "partition", "offset").distinct()},
        {"output": f"{scratch_dir}/out"},
        f"{scratch_dir}/checkpoint",
    )
    runner.run_to_end(query)
    got = runner.read_sink(spark, f"{scratch_dir}/out")
    want = raw.select("topic", "partition", "offset").distinct()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_delivered_records_are_kept_as_few_ranges(spark, scratch_dir):
    """Many batches, the last of them late ones and copies: one range for each block, and nothing lost or doubled."""
    source, order = f"{scratch_dir}/in", [*range(0, 8), *range(10, 14), 8, 9]
    batches = [[("t", 0, 5 * i + k, "k", "v", BASE_MS) for k in range(5)] for i in order] + [[("t", 0, 3, "k", "v", BASE_MS), ("t", 1, 1 << 20, "k", "v", BASE_MS)]]
    for rows in batches:
        spark.createDataFrame(envelope_rows(rows), ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    query = run_topic_stream(
        read_topic(spark, source, streaming=True, max_files_per_trigger=1),
        lambda new: {"output": new.select("topic", "partition", "offset")}, {"output": f"{scratch_dir}/out"}, f"{scratch_dir}/checkpoint",
    )
    run_to_end(query)
    got = sorted((r.partition, r.offset) for r in read_sink(spark, f"{scratch_dir}/out").collect())
    assert got == [(0, i) for i in range(70)] + [(1, 1 << 20)]
    last = spark.read.parquet(f"{scratch_dir}/checkpoint/delivered/batch={len(batches) - 1}")
    assert sorted(tuple(r) for r in last.collect()) == [("t", 0, 0, 69), ("t", 1, 1 << 20, 1 << 20)]
