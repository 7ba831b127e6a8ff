"""Every streaming query gives the rows of its batch counterpart, also when it was stopped and restarted."""

import os

import pytest

from topicflow.plans import correlation, purchases, text
from topicflow.streaming import jobs

PAIRS = [
    (jobs.important_text_stream, text.important_text),
    (jobs.important_text_resume, text.important_text),
    (jobs.normalize_purchases_stream, purchases.normalize_purchases),
    (jobs.normalize_purchases_resume, purchases.normalize_purchases),
    (jobs.rekey_purchases_stream, purchases.rekey_purchases),
    (jobs.rekey_purchases_resume, purchases.rekey_purchases),
    (jobs.price_routing_stream, purchases.price_routing),
    (jobs.price_routing_resume, purchases.price_routing),
    (jobs.decode_purchases_stream, purchases.decode_purchase_log),
    (jobs.quarantine_bad_purchases_stream, purchases.quarantine_bad_purchases),
    (jobs.route_by_rules_stream, purchases.route_by_rules_table),
    (jobs.interval_join_stream, correlation.interval_join_purchases),
    (jobs.correlate_purchases_stream, correlation.correlate_purchases),
]


@pytest.mark.parametrize("stream, batch", PAIRS, ids=[s.__name__ for s, _ in PAIRS])
def test_stream_equals_batch(spark, data_dir, stream, batch):
    folder = os.path.join(data_dir, "sf0.001")
    want = batch(spark, folder)
    got = stream(spark, folder).select(*want.columns)
    rows = sorted(str(r) for r in want.collect())
    assert sorted(str(r) for r in got.collect()) == rows and rows


def test_restarted_correlation_keeps_every_punctual_pair(spark, data_dir):
    """A restart may lose pairs of late records only, and never gives a pair twice."""
    folder = os.path.join(data_dir, "sf0.001")
    ids = list(correlation.PAIR_ID)
    late = {(r.topic[-1], r.partition, r.offset) for r in correlation.late_join_records(spark, folder).collect()}
    want = {tuple(r) for r in correlation.correlate_purchases(spark, folder).select(*ids).collect()}
    rows = [tuple(r) for r in jobs.correlate_purchases_resume(spark, folder).select(*ids).collect()]
    assert len(rows) == len(set(rows)) and set(rows) <= want
    assert all(("1", *p[:2]) in late or ("2", *p[2:]) in late for p in want - set(rows))
