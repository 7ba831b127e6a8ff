"""The physical plans keep the properties the jobs rely on at scale."""

import re

from topicflow.plans import correlation, purchases, text


def _formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_topic_filter_reaches_the_parquet_scan(spark, sf001):
    plan = _formatted(purchases.normalize_purchases(spark, sf001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(topic,json-topic\)", plan), plan


def test_record_jobs_shuffle_once(spark, sf001):
    for df in (text.important_text(spark, sf001), purchases.price_routing(spark, sf001)):
        plan = _formatted(df)
        assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1, plan
        assert "SortAggregate" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_interval_join_is_keyed_on_time_bins(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _formatted(correlation.interval_join_purchases(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join_keys = re.findall(r"Left keys \[\d+\]: \[(.*?)\]", plan)
    assert join_keys and all("l_bin" in k for k in join_keys), plan
    # Each side is shuffled once, on (key, bin); copy removal reuses that partitioning.
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2, plan
    assert "hashpartitioning(l_key" in plan and "hashpartitioning(r_key" in plan, plan


def test_rule_routing_has_no_join(spark, sf001):
    plan = _formatted(purchases.route_by_rules_table(spark, sf001))
    assert "Join" not in plan, plan


def test_large_rules_tables_route_by_hash_joins(spark, sf001):
    """Past the collect bound, routing is equi-joins and hash aggregates with the same rows."""
    table = spark.read.parquet(f"{sf001}/route_rules.parquet")
    records = purchases.purchase_records(spark, sf001)
    small = purchases.load_rules(table)
    large = purchases.load_rules(table, limit=0)
    assert isinstance(small, list) and large is table
    cols = ["rule_set", "topic", "partition", "offset", "rule_id", "target_topic"]
    by_case = purchases.rule_routed(records, small, on_error="quarantine").select(cols)
    by_join = purchases.rule_routed(records, large, on_error="quarantine").select(cols)
    assert by_join.count() == by_case.count() > 0
    assert by_join.exceptAll(by_case).count() == 0 and by_case.exceptAll(by_join).count() == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _formatted(by_join)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan
    assert "SortAggregate" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, plan
