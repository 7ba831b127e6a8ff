"""Connected components of a graph of any size, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import run_dir


def stored(frame: DataFrame, job: str) -> DataFrame:
    """The frame written to the shared folder and read back, which cuts its lineage."""
    spark: SparkSession = frame.sparkSession
    path = run_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def small(frame: DataFrame, most: int = 1 << 20) -> DataFrame:
    """The frame, marked for broadcast if it has at most `most` rows; otherwise a join shuffles it as usual."""
    return F.broadcast(frame) if frame.limit(most + 1).count() <= most else frame


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it is linked with over any number of links.

    Takes `a` and `b` (long), in either order and repeated or not; nodes linked
    with themselves alone are left out. Each step replaces a node's links by
    links to its smallest neighbour, first for larger and then for smaller
    neighbours, until every component is a star.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges, before = stored(edges, "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(least, "a").select("b", "to").filter("b > to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("to").alias("b"))).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
