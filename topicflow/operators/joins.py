"""Windowed interval join of two record frames, and the correlation record built from a pair.

A left and a right record pair up when their keys are equal and their record
times are at most ``window_ms`` apart in either direction, ends included. A
match consumes nothing, so a record may appear in many pairs.

Spark hashes a join on its equality keys and tests a time range afterwards,
so when one key carries a large share of the rows, a plain key join compares
all pairs of that key inside one task. Here time becomes part of the key:
with bins of width ``B = 2W``, each right record falls into one bin, and each
left record is copied into the (at most two) bins its window
``[t - W, t + W]`` touches. A matching pair meets in exactly one bin, so
nothing needs deduplicating afterwards, and a hot key spreads over as many
bins as its time span covers.

Re-read copies of a record are removed inside the join's own partitioning
(``key, bin``) in batch mode, so each side is shuffled once. In streaming
mode both sides carry a watermark; copies are removed with the event time as
part of the key, so that state also expires with the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.schemas import PURCHASE_FIELDS, RECORD_ID
from topicflow.sources.topics import group_identical


def _interval(ms: int) -> Column:
    return F.expr(f"INTERVAL '{int(ms)}' MILLISECOND")


def _distinct(df: DataFrame, keys: list[str]) -> DataFrame:
    return group_identical(df, keys)


def _prefixed(df: DataFrame, prefix: str, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(*[F.col(c).alias(prefix + c) for c in df.columns])


def interval_join(
    left: DataFrame,
    right: DataFrame,
    window_ms: int = 1100,
    key: str = "key",
    time: str = "event_time",
    binned: bool = True,
    lateness: str = "24 hours",
    dedup: bool = True,
) -> DataFrame:
    """Pairs of left and right records with equal non-null keys, times within ``window_ms``.

    Every column ``c`` of the inputs comes out as ``l_c`` and ``r_c``, plus
    ``gap_ms`` (right time minus left time, in milliseconds). With ``dedup``,
    re-read copies (same topic, partition and offset) count once. On
    streaming inputs both sides are watermarked with ``lateness``.
    """
    w = int(window_ms)
    width = max(2 * w, 1)
    streaming = left.isStreaming or right.isStreaming
    lk, rk, lt, rt = f"l_{key}", f"r_{key}", f"l_{time}", f"r_{time}"

    lhs = _prefixed(left, "l_", key)
    rhs = _prefixed(right, "r_", key)
    if streaming:
        # Before rows are copied into bins, so that each record is held once to tell copies.
        lhs, rhs = lhs.withWatermark(lt, lateness), rhs.withWatermark(rt, lateness)
        if dedup:
            lhs = lhs.dropDuplicates([f"l_{c}" for c in RECORD_ID] + [lt])
            rhs = rhs.dropDuplicates([f"r_{c}" for c in RECORD_ID] + [rt])
    l_ms = F.unix_millis(F.col(lt))
    r_ms = F.unix_millis(F.col(rt))
    if binned:
        # A bin is known by its first millisecond, in whole numbers, since a division would round large times.
        first, last = (ms - F.pmod(ms, F.lit(width)) for ms in (l_ms - w, l_ms + w))
        lhs = lhs.withColumn("l_bin", F.explode(F.sequence(first, last, F.lit(width).cast("bigint"))))
        rhs = rhs.withColumn("r_bin", r_ms - F.pmod(r_ms, F.lit(width)))
        lkeys, rkeys = [lk, "l_bin"], [rk, "r_bin"]
    else:
        lkeys, rkeys = [lk], [rk]

    if dedup and not streaming:
        lhs = _distinct(lhs.repartition(*lkeys), lkeys + [f"l_{c}" for c in RECORD_ID])
        rhs = _distinct(rhs.repartition(*rkeys), rkeys + [f"r_{c}" for c in RECORD_ID])

    cond = F.col(rt).between(F.col(lt) - _interval(w), F.col(lt) + _interval(w))
    for a, b in zip(lkeys, rkeys):
        cond = (F.col(a) == F.col(b)) & cond
    joined = lhs.join(rhs, cond, "inner")
    drop = ["l_bin", "r_bin"] if binned else []
    return joined.drop(*drop).withColumn("gap_ms", F.unix_millis(F.col(rt)) - F.unix_millis(F.col(lt)))


def correlate_pair(left: Column, right: Column) -> Column:
    """The correlation record of two purchase structs, either of which may be null.

    ``firstPurchaseDateTime`` and ``secondPurchaseDateTime`` are the left and
    right payload timestamps, 0 for a missing side; ``purchases`` lists the
    present sides, left first; ``totalPrice`` adds their prices whatever the
    currencies: one side gives its own price, none gives 0. Built from
    ``when`` branches, so it stays inside whole-stage code generation; on
    non-null structs the null branches fold away.
    """
    both = F.array(left, right)
    purchases = (
        F.when(left.isNull() & right.isNull(), F.slice(both, 1, 0))
        .when(left.isNull(), F.array(right))
        .when(right.isNull(), F.array(left))
        .otherwise(both)
    )
    total = (
        F.when(left.isNull() & right.isNull(), F.lit(0.0))
        .when(left.isNull(), right.getField("price"))
        .when(right.isNull(), left.getField("price"))
        .otherwise(left.getField("price") + right.getField("price"))
    )
    return F.struct(
        F.coalesce(left.getField("timestamp"), F.lit(0).cast("bigint")).alias("firstPurchaseDateTime"),
        F.coalesce(right.getField("timestamp"), F.lit(0).cast("bigint")).alias("secondPurchaseDateTime"),
        total.alias("totalPrice"),
        purchases.alias("purchases"),
    )


def correlate(joined: DataFrame, key: str = "key", time: str = "event_time") -> DataFrame:
    """Correlation fields of joined purchase pairs (see :func:`correlate_pair`).

    Both sides are present after the inner join; ``pair_time`` is the later
    record time.
    """
    left = F.struct(*[F.col(f"l_{f}").alias(f) for f in PURCHASE_FIELDS])
    right = F.struct(*[F.col(f"r_{f}").alias(f) for f in PURCHASE_FIELDS])
    pair = correlate_pair(left, right)
    return joined.select(
        "*",
        *[pair.getField(f).alias(f) for f in ("firstPurchaseDateTime", "secondPurchaseDateTime", "totalPrice", "purchases")],
        F.greatest(F.col(f"l_{time}"), F.col(f"r_{time}")).alias("pair_time"),
    )
