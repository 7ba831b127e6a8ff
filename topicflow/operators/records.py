"""Per-record operators: filter, map, re-key, branch and rule routing.

All of them but ``route_by_rules_at_scale`` are projections or filters over a
record frame, so they add no shuffle and run inside whole-stage code generation.
Predicates and mappers are given as functions returning a ``Column``, so no
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnFn = Callable[[Column, Column], Column]

BELOW = "below"
ABOVE = "above"


def filter_records(df: DataFrame, predicate: ColumnFn) -> DataFrame:
    """Keep records for which ``predicate(key, value)`` is true."""
    return df.where(predicate(F.col("key"), F.col("value")))


def contains_needle(needle: str = "important") -> ColumnFn:
    """Predicate: the value contains ``needle`` as an exact, case-sensitive substring."""
    return lambda key, value: value.contains(needle)


def filter_contains(df: DataFrame, needle: str = "important", column: str = "value") -> DataFrame:
    """Keep records whose text ``column`` contains ``needle``; null and empty never match."""
    return df.where(F.coalesce(F.col(column).contains(needle), F.lit(False)))


def map_values(df: DataFrame, mapper: Callable[[Column], Column], column: str = "value") -> DataFrame:
    """Replace ``column`` by ``mapper(column)``; key and record time stay as they are."""
    return df.withColumn(column, mapper(F.col(column)))


def upper_values(df: DataFrame, column: str = "value") -> DataFrame:
    """Upper-case a text column by full Unicode case mapping (``ß`` becomes ``SS``)."""
    return map_values(df, F.upper, column)


def normalize_purchase(df: DataFrame, keep_currency: bool = False) -> DataFrame:
    """Rebuild decoded purchases: upper-cased ``name``, and ``currency`` cleared.

    With ``keep_currency`` the decoded currency is kept instead.
    """
    out = df.withColumn("name", F.upper("name"))
    if not keep_currency:
        out = out.withColumn("currency", F.lit(None).cast("string"))
    return out


def select_key(df: DataFrame, key_fn: ColumnFn, keep_previous: str | None = None) -> DataFrame:
    """Replace the record key by ``key_fn(key, value)``; nothing is deduplicated.

    ``keep_previous`` names a column that keeps the old key.
    """
    if keep_previous:
        df = df.withColumn(keep_previous, F.col("key"))
    return df.withColumn("key", key_fn(F.col("key"), F.col("value")))


def select_key_by_id(df: DataFrame, keep_previous: str | None = None) -> DataFrame:
    """Key each decoded purchase by its ``id``; a null id gives a null key."""
    return select_key(df, lambda key, value: F.col("id"), keep_previous)


def branch(df: DataFrame, branches: Sequence[tuple[str, Column]], column: str = "branch") -> DataFrame:
    """Label each record with the first branch whose predicate holds, or null.

    Predicates are tried in the given order; the first match wins.
    """
    label = None
    for name, predicate in branches:
        cond = F.coalesce(predicate, F.lit(False))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return df.withColumn(column, label if label is not None else F.lit(None).cast("string"))


def price_branches(threshold: float = 50.0, price: str = "price") -> list[tuple[str, Column]]:
    """``below`` for price < threshold and ``above`` for price > threshold.

    A price equal to the threshold, or NaN, matches neither. ``-0.0`` equals 0.
    """
    p = F.col(price)
    return [(BELOW, p < F.lit(threshold)), (ABOVE, (p > F.lit(threshold)) & ~F.isnan(p))]


def branch_by_price(df: DataFrame, threshold: float = 50.0, column: str = "branch") -> DataFrame:
    """Label decoded purchases ``below`` or ``above`` the price threshold, or null when equal."""
    return branch(df, price_branches(threshold), column)


def rule_matches(price: Column, rule: dict) -> Column:
    """Whether ``price`` lies within a rule's bounds; a null bound is unbounded."""
    cond = ~F.isnan(price)
    lower, upper = rule.get("lower"), rule.get("upper")
    if lower is not None:
        cond = cond & ((price >= F.lit(lower)) if rule.get("lower_inclusive") else (price > F.lit(lower)))
    if upper is not None:
        cond = cond & ((price <= F.lit(upper)) if rule.get("upper_inclusive") else (price < F.lit(upper)))
    return cond


def route_by_rules(
    df: DataFrame,
    rules: Sequence[dict],
    topic: str = "topic",
    price: str = "price",
) -> DataFrame:
    """Route records by ordered price rules: one output row per rule set and matching record.

    ``rules`` are dicts with ``rule_id, rule_set, source_topic, rule_order,
    target_topic, lower, upper, lower_inclusive, upper_inclusive``. Within a
    rule set the matching rule with the smallest ``rule_order`` wins; a record
    no rule matches gives no row for that set. The rules become one CASE
    expression per set, so routing is a projection: no join and no shuffle.
    Adds ``rule_set, rule_id, target_topic``.
    """
    by_set: dict[str, list[dict]] = {}
    for r in rules:
        by_set.setdefault(r["rule_set"], []).append(r)
    choices = []
    for set_name in sorted(by_set):
        chosen = None
        for r in sorted(by_set[set_name], key=lambda r: (r["rule_order"], r["rule_id"])):
            cond = (F.col(topic) == F.lit(r["source_topic"])) & rule_matches(F.col(price), r)
            hit = F.struct(
                F.lit(set_name).alias("rule_set"),
                F.lit(r["rule_id"]).cast("bigint").alias("rule_id"),
                F.lit(r["target_topic"]).alias("target_topic"),
            )
            chosen = F.when(cond, hit) if chosen is None else chosen.when(cond, hit)
        choices.append(chosen)
    if not choices:
        raise ValueError("no routing rules given")
    routed = df.withColumn("__route", F.explode(F.filter(F.array(*choices), lambda x: x.isNotNull())))
    return routed.select("*", "__route.rule_set", "__route.rule_id", "__route.target_topic").drop("__route")


# Rule routing for rules tables too large to hold as expressions ---------------

_MAX_LONG = 0x7FFFFFFFFFFFFFFF
_MIN_LONG = -0x8000000000000000
_TOP_LEVEL = 63


def _shift_right(value: Column, bits) -> Column:
    """Arithmetic right shift by a column or an int (floor division by a power of two)."""
    return F.call_function("shiftright", value, bits if isinstance(bits, Column) else F.lit(bits))


def price_order_key(price: Column) -> Column:
    """A bigint that sorts as Spark sorts the double ``price``.

    -0.0 reads as 0.0 (Spark compares them equal) and NaN lies above +inf.
    Negative doubles have their magnitude bits flipped so that the signed
    bit pattern orders like the value. A null price gives a null key.
    """
    x = F.when(price == 0.0, F.lit(0.0)).otherwise(price)
    bits = F.when(x.isNotNull(), F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), x).cast("bigint"))
    return F.when(bits >= 0, bits).otherwise(bits.bitwiseXOR(F.lit(_MAX_LONG)))


def _rule_key_range(rules: DataFrame) -> DataFrame:
    """Each rule's inclusive ``[lo, hi]`` range of price keys; a null bound is unbounded."""
    lower_incl = F.coalesce(F.col("lower_inclusive"), F.lit(False))
    upper_incl = F.coalesce(F.col("upper_inclusive"), F.lit(False))
    lo = F.when(F.col("lower").isNull(), F.lit(_MIN_LONG)).otherwise(
        price_order_key(F.col("lower")) + F.when(lower_incl, 0).otherwise(1))
    hi = F.when(F.col("upper").isNull(), F.lit(_MAX_LONG)).otherwise(
        price_order_key(F.col("upper")) - F.when(upper_incl, 0).otherwise(1))
    return rules.select("rule_set", "source_topic", "rule_order", "rule_id", "target_topic",
                        lo.cast("bigint").alias("lo"), hi.cast("bigint").alias("hi")).where(F.col("lo") <= F.col("hi"))


def rule_blocks(rules: DataFrame) -> DataFrame:
    """Split each rule's key range into aligned power-of-two blocks ``(level, block)``.

    A block at ``level`` L holds the keys ``k`` with ``k >> L == block``. The
    split is the canonical one of a segment tree: at each level a range keeps
    at most two blocks (those not covered by a whole block one level up), so a
    rule gives at most 126 rows and a key lies in exactly one block of every
    rule whose range holds it. Pure column arithmetic; nothing overflows, as
    Spark's ANSI mode requires.
    """
    ranges = _rule_key_range(rules).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL))))
    lvl, lo, hi = F.col("level"), F.col("lo"), F.col("hi")
    mask = _shift_right(F.lit(_MAX_LONG), F.lit(_TOP_LEVEL) - lvl)
    # Whole blocks inside [lo, hi] at this level: [qa, qb].
    qa = _shift_right(lo, lvl) + F.when(lo.bitwiseAND(mask) != 0, 1).otherwise(0)
    qb = _shift_right(hi, lvl) - F.when(hi.bitwiseAND(mask) == mask, 0).otherwise(1)
    # Whole blocks one level up: [pa, pb].
    pa = _shift_right(F.col("qa"), 1) + F.col("qa").bitwiseAND(1)
    pb = _shift_right(F.col("qb"), 1) + F.col("qb").bitwiseAND(1) - 1
    blocks = ranges.withColumn("qa", qa.cast("bigint")).withColumn("qb", qb.cast("bigint"))
    parent = (lvl < _TOP_LEVEL) & (pa <= pb)
    keep_a = (F.col("qa") <= F.col("qb")) & (~parent | (F.col("qa").bitwiseAND(1) == 1))
    keep_b = (F.col("qa") < F.col("qb")) & (~parent | (F.col("qb").bitwiseAND(1) == 0))
    chosen = F.filter(F.array(F.when(keep_a, F.col("qa")), F.when(keep_b, F.col("qb"))), lambda b: b.isNotNull())
    return blocks.select("rule_set", "source_topic", "rule_order", "rule_id", "target_topic", "level",
                         F.explode(chosen).alias("block"))


def _rule_rank(order: Column, rule_id: Column) -> Column:
    """``(rule_order, rule_id)`` packed into one decimal that sorts the same way.

    A single fixed-width value lets ``min`` run as a hash aggregate; a struct
    holding strings would fall back to a sort aggregate.
    """
    high = (order.cast("decimal(10,0)") + F.lit(Decimal(2**31))) * F.lit(Decimal(2**64))
    return (high + (rule_id.cast("decimal(20,0)") + F.lit(Decimal(2**63)))).cast("decimal(38,0)")


def _rank_rule_id(rank: Column) -> Column:
    return (F.pmod(rank, F.lit(Decimal(2**64))) - F.lit(Decimal(2**63))).cast("bigint")


def _rank_order(rank: Column) -> Column:
    return ((rank - F.pmod(rank, F.lit(Decimal(2**64)))) / F.lit(Decimal(2**64)) - F.lit(Decimal(2**31))).cast("int")


def route_by_rules_at_scale(
    df: DataFrame,
    rules: DataFrame,
    topic: str = "topic",
    price: str = "price",
) -> DataFrame:
    """``route_by_rules`` for a rules table of any size, kept distributed.

    Same result as ``route_by_rules``: one output row per rule set and
    matching record, the matching rule with the smallest ``(rule_order,
    rule_id)`` winning; ``rule_id`` is the rules table's key. The plan is
    equi-joins and hash aggregates only:

    1. every rule's price range becomes aligned key blocks (``rule_blocks``),
       and each block keeps its winning rule per rule set;
    2. each distinct (topic, price key) of the records looks up its enclosing
       block at every level that has blocks, keeps the winner per rule set,
       and takes the winner's target from the rules table;
    3. the records join those winners on (topic, price key).

    Step 2 works on distinct prices, so a hot price or topic is folded by the
    map-side partial aggregate before any shuffle, and step 3 is many-to-one
    (adaptive execution splits a hot key's side of the join). Only the set
    of levels, at most 64 integers, reaches the driver.
    """
    rank = _rule_rank(F.col("rule_order"), F.col("rule_id")).alias("rank")
    blocks = rule_blocks(rules).groupBy("source_topic", "rule_set", "level", "block").agg(F.min(rank).alias("rank"))
    levels = sorted(r.level for r in blocks.select("level").distinct().collect())
    if not levels:
        return df.select("*", F.lit(None).cast("string").alias("rule_set"), F.lit(None).cast("bigint").alias("rule_id"),
                         F.lit(None).cast("string").alias("target_topic")).where(F.lit(False))
    keyed = df.withColumn("__key", price_order_key(F.col(price)))
    prices = (
        keyed.where(F.col(price).isNotNull() & ~F.isnan(F.col(price)))
        .select(F.col(topic).alias("__topic"), "__key").distinct()
        .withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels])))
        .withColumn("block", _shift_right(F.col("__key"), F.col("level")))
    )
    hits = prices.join(blocks.withColumnRenamed("source_topic", "__topic"), ["__topic", "level", "block"], "inner")
    winners = hits.groupBy("__topic", "__key", "rule_set").agg(F.min("rank").alias("rank")).select(
        F.col("__topic").alias("__best_topic"), F.col("__key").alias("__best_key"),
        F.col("rule_set").alias("__rule_set"), _rank_order(F.col("rank")).alias("__rule_order"),
        _rank_rule_id(F.col("rank")).alias("__rule_id"))
    targets = rules.select(F.col("rule_set").alias("__rule_set"), F.col("source_topic").alias("__best_topic"),
                           F.col("rule_order").cast("int").alias("__rule_order"),
                           F.col("rule_id").cast("bigint").alias("__rule_id"), F.col("target_topic").alias("__target_topic"))
    best = winners.join(targets, ["__rule_set", "__best_topic", "__rule_order", "__rule_id"], "inner")
    routed = keyed.join(best, (F.col(topic) == F.col("__best_topic")) & (F.col("__key") == F.col("__best_key")), "inner")
    return routed.select(*[F.col(c) for c in df.columns], F.col("__rule_set").alias("rule_set"),
                         F.col("__rule_id").alias("rule_id"), F.col("__target_topic").alias("target_topic"))
