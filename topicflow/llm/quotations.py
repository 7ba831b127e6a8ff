"""Conversations rebuilt from messages that quote each other.

What a reply quotes is hashed as a whole, by paragraph and by line, and joined to
earlier messages that say the same. The whole counts before its parts, and longer
parts before shorter ones; between equal messages, the one that answers what the
deeper quotes say counts first, then the latest. The links give each message its
conversation and place; the quotes are dropped. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.components import stored

#: Messages that say the same are searched in blocks of so many time steps (3 days of milliseconds), so that one text never fills a task.
TIME_BLOCK = 1 << 28
_INTRODUCTION = r"(?i)^\s*(on\b.*\bwrote:|.*\bschrieb:|.*\ba écrit\s?:|.*\bescribió:)\s*$"


#: Weights of a quote of a whole message, and of one whose deeper quotes agree too; a part weighs its length.
_WHOLE, _WITH_CONTEXT = 1 << 40, 1 << 41


def _normal(text: Column) -> Column:
    """The text with case and white space levelled."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _parts(text: Column) -> Column:
    """The paragraphs and lines of a text, each once."""
    parts = F.concat(F.split(text, r"\n\s*\n"), F.split(text, r"\n"))
    return F.array_distinct(F.filter(F.transform(parts, _normal), lambda part: part != ""))


def parse_quotes(messages: DataFrame, text: str) -> DataFrame:
    """Add `said` (the text without quotes), `levels` (deepest quote level), `offers` (hashes by which replies
    may quote the message) and `asks` (weights and hashes of what it quotes itself)."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n")
    marks = F.transform(lines, lambda line: F.regexp_extract(line, r"^(\s*>)*", 0))
    levels = F.transform(marks, lambda mark: F.length(F.regexp_replace(mark, r"\s", "")))
    parted = messages.withColumn("_lines", F.arrays_zip(lines.alias("line"), levels.alias("level")))

    def at_level(level: int) -> Column:
        """The lines of one level; an empty line stands for each other one, so passages stay apart."""
        bare = F.transform("_lines", lambda x: F.when(x["level"] == level, F.regexp_replace(x["line"], r"^(\s*>)+ ?", "")).otherwise(""))
        return F.array_join(F.transform(bare, lambda line: F.when(line.rlike(_INTRODUCTION), "").otherwise(line)), "\n")

    own = F.filter("_lines", lambda x: (x["level"] == 0) & ~x["line"].rlike(_INTRODUCTION))
    parted = parted.select(
        *messages.columns,
        F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n")).alias("said"),
        F.array_max(F.transform("_lines", lambda x: x["level"])).alias("levels"),
        *(at_level(n).alias(f"_{n}") for n in range(3)),
    )
    said, quoted, deeper = (_normal(F.col(f"_{n}")) for n in range(3))

    def ask(weight: Column, *texts: Column) -> Column:
        return F.struct(weight.cast("long").alias("weight"), F.xxhash64(*texts).alias("hash"))

    offers = F.concat(F.array(F.xxhash64(said), F.xxhash64(said, quoted)), F.transform(_parts(F.col("_0")), lambda part: F.xxhash64(part)))
    parts = F.transform(F.filter(_parts(F.col("_1")), lambda part: part != quoted), lambda part: ask(F.length(part), part))
    context = F.when(deeper != "", F.array(ask(F.lit(_WITH_CONTEXT), quoted, deeper)))
    asks = F.concat(F.array(ask(F.lit(_WHOLE), quoted)), parts)
    return parted.select(
        *messages.columns,
        "said",
        "levels",
        F.when(said != "", F.array_distinct(offers)).alias("offers"),
        F.when(quoted != "", F.when(context.isNull(), asks).otherwise(F.concat(context, asks))).alias("asks"),
    )


def _parents(parsed: DataFrame) -> DataFrame:
    """`id` and `parent` of each reply: of the earlier messages that say what is quoted, the best and then the latest."""
    said = parsed.select(F.explode("offers").alias("hash"), "at", F.lit(0).alias("asks"), "id", F.lit(None).cast("long").alias("weight"))
    asked = parsed.select(F.explode("asks").alias("ask"), "at", "id").select("ask.hash", "at", F.lit(1).alias("asks"), "id", "ask.weight")
    both = said.unionByName(asked).withColumn("block", F.floor(F.col("at") / TIME_BLOCK))
    # A message at the same time as the reply is no earlier: replies come first.
    earlier = Window.partitionBy("hash", "block").orderBy("at", F.desc("asks"), "id").rowsBetween(Window.unboundedPreceding, -1)
    original = F.when(F.col("asks") == 0, F.struct("at", "id"))
    near = both.withColumn("near", F.last(original, ignorenulls=True).over(earlier)).filter("asks = 1")
    blocks = both.groupBy("hash", "block").agg(F.max(original).alias("latest"))
    past = Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("hash", "block", F.last("latest", ignorenulls=True).over(past).alias("far"))
    found = near.join(blocks, ["hash", "block"]).select("id", "weight", F.coalesce("near", "far").alias("found")).filter("found is not null")
    return found.groupBy("id").agg(F.max(F.struct("weight", "found")).alias("best")).select("id", F.col("best.found.id").alias("parent"))


def unquoted_threads(messages: DataFrame, key: str, time: str, text: str) -> DataFrame:
    """Every message without its quotes, in the conversation that its quotes place it in.

    `key` is a unique long, `time` a long that rises as messages are sent.
    Returns `id`, `conversation` (id of the first message), `parent`, `depth`
    (replies before it; conversation, depth, time is reply order), `at`, `said`
    and `levels`. A message that quotes nothing known starts a conversation; a
    null text says nothing.
    """
    rows = messages.select(F.col(key).cast("long").alias("id"), F.col(time).cast("long").alias("at"), F.col(text).alias("text"))
    parsed = stored(parse_quotes(rows, "text").drop("text"), "quotations")
    parents = _parents(parsed)
    parent = F.col("parent")
    start = parsed.select("id").join(parents, "id", "left").select("id", parent, parent.alias("up"), parent.isNotNull().cast("long").alias("depth"), F.coalesce(parent, "id").alias("top"))
    moved = stored(start, "quotations")
    settled, rest = moved.filter("up is null"), moved.filter("up is not null")
    # Each round doubles how far `up` reaches; only messages that have not reached their first take part in the next.
    while rest.limit(1).count():
        above = settled.unionByName(rest).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("top").alias("higher"))
        moved = stored(rest.join(above, "up").select("id", "parent", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("higher").alias("top")), "quotations")
        settled, rest = settled.unionByName(moved.filter("up is null")), moved.filter("up is not null")
    return parsed.join(settled, "id").select("id", F.col("top").alias("conversation"), "parent", "depth", "at", "said", "levels")
