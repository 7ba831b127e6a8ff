"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and is written and
read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import contamination, language_id, packing, repeated_passages, similarity_join
from topicflow.llm.components import stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in the one column of `dropped`."""
    return docs.join(dropped.toDF("_dropped"), F.col("doc_id") == F.col("_dropped"), "left_anti")


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in any language."""
    model = language_id.fit(docs, "text", "lang")
    if not model.languages:  # nothing to tell languages apart by, but letters are text in some language
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, "doc_id", "text", model)
    return _without(docs, found.filter(F.col("language") == language_id.UNKNOWN).select("key"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = similarity_join.similar_groups(docs, "doc_id", "text")
    return _without(docs, groups.filter("doc != component").select("doc"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document with nothing left goes."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = repeated_passages.drop_repeats(docs, "doc_id", "text", others=others, tidy=False).filter("n_removed = 0 or kept != ''")
    columns = {c: F.col("others").getField(c) for c in others} | {"doc_id": F.col("key"), "text": F.col("kept")}
    if "n_chars" in others:
        changed = F.length("kept").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, changed).otherwise(columns["n_chars"])
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination.contaminated(docs, "doc_id", "text", benchmark, "item_id", "text")
    return _without(docs, found.select("key").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.digest(packing.pack(docs, "doc_id", "text", packing.ranks_file()))


STAGES = [
    ("language", keep_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("benchmark items", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
