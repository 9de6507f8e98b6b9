"""From raw documents to a training mix, in five stages.

``run`` reads ``documents`` and hands each stage the rows that the one before it has kept, as a written table.
Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import contamination, mixing, near_duplicates, quality, repeats
from quarry.llm.storage import materialize
from quarry.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, rejects."""
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    # A column of the documents that is called score is kept under another name meanwhile.
    named = docs.withColumnRenamed("score", "documents_score")
    scored = quality.score_quality(named, quality.learn_quality(docs, labels), named.columns)
    return scored.filter(F.col("score") >= quality.CUT_SCORE).drop("score").withColumnRenamed("documents_score", "score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    groups = near_duplicates.group_near_duplicates(docs)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of texts that an earlier document has too; ``n_chars`` follows the text."""
    cleaned = repeats.remove_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents in the proportions of their sources' weights, in the order of the mix's slots."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
