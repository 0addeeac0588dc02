"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run`` stores the
result of every stage as Parquet and reads it again for the next one, so that a lost executor
never costs more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.jobs import toxicity_model
from lineforge.llm.language import identify_language
from lineforge.llm.line_dedup import drop_repeated_lines, free_name
from lineforge.llm.minhash import drop_near_duplicates
from lineforge.llm.packing import pack_documents
from lineforge.llm.toxicity import drop_toxic
from lineforge.operators.joins import join_measured, materialize_measured
from lineforge.session import work_dir

# A document is rejected if no language is at least this probable.
LEAST_CONFIDENCE = 0.5


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity; null texts stay."""
    return drop_toxic(docs, toxicity_model(spark, docs, tables_dir))


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language neither their text nor their origin tells.

    Null and empty texts are judged by their origin alone. The language a document is filed under counts as declared, its source as host.
    """
    found = identify_language(
        docs,
        key="doc_id",
        text=F.col("text"),
        declared=F.col("lang"),
        host=F.col("source"),
        suffix=F.lit(None).cast("string"),
    )
    unknown = found.where(F.col("language").isNull() | (F.col("confidence") < LEAST_CONFIDENCE))
    unknown, _, size = materialize_measured(unknown.select("doc_id").distinct())
    return join_measured(docs, unknown, size, "doc_id", "left_anti")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one occurrence of every line; drop documents of which nothing is left by that.

    Every line of a dropped document stands in one that is kept. ``n_chars`` follows the text.
    """
    had_text = free_name(docs, "had_text")
    left = drop_repeated_lines(docs.withColumn(had_text, F.coalesce(F.trim("text") != "", F.lit(False))))
    left = left.where(~F.col(had_text) | (F.trim("text") != "")).drop(had_text)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that shares at least 80 % of its five-word shingles.

    Null and blank texts belong to no group and stay.
    """
    return drop_near_duplicates(docs, words=5, similarity_percent=80)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 1,024 tokens with the tokenizer in the folder ``TOKENIZER_DIR`` names.

    Null and empty texts give a single end-of-document token.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # The workers go on to other stages, so they remember fewer words than for packing alone.
    return pack_documents(docs, path, window=1024, remembered_words=20_000)


STAGES = [
    ("toxicity", without_toxic),
    ("language", with_known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, starting from the ``documents`` table; returns the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = work_dir(spark, "tmp/pipeline")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
