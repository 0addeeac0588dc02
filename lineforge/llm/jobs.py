"""The text preparation operators applied to a folder of Parquet tables.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.byte_bpe import encode_bytes
from lineforge.llm.fill_middle import fill_in_middle, restored_text
from lineforge.llm.language import identify_language
from lineforge.llm.line_dedup import drop_repeated_lines
from lineforge.llm.minhash import near_duplicates
from lineforge.llm.packing import pack_documents
from lineforge.llm.page_text import extract_pages
from lineforge.llm.periodic_runs import collapse_loops
from lineforge.llm.pieces import encode_documents
from lineforge.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from lineforge.llm.vector_links import near_vectors
from lineforge.llm.vector_search import top_matches
from lineforge.llm.vectors import usable


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=2, similarity_percent=80)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return near_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.95)


def embedding_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by integer inner product."""
    vectors = _table(spark, tables_dir, "embeddings").where(usable())
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select("vec_id", scaled.alias("weights"))
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, k=5).withColumn(
        "rank", F.col("rank").cast("int")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece."""
    pieces = pack_documents(
        _table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), window=1024
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the subword ids of every document and of the text they decode to."""
    encoded = encode_documents(
        _table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model")
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the byte-level token ids of every document and of the bytes they decode to."""
    encoded = encode_bytes(
        _table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken")
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text restored."""
    examples = fill_in_middle(_table(spark, tables_dir, "documents"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def loop_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of loops, the longest of them, and digests of all loops and of
    the text that is left without them."""
    found = collapse_loops(docs)
    longest = F.array_max(
        F.transform(
            "loops",
            lambda r: F.struct(
                r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
            ),
        )
    )
    lines = F.transform(
        "loops", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    )
    found = found.withColumn("top", longest)
    return found.select(
        "doc_id",
        F.size("loops").cast("bigint").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the lines that repeat or nearly repeat those of other documents."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents"))


def _held_out() -> Column:
    """A third of the documents, never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """Fitted on labelled documents outside the held-out third."""
    return fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~_held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from fitting."""
    docs = _table(spark, tables_dir, "documents")
    scores = score_toxicity(docs, toxicity_model(spark, docs, tables_dir))
    return scores.select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, from its text, its markup, its address and its host."""
    host = F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", 1)
    return identify_language(
        _table(spark, tables_dir, "pages"),
        key="page_id",
        text=F.col("html"),
        declared=declared,
        host=F.nullif(host, F.lit("")),
        suffix=F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit("")),
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(_table(spark, tables_dir, "pages"))
