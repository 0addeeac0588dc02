"""The text preparation jobs and the stages of the pipeline on tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from lineforge.llm import jobs

# What each job returns, and the table of which it returns one row for each row.
RESULTS = {
    "packed_documents": (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
        None,
    ),
    "linked_embeddings": ("vec_id bigint, n_links bigint, component_id bigint, kept boolean", "embeddings"),
    "embedding_search": ("query_id bigint, rank int, vec_id bigint, score bigint", None),
    "document_toxicity": ("doc_id bigint, held_out boolean, score double, predicted int", "documents"),
    "page_main_texts": ("page_id bigint, url string, text string, n_chars bigint", "pages"),
    "document_pieces": ("doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", "documents"),
    "document_near_duplicates": (
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
        "documents",
    ),
    "line_deduplicated_documents": (None, "documents"),
    "page_languages": (None, "pages"),
}
# Names that the stages could use for columns of their own.
EXTRA = ["item", "component", "score", "language", "line_of", "had_text", "words", "Sequence_ID"]


@pytest.mark.parametrize("name", sorted(RESULTS))
def test_jobs_return_their_columns_for_every_row(spark, tables, name):
    folder = f"{tables}/odd"
    columns, table = RESULTS[name]
    found = getattr(jobs, name)(spark, folder)
    if columns:
        types = dict(found.dtypes)
        for column in columns.split(", "):
            column, kind = column.split()
            assert types[column] == kind, column
    if table:
        assert found.count() == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_packed_pieces_fill_sequences_without_gaps(spark, tables):
    pieces = jobs.packed_documents(spark, f"{tables}/odd").collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert len(documents) == spark.read.parquet(f"{tables}/odd/documents.parquet").count()
    for parts, whole in [*((v, k[1]) for k, v in documents.items()), *((v, None) for v in sequences.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == whole if whole else end <= 1024


def _documents(spark, tables):
    """Documents with clashing columns, and made-up ones: copies, an edited copy, null and empty."""
    own = spark.read.parquet(f"{tables}/odd/documents.parquet")
    first = own.where("n_chars > 400 and lang is not null").orderBy("doc_id").first()
    made = [
        (900_001, first.text, first.lang, first.source, first.n_chars),
        (900_002, first.text + " end", first.lang, first.source, first.n_chars + 4),
        (900_003, None, "en", "made-up", None),
        (900_004, "", "en", "made-up", 0),
    ]
    docs = own.union(spark.createDataFrame(made, own.schema))
    return docs.withColumns({c: F.lit("kept") for c in EXTRA})


def test_stages_keep_columns_and_rows_and_their_decisions_take_effect(spark, tables):
    docs = _documents(spark, tables)
    folder = f"{tables}/odd"
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    stages = dict(corpus_pipeline.STAGES)
    left = {}
    for name in ("toxicity", "language", "repeated lines", "near duplicates"):
        found = stages[name](spark, docs, folder)
        assert found.columns == docs.columns, name
        assert found.where("item <> 'kept' or Sequence_ID <> 'kept'").isEmpty(), name
        left[name] = {r.doc_id for r in found.select("doc_id").collect()}
        assert left[name] <= before, name
    assert {900_003, 900_004} <= left["toxicity"] & left["repeated lines"] & left["near duplicates"]
    assert not {900_001, 900_002} & left["near duplicates"]
    assert 900_001 not in left["repeated lines"]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    clean = {r.doc_id for r in labels.where("toxic = 0").collect()} & before
    assert len(clean - left["toxicity"]) <= 0.02 * len(clean)
    packed = stages["packing"](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == before


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, tables, name):
    docs = spark.read.parquet(f"{tables}/odd/documents.parquet").where("false")
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, f"{tables}/odd")
    assert found.isEmpty()
    if name != "packing":
        assert found.columns == docs.columns
