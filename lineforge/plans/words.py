"""Word statistics over text lines (``doc_name, line_no, value``).

A line that appears more than once (same document and line number) counts once. Tokens
are split at single spaces (see :mod:`lineforge.functions.tokens`). Counting aggregates
combine map-side, so a very frequent token adds one partial row per task, not a skewed
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineforge.functions.tokens import split_tokens
from lineforge.operators.joins import join_checked, materialize
from lineforge.operators.sketches import heavy_hitters
from lineforge.sources.files import csv_scan, csv_write
from lineforge.sources.lines import read_numbered_lines


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (doc_name, line_no).

    Rows equal in (doc_name, line_no) are whole copies, so a hash ``distinct`` over the three
    columns removes them without the sort that a keyed ``dropDuplicates`` would plan.
    """
    return lines.select("doc_name", "line_no", "value").distinct()


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``doc_name, line_no, position, token`` (position 0-based)."""
    return distinct_lines(lines).select(
        "doc_name",
        "line_no",
        F.posexplode(split_tokens("value")).alias("position", "token"),
    ).select("doc_name", "line_no", F.col("position").cast("int"), "token")


def _tokens(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines).select(
        "doc_name", F.explode(split_tokens("value")).alias("token")
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token: ``Name`` the token, ``Id`` its count."""
    return _tokens(lines).groupBy(F.col("token").alias("Name")).agg(
        F.count(F.lit(1)).alias("Id")
    )


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines for a word-count table."""
    return counts.select(F.format_string("(%s,%d)", "Name", "Id").alias("value"))


WORD_COUNT_LINE = r"(?s)^\((.*),(-?\d+)\)\z"


def read_word_count_lines(spark, path: str) -> DataFrame:
    """Parse ``(word,count)`` lines back into ``Name, Id`` (the count is the last field, so
    words holding commas or parentheses survive)."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.regexp_extract("value", WORD_COUNT_LINE, 1).alias("Name"),
        F.regexp_extract("value", WORD_COUNT_LINE, 2).cast("bigint").alias("Id"),
    )


def export_word_count(lines: DataFrame, path: str) -> DataFrame:
    """Write token counts as headerless CSV, replacing an earlier export at ``path``.

    Returns the export as its readers see it; every token survives, the empty one included.
    """
    counts = word_count(lines)
    csv_write(counts, path, mode="overwrite", keep_whitespace=True)
    rows = csv_scan(
        lines.sparkSession, path, header=False, schema="Name string, Id bigint",
        keep_whitespace=True, multiline=True,
    )
    return rows.select(F.coalesce("Name", F.lit("")).alias("Name"), "Id")


def _fingerprint(lines: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes; equal for the same rows in any order."""
    row = F.xxhash64("doc_name", "line_no", "value", F.col("value").isNull())
    return tuple(lines.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first())


def copy_text(lines: DataFrame, path: str) -> DataFrame:
    """Copy text lines to ``{path}/text``, plain text files with one line per row.

    Documents follow each other in order, so the number of files depends on the amount of
    text, not on the number of documents. ``{path}/lines`` holds the document and number of
    every line by its place in the text files. Fails if ``path`` holds a copy already, and if the copy
    read back differs from ``lines``. Returns the copy as its readers see it.
    """
    placed = materialize(
        lines.select("doc_name", "line_no", "value")
        .repartitionByRange("doc_name", "line_no")
        .sortWithinPartitions("doc_name", "line_no")
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id())
    )
    placed.select(
        "place", "doc_name", "line_no", F.col("value").isNull().alias("missing")
    ).write.mode("errorifexists").parquet(f"{path}/lines")
    parts = placed.agg(F.coalesce(F.max("part") + 1, F.lit(1))).first()[0]
    # Text file n holds the lines of part n, also if executors come and go between the writes.
    (
        placed.repartitionById(parts, F.col("part"))
        .sortWithinPartitions("place")
        .select("value")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(f"{path}/text")
    )
    copied = read_copied_text(lines.sparkSession, path)
    if _fingerprint(copied) != _fingerprint(lines):
        raise ValueError(f"the text copied to {path} differs from its source")
    return copied


def read_copied_text(spark: SparkSession, path: str) -> DataFrame:
    """``doc_name, line_no, value`` of a copy that :func:`copy_text` wrote."""
    part = F.regexp_extract("file_path", r"part-(\d+)[^/]*$", 1).cast("bigint")
    text = read_numbered_lines(spark, f"{path}/text", line_sep="\n").select(
        # The places of a part start at its number times 2^33.
        (F.shiftleft(part, 33) + F.col("line_no") - 1).alias("place"),
        F.col("line").alias("text"),
    )
    places = spark.read.schema(
        "place bigint, doc_name string, line_no bigint, missing boolean"
    ).parquet(f"{path}/lines")
    return places.join(text, "place").select(
        "doc_name", "line_no", F.when(~F.col("missing"), F.col("text")).alias("value")
    )


def word_count_top_k(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in binary order; ``rank`` 1-based.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a merge of k rows
    per partition, never a full sort.
    """
    top = word_count(lines).orderBy(F.col("Id").desc(), F.col("Name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("Id").desc(), F.col("Name").asc()))
    return top.select(rank.cast("int").alias("rank"), "Name", "Id")


def word_count_by_document(lines: DataFrame) -> DataFrame:
    """Occurrences of each token within each document."""
    return _tokens(lines).groupBy("doc_name", F.col("token").alias("Name")).agg(
        F.count(F.lit(1)).alias("n")
    )


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per token: number of documents containing it and total occurrences.

    Counted in two combining aggregates (per document and token, then per token) instead
    of a distinct count.
    """
    return (
        word_count_by_document(lines)
        .groupBy("Name")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("bigint").alias("Id"))
    )


def document_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each document that set it apart: frequent there, in few others.

    A word scores its occurrences in the document times the natural logarithm of all documents
    over those that contain it, rounded to 6 decimals. Words of every document are left out, and
    so are empty tokens. Equal scores rank by word in binary order.

    Documents count before any word is looked at, so those without words count too. The word
    counts are stored once and read for both the document frequencies and the scores. Each task
    keeps the best ``k`` words of a document before documents are brought together.
    """
    documents = lines.select("doc_name").distinct().count()
    counts = materialize(word_count_by_document(lines).where(F.col("Name") != ""))
    frequency = counts.groupBy("Name").agg(F.count(F.lit(1)).alias("n_docs"))
    telling = frequency.where(F.col("n_docs") < documents)
    score = F.round(F.col("n") * F.ln(F.lit(float(documents)) / F.col("n_docs")), 6)
    scored = join_checked(counts, telling, "Name").withColumn("score", score)
    best = Window.partitionBy("doc_name").orderBy(F.desc("score"), "Name")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("doc_name", "rank", F.col("Name").alias("word"), "n", "n_docs", "score")
    )


def word_distinct_approx(lines: DataFrame, relative_sd: float = 0.007) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of the vocabulary size."""
    return _tokens(lines).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("token", relative_sd).alias("approx_distinct"),
    )


def word_heavy_hitters(
    lines: DataFrame, support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens, with approximate counts, found
    with bounded-memory frequent-item summaries."""
    return heavy_hitters(_tokens(lines), "token", support, error).select(
        F.col("item").alias("Name"), "approx_count"
    )


# Reference SQL (DuckDB) over the tables as views. --------------------------------------

TEXT_TOKENS_CTE_SQL = """
lines AS (SELECT DISTINCT doc_name, line_no, value FROM text_lines),
split AS (
  SELECT doc_name, line_no,
         CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM lines),
tokens AS (
  SELECT doc_name, line_no, unnest(range(len(t))) AS position, unnest(t) AS token FROM split)
"""
LINE_TOKENS_SQL = f"""WITH {TEXT_TOKENS_CTE_SQL}
SELECT doc_name, line_no, CAST(position AS INTEGER) AS position, token FROM tokens
"""
WORD_COUNT_SQL = f"""WITH {TEXT_TOKENS_CTE_SQL}
SELECT token AS "Name", count(*) AS "Id" FROM tokens GROUP BY token
"""
WORD_COUNT_BY_DOCUMENT_SQL = f"""WITH {TEXT_TOKENS_CTE_SQL}
SELECT doc_name, token AS "Name", count(*) AS n FROM tokens GROUP BY doc_name, token
"""
WORD_DOCUMENT_FREQUENCY_SQL = f"""WITH {TEXT_TOKENS_CTE_SQL}
SELECT token AS "Name", count(DISTINCT doc_name) AS n_docs, count(*) AS "Id"
FROM tokens GROUP BY token
"""
DOCUMENT_KEYWORDS_SQL = f"""WITH {TEXT_TOKENS_CTE_SQL},
counts AS (
  SELECT doc_name, token AS word, count(*) AS n FROM tokens WHERE token <> '' GROUP BY ALL),
frequency AS (SELECT word, count(*) AS n_docs FROM counts GROUP BY word),
total AS (SELECT count(DISTINCT doc_name) AS documents FROM text_lines),
scored AS (
  SELECT doc_name, word, n, n_docs, round(n * ln(documents / n_docs), 6) AS score
  FROM counts JOIN frequency USING (word) CROSS JOIN total WHERE n_docs < documents)
SELECT doc_name, CAST(row_number() OVER (PARTITION BY doc_name ORDER BY score DESC, word) AS INTEGER)
         AS rank, word, n, n_docs, score
FROM scored QUALIFY rank <= 10
"""
WORD_COUNT_TOP_K_SQL = f"""WITH {TEXT_TOKENS_CTE_SQL},
counts AS (SELECT token AS "Name", count(*) AS "Id" FROM tokens GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY "Id" DESC, "Name" ASC) AS INTEGER) AS rank,
       "Name", "Id"
FROM counts ORDER BY "Id" DESC, "Name" ASC LIMIT 100
"""
TEXT_COPY_SQL = "SELECT doc_name, line_no, value FROM text_lines"
