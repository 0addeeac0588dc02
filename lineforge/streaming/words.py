"""Running word counts over text lines as they arrive.

Documents arrive one after another in the order of their names, each line with its number and
sometimes more than once. Every micro-batch counts the tokens of the lines that are new, adds
them to the counts so far and publishes the complete counts as a new committed snapshot, which
after the whole input has streamed equals the batch word count.

To tell new lines from repeated ones, a snapshot also keeps the numbers of the lines seen, but
only of the document that may still go on, the last one by name. When a later document begins,
those of the earlier one are dropped, so what is kept does not grow with finished documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.tokens import split_tokens
from lineforge.operators.joins import materialize
from lineforge.sources import committed

TEXT_DDL = "doc_name string, line_no bigint, value string"
COUNTS_DDL = "Name string, Id bigint"
OPEN_DDL = "doc_name string, line_no bigint"


def _count_batch(state_dir: str):
    counts_dir, open_dir = f"{state_dir}/counts", f"{state_dir}/open"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs = committed.committed_runs(spark, counts_dir)
        if runs and runs[-1][0] >= batch_id:  # replayed after a stop, but counted before it
            return
        counts = committed.read_attempts(spark, counts_dir, COUNTS_DDL, runs).drop("run_id")
        seen = committed.read_attempts(spark, open_dir, OPEN_DDL, runs).drop("run_id")
        lines = batch.select("doc_name", "line_no", "value").distinct()
        lines = materialize(lines.join(seen, ["doc_name", "line_no"], "left_anti"))
        new = lines.select(F.explode(split_tokens("value")).alias("Name")).groupBy("Name").agg(
            F.count(F.lit(1)).alias("Id")
        )
        total = counts.union(new).groupBy("Name").agg(F.sum("Id").alias("Id"))
        known = seen.union(lines.select("doc_name", "line_no"))
        still_open = known.where(F.col("doc_name") == known.select(F.max("doc_name")).scalar())
        attempt = committed.new_attempt()
        committed.write_attempt(total, counts_dir, batch_id, attempt)
        committed.write_attempt(still_open, open_dir, batch_id, attempt)
        committed.commit(spark, counts_dir, batch_id, attempt, alone=True)

    return run


def start_word_count_stream(
    spark: SparkSession,
    lines_dir: str,
    state_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the running word count over Parquet text-line files landing in ``lines_dir``.

    A repeated line counts once if it arrives before a document with a greater name begins.
    """
    lines = (
        spark.readStream.schema(TEXT_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(lines_dir)
    )
    writer = lines.writeStream.foreachBatch(_count_batch(state_dir)).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest committed snapshot of the running counts."""
    runs = committed.committed_runs(spark, f"{state_dir}/counts")
    return committed.read_attempts(spark, f"{state_dir}/counts", COUNTS_DDL, runs).drop("run_id")


def open_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """``doc_name, line_no`` of the lines seen of the document that may still go on."""
    runs = committed.committed_runs(spark, f"{state_dir}/counts")
    return committed.read_attempts(spark, f"{state_dir}/open", OPEN_DDL, runs).drop("run_id")
