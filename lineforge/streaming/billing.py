"""Continuous billing ingest.

The stream reads arrival records (one row per landed file: ``file_path, file_name,
size_bytes, modified_at, arrived_at``) from a folder that grows as files land. Each
micro-batch takes its files' lines from the line table and conforms them exactly like the
batch load, with the batch's processing time as load time; adjustments and rejects go to
commit-logged folders under the state folder, compacted as batches add up. Files without lines
add nothing.

Each batch reads the line table once, between the first and last path of its own files, and
stores of their lines only what conforming needs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lineforge.operators.joins import materialize, materialize_measured
from lineforge.plans.billing import (
    ADJUSTMENT_COLUMNS,
    ADJUSTMENT_DDL,
    accepted,
    conform_records,
    layouts_of,
    lines_of_files,
    rejects_of,
)
from lineforge.plans.billing_load import REJECT_DDL
from lineforge.sources import committed

ARRIVAL_DDL = (
    "file_path string, file_name string, size_bytes bigint, modified_at timestamp, "
    "arrived_at timestamp"
)


def _ingest_batch(lines: DataFrame, state_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load_time = datetime.now(timezone.utc)
        arrived, _, arrived_bytes = materialize_measured(batch.select("file_path").distinct())
        batch_lines = lines_of_files(lines, arrived, arrived_bytes)
        records = materialize(conform_records(batch_lines, load_time, layouts_of(batch_lines)))
        attempt = committed.new_attempt()
        committed.write_attempt(
            accepted(records).select(*ADJUSTMENT_COLUMNS), f"{state_dir}/adjustments",
            batch_id, attempt,
        )
        committed.write_attempt(rejects_of(records), f"{state_dir}/rejects", batch_id, attempt)
        committed.commit(spark, f"{state_dir}/batches", batch_id, attempt)
        committed.compact(
            spark,
            f"{state_dir}/batches",
            {f"{state_dir}/adjustments": ADJUSTMENT_DDL, f"{state_dir}/rejects": REJECT_DDL},
        )

    return run


def start_billing_stream(
    spark: SparkSession,
    arrivals_dir: str,
    lines: DataFrame,
    state_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the ingest stream; returns the ``StreamingQuery``.

    With ``available_now`` the query processes everything that has landed and stops;
    otherwise it keeps running. Either way it resumes from its checkpoint after a stop.
    """
    arrivals = (
        spark.readStream.schema(ARRIVAL_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(arrivals_dir)
    )
    writer = (
        arrivals.writeStream.foreachBatch(_ingest_batch(lines, state_dir))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_adjustments(spark: SparkSession, state_dir: str) -> DataFrame:
    """Adjustments of every committed batch."""
    batches = committed.committed_runs(spark, f"{state_dir}/batches")
    return committed.read_attempts(
        spark, f"{state_dir}/adjustments", ADJUSTMENT_DDL, batches
    ).select(*ADJUSTMENT_COLUMNS)


def streamed_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected records of every committed batch."""
    batches = committed.committed_runs(spark, f"{state_dir}/batches")
    return committed.read_attempts(spark, f"{state_dir}/rejects", REJECT_DDL, batches).drop("run_id")
