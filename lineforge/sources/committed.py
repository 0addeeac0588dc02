"""Append-only folders with a commit log, for exactly-once loads and stream sinks.

Layout of a table folder::

    {table}/data/run={run_id}/attempt={attempt}/      Parquet files of one run attempt
    {table}/_commits/{run_id / 1000}/{run_id}-{n}.json   the attempts that make up the table

A run first writes its data into a fresh attempt folder, then commits by adding one small file
that names all attempts readers see from then on. A run that stops before its commit leaves an
attempt nobody reads; a run that is replayed after it committed (a restarted stream re-running
its last batch) changes nothing. Either way every run's rows appear exactly once, and nothing
is deleted. A table has one writer at a time (one loader, or one streaming query).

:func:`compact` joins the data of many small runs into one attempt, and many of these into a
larger one. However many runs there have been, readers open one commit file and at most
``FAN_IN`` folders for each power of ``FAN_IN`` in the number of runs.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

# Attempts of one size that are joined into one of the next size.
FAN_IN = 16
# Commit files in a folder; to find the latest one, only the names of one folder are listed.
_COMMITS_PER_FOLDER = 1000


class Attempt(NamedTuple):
    """A committed attempt; ``level`` tells how often its rows were joined with those of others."""

    run_id: int
    attempt: str
    level: int = 0


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, latest first; none if there is no such folder."""
    files, path = _file_system(spark, folder)
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted((n for n in names if n[0] not in "._"), reverse=True)


def committed_attempts(spark: SparkSession, table: str) -> list[Attempt]:
    """The attempts that make up the table, in run order."""
    log = f"{table.rstrip('/')}/_commits"
    for folder in _names(spark, log):
        for name in _names(spark, f"{log}/{folder}"):
            files, path = _file_system(spark, f"{log}/{folder}/{name}")
            stream = files.open(path)
            try:
                text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            return [Attempt(*entry) for entry in json.loads(text)]
    return []


def _write_commit(spark: SparkSession, table: str, attempts: list[Attempt], turn: int = 0) -> None:
    run_id = attempts[-1].run_id
    folder = f"{table.rstrip('/')}/_commits/{run_id // _COMMITS_PER_FOLDER:015d}"
    files, hidden = _file_system(spark, f"{folder}/_{uuid.uuid4().hex}")
    stream = files.create(hidden)
    stream.write(json.dumps(attempts).encode())
    stream.close()
    # Readers see the file under its name only when it is complete.
    _, path = _file_system(spark, f"{folder}/{run_id:018d}-{turn:03d}.json")
    if not files.rename(hidden, path):
        raise OSError(f"could not commit {path}")


def attempt_dir(table: str, run_id: int, attempt: str) -> str:
    return f"{table.rstrip('/')}/data/run={run_id}/attempt={attempt}"


def new_attempt() -> str:
    return uuid.uuid4().hex


def committed_runs(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """``(run_id, attempt)`` of the attempts that make up the table, in run order."""
    return [(a.run_id, a.attempt) for a in committed_attempts(spark, table)]


def next_run_id(spark: SparkSession, table: str) -> int:
    runs = committed_runs(spark, table)
    return (runs[-1][0] + 1) if runs else 0


def write_attempt(df: DataFrame, table: str, run_id: int, attempt: str) -> str:
    """Write one run attempt's rows (never over an existing folder)."""
    path = attempt_dir(table, run_id, attempt)
    df.write.mode("errorifexists").parquet(path)
    return path


def commit(spark: SparkSession, table: str, run_id: int, attempt: str, alone: bool = False) -> bool:
    """Make a written attempt visible; False if the run, or a later one, had committed before.

    With ``alone`` the table consists of this attempt from now on.
    """
    earlier = committed_attempts(spark, table)
    if earlier and earlier[-1].run_id >= run_id:
        return False
    _write_commit(spark, table, [*([] if alone else earlier), Attempt(run_id, attempt)])
    return True


def compact(spark: SparkSession, log: str, tables: dict[str, StructType | str]) -> None:
    """Join the latest attempts while ``FAN_IN`` of them are of one size.

    ``tables`` are the schemas, by folder, of all tables whose attempts the table ``log``
    commits. Every row is copied once for each size it passes. A stop at any point changes
    nothing that readers see.
    """
    attempts = committed_attempts(spark, log)
    while attempts:
        level = attempts[-1].level
        last = [a for a in attempts if a.level <= level]
        if len(last) < FAN_IN:
            return
        joined = Attempt(last[-1].run_id, new_attempt(), level + 1)
        for table, schema in tables.items():
            rows = read_attempts(spark, table, schema, [(a.run_id, a.attempt) for a in last])
            write_attempt(rows.drop("run_id"), table, joined.run_id, joined.attempt)
        attempts = [*attempts[: -len(last)], joined]
        _write_commit(spark, log, attempts, joined.level)


def read_attempts(
    spark: SparkSession, table: str, schema: StructType | str, attempts: list[tuple[int, str]]
) -> DataFrame:
    """Rows of the given ``(run_id, attempt)`` folders of ``table``, with their ``run_id``.

    The folders are read in one scan; ``run_id`` comes from the folder names as a partition
    column. A job that writes several tables per run commits once, in one log, and reads
    each table at the attempts that log names.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    if not attempts:
        return spark.createDataFrame([], schema).withColumn("run_id", F.lit(None).cast("bigint"))
    paths = [attempt_dir(table, r, a) for r, a in attempts]
    stored = StructType(list(schema.fields)).add("run", LongType()).add("attempt", StringType())
    data = (
        spark.read.option("basePath", f"{table.rstrip('/')}/data").schema(stored).parquet(*paths)
    )
    return data.withColumnRenamed("run", "run_id").drop("attempt")


def read_committed(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All rows of ``table``'s own committed runs, with their ``run_id``."""
    return read_attempts(spark, table, schema, committed_runs(spark, table))
