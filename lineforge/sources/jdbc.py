"""JDBC extract and load.

A query is sent to the database as a derived table, so joins and filters run at the source
and only the result crosses the network. Large results can be read in parallel by giving a
numeric partition column and its bounds. Connection settings (URL, user, password, driver)
are supplied by the caller; none are stored here.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``query`` in the database and read its result."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) extract_source")
        .options(**(properties or {}))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def jdbc_overwrite(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Replace the whole contents of a database table with ``df``.

    Overwriting a table that ``df`` itself reads would empty it before the read; callers
    should check with :func:`query_reads_table` first.
    """
    (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .options(**(properties or {}))
        .save()
    )


def query_reads_table(query: str, table: str) -> bool:
    """True when ``table`` (optionally schema-qualified) appears as a name in ``query``."""
    names = {table.lower(), table.split(".")[-1].lower()}
    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_$]*(?:\.[A-Za-z_][A-Za-z0-9_$]*)?", query))
    found = {w.lower() for w in words} | {w.split(".")[-1].lower() for w in words}
    return bool(names & found)
