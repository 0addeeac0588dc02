"""Actors and their film credits (two database tables, ``actor`` and ``actor_info``)."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.sources import jdbc

# The extract run at the source: one row per credit of every actor below an id. Names in
# braces are the source tables.
LOW_ID_ACTORS_QUERY = """
SELECT actor_id, who.first_name, who.last_name
FROM {actor} AS who INNER JOIN {actor_info} AS credit USING (actor_id)
WHERE actor_id < :below_id
"""


def actor_info_join(actor: DataFrame, actor_info: DataFrame) -> DataFrame:
    """Every (actor, credit) pair with equal ids; unknown and null ids drop.

    One actor may hold a large share of the credits; adaptive execution splits that key's
    partition when the join is planned as a shuffle join.
    """
    return actor.select("actor_id", "first_name", "last_name").join(
        actor_info.select("actor_id", "film_info"), "actor_id", "inner"
    )


def actor_credit_counts(actor: DataFrame, actor_info: DataFrame) -> DataFrame:
    """Credits per actor (zero included) plus one row counting credits of unknown actors."""
    credits = actor_info.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n"))
    known = actor.select("actor_id", "first_name", "last_name").join(credits, "actor_id", "left")
    per_actor = known.select(
        "actor_id", "first_name", "last_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_credits"),
    )
    unknown = (
        credits.join(actor.select("actor_id"), "actor_id", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_credits"))
        .select(
            F.lit(None).cast("bigint").alias("actor_id"),
            F.lit(None).cast("string").alias("first_name"),
            F.lit(None).cast("string").alias("last_name"),
            "n_credits",
        )
    )
    return per_actor.unionByName(unknown)


def _inside(file_uri: str, folder: str) -> bool:
    """True when ``file_uri`` lies in ``folder`` (schemes compared only when both have one)."""
    f, d = urlparse(file_uri), urlparse(folder)
    if f.scheme and d.scheme and (f.scheme, f.netloc) != (d.scheme, d.netloc):
        return False
    f_path = unquote(f.path if f.scheme else file_uri).rstrip("/")
    d_path = unquote(d.path if d.scheme else folder).rstrip("/")
    return f_path == d_path or f_path.startswith(d_path + "/")


def catalog_extract_load(
    spark: SparkSession,
    query: str,
    target_path: str,
    source_tables: dict[str, DataFrame],
    parameters: dict[str, object] | None = None,
) -> DataFrame:
    """Run ``query`` as one SQL statement over ``source_tables`` and replace the Parquet
    table at ``target_path`` with the result; returns the stored table.

    The whole query runs in the source engine (here Spark SQL), as it would in a database. It
    names the given tables in braces and ``parameters`` with a colon; no view is left behind. A target whose files the query reads is refused, since
    overwriting it would destroy the input before it is read.
    """
    extract = spark.sql(query, args=parameters, **source_tables)
    if any(_inside(f, target_path) for f in extract.inputFiles()):
        raise ValueError(f"target {target_path} is read by the extract query")
    extract.write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)


def jdbc_extract_load(
    spark: SparkSession,
    url: str,
    query: str,
    target_table: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Run ``query`` in the database and replace ``target_table`` with its result; returns
    the stored table."""
    if jdbc.query_reads_table(query, target_table):
        raise ValueError(f"target {target_table} is read by the extract query")
    extract = jdbc.jdbc_scan(spark, url, query, properties)
    jdbc.jdbc_overwrite(extract, url, target_table, properties)
    return jdbc.jdbc_scan(spark, url, f"SELECT * FROM {target_table}", properties)


# Reference SQL (DuckDB) over the tables as views. --------------------------------------

ACTOR_INFO_JOIN_SQL = """
SELECT a.actor_id, a.first_name, a.last_name, b.film_info
FROM actor a JOIN actor_info b ON a.actor_id = b.actor_id
"""
ACTOR_CREDIT_COUNTS_SQL = """
SELECT a.actor_id, a.first_name, a.last_name,
       (SELECT count(*) FROM actor_info b WHERE b.actor_id = a.actor_id) AS n_credits
FROM actor a
UNION ALL
SELECT NULL, NULL, NULL, count(*) FROM actor_info b
WHERE b.actor_id IS NULL OR b.actor_id NOT IN (SELECT actor_id FROM actor)
"""
ACTOR_EXTRACT_LOAD_SQL = """
SELECT actor.actor_id, actor.first_name, actor.last_name
FROM actor JOIN actor_info ON actor_info.actor_id = actor.actor_id
WHERE actor.actor_id < 20
"""
