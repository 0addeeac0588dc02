"""The billing landing folder as a table of files (``bill_files``: path, name, size,
modification and arrival times)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions.names import account_code


def data_files(files: DataFrame) -> DataFrame:
    """Delivered data files: names starting with neither ``_`` (markers) nor ``.`` (hidden)."""
    name = F.col("file_name")
    return files.where(~name.startswith("_") & ~name.startswith("."))


def file_accounts(files: DataFrame) -> DataFrame:
    """Every file of the folder with the account code embedded in its name."""
    return files.select("file_path", "file_name", account_code("file_name").alias("account_num"))


def account_file_counts(files: DataFrame) -> DataFrame:
    """Per account code: files, distinct names, total bytes and the latest arrival."""
    return (
        files.select("file_name", "size_bytes", "arrived_at", account_code("file_name").alias("account_num"))
        .where(F.col("account_num").isNotNull())
        .groupBy("account_num")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_distinct("file_name").alias("n_names"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.max("arrived_at").alias("last_arrived"),
        )
    )


def current_deliveries(files: DataFrame) -> DataFrame:
    """Per data file name, the delivery that is current: the greatest ``arrived_at``,
    ties to the greater ``file_path``. Columns ``file_name, file_path, arrived_at``."""
    latest = F.max_by(
        F.struct("file_path", "arrived_at"), F.struct("arrived_at", "file_path")
    )
    return (
        data_files(files)
        .groupBy("file_name")
        .agg(latest.alias("current"))
        .select("file_name", "current.file_path", "current.arrived_at")
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    """Data file names delivered more than once and which delivery is current."""
    return (
        data_files(files)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
            F.max_by("file_path", F.struct("arrived_at", "file_path")).alias("current_path"),
        )
        .where(F.col("deliveries") >= 2)
    )


# Reference SQL (DuckDB) over the tables as views. --------------------------------------

FILE_ACCOUNTS_SQL = """
SELECT file_path, file_name,
       CASE WHEN length(file_name) >= 16 THEN substring(file_name, 14, 3) END AS account_num
FROM bill_files
"""
ACCOUNT_FILE_COUNTS_SQL = """
SELECT substring(file_name, 14, 3) AS account_num, count(*) AS n_files,
       count(DISTINCT file_name) AS n_names, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       max(arrived_at) AS last_arrived
FROM bill_files WHERE length(file_name) >= 16
GROUP BY substring(file_name, 14, 3)
"""
REDELIVERED_FILES_SQL = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY file_name
                               ORDER BY arrived_at DESC, file_path DESC) AS rn
  FROM bill_files
  WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.'))
SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrived,
       max(arrived_at) AS last_arrived, max(CASE WHEN rn = 1 THEN file_path END) AS current_path
FROM d GROUP BY file_name HAVING count(*) >= 2
"""
