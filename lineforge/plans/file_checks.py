"""Checks of delivered billing files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions.fields import field, first_field, is_blank, split_fields, starts_record
from lineforge.functions.names import account_code
from lineforge.operators.joins import materialize
from lineforge.plans.billing import BILLING_RECORDS_CTE_SQL
from lineforge.plans.deliveries import HEADER_RECORD
from lineforge.plans.folders import data_files

TRAILER_RECORD = "TRAILER"
# Field of a HEADER record that holds the account of the bill.
HEADER_ACCOUNT_FIELD = 2
CHECKS = ["has_header", "has_trailer", "account_matches"]


def _is_record(record_type: str):
    return starts_record("line", record_type) & (first_field("line") == F.lit(record_type))


def check_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether each delivered data file is complete and belongs to the account in its name.

    A complete file begins with a HEADER record and ends with a TRAILER record, blank lines
    aside. Its account is right if the header names the account code of the file name. A file
    without lines fails all checks; no check is null.

    Only line numbers are aggregated per file, so each task sends on one short row for a file of
    any size. The header's account comes from a scan of HEADER records alone.
    """
    ends = (
        lines.where(~is_blank("line"))
        .groupBy("file_path")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.max(F.when(_is_record(TRAILER_RECORD), F.col("line_no"))).alias("trailer_line_no"),
        )
    )
    headers = (
        lines.where(_is_record(HEADER_RECORD))
        .select(
            "file_path",
            F.col("line_no").alias("first_line_no"),
            field(split_fields("line"), HEADER_ACCOUNT_FIELD).alias("header_account"),
            F.lit(True).alias("found"),
        )
        .distinct()
    )

    def true_only(check):
        return F.coalesce(check, F.lit(False))

    return (
        data_files(files)
        .select("file_path", "file_name", account_code("file_name").alias("account_num"))
        .join(ends, "file_path", "left")
        .join(headers, ["file_path", "first_line_no"], "left")
        .select(
            "file_path",
            "file_name",
            "account_num",
            true_only(F.col("found")).alias("has_header"),
            true_only(F.col("trailer_line_no") == F.col("last_line_no")).alias("has_trailer"),
            true_only(F.col("header_account") == F.col("account_num")).alias("account_matches"),
        )
        .withColumn("passed", F.col("has_header") & F.col("has_trailer") & F.col("account_matches"))
    )


def hold_back_failed(files: DataFrame, lines: DataFrame, held_dir: str) -> DataFrame:
    """:func:`check_files`, with the files to hold back written to ``held_dir`` as ``file_path``
    and ``failed``, the names of the checks they failed. Fails if ``held_dir`` exists."""
    checked = materialize(check_files(files, lines))
    failed = F.filter(F.array(*(F.when(~F.col(c), F.lit(c)) for c in CHECKS)), F.isnotnull)
    checked.where(~F.col("passed")).select("file_path", failed.alias("failed")).write.mode(
        "errorifexists"
    ).parquet(held_dir)
    return checked


# Reference SQL (DuckDB) over the tables as views. --------------------------------------

FILE_CHECKS_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL},
ends AS (
  SELECT file_path, arg_min(struct_pack(f := f), line_no) AS first,
         arg_max(struct_pack(f := f), line_no) AS last
  FROM parsed WHERE NOT blank GROUP BY file_path),
checked AS (
  SELECT b.file_path, b.file_name,
         CASE WHEN length(b.file_name) >= 16 THEN substring(b.file_name, 14, 3) END AS account_num,
         coalesce(e.first.f[1] = 'HEADER', false) AS has_header,
         coalesce(e.last.f[1] = 'TRAILER', false) AS has_trailer, e.first.f[3] AS header_account
  FROM bill_files b LEFT JOIN ends e ON b.file_path = e.file_path
  WHERE NOT starts_with(b.file_name, '_') AND NOT starts_with(b.file_name, '.')),
matched AS (
  SELECT *, has_header AND coalesce(header_account = account_num, false) AS account_matches
  FROM checked)
SELECT file_path, file_name, account_num, has_header, has_trailer, account_matches,
       has_header AND has_trailer AND account_matches AS passed
FROM matched
"""
