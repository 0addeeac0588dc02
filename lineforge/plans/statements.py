"""Monthly statements of billing accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineforge.functions.names import account_code
from lineforge.operators.joins import materialize
from lineforge.plans.deliveries import INVOICE_PARTS, INVOICE_TOTALS_SQL, bill_dates, invoice_totals
from lineforge.plans.folders import current_deliveries

PARTS = list(INVOICE_PARTS.values())
_AMOUNT = "decimal(22,2)"


def account_statement(files: DataFrame, lines: DataFrame, left_out_dir: str) -> DataFrame:
    """What each account was billed per calendar month, with a running balance.

    Every month from an account's first to its last bill has a row; one without a bill has no
    files and zero amounts and repeats the balance before it. Of a re-sent file only the current
    delivery counts. Files without an account code or a bill date can't be placed: they are
    written to ``left_out_dir`` as ``file_path`` and ``missing``. Fails if that folder exists.

    Lines are summed per file and files per month before any account is put in order, so a
    window holds one row for each month of an account, however many bills it gets.
    """
    current = materialize(
        current_deliveries(files)
        .join(bill_dates(lines), "file_path", "left")
        .select(
            "file_path",
            account_code("file_name").alias("account_num"),
            F.trunc("bill_date", "month").alias("first_day"),
        )
    )
    missing = F.filter(
        F.array(
            F.when(F.col("account_num").isNull(), F.lit("account")),
            F.when(F.col("first_day").isNull(), F.lit("bill date")),
        ),
        F.isnotnull,
    )
    current.where("account_num is null or first_day is null").select(
        "file_path", missing.alias("missing")
    ).write.mode("errorifexists").parquet(left_out_dir)

    zero = F.lit(0).cast(_AMOUNT)
    months = (
        current.where("account_num is not null and first_day is not null")
        .join(invoice_totals(lines).select("file_path", *PARTS), "file_path", "left")
        .groupBy("account_num", "first_day")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            *(F.coalesce(F.sum(c).cast(_AMOUNT), zero).alias(c) for c in PARTS),
        )
        .withColumn("total", sum((F.col(c) for c in PARTS[1:]), F.col(PARTS[0])).cast(_AMOUNT))
    )
    in_order = Window.partitionBy("account_num").orderBy("first_day")
    # Each month with a bill also stands for the months up to the next bill.
    until = F.coalesce(F.add_months(F.lead("first_day").over(in_order), -1), F.col("first_day"))
    balanced = months.select(
        "*",
        F.sum("total").over(in_order).cast(_AMOUNT).alias("balance"),
        F.sequence("first_day", until, F.expr("interval 1 month")).alias("days"),
    )
    has_bill = F.col("day") == F.col("first_day")
    return balanced.withColumn("day", F.explode("days")).select(
        "account_num",
        F.date_format("day", "yyyy-MM").alias("month"),
        F.when(has_bill, F.col("n_files")).otherwise(F.lit(0)).cast("bigint").alias("n_files"),
        *(F.when(has_bill, F.col(c)).otherwise(zero).alias(c) for c in [*PARTS, "total"]),
        "balance",
    )


# Reference SQL (DuckDB) over the tables as views. --------------------------------------

_SUMS = ", ".join(f"coalesce(sum(t.{c}), 0) AS {c}" for c in PARTS)
_CURRENT_SQL = """(
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_path DESC) AS rn
  FROM bill_files WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.'))"""
ACCOUNT_STATEMENT_SQL = f"""WITH totals AS ({INVOICE_TOTALS_SQL}),
headers AS (
  SELECT file_path, arg_min(struct_pack(day := string_split(line, '|')[4]), line_no).day AS day
  FROM bill_lines WHERE string_split(line, '|')[1] = 'HEADER' GROUP BY file_path),
placed AS (
  SELECT b.file_path, substring(b.file_name, 14, 3) AS account_num,
         CAST(date_trunc('month', try_strptime(h.day, '%Y%m%d')) AS DATE) AS month
  FROM {_CURRENT_SQL} b JOIN headers h ON b.file_path = h.file_path
  WHERE rn = 1 AND length(b.file_name) >= 16 AND regexp_full_match(h.day, '[0-9]{{8}}')),
spans AS (
  SELECT account_num, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
  FROM placed WHERE month IS NOT NULL GROUP BY account_num),
monthly AS (
  SELECT s.account_num, s.month, count(p.file_path) AS n_files, {_SUMS}
  FROM spans s LEFT JOIN placed p ON s.account_num = p.account_num AND s.month = p.month
  LEFT JOIN totals t ON p.file_path = t.file_path
  GROUP BY s.account_num, s.month)
SELECT account_num, strftime(month, '%Y-%m') AS month, n_files, {", ".join(PARTS)},
       {" + ".join(PARTS)} AS total,
       sum({" + ".join(PARTS)}) OVER (PARTITION BY account_num ORDER BY month) AS balance
FROM monthly
"""
