"""Reports over the conformed adjustments: amounts, accounts, invoices, months, quality.

All of them start from :func:`lineforge.plans.billing.conform_records` (accepted records
only) and aggregate with map-side combining, so a hot account or file costs one partial
row per task rather than a skewed shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions.casts import amount_decimal, month_from_yyyymmdd
from lineforge.functions.names import account_code
from lineforge.plans.billing import (
    ADJUSTMENT_STRING_COLUMNS,
    BILLING_RECORDS_CTE_SQL,
    CATEGORY,
    accepted,
    conform_records,
)

AMOUNT = "AdjustmentAmount"


def _loaded(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    records = accepted(conform_records(lines, as_of))
    return records.withColumn("amount", amount_decimal(AMOUNT))


def adjustments_by_account(lines: DataFrame) -> DataFrame:
    """Per account code (from the invoice file name) and category: records, valid amounts
    and their exact total."""
    return (
        _loaded(lines)
        .withColumn("account_num", account_code("InvoiceId"))
        .groupBy("account_num", CATEGORY)
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("amount").alias("n_valid"),
            F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        )
    )


def adjustments_by_invoice(lines: DataFrame) -> DataFrame:
    """Per invoice file name (deliveries combined): records, invalid amounts, net amount and
    credits (valid amounts below zero)."""
    return (
        _loaded(lines)
        .groupBy("InvoiceId")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("amount").isNull()).alias("n_invalid"),
            F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
            F.count_if(F.col("amount") < 0).alias("n_credits"),
        )
    )


def adjustments_monthly_by_category(lines: DataFrame) -> DataFrame:
    """Per adjustment month (``yyyy-MM`` of a real yyyyMMdd date, else null) and category."""
    return (
        _loaded(lines)
        .withColumn("month", month_from_yyyymmdd("AdjustementDate"))
        .groupBy("month", CATEGORY)
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("amount").alias("n_valid"),
            F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        )
    )


def adjustment_amount_profile(lines: DataFrame) -> DataFrame:
    """Per layout and category: null and invalid amounts, and the range of valid ones."""
    return (
        _loaded(lines)
        .groupBy("layout", CATEGORY)
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col(AMOUNT).isNull()).alias("n_null"),
            F.count_if(F.col(AMOUNT).isNotNull() & F.col("amount").isNull()).alias("n_invalid"),
            F.min("amount").cast("decimal(22,2)").alias("min_amount"),
            F.max("amount").cast("decimal(22,2)").alias("max_amount"),
            F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        )
    )


def adjustments_null_profile(lines: DataFrame) -> DataFrame:
    """Per layout and string column: rows, nulls and blanks (empty or only spaces).

    One aggregate computes all columns' counts in a single pass; the wide result is then
    unpivoted to one row per column.
    """
    loaded = _loaded(lines)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in ADJUSTMENT_STRING_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & (F.ltrim(F.col(c)) == "")).alias(f"blank__{c}"))
    wide = loaded.groupBy("layout").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"null__{c}").alias("n_null"),
                    F.col(f"blank__{c}").alias("n_blank"),
                )
                for c in ADJUSTMENT_STRING_COLUMNS
            ]
        )
    )
    return wide.select("layout", "n_rows", stacked.alias("s")).select(
        "layout", "s.column_name", "n_rows", "s.n_null", "s.n_blank"
    )


# Cents that a bigint holds, as an amount.
_LARGEST = "92233720368547758.07"


def adjustment_amount_quantiles(lines: DataFrame, k: int = 4000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid amounts per category.

    A KLL sketch of whole cents per group and task, of a size that ``k`` bounds, keeps true
    amounts; at the default the rank error is below 0.1 % of the group's amounts. Amounts of over
    92 quadrillion, which the sketch can't tell apart, stand for the greatest (least) of them.
    """
    large = F.lit(_LARGEST).cast("decimal(22,2)")
    inside = F.greatest(F.least("amount", large), -large)
    cents = (inside * 100).cast("bigint")

    def amount(q: float):
        found = (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) / F.lit(100).cast("decimal(3,0)")).cast(
            "decimal(22,2)"
        )
        return F.when(found == large, F.col("most")).when(found == -large, F.col("least")).otherwise(found)

    return (
        _loaded(lines)
        .where(F.col("amount").isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.kll_sketch_agg_bigint(cents, k).alias("sketch"),
            F.max("amount").alias("most"),
            F.min("amount").alias("least"),
        )
        .select(
            CATEGORY, "n_valid", *(amount(q).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99))
        )
    )


def account_orders_distinct(lines: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per account code: exact record count and the approximate number of distinct customer
    orders (HyperLogLog++; ``relative_sd`` is the standard error of the estimate)."""
    return (
        _loaded(lines)
        .withColumn("account_num", account_code("InvoiceId"))
        .groupBy("account_num")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.approx_count_distinct("CustomerOrderNumber1", relative_sd).alias("approx_orders"),
        )
    )


# Reference SQL (DuckDB) over the tables as views. --------------------------------------

_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(replace(trim(\"AdjustmentAmount\"), ',', ''), "
    "'-?[0-9]+(\\.[0-9]{1,2})?') "
    "THEN CAST(replace(trim(\"AdjustmentAmount\"), ',', '') AS DECIMAL(22,2)) END"
)
_VALUED = f"{BILLING_RECORDS_CTE_SQL}, valued AS (SELECT *, {_AMOUNT_SQL} AS amount FROM loaded)"
_ACCOUNT_SQL = (
    "CASE WHEN length(\"InvoiceId\") >= 16 THEN substring(\"InvoiceId\", 14, 3) END"
)

ADJUSTMENTS_BY_ACCOUNT_SQL = f"""WITH {_VALUED}
SELECT {_ACCOUNT_SQL} AS account_num, "AdjustementCategory", count(*) AS n_records,
       count(amount) AS n_valid, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM valued GROUP BY ALL
"""
ADJUSTMENTS_BY_INVOICE_SQL = f"""WITH {_VALUED}
SELECT "InvoiceId", count(*) AS n_records, count(*) FILTER (WHERE amount IS NULL) AS n_invalid,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       count(*) FILTER (WHERE amount < 0) AS n_credits
FROM valued GROUP BY ALL
"""
ADJUSTMENTS_MONTHLY_BY_CATEGORY_SQL = f"""WITH {_VALUED}
SELECT CASE WHEN regexp_full_match("AdjustementDate", '[0-9]{{8}}')
            THEN strftime(try_strptime("AdjustementDate", '%Y%m%d'), '%Y-%m') END AS month,
       "AdjustementCategory", count(*) AS n_records, count(amount) AS n_valid,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM valued GROUP BY ALL
"""
ADJUSTMENT_AMOUNT_PROFILE_SQL = f"""WITH {_VALUED}
SELECT layout, "AdjustementCategory", count(*) AS n_records,
       count(*) FILTER (WHERE "AdjustmentAmount" IS NULL) AS n_null,
       count(*) FILTER (WHERE "AdjustmentAmount" IS NOT NULL AND amount IS NULL) AS n_invalid,
       min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM valued GROUP BY ALL
"""
ADJUSTMENTS_NULL_PROFILE_SQL = f"WITH {BILLING_RECORDS_CTE_SQL} " + " UNION ALL ".join(
    f"""SELECT layout, '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE "{c}" IS NULL) AS n_null,
       count(*) FILTER (WHERE "{c}" IS NOT NULL AND regexp_full_match("{c}", ' *')) AS n_blank
FROM loaded GROUP BY layout"""
    for c in ADJUSTMENT_STRING_COLUMNS
)
