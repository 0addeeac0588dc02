"""Monthly sales CSV feed: typing, quarantine of bad values and trend reports.

The feed arrives as all-string columns. :func:`type_sales` gives the 13 typed columns;
every conversion is strict and ANSI-independent, so a bad value becomes null (and shows up
in :func:`conversion_failures`) instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions.casts import date_from_iso_prefix, date_from_mdy, int_truncated
from lineforge.sources.files import csv_scan, csv_write

# Typed output columns, in order; 'US Zip' keeps the name of the CSV header.
SALES_COLUMNS = [
    "Transaction_date", "Product", "Price", "Payment_Type", "Name", "City", "State",
    "Country", "Account_Created", "Last_Login", "Latitude", "Longitude", "US Zip",
]
# Raw column holding each checked typed column.
CHECKED_COLUMNS = {
    "Transaction_date": "Transaction_date",
    "Price": "Price",
    "Account_Created": "Account_Created",
    "Last_Login": "Last_Login",
    "US Zip": "US_Zip",
}
DEFAULT_PAYMENT = "Visa"


def _typers():
    return {
        "Transaction_date": date_from_mdy,
        "Price": int_truncated,
        "Account_Created": date_from_iso_prefix,
        "Last_Login": date_from_iso_prefix,
        "US Zip": int_truncated,
    }


def _raw_name(df: DataFrame, name: str) -> str:
    """Raw column for an output name; the feed may spell the zip column either way."""
    if name == "US Zip":
        return "US_Zip" if "US_Zip" in df.columns else "US Zip"
    return name


def type_sales(raw: DataFrame) -> DataFrame:
    """The 13 typed sales columns (dates as dates, price and zip as ints)."""
    typers = _typers()
    cols = []
    for name in SALES_COLUMNS:
        src = F.col(f"`{_raw_name(raw, name)}`")
        cols.append((typers[name](src) if name in typers else src).alias(name))
    return raw.select(*cols)


def sales_by_payment(raw: DataFrame, payment: str = DEFAULT_PAYMENT) -> DataFrame:
    """Typed sales paid with exactly ``payment`` (case and spaces matter)."""
    return type_sales(raw).where(F.col("Payment_Type") == F.lit(payment))


def export_by_payment(raw: DataFrame, path: str, payment: str = DEFAULT_PAYMENT) -> DataFrame:
    """Write the typed sales of one payment type as headerless CSV; fails if ``path`` exists.

    Returns the export as its readers see it.
    """
    rows = sales_by_payment(raw, payment)
    csv_write(rows, path, keep_whitespace=True)
    return csv_scan(
        rows.sparkSession, path, header=False, schema=rows.schema, keep_whitespace=True, multiline=True
    )


def conversion_failures(raw: DataFrame) -> DataFrame:
    """Raw values present (not empty or all spaces) whose typed value is null, counted per
    output column and exact raw value."""
    typers = _typers()
    checks = [
        F.struct(
            F.lit(out).alias("column_name"),
            F.col(f"`{_raw_name(raw, out)}`").alias("raw_value"),
            typers[out](F.col(f"`{_raw_name(raw, out)}`")).isNull().alias("failed"),
        )
        for out in CHECKED_COLUMNS
    ]
    exploded = raw.select(F.explode(F.array(*checks)).alias("c")).select("c.*")
    return (
        exploded.where(
            F.col("raw_value").isNotNull()
            & (F.ltrim(F.col("raw_value")) != "")
            & F.col("failed")
        )
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def failing_rows(raw: DataFrame) -> DataFrame:
    """Input rows with at least one present value that fails typing (for quarantine)."""
    typers = _typers()
    bad = F.lit(False)
    for out in CHECKED_COLUMNS:
        src = F.col(f"`{_raw_name(raw, out)}`")
        bad = bad | (src.isNotNull() & (F.ltrim(src) != "") & typers[out](src).isNull())
    return raw.where(bad)


def quarantine(raw: DataFrame, path: str) -> None:
    """Write the input rows holding a value that fails typing to ``path`` (Parquet, raw
    strings unchanged); fails if ``path`` exists."""
    failing_rows(raw).write.mode("errorifexists").parquet(path)


def payment_type_profile(raw: DataFrame) -> DataFrame:
    """Rows per exact raw payment type, with its trimmed lower-case form."""
    return (
        raw.groupBy("Payment_Type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("folded", F.lower(F.trim("Payment_Type")))
    )


def daily_trend(raw: DataFrame) -> DataFrame:
    """Per sale date and raw payment type: sales, priced sales and total price."""
    return (
        type_sales(raw)
        .groupBy("Transaction_date", "Payment_Type")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.count("Price").alias("n_priced"),
            F.sum("Price").cast("bigint").alias("total_price"),
        )
    )


def monthly_trend(raw: DataFrame, payment: str = DEFAULT_PAYMENT) -> DataFrame:
    """Per month and product: sales, total price and sales paid exactly by ``payment``."""
    return (
        type_sales(raw)
        .withColumn("month", F.date_format("Transaction_date", "yyyy-MM"))
        .groupBy("month", "Product")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.sum("Price").cast("bigint").alias("total_price"),
            F.count_if(F.col("Payment_Type") == F.lit(payment)).alias("n_visa"),
        )
    )


def by_country_payment(raw: DataFrame) -> DataFrame:
    """Per raw country and payment type: sales, revenue and distinct buyer names."""
    return (
        type_sales(raw)
        .groupBy("Country", "Payment_Type")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.sum("Price").cast("bigint").alias("total_price"),
            F.count_distinct("Name").alias("n_names"),
        )
    )


# Monthly feed files are named sales_<yyyy>_<MM>.csv.
FEED_FILE_MONTH = r"^sales_(\d{4})_(\d{2})\.csv\z"


def out_of_month(raw: DataFrame) -> DataFrame:
    """Per feed file: rows, rows with a sale date, and dates before or after the month the
    file is named for (null file month when the name does not follow the pattern)."""
    year = F.regexp_extract("src_file", FEED_FILE_MONTH, 1)
    month = F.regexp_extract("src_file", FEED_FILE_MONTH, 2)
    start = F.when(year != "", F.try_to_date(F.concat_ws("-", year, month, F.lit("01")), "yyyy-MM-dd"))
    typed = raw.select("src_file", date_from_mdy("Transaction_date").alias("d"), start.alias("start"))
    return typed.groupBy("src_file").agg(
        F.date_format(F.first("start"), "yyyy-MM").alias("file_month"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("d").alias("n_dated"),
        F.count_if(F.col("d") < F.col("start")).alias("n_before"),
        F.count_if(F.col("d") > F.last_day("start")).alias("n_after"),
    )


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Per feed file: rows, distinct rows and rows that repeat an earlier identical row."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("src_file").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_repeated"),
    )


def price_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile price per product (bounded sketch per group)."""
    return (
        type_sales(raw)
        .where(F.col("Price").isNotNull())
        .groupBy("Product")
        .agg(
            F.count(F.lit(1)).alias("n_priced"),
            F.percentile_approx("Price", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "Product",
            "n_priced",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


# Reference SQL (DuckDB) over the tables as views. --------------------------------------


def _int_sql(x: str) -> str:
    t = f"trim({x})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]*)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || '0' || "
        f"regexp_extract({t}, '^[+-]?([0-9]*)', 1) AS INTEGER) END"
    )


def _iso_date_sql(x: str) -> str:
    t = f"trim({x})"
    pattern = "'^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?$'"
    y = f"regexp_extract({t}, {pattern}, 1)"
    m = f"coalesce(nullif(regexp_extract({t}, {pattern}, 3), ''), '1')"
    d = f"coalesce(nullif(regexp_extract({t}, {pattern}, 5), ''), '1')"
    return (
        f"CASE WHEN regexp_full_match({t}, {pattern[:-2]}', 's') THEN "
        f"CAST(try_strptime({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), "
        "'%Y-%m-%d') AS DATE) END"
    )


_MDY_SQL = (
    "CASE WHEN regexp_full_match(split_part(Transaction_date, ' ', 1), "
    "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(split_part(Transaction_date, ' ', 1), '%m/%d/%Y') AS DATE) END"
)

SALES_TYPED_CTE_SQL = f"""
typed AS (
  SELECT {_MDY_SQL} AS Transaction_date, Product, {_int_sql('Price')} AS Price, Payment_Type,
         Name, City, State, Country, {_iso_date_sql('Account_Created')} AS Account_Created,
         {_iso_date_sql('Last_Login')} AS Last_Login, Latitude, Longitude,
         {_int_sql('US_Zip')} AS "US Zip",
         Transaction_date AS raw_Transaction_date, Price AS raw_Price,
         Account_Created AS raw_Account_Created, Last_Login AS raw_Last_Login,
         US_Zip AS raw_US_Zip
  FROM sales_feed)
"""
_TYPED_COLUMNS = ", ".join(f'"{c}"' for c in SALES_COLUMNS)

SALES_TYPED_SQL = f"WITH {SALES_TYPED_CTE_SQL} SELECT {_TYPED_COLUMNS} FROM typed"
SALES_BY_PAYMENT_SQL = f"WITH {SALES_TYPED_CTE_SQL} SELECT {_TYPED_COLUMNS} FROM typed WHERE Payment_Type = 'Visa'"
SALES_CONVERSION_FAILURES_SQL = f"""WITH {SALES_TYPED_CTE_SQL},
checks AS (
  SELECT 'Transaction_date' AS column_name, raw_Transaction_date AS raw_value,
         Transaction_date IS NULL AS failed FROM typed
  UNION ALL SELECT 'Price', raw_Price, Price IS NULL FROM typed
  UNION ALL SELECT 'Account_Created', raw_Account_Created, Account_Created IS NULL FROM typed
  UNION ALL SELECT 'Last_Login', raw_Last_Login, Last_Login IS NULL FROM typed
  UNION ALL SELECT 'US Zip', raw_US_Zip, "US Zip" IS NULL FROM typed)
SELECT column_name, raw_value, count(*) AS n_rows FROM checks
WHERE raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, ' *') AND failed
GROUP BY ALL
"""
SALES_PAYMENT_TYPE_PROFILE_SQL = """
SELECT Payment_Type, count(*) AS n_rows, lower(trim(Payment_Type)) AS folded
FROM sales_feed GROUP BY Payment_Type
"""
SALES_DAILY_TREND_SQL = f"""WITH {SALES_TYPED_CTE_SQL}
SELECT Transaction_date, Payment_Type, count(*) AS n_sales, count(Price) AS n_priced,
       CAST(sum(Price) AS BIGINT) AS total_price
FROM typed GROUP BY ALL
"""
SALES_MONTHLY_TREND_SQL = f"""WITH {SALES_TYPED_CTE_SQL}
SELECT strftime(Transaction_date, '%Y-%m') AS month, Product, count(*) AS n_sales,
       CAST(sum(Price) AS BIGINT) AS total_price,
       count(*) FILTER (WHERE Payment_Type = 'Visa') AS n_visa
FROM typed GROUP BY ALL
"""
SALES_BY_COUNTRY_PAYMENT_SQL = f"""WITH {SALES_TYPED_CTE_SQL}
SELECT Country, Payment_Type, count(*) AS n_sales, CAST(sum(Price) AS BIGINT) AS total_price,
       count(DISTINCT Name) AS n_names
FROM typed GROUP BY ALL
"""
SALES_OUT_OF_MONTH_SQL = f"""WITH
files AS (
  SELECT src_file, Transaction_date AS d,
         CASE WHEN regexp_full_match(src_file, 'sales_[0-9]{{4}}_[0-9]{{2}}\\.csv')
              THEN try_strptime(regexp_extract(src_file, '([0-9]{{4}}_[0-9]{{2}})', 1) || '_01',
                                '%Y_%m_%d')::DATE END AS start
  FROM (SELECT src_file, {_MDY_SQL} AS Transaction_date FROM sales_feed))
SELECT src_file, strftime(any_value(start), '%Y-%m') AS file_month, count(*) AS n_rows,
       count(d) AS n_dated, count(*) FILTER (WHERE d < start) AS n_before,
       count(*) FILTER (WHERE d > last_day(start)) AS n_after
FROM files GROUP BY src_file
"""
_FEED_COLUMNS = (
    "src_file, Transaction_date, Product, Price, Payment_Type, Name, City, State, Country, "
    "Account_Created, Last_Login, Latitude, Longitude, US_Zip"
)
SALES_REPEATED_ROWS_SQL = f"""
SELECT src_file, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(copies - 1) AS BIGINT) AS n_repeated
FROM (SELECT {_FEED_COLUMNS}, count(*) AS copies FROM sales_feed GROUP BY {_FEED_COLUMNS})
GROUP BY src_file
"""
