"""Entry points: each takes a session and the folder holding the Parquet tables
(``{tables_dir}/{name}.parquet``), reads what it needs and returns the job's DataFrame.

Jobs with side effects (writes, incremental loads, streams) keep their state under the
session's checkpoint folder (``spark.checkpoint.dir``) and return the table they wrote,
read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lineforge.plans import (
    actors,
    adjustment_reports,
    billing,
    billing_load,
    deliveries,
    file_checks,
    folders,
    sales,
    statements,
    students,
    typed_adjustments,
    words,
)
from lineforge.session import work_dir
from lineforge.sources.files import csv_scan, csv_write, read_table, text_write_single

# Fixed load time used by the entry points, so that their results are reproducible.
LOAD_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)
# Record type counted by the presence check, name looked up among students, top-k size.
PRESENCE_RECORD_TYPE = billing.ADJUSTMENT_RECORD
STUDENT_NAME = "Ganbex"
TOP_K = 100


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bill_lines")


# Billing folder -----------------------------------------------------------------------

def _load(spark: SparkSession, tables_dir: str, layout: str | None, purpose: str) -> DataFrame:
    out = work_dir(spark, purpose)
    return billing_load.load_adjustments(
        _lines(spark, tables_dir), f"{out}/adjustments", f"{out}/rejects", LOAD_AS_OF, layout
    )


def billing_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All adjustment records of every billing file, conformed to 42 columns, appended as CSV
    to a new adjustments folder with rejects written beside it."""
    return _load(spark, tables_dir, None, "billing-adjustments")


def billing_adjustments_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustment records of wide billing files only, loaded like the full load."""
    return _load(spark, tables_dir, billing.WIDE, "billing-adjustments-wide")


def billing_adjustments_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustment records of narrow billing files, absent columns padded with nulls."""
    return _load(spark, tables_dir, billing.NARROW, "billing-adjustments-narrow")


def billing_adjustments_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adjustments CSV folder read back with its 42-column schema."""
    out = work_dir(spark, "billing-csv-roundtrip")
    billing_load.load_adjustments(
        _lines(spark, tables_dir), f"{out}/adjustments", f"{out}/rejects", LOAD_AS_OF
    )
    return billing_load.read_adjustments_csv(spark, f"{out}/adjustments")


def billing_adjustments_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustments loaded by incremental runs until no new file remains."""
    state = work_dir(spark, "billing-incremental")
    files = read_table(spark, tables_dir, "bill_files")
    lines = _lines(spark, tables_dir)
    while billing_load.run_incremental(spark, files, lines, state) > 0:
        pass
    return billing_load.incremental_adjustments(spark, state)


def billing_adjustments_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored adjustments after upserting every delivery by file name."""
    target = work_dir(spark, "billing-merge")
    billing_load.apply_deliveries(
        spark, read_table(spark, tables_dir, "bill_files"), _lines(spark, tables_dir), target,
        LOAD_AS_OF,
    )
    return billing_load.current_adjustments(spark, target)


def billing_adjustments_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustment records lacking a required field, one row per missing field: the rejects
    table the load writes beside its adjustments folder, read back."""
    out = work_dir(spark, "billing-rejects")
    billing_load.load_adjustments(
        _lines(spark, tables_dir), f"{out}/adjustments", f"{out}/rejects", LOAD_AS_OF
    )
    return spark.read.schema(billing_load.REJECT_DDL).parquet(f"{out}/rejects")


def billing_adjustments_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adjustments with real dates, quantities and amounts; values that can't be read are
    written beside them."""
    out = work_dir(spark, "billing-typed")
    return typed_adjustments.load_typed_adjustments(
        _lines(spark, tables_dir), f"{out}/adjustments", f"{out}/failed", LOAD_AS_OF
    )


def billing_redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-sent billing file changed against the delivery before it."""
    return deliveries.redelivery_changes(
        read_table(spark, tables_dir, "bill_files"), _lines(spark, tables_dir)
    )


def billing_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late billing files per feed and bill month; the late files are written to a new folder."""
    return deliveries.late_arrivals(
        read_table(spark, tables_dir, "bill_files"),
        _lines(spark, tables_dir),
        work_dir(spark, "billing-late-files"),
    )


def billing_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges, discounts, taxes and adjustments of each billing file."""
    return deliveries.invoice_totals(_lines(spark, tables_dir))


def billing_file_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each billing file is complete and its header fits the account in its name; the
    files to hold back are written to a new folder."""
    return file_checks.hold_back_failed(
        read_table(spark, tables_dir, "bill_files"),
        _lines(spark, tables_dir),
        work_dir(spark, "billing-held-back"),
    )


def billing_account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement of every account with a running balance; files that can't be placed are
    written to a new folder."""
    return statements.account_statement(
        read_table(spark, tables_dir, "bill_files"),
        _lines(spark, tables_dir),
        work_dir(spark, "billing-unplaced"),
    )


def billing_layout_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout of each billing file from the width of its first non-blank line."""
    return billing.detect_layouts(_lines(spark, tables_dir))


def billing_record_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustment records per billing file, zero included."""
    return billing.record_presence(_lines(spark, tables_dir), PRESENCE_RECORD_TYPE)


def billing_record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank billing line split into raw fields."""
    return billing.record_scan(_lines(spark, tables_dir))


def billing_record_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per billing file and raw record type."""
    return billing.record_type_counts(_lines(spark, tables_dir))


def billing_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered data file: layout, lines, adjustments, rejected and loaded records."""
    return billing.load_report(read_table(spark, tables_dir, "bill_files"), _lines(spark, tables_dir))


def billing_stray_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billing file: layout, first width and lines of another width."""
    return billing.stray_widths(_lines(spark, tables_dir))


def billing_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billing file: raw rows, distinct lines and repeated copies."""
    return billing.repeated_lines(_lines(spark, tables_dir))


def billing_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names delivered more than once and their current delivery."""
    return folders.redelivered_files(read_table(spark, tables_dir, "bill_files"))


def file_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the billing folder with its account code."""
    return folders.file_accounts(read_table(spark, tables_dir, "bill_files"))


def account_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, distinct names and bytes per account code."""
    return folders.account_file_counts(read_table(spark, tables_dir, "bill_files"))


# Adjustment reports -------------------------------------------------------------------

def adjustments_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustment counts and amounts per account code and category."""
    return adjustment_reports.adjustments_by_account(_lines(spark, tables_dir))


def adjustments_by_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustment count and net amount per invoice file name."""
    return adjustment_reports.adjustments_by_invoice(_lines(spark, tables_dir))


def adjustments_monthly_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly adjustment trend per category."""
    return adjustment_reports.adjustments_monthly_by_category(_lines(spark, tables_dir))


def adjustment_amount_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount quality and range per layout and category."""
    return adjustment_reports.adjustment_amount_profile(_lines(spark, tables_dir))


def adjustments_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and blank counts per layout and conformed column."""
    return adjustment_reports.adjustments_null_profile(_lines(spark, tables_dir))


def adjustment_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount percentiles per category."""
    return adjustment_reports.adjustment_amount_quantiles(_lines(spark, tables_dir))


def account_orders_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customer orders per account code."""
    return adjustment_reports.account_orders_distinct(_lines(spark, tables_dir))


# Sales feed ---------------------------------------------------------------------------

def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_feed")


def sales_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales feed row with its 13 columns typed."""
    return sales.type_sales(_sales(spark, tables_dir))


def sales_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales paid by Visa."""
    return sales.sales_by_payment(_sales(spark, tables_dir))


def sales_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Visa sales of a CSV feed with a header line, exported as headerless CSV and read
    back from the export."""
    out = work_dir(spark, "sales-export")
    csv_write(_sales(spark, tables_dir), f"{out}/feed", header=True, keep_whitespace=True)
    feed = csv_scan(spark, f"{out}/feed", keep_whitespace=True, multiline=True)
    return sales.export_by_payment(feed, f"{out}/visa")


def sales_conversion_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales values that fail typing, per column and value; the failing input rows are
    written to a quarantine folder."""
    raw = _sales(spark, tables_dir)
    sales.quarantine(raw, work_dir(spark, "sales-quarantine"))
    return sales.conversion_failures(raw)


def sales_payment_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per exact raw payment type."""
    return sales.payment_type_profile(_sales(spark, tables_dir))


def sales_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales and revenue per payment type."""
    return sales.daily_trend(_sales(spark, tables_dir))


def sales_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, revenue and Visa share per product."""
    return sales.monthly_trend(_sales(spark, tables_dir))


def sales_by_country_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, revenue and distinct buyers per country and payment type."""
    return sales.by_country_payment(_sales(spark, tables_dir))


def sales_out_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: sale dates before or after the month the file is named for."""
    return sales.out_of_month(_sales(spark, tables_dir))


def sales_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: rows, distinct rows and repeated copies."""
    return sales.repeated_rows(_sales(spark, tables_dir))


def sales_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per product."""
    return sales.price_quantiles(_sales(spark, tables_dir))


# Text ---------------------------------------------------------------------------------

def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over all text lines, written as one text file of ``(word,count)`` lines
    and read back from it."""
    out = work_dir(spark, "word-count")
    counts = words.word_count(_text(spark, tables_dir))
    text_write_single(words.word_count_lines(counts), out)
    return words.read_word_count_lines(spark, out)


def word_count_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over all text lines, written as headerless CSV and read back from it."""
    return words.export_word_count(_text(spark, tables_dir), work_dir(spark, "word-count-csv"))


def text_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines copied to a new folder as text files, read back from the copy."""
    return words.copy_text(_text(spark, tables_dir), work_dir(spark, "text-copy"))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its position in the line."""
    return words.line_tokens(_text(spark, tables_dir))


def word_count_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent tokens."""
    return words.word_count_top_k(_text(spark, tables_dir), TOP_K)


def word_count_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per document."""
    return words.word_count_by_document(_text(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and occurrences per token."""
    return words.word_document_frequency(_text(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each document apart."""
    return words.document_keywords(_text(spark, tables_dir))


def word_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and estimated vocabulary size."""
    return words.word_distinct_approx(_text(spark, tables_dir))


def word_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all tokens."""
    return words.word_heavy_hitters(_text(spark, tables_dir))


# Students and actors ------------------------------------------------------------------

def typed_table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student rows typed by a run-time spec, exported as headerless CSV to a new folder under
    the checkpoint root and read back from there."""
    raw = read_table(spark, tables_dir, "student_rows")
    return students.export_typed_table(raw, work_dir(spark, "typed-table-export"))


def student_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed student rows with a given name."""
    typed = students.typed_table(read_table(spark, tables_dir, "student_rows"))
    return students.lookup_by_name(typed, STUDENT_NAME)


def actor_info_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actors joined to all their film credits."""
    return actors.actor_info_join(
        read_table(spark, tables_dir, "actor"), read_table(spark, tables_dir, "actor_info")
    )


def actor_credit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits per actor plus credits of unknown actors."""
    return actors.actor_credit_counts(
        read_table(spark, tables_dir, "actor"), read_table(spark, tables_dir, "actor_info")
    )


def actor_extract_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-id actors with credits, extracted by one query and loaded into a target table."""
    target = work_dir(spark, "actor-extract-load")
    return actors.catalog_extract_load(
        spark,
        actors.LOW_ID_ACTORS_QUERY,
        target,
        {
            "actor": read_table(spark, tables_dir, "actor"),
            "actor_info": read_table(spark, tables_dir, "actor_info"),
        },
        {"below_id": 20},
    )
