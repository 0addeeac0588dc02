"""Deliveries of billing files: what a re-sent file changed, which files came late, and how much
of an invoice is adjusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineforge.functions.casts import amount_decimal, date_from_yyyymmdd
from lineforge.functions.fields import (
    field,
    field_count,
    first_field,
    is_blank,
    path_basename,
    split_fields,
    starts_record,
)
from lineforge.operators.joins import materialize, materialize_measured
from lineforge.plans.billing import (
    ADJUSTMENT_RECORD,
    BILLING_RECORDS_CTE_SQL,
    NARROW_FIELDS,
    WIDE_FIELDS,
    WIDE_WIDTH,
    accepted,
    conform_records,
    layouts_of,
    lines_of_files,
)
from lineforge.plans.folders import data_files

AMOUNT = "AdjustmentAmount"
HEADER_RECORD = "HEADER"
# Field of a HEADER record that holds the bill date.
BILL_DATE_FIELD = 3
# Record types that make up an invoice, and the column with the sum of each.
INVOICE_PARTS = {
    "CHARGES": "charges",
    "DISCOUNTS": "discounts",
    "TAXES": "taxes",
    ADJUSTMENT_RECORD: "adjustments",
}


def redelivery_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What each re-sent file changed in its adjustment records against the delivery before it.

    One row per delivery after the first of a file name. Records are the same if their lines are
    equal character for character, wherever they stand; a line that occurs several times in both
    deliveries is the same as often as in the one that has fewer. Only the lines of names
    delivered more than once are looked at.
    """
    order = Window.partitionBy("file_name").orderBy("arrived_at", "file_path")
    resent, _, _ = materialize_measured(
        data_files(files)
        .withColumn("previous_path", F.lag("file_path").over(order))
        .where("previous_path is not null")
        .select("file_path", "file_name", "previous_path")
    )
    sides = resent.select(
        F.col("file_path").alias("delivery"),
        F.inline(
            F.array(
                F.struct(F.col("previous_path").alias("of_path"), F.lit(True).alias("before")),
                F.struct(F.col("file_path").alias("of_path"), F.lit(False).alias("before")),
            )
        ),
    )
    compared, _, size = materialize_measured(sides.select(F.col("of_path").alias("file_path")).distinct())
    kept = lines_of_files(lines, compared, size)
    records = accepted(conform_records(kept, layouts=layouts_of(kept)))
    # A line's copies within a file become one row before anything is compared.
    counted = records.groupBy("file_path", "line").agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount_decimal(AMOUNT)).alias("amount")
    )
    sided = counted.join(sides, F.col("file_path") == F.col("of_path"))

    def of(before: bool, column: str):
        return F.sum(F.when(F.col("before") == before, F.col(column)))

    lines_of_both = sided.groupBy("delivery", "line").agg(
        F.coalesce(of(True, "n"), F.lit(0)).alias("before"),
        F.coalesce(of(False, "n"), F.lit(0)).alias("after"),
        of(True, "amount").alias("amount_before"),
        of(False, "amount").alias("amount_after"),
    )
    totals = lines_of_both.groupBy("delivery").agg(
        F.sum("before").alias("before"),
        F.sum("after").alias("after"),
        F.sum(F.least("before", "after")).alias("same"),
        *(F.sum(c).cast("decimal(22,2)").alias(c) for c in ("amount_before", "amount_after")),
    )
    before, after, same = (F.coalesce(c, F.lit(0)) for c in ("before", "after", "same"))
    return resent.join(totals, F.col("file_path") == F.col("delivery"), "left").select(
        "file_path",
        "file_name",
        "previous_path",
        before.alias("n_before"),
        after.alias("n_after"),
        same.alias("n_same"),
        (before - same).alias("n_dropped"),
        (after - same).alias("n_added"),
        "amount_before",
        "amount_after",
    )


def bill_dates(lines: DataFrame) -> DataFrame:
    """``file_path, bill_date`` of files with a HEADER record, dated by the first of these.

    The date is null if that record holds none.
    """
    headers = lines.where(
        starts_record("line", HEADER_RECORD) & (first_field("line") == F.lit(HEADER_RECORD))
    )
    date = date_from_yyyymmdd(field(split_fields("line"), BILL_DATE_FIELD))
    return (
        headers.select("file_path", "line_no", date.alias("bill_date"))
        .groupBy("file_path")
        .agg(F.min_by("bill_date", "line_no").alias("bill_date"))
    )


def delivery_delays(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivered data file with its feed (the folder it lies in), bill date and delay.

    The delay counts the days from the bill date to the day of arrival in UTC; both are null for
    undated files.
    """
    arrived = F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone()))
    feed = F.regexp_extract("file_path", r"([^/]+)/[^/]*\z", 1)
    return (
        data_files(files)
        .join(bill_dates(lines), "file_path", "left")
        .select(
            "file_path",
            F.nullif(feed, F.lit("")).alias("feed"),
            "bill_date",
            F.datediff(arrived, "bill_date").alias("delay"),
        )
    )


def late_arrivals(files: DataFrame, lines: DataFrame, late_dir: str, min_days: int = 10) -> DataFrame:
    """Per feed and bill month: files, those that arrived ``min_days`` or more after their bill
    date, and the longest delay. Undated files form a group of each feed.

    The late files are written to ``late_dir`` with path, bill date and delay; fails if it exists.
    """
    delays = materialize(delivery_delays(files, lines))
    late = F.col("delay") >= min_days
    delays.where(late).select("file_path", "bill_date", "delay").write.mode("errorifexists").parquet(
        late_dir
    )
    return delays.groupBy("feed", F.date_format("bill_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(late).alias("n_late"),
        F.max("delay").alias("max_delay"),
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per billing file: exact sums of its charges, discounts, taxes and adjustments.

    The amount stands in another field in wide files than in narrow ones, and the layout is only
    known once the whole file has been seen. Each line therefore gives its amount for either
    layout, and the file picks the sums of its own: one pass, no join, and a file of any size is
    summed by many tasks. Adjustments that the load rejects don't count.
    """
    kind = F.when(first_field("line").isin(*INVOICE_PARTS), first_field("line"))
    fields = lines.select("file_path", "line_no", "line", kind.alias("kind")).select(
        "file_path",
        "line_no",
        "kind",
        F.when(~is_blank("line"), field_count("line")).alias("width"),
        F.when(F.col("kind").isNotNull(), split_fields("line")).alias("fields"),
    )
    is_adjustment = F.col("kind") == F.lit(ADJUSTMENT_RECORD)
    no_category, no_sub_category = field("fields", 1).isNull(), field("fields", 2).isNull()
    rows = fields.select(
        "file_path",
        "line_no",
        "width",
        F.when(~is_adjustment | ~no_category, F.col("kind")).alias("wide_kind"),
        F.when(~is_adjustment | ~(no_category | no_sub_category), F.col("kind")).alias("narrow_kind"),
        amount_decimal(field("fields", WIDE_FIELDS.index(AMOUNT))).alias("wide_amount"),
        amount_decimal(field("fields", NARROW_FIELDS.index(AMOUNT))).alias("narrow_amount"),
    ).distinct()

    def sums(layout: str):
        kind, amount = F.col(f"{layout}_kind"), F.col(f"{layout}_amount")
        return F.struct(
            F.count(kind).alias("n_records"),
            F.count_if(kind.isNotNull() & amount.isNull()).alias("n_invalid"),
            *(
                F.sum(F.when(kind == F.lit(part), amount)).cast("decimal(22,2)").alias(name)
                for part, name in INVOICE_PARTS.items()
            ),
        ).alias(layout)

    totals = rows.groupBy("file_path").agg(
        F.min_by("width", F.when(F.col("width").isNotNull(), F.col("line_no"))).alias("first_width"),
        sums("wide"),
        sums("narrow"),
    )
    own = F.when(F.col("first_width") == WIDE_WIDTH, F.col("wide")).otherwise(F.col("narrow"))
    return (
        totals.where("first_width is not null")
        .select("file_path", path_basename("file_path").alias("file_name"), own.alias("own"))
        .select("file_path", "file_name", "own.*")
    )


# Reference SQL (DuckDB) over the tables as views. --------------------------------------


def _amount_sql(text: str) -> str:
    text = f"replace(trim({text}, ' '), ',', '')"
    return (
        f"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
        f"THEN TRY_CAST({text} AS DECIMAL(22,2)) END"
    )


_DELIVERED = "NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')"
_SAME_LINES_SQL = """(SELECT coalesce(sum(least(x.n, y.n)), 0) FROM per_line x JOIN per_line y
     ON x.line = y.line WHERE x.file_path = d.previous_path AND y.file_path = d.file_path)"""
REDELIVERY_CHANGES_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL},
d AS (SELECT * FROM (
  SELECT file_path, file_name,
         lag(file_path) OVER (PARTITION BY file_name ORDER BY arrived_at, file_path) AS previous_path
  FROM bill_files WHERE {_DELIVERED}) WHERE previous_path IS NOT NULL),
per_line AS (SELECT file_path, line, count(*) AS n FROM loaded GROUP BY file_path, line),
per_file AS (SELECT file_path, count(*) AS n, sum({_amount_sql('"AdjustmentAmount"')}) AS amount
             FROM loaded GROUP BY file_path),
compared AS (
  SELECT d.*, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after, {_SAME_LINES_SQL} AS n_same,
         b.amount AS amount_before, a.amount AS amount_after
  FROM d LEFT JOIN per_file b ON b.file_path = d.previous_path
         LEFT JOIN per_file a ON a.file_path = d.file_path)
SELECT file_path, file_name, previous_path, n_before, n_after, n_same,
       n_before - n_same AS n_dropped, n_after - n_same AS n_added, amount_before, amount_after
FROM compared
"""
LATE_ARRIVALS_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL},
headers AS (
  SELECT file_path, min_by(coalesce(f[4], ''), line_no) AS text FROM parsed
  WHERE f[1] = 'HEADER' GROUP BY file_path),
dated AS (
  SELECT nullif(regexp_extract(b.file_path, '([^/]+)/[^/]*$', 1), '') AS feed,
         CASE WHEN regexp_full_match(h.text, '[0-9]{{8}}')
              THEN CAST(try_strptime(h.text, '%Y%m%d') AS DATE) END AS bill_date,
         CAST(b.arrived_at AS DATE) AS arrived
  FROM bill_files b LEFT JOIN headers h ON b.file_path = h.file_path WHERE {_DELIVERED})
SELECT feed, strftime(bill_date, '%Y-%m') AS month, count(*) AS n_files,
       count(*) FILTER (WHERE arrived - bill_date >= 10) AS n_late,
       CAST(max(arrived - bill_date) AS INTEGER) AS max_delay
FROM dated GROUP BY ALL
"""
INVOICE_TOTALS_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL},
amounts AS (
  SELECT p.file_path, p.f[1] AS kind,
         CASE WHEN l.layout = 'wide' THEN {_amount_sql("p.f[17]")} ELSE {_amount_sql("p.f[5]")} END AS amount
  FROM parsed p JOIN layouts l ON p.file_path = l.file_path
  WHERE p.f[1] IN ('CHARGES', 'DISCOUNTS', 'TAXES', 'ADJUSTMENTS')
    AND NOT (p.f[1] = 'ADJUSTMENTS'
             AND (p.f[2] IS NULL OR (l.layout = 'narrow' AND p.f[3] IS NULL))))
SELECT l.file_path, l.file_name, count(a.kind) AS n_records,
       count(*) FILTER (WHERE a.kind IS NOT NULL AND a.amount IS NULL) AS n_invalid,
       sum(a.amount) FILTER (WHERE a.kind = 'CHARGES') AS charges,
       sum(a.amount) FILTER (WHERE a.kind = 'DISCOUNTS') AS discounts,
       sum(a.amount) FILTER (WHERE a.kind = 'TAXES') AS taxes,
       sum(a.amount) FILTER (WHERE a.kind = 'ADJUSTMENTS') AS adjustments
FROM layouts l LEFT JOIN amounts a ON l.file_path = a.file_path
GROUP BY l.file_path, l.file_name
"""
