"""Billing files: layout detection and the conformed adjustments table.

Billing files land in a folder as pipe-delimited records (``bill_lines``: one row per
text line, with its file path and 1-based line number). The first field of a record is
its type. A file's layout is fixed by its first non-blank line: exactly 72 fields make it
*wide*, any other count *narrow*. Wide records carry 36 named fields (then 36 more that
are ignored); narrow records carry 6.

Adjustment records (field 0 exactly ``ADJUSTMENTS``) of both layouts are conformed to one
42-column table with the source file name as lineage and load audit columns. A record is
rejected when its category is missing, or, in a narrow file, its sub-category.

Plan shape, chosen so that it holds for very large folders:

* Layouts come from a partial aggregate (first non-blank line per file), so only one row
  per file and task is shuffled, whatever the size of a file.
* Only lines that can be adjustment records (a prefix filter pushed to the Parquet scan)
  are de-duplicated and split into fields. Repeated copies of a line are whole-row copies,
  so de-duplication is a hash ``distinct`` over the line's columns (no sort).
* The per-file layout table is broadcast when adaptive execution finds it small, so the
  records are joined where they lie: one hot file holding a third of all lines causes no
  skew. When it is large the join is a shuffle join with skewed partitions split.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.functions.fields import (
    field,
    field_count,
    first_field,
    is_blank,
    path_basename,
    split_fields,
    starts_record,
)
from lineforge.operators.joins import join_measured, materialize

# Field names of a wide record, fields 0-35 (spellings as the billing feed defines them).
WIDE_FIELDS = [
    "RecordType", "AdjustementCategory", "TariffName", "AdjustementSubCategory",
    "ChargeDescription", "ReasonText", "AdjustementDate", "EndDate", "addressLine1",
    "zipCode", "CSSJobNumber", "CustomerOrderNumber1", "CustomerOrderNumber2", "Quantity",
    "Units", "UnitRate", "AdjustmentAmount", "TaxIdentifierForVAT", "CSSAccountNumber",
    "ProductType", "ORServiceId", "CircuitNumber", "MDFsite", "RoomPSI", "ServiceId",
    "EventClassName", "EventName", "CBUKReferenceNumber", "EventSourceId", "MACCode",
    "FreeText", "TRCStartDate", "ClearCode", "TRCDescriptionCode", "PriceLineId",
    "PriceLineDescription",
]
# Field names of a narrow record, fields 0-5.
NARROW_FIELDS = [
    "RecordType", "AdjustementCategory", "AdjustementSubCategory", "AdjustementDate",
    "AdjustmentAmount", "TaxIdentifierForVAT",
]
# Lineage and audit columns added by the load.
AUDIT_COLUMNS = [
    "InvoiceId", "InvoiceVersion", "BillingAccountNumber", "InvoiceProductionDate",
    "InvoiceScheduledDate", "InvoiceStatus",
]
ADJUSTMENT_COLUMNS = ["RecordType"] + AUDIT_COLUMNS + WIDE_FIELDS[1:]
ADJUSTMENT_STRING_COLUMNS = [
    c for c in ADJUSTMENT_COLUMNS if c not in ("InvoiceProductionDate", "InvoiceScheduledDate")
]

WIDE_WIDTH = 72
WIDE = "wide"
NARROW = "narrow"
ADJUSTMENT_RECORD = "ADJUSTMENTS"
INVOICE_STATUS = "created"
CATEGORY = "AdjustementCategory"
SUB_CATEGORY = "AdjustementSubCategory"

ADJUSTMENT_DDL = ", ".join(
    f"{c} {'timestamp' if c in ('InvoiceProductionDate', 'InvoiceScheduledDate') else 'string'}"
    for c in ADJUSTMENT_COLUMNS
)


def as_of_literal(as_of: datetime | None) -> Column:
    """One load time for the whole load: the given value, or the clock read once here."""
    if as_of is None:
        as_of = datetime.now(timezone.utc)
    return F.lit(as_of).cast("timestamp")


def detect_layouts(lines: DataFrame) -> DataFrame:
    """One row per file with a non-blank line: ``file_path, file_name, first_line_no,
    first_width, layout``.

    Each non-blank line contributes its field count (a cheap pipe count unless the line
    holds a quote), and the aggregate keeps the count of the lowest line number. Every
    buffer is fixed-width, so it runs as a hash aggregate that combines map-side: one row
    per file and task is shuffled and no line text is sorted. Repeated copies of a line do
    not matter (the minimum is the same), so no de-duplication is needed.

    The extra grouping key never splits a file. It keeps a later join on ``file_path`` from
    reusing this aggregate's partitioning: with an exchange of their own on both sides,
    adaptive execution can split the partition of a file that holds very many lines.
    """
    return layouts_of(
        lines.where(~is_blank("line")).select(
            "file_path", "line_no", field_count("line").alias("width")
        )
    )


def layouts_of(widths: DataFrame) -> DataFrame:
    """:func:`detect_layouts` for ``file_path, line_no, width`` of the non-blank lines."""
    first = (
        widths.where(F.col("width").isNotNull())
        .groupBy("file_path", F.xxhash64("file_path").alias("spread"))
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.min_by("width", "line_no").alias("first_width"),
        )
    )
    return first.select(
        "file_path",
        path_basename("file_path").alias("file_name"),
        "first_line_no",
        "first_width",
        F.when(F.col("first_width") == WIDE_WIDTH, F.lit(WIDE))
        .otherwise(F.lit(NARROW))
        .alias("layout"),
    )


def conforming_columns() -> dict[str, Column]:
    """What conforming needs of a ``line``: the field count (null for blank lines), and the text of
    adjustment records alone."""
    is_record = starts_record("line", ADJUSTMENT_RECORD) & (
        first_field("line") == F.lit(ADJUSTMENT_RECORD)
    )
    return {
        "width": F.when(~is_blank("line"), field_count("line")),
        "line": F.when(is_record, F.col("line")),
    }


def lines_of_files(lines: DataFrame, files: DataFrame, files_bytes: int) -> DataFrame:
    """What conforming needs of the lines of some ``files`` (``file_path``, materialized).

    Stored as ``file_path, line_no`` and the columns of :func:`conforming_columns`. Paths name the arrival day, so the scan is narrowed to
    the first and last path below each of the landing folders, which lets Parquet skip the row
    groups of other days.
    """
    # What precedes the first digit of a path is its landing folder.
    folder = F.pmod(F.xxhash64(F.regexp_extract("file_path", r"^[^0-9]*", 0)), F.lit(8))
    ends = files.groupBy(folder.alias("folder")).agg(
        F.min("file_path").alias("low"), F.max("file_path").alias("high")
    )
    near = F.lit(False)
    for row in ends.where("low is not null").collect():
        near = near | F.col("file_path").between(row["low"], row["high"])
    found = join_measured(
        lines.where(near), files.select("file_path"), files_bytes, "file_path", "left_semi"
    )
    needed = [value.alias(name) for name, value in conforming_columns().items()]
    return materialize(found.select("file_path", "line_no", *needed))


def record_candidates(lines: DataFrame, record_type: str = ADJUSTMENT_RECORD) -> DataFrame:
    """Distinct lines whose field 0 is exactly ``record_type``, split into ``fields``."""
    # The exact test parses field 0 only; the full split runs once, after de-duplication.
    return (
        lines.where(starts_record("line", record_type) & (first_field("line") == F.lit(record_type)))
        .select("file_path", "line_no", "line")
        .distinct()
        .withColumn("fields", split_fields("line"))
    )


def _source_value(name: str) -> Column:
    """A conformed source column, taken from its layout's field position."""
    is_wide = F.col("layout") == F.lit(WIDE)
    wide = field("fields", WIDE_FIELDS.index(name))
    if name in NARROW_FIELDS:
        narrow = field("fields", NARROW_FIELDS.index(name))
        return F.when(is_wide, wide).otherwise(narrow)
    return F.when(is_wide, wide).otherwise(F.lit(None).cast("string"))


def missing_required(layout: Column, category: Column, sub_category: Column) -> Column:
    """Names of the required fields a record lacks (category; narrow also sub-category)."""
    return F.filter(
        F.array(
            F.when(category.isNull(), F.lit(CATEGORY)),
            F.when((layout == F.lit(NARROW)) & sub_category.isNull(), F.lit(SUB_CATEGORY)),
        ),
        lambda x: x.isNotNull(),
    )


def conform_records(
    lines: DataFrame,
    as_of: datetime | None = None,
    layouts: DataFrame | None = None,
) -> DataFrame:
    """Every adjustment record with its layout, conformed columns and missing fields.

    Columns: ``file_path, line_no, line, layout, missing`` then the 42 adjustment columns.
    """
    if layouts is None:
        layouts = detect_layouts(lines)
    candidates = record_candidates(lines, ADJUSTMENT_RECORD)
    # Both sides reach the join through an exchange of their own. Adaptive execution therefore sees the layout table's real
    # size before the join runs: under the broadcast threshold it becomes a broadcast hash
    # join and the records are never shuffled by file; above it the join stays a shuffle
    # join whose skewed partitions (one hot file) are split.
    joined = candidates.join(layouts.select("file_path", "layout"), "file_path")
    load_time = as_of_literal(as_of)
    name = path_basename("file_path")
    audit = {
        "InvoiceId": name,
        "InvoiceVersion": name,
        "BillingAccountNumber": name,
        "InvoiceProductionDate": load_time,
        "InvoiceScheduledDate": load_time,
        "InvoiceStatus": F.lit(INVOICE_STATUS),
    }
    columns = [
        (audit[c] if c in audit else _source_value(c)).alias(c) for c in ADJUSTMENT_COLUMNS
    ]
    conformed = joined.select("file_path", "line_no", "line", "layout", *columns)
    return conformed.withColumn(
        "missing", missing_required(F.col("layout"), F.col(CATEGORY), F.col(SUB_CATEGORY))
    )


def accepted(records: DataFrame) -> DataFrame:
    """Records lacking no required field."""
    return records.where(F.size("missing") == 0)


def billing_adjustments(
    lines: DataFrame, as_of: datetime | None = None, layouts: DataFrame | None = None
) -> DataFrame:
    """The 42-column adjustments table for every billing file, wide or narrow."""
    return accepted(conform_records(lines, as_of, layouts)).select(*ADJUSTMENT_COLUMNS)


def billing_adjustments_of_layout(
    lines: DataFrame, layout: str, as_of: datetime | None = None
) -> DataFrame:
    """The adjustments table restricted to files of one layout (``wide`` or ``narrow``)."""
    records = conform_records(lines, as_of)
    return accepted(records.where(F.col("layout") == F.lit(layout))).select(*ADJUSTMENT_COLUMNS)


def rejects_of(records: DataFrame) -> DataFrame:
    """One row per rejected record and missing field."""
    return records.select(
        "file_path",
        path_basename("file_path").alias("file_name"),
        "line_no",
        "layout",
        F.explode("missing").alias("missing_field"),
        F.col("line").alias("raw_line"),
    )


def adjustment_rejects(lines: DataFrame) -> DataFrame:
    """Adjustment records lacking a required field: ``file_path, file_name, line_no,
    layout, missing_field, raw_line`` (a record lacking both fields gives two rows)."""
    return rejects_of(conform_records(lines))


def record_presence(lines: DataFrame, record_type: str = ADJUSTMENT_RECORD) -> DataFrame:
    """Per file: number of distinct lines whose field 0 equals ``record_type`` exactly
    (zero included) and whether there is any."""
    match = starts_record("line", record_type) & (first_field("line") == F.lit(record_type))
    counts = lines.groupBy("file_path").agg(
        F.count_distinct(F.when(match, F.col("line_no"))).alias("n_records")
    )
    return counts.select(
        "file_path",
        path_basename("file_path").alias("file_name"),
        "n_records",
        (F.col("n_records") > 0).alias("present"),
    )


def record_scan(lines: DataFrame) -> DataFrame:
    """Every distinct non-blank line split into its raw fields, with lineage."""
    distinct = lines.where(~is_blank("line")).select("file_path", "line_no", "line").distinct()
    fields = split_fields("line")
    return distinct.select(
        "file_path",
        path_basename("file_path").alias("file_name"),
        "line_no",
        F.size(fields).cast("int").alias("n_fields"),
        fields.alias("fields"),
    )


def record_type_counts(lines: DataFrame) -> DataFrame:
    """Per file and raw field 0 (exact, null for empty): number of distinct non-blank lines."""
    return (
        lines.where(~is_blank("line"))
        .select("file_path", "line_no", first_field("line").alias("record_type"))
        .distinct()
        .groupBy("file_path", "record_type")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def stray_widths(lines: DataFrame) -> DataFrame:
    """Per file with a non-blank line: its layout and first width, the distinct non-blank
    lines, and how many of them have a different field count (records of another width,
    which never change the layout)."""
    widths = (
        lines.where(~is_blank("line"))
        .select("file_path", "line_no", field_count("line").alias("width"))
        .distinct()
        .groupBy("file_path", "width")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))
    )
    files = widths.groupBy("file_path").agg(
        F.min_by("width", "first_line_no").alias("first_width"),
        F.sum("n").alias("n_lines"),
        F.min_by("n", "first_line_no").alias("n_first_width"),
    )
    return files.select(
        "file_path",
        F.when(F.col("first_width") == WIDE_WIDTH, F.lit(WIDE))
        .otherwise(F.lit(NARROW))
        .alias("layout"),
        "first_width",
        "n_lines",
        (F.col("n_lines") - F.col("n_first_width")).alias("n_other_width"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Per file: raw rows, distinct line numbers and rows that repeat an earlier copy of
    the same line (a file loaded twice shows every line repeated)."""
    per_line = lines.groupBy("file_path", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("file_path").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_repeated"),
    )


def load_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered data file (names not starting with ``_`` or ``.``): layout, line
    count, adjustment records, rejected and loaded records."""
    is_adj = starts_record("line", ADJUSTMENT_RECORD) & (
        first_field("line") == F.lit(ADJUSTMENT_RECORD)
    )
    fields = split_fields("line")
    flags = (
        lines.select(
            "file_path",
            "line_no",
            is_adj.alias("is_adj"),
            F.when(is_adj, field(fields, 1).isNull()).alias("no_category"),
            F.when(is_adj, field(fields, 2).isNull()).alias("no_sub_category"),
            F.when(~is_blank("line"), field_count("line")).alias("width"),
        )
        .distinct()
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if("is_adj").alias("n_adjustments"),
            F.count_if("no_category").alias("n_no_category"),
            F.count_if(~F.col("no_category") & F.col("no_sub_category")).alias("n_only_no_sub"),
            F.min_by("width", F.when(F.col("width").isNotNull(), F.col("line_no"))).alias("first_width"),
        )
        .withColumn(
            "layout",
            F.when(F.col("first_width") == WIDE_WIDTH, F.lit(WIDE)).when(
                F.col("first_width").isNotNull(), F.lit(NARROW)
            ),
        )
    )
    data_files = files.where(
        ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith(".")
    ).select("file_path", "file_name", "size_bytes")
    report = data_files.join(flags, "file_path", "left")
    n_adj = F.coalesce(F.col("n_adjustments"), F.lit(0)).cast("bigint")
    n_rej = (
        F.coalesce(F.col("n_no_category"), F.lit(0))
        + F.when(F.col("layout") == F.lit(NARROW), F.coalesce(F.col("n_only_no_sub"), F.lit(0)))
        .otherwise(F.lit(0))
    ).cast("bigint")
    return report.select(
        "file_path",
        "file_name",
        "size_bytes",
        "layout",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        n_adj.alias("n_adjustments"),
        n_rej.alias("n_rejected"),
        (n_adj - n_rej).alias("n_loaded"),
    )


# Reference SQL (DuckDB) over the tables as views, stating what the jobs above return. ----

_SPLIT_SQL = (
    "list_transform(regexp_extract_all('|' || line, '\\|((?:[^|\"]|\"[^\"]*(?:\"|$))*)', 1), "
    "lambda x: nullif(regexp_replace(x, '^\"(.*)\"$', '\\1', 's'), ''))"
)


def _source_sql(name: str) -> str:
    wide = f"f[{WIDE_FIELDS.index(name) + 1}]"
    if name in NARROW_FIELDS:
        return f"CASE WHEN layout = 'wide' THEN {wide} ELSE f[{NARROW_FIELDS.index(name) + 1}] END"
    return f"CASE WHEN layout = 'wide' THEN {wide} END"


_AUDIT_SQL = {
    "InvoiceId": "file_name",
    "InvoiceVersion": "file_name",
    "BillingAccountNumber": "file_name",
    "InvoiceProductionDate": "TIMESTAMP '2027-01-01 00:00:00'",
    "InvoiceScheduledDate": "TIMESTAMP '2027-01-01 00:00:00'",
    "InvoiceStatus": "'created'",
}

BILLING_RECORDS_CTE_SQL = f"""
lines AS (SELECT DISTINCT file_path, line_no, line FROM bill_lines),
parsed AS (
  SELECT file_path, line_no, line, regexp_extract(file_path, '[^/]*$') AS file_name,
         regexp_full_match(line, ' *') AS blank, {_SPLIT_SQL} AS f
  FROM lines),
firsts AS (
  SELECT file_path, min(line_no) AS first_line_no FROM parsed WHERE NOT blank GROUP BY file_path),
layouts AS (
  SELECT p.file_path, p.file_name, p.line_no AS first_line_no,
         CAST(len(p.f) AS INTEGER) AS first_width,
         CASE WHEN len(p.f) = 72 THEN 'wide' ELSE 'narrow' END AS layout
  FROM parsed p JOIN firsts s ON p.file_path = s.file_path AND p.line_no = s.first_line_no),
candidates AS (
  SELECT p.file_path, p.line_no, p.line, p.file_name, p.f, l.layout
  FROM parsed p JOIN layouts l ON p.file_path = l.file_path
  WHERE p.f[1] = 'ADJUSTMENTS'),
records AS (
  SELECT file_path, line_no, line, layout, file_name,
         {", ".join(f'{_AUDIT_SQL.get(c) or _source_sql(c)} AS "{c}"' for c in ADJUSTMENT_COLUMNS)}
  FROM candidates),
loaded AS (
  SELECT * FROM records
  WHERE "AdjustementCategory" IS NOT NULL
    AND NOT (layout = 'narrow' AND "AdjustementSubCategory" IS NULL))
"""

_ADJ_SELECT = ", ".join(f'"{c}"' for c in ADJUSTMENT_COLUMNS)

BILLING_ADJUSTMENTS_SQL = f"WITH {BILLING_RECORDS_CTE_SQL} SELECT {_ADJ_SELECT} FROM loaded"
BILLING_ADJUSTMENTS_WIDE_SQL = (
    f"WITH {BILLING_RECORDS_CTE_SQL} SELECT {_ADJ_SELECT} FROM loaded WHERE layout = 'wide'"
)
BILLING_ADJUSTMENTS_NARROW_SQL = (
    f"WITH {BILLING_RECORDS_CTE_SQL} SELECT {_ADJ_SELECT} FROM loaded WHERE layout = 'narrow'"
)
BILLING_REJECTS_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL}
SELECT file_path, file_name, line_no, layout, 'AdjustementCategory' AS missing_field,
       line AS raw_line
FROM records WHERE "AdjustementCategory" IS NULL
UNION ALL
SELECT file_path, file_name, line_no, layout, 'AdjustementSubCategory', line
FROM records WHERE layout = 'narrow' AND "AdjustementSubCategory" IS NULL
"""
BILLING_LAYOUTS_SQL = f"WITH {BILLING_RECORDS_CTE_SQL} SELECT * FROM layouts"
BILLING_RECORD_PRESENCE_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL}
SELECT a.file_path, regexp_extract(a.file_path, '[^/]*$') AS file_name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_records, coalesce(c.n, 0) > 0 AS present
FROM (SELECT DISTINCT file_path FROM bill_lines) a
LEFT JOIN (SELECT file_path, count(*) AS n FROM parsed WHERE f[1] = 'ADJUSTMENTS'
           GROUP BY file_path) c ON a.file_path = c.file_path
"""
BILLING_RECORD_SCAN_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL}
SELECT file_path, file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields, f AS fields
FROM parsed WHERE NOT blank
"""
BILLING_RECORD_TYPE_COUNTS_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL}
SELECT file_path, f[1] AS record_type, count(*) AS n_lines
FROM parsed WHERE NOT blank GROUP BY file_path, f[1]
"""
BILLING_LOAD_REPORT_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL}
SELECT b.file_path, b.file_name, b.size_bytes, l.layout,
       CAST(coalesce(n.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(a.n_adj, 0) AS BIGINT) AS n_adjustments,
       CAST(coalesce(a.n_rej, 0) AS BIGINT) AS n_rejected,
       CAST(coalesce(a.n_adj, 0) - coalesce(a.n_rej, 0) AS BIGINT) AS n_loaded
FROM bill_files b
LEFT JOIN layouts l ON b.file_path = l.file_path
LEFT JOIN (SELECT file_path, count(*) AS n_lines FROM lines GROUP BY file_path) n
       ON b.file_path = n.file_path
LEFT JOIN (SELECT file_path, count(*) AS n_adj,
                  count(*) FILTER (WHERE "AdjustementCategory" IS NULL
                     OR (layout = 'narrow' AND "AdjustementSubCategory" IS NULL)) AS n_rej
           FROM records GROUP BY file_path) a ON b.file_path = a.file_path
WHERE NOT starts_with(b.file_name, '_') AND NOT starts_with(b.file_name, '.')
"""
BILLING_REPEATED_LINES_SQL = """
SELECT file_path, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_lines,
       CAST(sum(copies - 1) AS BIGINT) AS n_repeated
FROM (SELECT file_path, line_no, count(*) AS copies FROM bill_lines GROUP BY file_path, line_no)
GROUP BY file_path
"""
BILLING_STRAY_WIDTHS_SQL = f"""WITH {BILLING_RECORDS_CTE_SQL}
SELECT l.file_path, l.layout, l.first_width, count(*) AS n_lines,
       count(*) FILTER (WHERE len(p.f) <> l.first_width) AS n_other_width
FROM parsed p JOIN layouts l ON p.file_path = l.file_path
WHERE NOT p.blank
GROUP BY l.file_path, l.layout, l.first_width
"""
