"""Typed exports of raw tables with a schema supplied at run time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.operators.schema import apply_schema_spec, parse_schema_spec
from lineforge.sources.files import csv_scan, csv_write

# The student table's column list, as (name, type name) pairs.
STUDENT_SPEC = [("id", "Int"), ("name", "String"), ("percentage", "Double")]


def typed_table(raw: DataFrame, spec: str | Iterable[tuple[str, str]] = STUDENT_SPEC) -> DataFrame:
    """All rows of ``raw``, columns bound by position to the spec's names and types."""
    return apply_schema_spec(raw, spec)


def export_typed_table(
    raw: DataFrame, path: str, spec: str | Iterable[tuple[str, str]] = STUDENT_SPEC
) -> DataFrame:
    """Type ``raw`` and write every row as headerless CSV; fails if ``path`` exists.

    Text keeps its outer spaces. Returns the export as its readers see it.
    """
    schema = parse_schema_spec(spec)
    csv_write(typed_table(raw, spec), path, keep_whitespace=True)
    return csv_scan(
        raw.sparkSession, path, header=False, schema=schema, keep_whitespace=True, multiline=True
    )


def lookup_by_name(typed: DataFrame, wanted: str, column: str = "Name") -> DataFrame:
    """Rows whose name equals ``wanted`` exactly. ``column`` is resolved case-insensitively,
    as Spark resolves names by default, so ``Name`` finds ``name``."""
    return typed.where(F.col(column) == F.lit(wanted))


# Reference SQL (DuckDB) over the tables as views. --------------------------------------

STUDENTS_TYPED_SQL = """
SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]*)')
            THEN TRY_CAST(regexp_extract(trim(id), '^([+-]?)', 1) || '0' ||
                          regexp_extract(trim(id), '^[+-]?([0-9]*)', 1) AS INTEGER) END AS id,
       name,
       CASE WHEN regexp_full_match(trim(percentage),
                                   '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(percentage) AS DOUBLE) END AS percentage
FROM student_rows
"""
STUDENT_NAME_LOOKUP_SQL = f"SELECT * FROM ({STUDENTS_TYPED_SQL}) WHERE name = 'Ganbex'"
