"""Delimited-record parsing as column expressions.

A billing line is split on ``|`` outside double quotes. A quote opens a quoted stretch that
runs to the next quote (or to the end of the line when it is never closed); pipes inside it
belong to the field. A field enclosed in quotes loses them, and a field that is then empty
is null. Spaces are never trimmed.

The split is a single left-to-right regular-expression scan over ``'|' + line``: every
match starts at a delimiter and takes one field, so the cost is linear in the line length
and the whole parse runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a run of ordinary characters or quoted stretches, after its leading delimiter.
# Possessive quantifiers keep the scan linear, with no backtracking on long free text.
FIELD_PATTERN = r'\|((?:[^|"]++|"[^"]*+(?:"|$))*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_quote(line: Column) -> Column:
    return F.instr(line, '"') > 0


def _unquoted_or_null(f: Column) -> Column:
    """Drop enclosing quotes; an empty field becomes null."""
    enclosed = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    value = F.when(enclosed, f.substr(F.lit(2), F.length(f) - 2)).otherwise(f)
    return F.nullif(value, F.lit(""))


def split_fields(line: Column | str) -> Column:
    """``array<string>`` of the fields of a pipe-delimited line (see module docstring).

    Lines without a quote take a plain split on the delimiter; only lines holding a quote
    run the quote-aware scan. Both give the same fields for quote-free lines.
    """
    line = _col(line)
    plain = F.transform(F.split(line, r"\|", -1), lambda f: F.nullif(f, F.lit("")))
    scanned = F.transform(
        F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(FIELD_PATTERN), 1),
        _unquoted_or_null,
    )
    return F.when(_has_quote(line), scanned).otherwise(plain)


def field_count(line: Column | str) -> Column:
    """Number of fields of a line, counting only pipes outside quotes (int)."""
    line = _col(line)
    pipes = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    return F.when(_has_quote(line), F.size(split_fields(line))).otherwise(pipes + 1).cast("int")


def field(fields: Column | str, index: int | Column) -> Column:
    """Field ``index`` (0-based) of a split line; null past the line's end."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.get(fields, index)


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made only of spaces (tabs are content)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.ltrim(line) == F.lit("")


def path_basename(path: Column | str) -> Column:
    """Text after the last ``/`` of a path: the file name, extension included."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def starts_record(line: Column | str, record_type: str) -> Column:
    """Cheap pre-filter for lines whose first field may equal ``record_type``.

    It is a superset of the exact test (the type may be quoted) and is pushed to the Parquet
    scan as a prefix filter, so the full field split only runs on candidate lines.
    """
    line = F.col(line) if isinstance(line, str) else line
    if record_type == "":
        return F.lit(True)
    return line.startswith(record_type) | line.startswith('"' + record_type)


FIRST_FIELD_PATTERN = r'^((?:[^|"]++|"[^"]*+(?:"|$))*+)'


def first_field(line: Column | str) -> Column:
    """Field 0 of a pipe-delimited line, parsed like :func:`split_fields` but without
    splitting the rest of the line."""
    line = _col(line)
    plain = F.nullif(F.substring_index(line, "|", 1), F.lit(""))
    scanned = _unquoted_or_null(F.regexp_extract(line, FIRST_FIELD_PATTERN, 1))
    return F.when(_has_quote(line), scanned).otherwise(plain)
