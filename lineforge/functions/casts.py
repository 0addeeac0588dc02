"""Strict, ANSI-independent typing of raw text.

Each function validates the text with a regular expression first and only then converts
it, so the result never depends on the session's ANSI setting and bad values become null
instead of failing the job. Patterns end in ``\\z`` (true end of text), so a value with a
trailing line break does not pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction ('.5', '.', '5.').
INT_TEXT = r"^([+-]?)(\d*)(?:\.\d*)?\z"
INT_TEXT_HAS_DIGIT_OR_POINT = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d*)\z"
# Decimal text with optional sign and exponent.
DOUBLE_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
# Amounts: optional '-', digits, optional '.' and one or two digits (after trimming and
# removing thousands commas).
AMOUNT_TEXT = r"^-?\d+(?:\.\d{1,2})?\z"
# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_TEXT = r"^\d{1,2}/\d{1,2}/\d{4}\z"
# yyyy, yyyy-M or yyyy-M-d, optionally followed by a space or 'T' and anything.
ISO_PREFIX_TEXT = r"(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?\z"
YYYYMMDD_TEXT = r"^\d{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_truncated(text: Column | str) -> Column:
    """Trimmed sign-digits-fraction text as an int truncated toward zero.

    ``'12.9'`` gives 12, ``'-12.9'`` -12, ``'.5'`` and ``'.'`` 0. Commas, dashes inside,
    letters, empty text and values outside the 32-bit range give null.
    """
    t = F.trim(_col(text))
    ok = t.rlike(INT_TEXT_HAS_DIGIT_OR_POINT)
    sign = F.regexp_extract(t, INT_TEXT, 1)
    digits = F.regexp_extract(t, INT_TEXT, 2)
    return F.when(ok, F.concat(sign, F.lit("0"), digits).try_cast("int"))


def double_strict(text: Column | str) -> Column:
    """Trimmed decimal text (optional sign and exponent) as a double, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def amount_decimal(text: Column | str, precision: int = 22, scale: int = 2) -> Column:
    """Monetary text as ``decimal(precision, scale)``.

    Outer spaces are trimmed and thousands commas removed; the rest must be an optional
    ``-``, digits and an optional point with one or two digits. Anything else is null.
    """
    t = F.regexp_replace(F.trim(_col(text)), ",", "")
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def is_amount_invalid(text: Column | str) -> Column:
    """Non-null amount text that does not read as an amount."""
    c = _col(text)
    return c.isNotNull() & amount_decimal(c).isNull()


def date_from_mdy(text: Column | str) -> Column:
    """Date from the text before the first space when it is a real ``M/d/yyyy`` date."""
    head = F.substring_index(_col(text), " ", 1)
    return F.when(head.rlike(MDY_TEXT), F.try_to_date(head, "M/d/yyyy"))


def date_from_iso_prefix(text: Column | str) -> Column:
    """Date from trimmed ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` text, optionally followed by a
    space or ``T`` and anything; missing month or day default to 1. Else null."""
    t = F.trim(_col(text))
    ok = t.rlike(ISO_PREFIX_TEXT)
    year = F.regexp_extract(t, ISO_PREFIX_TEXT, 1)
    month = F.regexp_extract(t, ISO_PREFIX_TEXT, 2)
    day = F.regexp_extract(t, ISO_PREFIX_TEXT, 3)
    month = F.when(month == "", F.lit("1")).otherwise(month)
    day = F.when(day == "", F.lit("1")).otherwise(day)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def date_from_yyyymmdd(text: Column | str) -> Column:
    """Date when the text is exactly eight digits forming a real yyyyMMdd date, else null."""
    t = _col(text)
    return F.when(t.rlike(YYYYMMDD_TEXT), F.try_to_date(t, "yyyyMMdd"))


def month_from_yyyymmdd(text: Column | str) -> Column:
    """``'yyyy-MM'`` when the text is exactly eight digits forming a real yyyyMMdd date."""
    return F.date_format(date_from_yyyymmdd(text), "yyyy-MM")


def whole_number(text: Column | str) -> Column:
    """A bigint from an optional ``-`` and digits, outer spaces and commas aside, else null."""
    t = F.regexp_replace(F.trim(_col(text)), ",", "")
    return F.when(t.rlike(r"^-?\d+\z"), t.try_cast("bigint"))
