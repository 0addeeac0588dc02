"""Column expressions. Every function here returns a ``Column`` built from Spark built-ins,
so it stays inside whole-stage code generation and never calls back into Python."""

from lineforge.functions.casts import (
    amount_decimal,
    date_from_iso_prefix,
    date_from_mdy,
    double_strict,
    int_truncated,
    month_from_yyyymmdd,
)
from lineforge.functions.fields import field, first_field, is_blank, path_basename, split_fields
from lineforge.functions.tokens import split_tokens

__all__ = [
    "amount_decimal",
    "date_from_iso_prefix",
    "date_from_mdy",
    "double_strict",
    "field",
    "first_field",
    "int_truncated",
    "is_blank",
    "month_from_yyyymmdd",
    "path_basename",
    "split_fields",
    "split_tokens",
]
