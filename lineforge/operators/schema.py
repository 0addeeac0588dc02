"""Schemas supplied at run time.

A spec is a list of ``(name, type name)`` pairs, or the same as DDL text such as
``"id Int, name String, percentage Double"``. Type names ignore case. The spec binds the
raw table's columns by position; text is converted with the strict rules of
:mod:`lineforge.functions.casts`, so a bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
    StructType,
    _parse_datatype_string,
)

from lineforge.functions.casts import double_strict, int_truncated


def parse_schema_spec(spec: str | Iterable[tuple[str, str]]) -> StructType:
    """A ``StructType`` from DDL text or ``(name, type name)`` pairs (types ignore case)."""
    if isinstance(spec, str):
        ddl = spec
    else:
        ddl = ", ".join(f"`{name}` {type_name}" for name, type_name in spec)
    parsed = _parse_datatype_string(ddl)
    if not isinstance(parsed, StructType):
        raise ValueError(f"not a column list: {ddl!r}")
    return parsed


def typed_value(text: Column, data_type: DataType) -> Column:
    """Convert raw text to ``data_type``; values that do not fit become null."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (IntegerType, ShortType, ByteType)):
        return int_truncated(text).try_cast(data_type)
    if isinstance(data_type, LongType):
        t = F.trim(text)
        sign = F.regexp_extract(t, r"^([+-]?)(\d*)(?:\.\d*)?\z", 1)
        digits = F.regexp_extract(t, r"^([+-]?)(\d*)(?:\.\d*)?\z", 2)
        ok = t.rlike(r"^[+-]?(?:\d+(?:\.\d*)?|\.\d*)\z")
        return F.when(ok, F.concat(sign, F.lit("0"), digits).try_cast("bigint"))
    if isinstance(data_type, (DoubleType, FloatType)):
        return double_strict(text).try_cast(data_type)
    return F.trim(text).try_cast(data_type)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def apply_schema_spec(df: DataFrame, spec: str | Iterable[tuple[str, str]]) -> DataFrame:
    """Name and type the first ``len(spec)`` columns of ``df`` by position."""
    schema = parse_schema_spec(spec)
    if len(schema.fields) > len(df.columns):
        raise ValueError(
            f"spec has {len(schema.fields)} columns but the table has {len(df.columns)}"
        )
    return df.select(
        *[
            typed_value(df[_quoted(df.columns[i])].cast("string"), f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ]
    )


def pad_to_columns(df: DataFrame, columns: Sequence[str], data_type: str = "string") -> DataFrame:
    """Select ``columns`` in order, adding any that ``df`` lacks as typed nulls."""
    present = set(df.columns)
    return df.select(
        *[F.col(_quoted(c)) if c in present else F.lit(None).cast(data_type).alias(c) for c in columns]
    )
