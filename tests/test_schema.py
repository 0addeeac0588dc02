"""Run-time schemas and the student lookup (rows made up for the tests)."""

from __future__ import annotations

import pytest

from lineforge.operators.schema import apply_schema_spec, parse_schema_spec
from lineforge.plans.students import lookup_by_name, typed_table


def test_spec_pairs_and_ddl_agree_and_ignore_case(spark):
    a = parse_schema_spec([("id", "Int"), ("name", "String"), ("percentage", "Double")])
    b = parse_schema_spec("id INT, name string, percentage DOUBLE")
    assert a == b
    assert [f.dataType.simpleString() for f in a.fields] == ["int", "string", "double"]


def test_students_typed_by_position_and_looked_up(spark):
    raw = spark.createDataFrame(
        [("7", "Odile", "41.05"), ("19", "Tarek", "63.50"), (" 23", "Odile", "70,5"),
         ("31b", None, "n/a"), ("40", "ODILE", "120.00"), ("7", "Odile", "41.05")],
        "`c.1` string, c2 string, c3 string",
    )
    typed = typed_table(raw)
    assert typed.columns == ["id", "name", "percentage"]
    assert len(typed.collect()) == 6
    found = sorted(tuple(r) for r in lookup_by_name(typed, "Odile").collect())
    assert found == [(7, "Odile", 41.05), (7, "Odile", 41.05), (23, "Odile", None)]


def test_spec_longer_than_table_is_refused(spark):
    raw = spark.createDataFrame([("1",)], "c1 string")
    with pytest.raises(ValueError):
        apply_schema_spec(raw, "a int, b int")
