"""Column functions on hand-built edge cases (all rows below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lineforge.functions import (
    amount_decimal,
    date_from_iso_prefix,
    date_from_mdy,
    double_strict,
    first_field,
    int_truncated,
    is_blank,
    month_from_yyyymmdd,
    split_fields,
    split_tokens,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_fields_quotes_empties_and_spaces(spark):
    got = _one(
        spark,
        ["a|b", "|a", "a|", "", "a||b", '"x|y"|z', '"abc|def', ' "q|r" |s', '""|x', "a\tb| c "],
        split_fields,
    )
    assert got == [
        ["a", "b"],
        [None, "a"],
        ["a", None],
        [None],
        ["a", None, "b"],
        ["x|y", "z"],
        ['"abc|def'],
        [' "q|r" ', "s"],
        [None, "x"],
        ["a\tb", " c "],
    ]


def test_first_field_matches_split(spark):
    values = ["ADJUSTMENTS|x", '"ADJUSTMENTS"|x', " ADJUSTMENTS|x", "|x", '"A|B"|c', "plain"]
    firsts = _one(spark, values, first_field)
    splits = _one(spark, values, lambda c: split_fields(c)[0])
    assert firsts == splits == ["ADJUSTMENTS", "ADJUSTMENTS", " ADJUSTMENTS", None, "A|B", "plain"]


def test_width_of_wide_and_narrow_lines(spark):
    wide = "|".join(["f"] * 72)
    quoted = '"a|b"|' + "|".join(["f"] * 71)
    got = _one(spark, [wide, quoted, "|".join(["f"] * 71), "|".join(["f"] * 73)],
               lambda c: F.size(split_fields(c)))
    assert got == [72, 72, 71, 73]


def test_blank_lines(spark):
    assert _one(spark, ["", "   ", "\t", " x "], is_blank) == [True, True, False, False]


def test_tokens_follow_single_space_splitting(spark):
    got = _one(spark, ["a b", "a  b", " a", "a  ", "", "  ", "a\tb", "Word, word."], split_tokens)
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], ["Word,", "word."]]


def test_int_truncated(spark):
    values = ["1200", " 7 ", "+8", "02134", "12.9", "-12.9", ".5", "5.", ".", "13,000",
              "12345-6789", "3000000000", "1e3", "abc", "", None, "-2147483648", "2147483648"]
    assert _one(spark, values, int_truncated) == [
        1200, 7, 8, 2134, 12, -12, 0, 5, 0, None, None, None, None, None, None, None,
        -2147483648, None,
    ]


def test_double_strict(spark):
    values = ["88.23", " 101.50 ", "88,23", "n/a", "-1e2", ".5", "NaN", "1d", None]
    assert _one(spark, values, double_strict) == [88.23, 101.5, None, None, -100.0, 0.5, None, None, None]


def test_amounts(spark):
    values = [" 1,234.50 ", "-386.52", "12.345", "N/A", "7", "-.5", None, "1.2.3"]
    got = [None if v is None else float(v) for v in _one(spark, values, amount_decimal)]
    assert got == [1234.5, -386.52, None, None, 7.0, None, None, None]


def test_month_day_year_dates(spark):
    values = ["01/02/2009", "1/2/2009", "1/2/2009 6:17", "02/30/2009", "1/2/09 6:17",
              "2009-01-02", " 1/2/2009", None]
    d = dt.date(2009, 1, 2)
    assert _one(spark, values, date_from_mdy) == [d, d, d, None, None, None, None, None]


def test_iso_prefix_dates(spark):
    values = ["2009-01-02", "2009-1-2 6:17", "2009", "2009-3", "2009-01-02T10:00", "01/02/2009",
              "2009-13-01", " 2009-01-02 ", "20090102"]
    assert _one(spark, values, date_from_iso_prefix) == [
        dt.date(2009, 1, 2), dt.date(2009, 1, 2), dt.date(2009, 1, 1), dt.date(2009, 3, 1),
        dt.date(2009, 1, 2), None, None, dt.date(2009, 1, 2), None,
    ]


def test_month_of_compact_dates(spark):
    values = ["20260420", "20260230", "2026042", "02/04/2026", None]
    assert _one(spark, values, month_from_yyyymmdd) == ["2026-04", None, None, None, None]


def test_trailing_line_breaks_do_not_pass(spark):
    assert _one(spark, ["12\n", "12"], int_truncated) == [None, 12]
    assert _one(spark, ["1.5\n"], double_strict) == [None]
    assert _one(spark, ["2009-01-02\n", "2009-01-02 \n"], date_from_iso_prefix) == [None, dt.date(2009, 1, 2)]
    assert _one(spark, ["20260420\n"], month_from_yyyymmdd) == [None]
