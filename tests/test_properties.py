"""Property tests: the Spark field split and tokenizer against plain-Python definitions on
random lines (generated text, made up for the tests)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lineforge.functions import first_field, split_fields, split_tokens

LINES = st.lists(st.text(alphabet='ab |"\t,é', max_size=14), min_size=1, max_size=40)


def fields_by_definition(line: str) -> list:
    """Split on '|' outside double quotes (a quote toggles quoting), drop enclosing quotes,
    empty fields become None."""
    out, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "|" and not quoted:
            out.append("".join(current))
            current = []
        else:
            current.append(ch)
    out.append("".join(current))
    result = []
    for f in out:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1]
        result.append(f or None)
    return result


def tokens_by_definition(line: str) -> list:
    """Split at single spaces; trailing empty tokens dropped, an empty line is one token."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_fields_match_definition(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {
        r.i: (list(r.f), r.first)
        for r in df.select("i", split_fields("line").alias("f"), first_field("line").alias("first")).collect()
    }
    for i, s in enumerate(lines):
        want = fields_by_definition(s)
        assert got[i] == (want, want[0]), repr(s)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_tokens_match_definition(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r.i: list(r.t) for r in df.select("i", split_tokens("value").alias("t")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == tokens_by_definition(s), repr(s)


def test_field_count_matches_split(spark):
    from lineforge.functions.fields import field_count

    samples = ['a|b', '"a|b"|c', '|', '', '"', 'x"|"y|z', 'a||"b|c']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    rows = df.select(field_count("line").alias("n"), F.size(split_fields("line")).alias("m")).collect()
    assert all(r.n == r.m for r in rows)


def int_by_definition(text):
    """Trimmed optional sign, digits, optional '.' and digits: truncated toward zero if it
    fits in 32 bits; anything else (including text without digits or a point) is None."""
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([+-]?)(\d*)(\.\d*)?", t)
    if not m or (m.group(2) == "" and m.group(3) is None):
        return None
    value = int(m.group(2) or "0")
    value = -value if m.group(1) == "-" else value
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet=" +-.0123456789,a", max_size=12)),
                       min_size=1, max_size=40))
def test_int_truncation_matches_definition(spark, values):
    from lineforge.functions import int_truncated

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", int_truncated("v").alias("n")).collect()}
    for i, v in enumerate(values):
        assert got[i] == int_by_definition(v), repr(v)
