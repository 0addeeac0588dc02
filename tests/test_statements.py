"""File checks, account statements and keywords on made-up rows for cases that tables lack."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

from lineforge.plans import file_checks, statements, words

LINES = "file_path string, line_no bigint, line string"
FILES = "file_path string, file_name string, arrived_at timestamp"


def _tables(spark, contents, days=None):
    """Files named by the last part of their path; lines are stored twice, as after a reload."""
    rows = [(path, i, line) for path, lines in contents.items() for i, line in enumerate(lines, 1)]
    files = [
        (p, p.split("/")[-1], datetime(2026, 6, (days or {}).get(p, 1), tzinfo=timezone.utc))
        for p in contents
    ]
    return spark.createDataFrame(files, FILES), spark.createDataFrame(rows + rows, LINES)


def _name(number, account, version=1):
    return f"INV{number:09d}_{account}_{version}.dat"


def test_incomplete_files_and_wrong_accounts_are_held_back(spark, scratch):
    a = {k: f"/in/{_name(i, 'A01')}" for i, k in enumerate(["good", "late", "cut", "other", "none", "case"])}
    header, trailer = "HEADER|x|A01|20260301", "TRAILER|2"
    files, lines = _tables(
        spark,
        {
            a["good"]: ["", "  ", header, "CHARGES|1", trailer, " ", ""],
            a["late"]: ["CHARGES|1", header, trailer],
            a["cut"]: [header, trailer, "CHARGES|1"],
            a["other"]: ['"HEADER"|x|a01|20260301', trailer],
            a["none"]: [],
            a["case"]: ["Header|x|A01", "TRAILER |1"],
            "/in/short": ["HEADER|x", "TRAILER"],  # neither name nor header holds an account
            "/in/_SUCCESS": [],
        },
    )
    found = file_checks.hold_back_failed(files, lines, f"{scratch}/held")
    got = {r.file_path: tuple(r)[3:] for r in found.collect()}
    assert got == {
        a["good"]: (True, True, True, True),
        a["late"]: (False, True, False, False),
        a["cut"]: (True, False, True, False),
        a["other"]: (True, True, False, False),
        a["none"]: (False, False, False, False),
        a["case"]: (False, False, False, False),
        "/in/short": (True, True, False, False),
    }
    held = {r.file_path: r.failed for r in spark.read.parquet(f"{scratch}/held").collect()}
    assert set(held) == set(got) - {a["good"]}
    assert held[a["cut"]] == ["has_trailer"]
    assert held[a["late"]] == ["has_header", "account_matches"]


def test_statement_shows_months_without_a_bill_and_counts_current_deliveries(spark, scratch):
    def bill(day, *amounts):
        return [f"HEADER|x|A01|{day}", *(f"{kind}|a|b|c|{amount}" for kind, amount in amounts)]

    first, again = f"/in/{_name(1, 'A01')}", f"/re/{_name(1, 'A01')}"
    gap, empty = f"/in/{_name(2, 'A01')}", f"/in/{_name(3, 'B02')}"
    undated, unnamed = f"/in/{_name(4, 'A01')}", "/in/short"
    files, lines = _tables(
        spark,
        {
            first: bill("20251130", ("CHARGES", "999.00")),
            again: bill("20251130", ("CHARGES", "10.00"), ("DISCOUNTS", "-2.50"), ("TAXES", "n/a")),
            gap: bill("20260201", ("CHARGES", "1.00"), ("ADJUSTMENTS", "-4.00")),
            empty: bill("20260131"),
            undated: ["HEADER|x|A01|20260230", "CHARGES|a|b|c|5.00"],
            unnamed: ["CHARGES|a|b|c|5.00"],
        },
        {again: 2},
    )
    found = statements.account_statement(files, lines, f"{scratch}/left")
    rows = [tuple(r) for r in found.orderBy("account_num", "month").collect()]

    def row(account, month, n, *amounts):
        return (account, month, n, *(Decimal(x).quantize(Decimal("0.01")) for x in amounts))

    assert rows == [
        row("A01", "2025-11", 1, "10", "-2.5", 0, 0, "7.5", "7.5"),
        row("A01", "2025-12", 0, 0, 0, 0, 0, 0, "7.5"),
        row("A01", "2026-01", 0, 0, 0, 0, 0, 0, "7.5"),
        row("A01", "2026-02", 1, 1, 0, 0, -4, -3, "4.5"),
        row("B02", "2026-01", 1, 0, 0, 0, 0, 0, 0),
    ]
    left = {r.file_path: r.missing for r in spark.read.parquet(f"{scratch}/left").collect()}
    assert left == {undated: ["bill date"], unnamed: ["account", "bill date"]}


def test_keywords_leave_out_words_of_all_documents_and_break_ties_by_bytes(spark):
    text = [("a", 1, "the  cat Cat, the"), ("a", 1, "the  cat Cat, the"), ("b", 1, "the cat é z"), ("c", 1, "the"), ("c", 2, "")]
    lines = spark.createDataFrame(text, "doc_name string, line_no bigint, value string")
    got = [tuple(r) for r in words.document_keywords(lines, k=2).orderBy("doc_name", "rank").collect()]
    one, two = round(math.log(3), 6), round(math.log(1.5), 6)
    assert got == [("a", 1, "Cat,", 1, 1, one), ("a", 2, "cat", 1, 2, two), ("b", 1, "z", 1, 1, one), ("b", 2, "é", 1, 1, one)]
    blank = spark.createDataFrame([("d", 1, "  ")], lines.schema)
    assert [r.score for r in words.document_keywords(lines.union(blank), k=1).where("doc_name = 'c'").collect()] == [round(math.log(4 / 3), 6)]
    assert words.document_keywords(lines.limit(0)).collect() == []
