"""Landing folders, re-sent and late files, invoice totals, typed values: made-up billing files
for the cases that the tables lack."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from decimal import Decimal

from lineforge.plans import adjustment_reports, billing, deliveries

AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)
LINES = "file_path string, line_no bigint, line string"
FILES = "file_path string, file_name string, arrived_at timestamp"


def _narrow(category="CREDIT", sub="PROMO", amount="1.00", day="20260301"):
    return f"ADJUSTMENTS|{category}|{sub}|{day}|{amount}|TX"


def _numbered(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES)


def test_changes_count_repeated_lines_as_often_as_both_hold_them(spark):
    a, b, other = _narrow(amount="1.00"), _narrow(amount="2.50"), _narrow(amount="n/a")
    contents = {
        "/in/f/x.dat": ["HEADER|1", a, a, a, b, _narrow(category="")],
        "/re/f/x.dat": ["HEADER|1", b, a, "", a, other, other],
        "/re/g/x.dat": ["HEADER|1", other],
        "/in/f/y.dat": ["HEADER|1", a],
    }
    lines = _numbered(spark, contents)
    lines = lines.union(lines.where("file_path = '/in/f/x.dat'"))  # loaded twice
    days = {"/in/f/x.dat": 1, "/re/f/x.dat": 5, "/re/g/x.dat": 9, "/re/h/x.dat": 9, "/in/f/y.dat": 2, "/in/f/.x.dat": 3}
    files = spark.createDataFrame(
        [(p, p.split("/")[-1], datetime(2026, 3, d, tzinfo=timezone.utc)) for p, d in days.items()], FILES
    )
    found = {r.file_path: tuple(r)[2:] for r in deliveries.redelivery_changes(files, lines).collect()}
    assert found == {
        "/re/f/x.dat": ("/in/f/x.dat", 4, 5, 3, 1, 2, Decimal("5.50"), Decimal("4.50")),
        "/re/g/x.dat": ("/re/f/x.dat", 5, 1, 1, 4, 0, Decimal("4.50"), None),
        "/re/h/x.dat": ("/re/g/x.dat", 1, 0, 0, 1, 0, None, None),  # re-sent without lines
    }


def test_late_files_are_written_and_dated_by_the_first_header(spark, scratch):
    contents = {
        "/in/f/a.dat": ["", "HEADER|x|y|20260301|z", "HEADER|x|y|20260101|z"],
        "/in/f/b.dat": ["HEADER|x|y|20260301|z"],
        "/in/f/c.dat": ["HEADER|x|y|20260230|z"],  # no such day
        "d.dat": ["header|x|y|20260301|z"],
    }
    arrived = {"/in/f/a.dat": (3, 11), "/in/f/b.dat": (3, 10), "/in/f/c.dat": (3, 2), "d.dat": (3, 2), "/in/f/_SUCCESS": (3, 2)}
    files = spark.createDataFrame(
        [(p, p.split("/")[-1], datetime(2026, m, d, 23, tzinfo=timezone.utc)) for p, (m, d) in arrived.items()], FILES
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # days still count in UTC
    try:
        found = deliveries.late_arrivals(files, _numbered(spark, contents), f"{scratch}/late").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, found), key=str) == [("f", "2026-03", 2, 1, 10), ("f", None, 1, 0, None), (None, None, 1, 0, None)]
    late = [tuple(r) for r in spark.read.parquet(f"{scratch}/late").collect()]
    assert late == [("/in/f/a.dat", date(2026, 3, 1), 10)]


def test_invoice_totals_take_the_amount_of_the_layout(spark):
    wide = ["CHARGES"] + [str(i) for i in range(1, 72)]
    contents = {
        "/w": ["|".join(wide), "TAXES|" + "|".join(["3"] * 15) + "|1,000.10", "ADJUSTMENTS||a", "charges|1"],
        "/n": [" ", "HEADER|1", "CHARGES|a|b|c|5.5", "DISCOUNTS|a|b|c|-2", _narrow(sub=""), _narrow(amount="7"), "TAXES|a"],
        "/blank": ["", "  "],
    }
    lines = _numbered(spark, contents)
    found = {r.file_path: tuple(r)[1:] for r in deliveries.invoice_totals(lines.union(lines)).collect()}
    assert found == {
        "/w": ("w", 2, 0, Decimal(16), None, Decimal("1000.10"), None),
        "/n": ("n", 4, 1, Decimal("5.50"), Decimal(-2), None, Decimal(7)),
    }


def test_quantiles_are_true_amounts_however_large(spark):
    amounts = ["99999999999999.99", "99999999999999.98", "99999999999999.97"]
    contents = {
        "/a": ["HEADER|1", *(_narrow(amount=x) for x in amounts), *(_narrow("HUGE", amount=x) for x in ["9" * 20 + ".99", "5"])],
    }
    found = {r.AdjustementCategory: tuple(r)[1:] for r in adjustment_reports.adjustment_amount_quantiles(_numbered(spark, contents)).collect()}
    assert found == {
        "CREDIT": (3, *map(Decimal, ("99999999999999.98", amounts[0], amounts[0]))),
        "HUGE": (2, Decimal(5), Decimal("9" * 20 + ".99"), Decimal("9" * 20 + ".99")),
    }
