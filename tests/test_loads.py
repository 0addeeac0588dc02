"""Sinks and stateful loads: CSV append, exports that refuse existing targets, incremental
runs that survive stops, and the upsert by file name."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lineforge.plans import billing, words
from lineforge.plans.students import export_typed_table
from lineforge.sources.files import read_table, text_write_single
from tests.compare import canon

AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)
STAMPS = ("InvoiceProductionDate", "InvoiceScheduledDate")


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(canon(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def test_export_refuses_existing_target(spark, tables, scratch):
    raw = read_table(spark, f"{tables}/sf0.001", "student_rows")
    export_typed_table(raw, f"{scratch}/students")
    with pytest.raises(Exception):
        export_typed_table(raw, f"{scratch}/students")


def test_export_keeps_names_as_they_are(spark, scratch):
    # Made-up students.
    raw = spark.createDataFrame([(" 7", "  Ann ", "1,5"), ("8x", None, "2.5")], "a string, b string, c string")
    back = export_typed_table(raw, f"{scratch}/students")
    assert sorted(map(tuple, back.collect()), key=str) == [(7, "  Ann ", None), (None, None, 2.5)]


def test_word_count_is_one_text_file_of_pairs(spark, scratch):
    # Made-up sentences for the test.
    lines = spark.createDataFrame(
        [("d", 1, "Boats leave at nine"), ("d", 2, "nine small boats"), ("e", 1, "at nine"),
         ("e", 2, "x,y (z) x,y")],
        "doc_name string, line_no bigint, value string",
    )
    counts = words.word_count(lines)
    text_write_single(words.word_count_lines(counts), f"{scratch}/wc")
    parts = [f for f in os.listdir(f"{scratch}/wc") if f.startswith("part-")]
    assert len(parts) == 1
    written = open(f"{scratch}/wc/{parts[0]}", encoding="utf-8").read().splitlines()
    assert "(nine,3)" in written and "(at,2)" in written and "(x,y,2)" in written
    back = {r.Name: r.Id for r in words.read_word_count_lines(spark, f"{scratch}/wc").collect()}
    assert back == {r.Name: r.Id for r in counts.collect()}


def test_text_copy_keeps_lines_and_refuses_existing_target(spark, tables, scratch):
    lines = read_table(spark, f"{tables}/odd", "text_lines")
    words.copy_text(lines, f"{scratch}/copy")
    text = spark.read.option("lineSep", "\n").text(f"{scratch}/copy/text")
    assert sorted(r.value for r in text.collect()) == sorted(r.value for r in lines.collect())
    with pytest.raises(Exception):
        words.copy_text(lines, f"{scratch}/copy")


def test_text_copy_restores_documents_over_several_files(spark, scratch):
    # Made-up lines: empty and missing ones, outer white space, a carriage return, a repeated row.
    rows = [(f"doc {d}", n, f" {d}\t{n} ") for d in range(60) for n in range(1, 9)]
    rows += [("doc 3", 1, " 3\t1 "), ("x", 1, ""), ("x", 2, None), ("x", 3, "a\rb"), ("x", 9, "ü")]
    lines = spark.createDataFrame(rows, "doc_name string, line_no bigint, value string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        copied = words.copy_text(lines.repartition(5), f"{scratch}/copy")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [f for f in os.listdir(f"{scratch}/copy/text") if f.startswith("part-")]
    assert 1 < len(files) <= 8
    assert sorted(map(tuple, copied.collect()), key=repr) == sorted(rows, key=repr)
    empty = words.copy_text(lines.limit(0), f"{scratch}/empty")
    assert empty.count() == 0


def test_stored_lines_hold_text_of_adjustments_only(spark, tables):
    lines = read_table(spark, f"{tables}/sf0.001", "bill_lines")
    files = lines.select("file_path").distinct().orderBy("file_path").limit(4)
    slim = billing.lines_of_files(lines, files, 1000)
    assert slim.count() == lines.join(files, "file_path").count()
    assert slim.where("line is not null and not startswith(line, 'ADJUSTMENTS')").isEmpty()
    got = {tuple(r) for r in billing.layouts_of(slim).collect()}
    assert got == {tuple(r) for r in billing.detect_layouts(lines.join(files, "file_path")).collect()}


def _made_up_deliveries(spark):
    # Made-up billing deliveries: one name is re-sent with fewer lines, another arrives once.
    def t(day):
        return datetime(2026, 3, day, tzinfo=timezone.utc)

    files = spark.createDataFrame(
        [
            ("/landing/in/a/INV000000001_AAA_01.dat", "INV000000001_AAA_01.dat", 10, t(1), t(1)),
            ("/landing/resend/b/INV000000001_AAA_01.dat", "INV000000001_AAA_01.dat", 8, t(5), t(6)),
            ("/landing/in/a/INV000000002_BBB_01.dat", "INV000000002_BBB_01.dat", 9, t(2), t(2)),
            ("/landing/in/a/_SUCCESS", "_SUCCESS", 0, t(2), t(2)),
        ],
        "file_path string, file_name string, size_bytes bigint, modified_at timestamp, arrived_at timestamp",
    )
    def narrow(cat, sub, amt):
        return f"ADJUSTMENTS|{cat}|{sub}|20260301|{amt}|TX1"

    lines = spark.createDataFrame(
        [
            ("/landing/in/a/INV000000001_AAA_01.dat", 1, "HEADER|x|y|z|w|v"),
            ("/landing/in/a/INV000000001_AAA_01.dat", 2, narrow("CREDIT", "PROMO", "1.00")),
            ("/landing/in/a/INV000000001_AAA_01.dat", 3, narrow("CREDIT", "OTHER", "2.00")),
            ("/landing/resend/b/INV000000001_AAA_01.dat", 1, "HEADER|x|y|z|w|v"),
            ("/landing/resend/b/INV000000001_AAA_01.dat", 2, narrow("REBATE", "PROMO", "5.00")),
            ("/landing/in/a/INV000000002_BBB_01.dat", 1, "HEADER|x|y|z|w|v"),
            ("/landing/in/a/INV000000002_BBB_01.dat", 2, narrow("CREDIT", "", "3.00")),
            ("/landing/in/a/INV000000002_BBB_01.dat", 3, narrow("GOODWILL", "MIS_SOLD", "4.00")),
            ("/landing/in/a/INV000000002_BBB_01.dat", 3, narrow("GOODWILL", "MIS_SOLD", "4.00")),
        ],
        "file_path string, line_no bigint, line string",
    )
    return files, lines


def test_extract_load_replaces_target_and_refuses_reading_it(spark, tables, scratch):
    import pytest as _pytest

    from lineforge.plans import actors

    folder = f"{tables}/odd"
    sources = {
        "actor": read_table(spark, folder, "actor"),
        "actor_info": read_table(spark, folder, "actor_info"),
    }
    target = f"{scratch}/target"
    # A made-up row already in the target must disappear on replace.
    spark.createDataFrame([(999, "OLD", "ROW")], "actor_id bigint, first_name string, last_name string") \
        .write.parquet(target)
    query, limit = actors.LOW_ID_ACTORS_QUERY, {"below_id": 20}
    first = _rows(actors.catalog_extract_load(spark, query, target, sources, limit))
    assert not spark.catalog.tableExists("actor")
    assert (999, "OLD", "ROW") not in first
    assert all(r[0] < 20 for r in first)
    again = _rows(actors.catalog_extract_load(spark, query, target, sources, limit))
    assert again == first
    sources["actor_target"] = spark.read.parquet(target)
    with _pytest.raises(ValueError):
        actors.catalog_extract_load(spark, "SELECT * FROM {actor_target}", target, sources)


def test_quarantine_holds_rows_failing_typing(spark, tables, scratch):
    from lineforge.plans import sales

    raw = read_table(spark, f"{tables}/odd", "sales_feed")
    sales.quarantine(raw, f"{scratch}/q")
    held = spark.read.parquet(f"{scratch}/q")
    n_fail = sales.conversion_failures(raw).agg(F.sum("n_rows")).first()[0]
    assert 0 < held.count() <= n_fail
    typed = sales.type_sales(held)
    assert typed.count() == held.count()
