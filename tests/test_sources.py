"""Readers over real files written by the tests (all contents made up for the tests)."""

from __future__ import annotations

import os
from lineforge.plans import sales
from lineforge.sources.files import csv_scan, csv_write, file_inventory, read_table, text_scan
from tests.compare import canon


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_sales_csv_with_header_types_like_the_table(spark, tables, scratch):
    raw = read_table(spark, f"{tables}/odd", "sales_feed").drop("src_file")
    as_csv = raw.withColumnRenamed("US_Zip", "US Zip")
    csv_write(as_csv, f"{scratch}/sales", header=True, keep_whitespace=True)
    back = csv_scan(spark, f"{scratch}/sales", header=True, keep_whitespace=True, multiline=True)
    assert "US Zip" in back.columns
    want = [tuple(canon(v) for v in r) for r in sales.type_sales(raw).collect()]
    got = [tuple(canon(v) for v in r) for r in sales.type_sales(back).collect()]
    assert len(got) == len(want)
    # Empty strings and nulls both come back as null from CSV.
    def norm(rows):
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)

    assert norm(got) == norm(want)


def test_file_inventory_and_text_scan(spark, scratch):
    _write(f"{scratch}/inv/INV000000005_EEE_01.dat", "a\nb\n")
    _write(f"{scratch}/inv/sub/INV 00000006_FFF_01.dat", "c\n")
    _write(f"{scratch}/inv/_SUCCESS", "")
    names = {r.file_name: r.size_bytes for r in file_inventory(spark, f"{scratch}/inv").collect()}
    assert names == {"INV000000005_EEE_01.dat": 4, "INV 00000006_FFF_01.dat": 2}
    values = sorted(r.value for r in text_scan(spark, f"{scratch}/inv/INV000000005_EEE_01.dat").collect())
    assert values == ["a", "b"]
