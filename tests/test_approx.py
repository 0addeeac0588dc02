"""Approximate jobs checked against exact brute-force answers computed in DuckDB."""

from __future__ import annotations

import math

import duckdb

from lineforge import jobs
from lineforge.plans import adjustment_reports, sales, words
from lineforge.plans.billing import BILLING_RECORDS_CTE_SQL
from tests.compare import TABLES


def _con(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _rank_ok(sorted_values, value, q, tolerance_share=0.01):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if float(v) == float(value)]
    return any(abs(r - target) <= tolerance_share * n for r in ranks)


def test_amount_quantiles_within_rank_error(spark, tables):
    folder = f"{tables}/sf0.01"
    got = jobs.adjustment_amount_quantiles_approx(spark, folder).collect()
    con = _con(folder)
    sql = f"WITH {BILLING_RECORDS_CTE_SQL}, v AS (SELECT \"AdjustementCategory\" c, " \
          f"{adjustment_reports._AMOUNT_SQL} a FROM loaded) SELECT c, list(a ORDER BY a) FROM v " \
          "WHERE a IS NOT NULL GROUP BY c"
    exact = {c: vals for c, vals in con.execute(sql).fetchall()}
    assert {r.AdjustementCategory for r in got} == set(exact)
    for r in got:
        vals = exact[r.AdjustementCategory]
        assert r.n_valid == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.AdjustementCategory, q, v)


def test_price_quantiles_within_rank_error(spark, tables):
    folder = f"{tables}/odd"
    got = jobs.sales_price_quantiles_approx(spark, folder).collect()
    con = _con(folder)
    sql = f"WITH {sales.SALES_TYPED_CTE_SQL} SELECT Product, list(Price ORDER BY Price) " \
          "FROM typed WHERE Price IS NOT NULL GROUP BY Product"
    exact = {p: vals for p, vals in con.execute(sql).fetchall()}
    assert {r.Product for r in got} == set(exact)
    for r in got:
        assert r.n_priced == len(exact[r.Product])
        assert _rank_ok(exact[r.Product], r.p50, 0.5) and _rank_ok(exact[r.Product], r.p90, 0.9)


def test_distinct_estimates_within_bounds(spark, tables):
    folder = f"{tables}/sf0.01"
    con = _con(folder)
    row = jobs.word_distinct_approx(spark, folder).first()
    n_tokens, n_distinct = con.execute(
        f"WITH {words.TEXT_TOKENS_CTE_SQL} SELECT count(*), count(DISTINCT token) FROM tokens"
    ).fetchone()
    assert row.n_tokens == n_tokens
    assert abs(row.approx_distinct - n_distinct) <= 0.02 * n_distinct

    exact = dict(
        con.execute(
            f"WITH {BILLING_RECORDS_CTE_SQL} SELECT CASE WHEN length(\"InvoiceId\") >= 16 THEN "
            "substring(\"InvoiceId\", 14, 3) END, count(DISTINCT \"CustomerOrderNumber1\") "
            "FROM loaded GROUP BY 1"
        ).fetchall()
    )
    got = jobs.account_orders_distinct_approx(spark, folder).collect()
    assert {r.account_num for r in got} == set(exact)
    close = sum(abs(r.approx_orders - exact[r.account_num]) <= 0.05 * exact[r.account_num] for r in got)
    assert close >= 0.95 * len(got)


def test_heavy_hitters_bounds(spark, tables):
    folder = f"{tables}/sf0.01"
    con = _con(folder)
    counts = dict(
        con.execute(f"WITH {words.TEXT_TOKENS_CTE_SQL} SELECT token, count(*) FROM tokens GROUP BY 1").fetchall()
    )
    n = sum(counts.values())
    got = {r.Name: r.approx_count for r in jobs.word_heavy_hitters_approx(spark, folder).collect()}
    must = {t for t, c in counts.items() if c >= 0.001 * n}
    assert must <= set(got)
    for t, est in got.items():
        c = counts[t]
        assert c >= 0.0005 * n
        assert c - 0.0005 * n <= est <= c + 0.0005 * n


def test_heavy_hitters_on_a_skewed_made_up_stream(spark):
    # Made-up token stream: one token holds a third of all rows, a long tail holds the rest.
    from lineforge.operators.sketches import heavy_hitters

    rows = [("hot",)] * 30000 + [(f"t{i % 5000}",) for i in range(60000)]
    df = spark.createDataFrame(rows, "token string").repartition(8)
    got = {r.item: r.approx_count for r in heavy_hitters(df, "token", 0.001, 0.0005).collect()}
    n = len(rows)
    assert "hot" in got and abs(got["hot"] - 30000) <= 0.0005 * n
    # Every tail token occurs 12 times, below the 0.0005 * n floor, so none may appear.
    assert set(got) == {"hot"}
