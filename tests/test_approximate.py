"""Queries without an exact answer, checked against exact brute-force values and held-out accuracy."""

import math

from pyspark.sql import functions as F

from helpers import duck
from ledgerlens.plans import client_reports as cr
from ledgerlens.plans import ledger_reports as lr

PARSED = "CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END"


def test_approx_distinct_accounts_daily_within_5_percent(spark, sf001):
    got = {r["trans_date"]: r["active_accounts"] for r in lr.approx_distinct_accounts_daily(spark, sf001).collect()}
    exact = duck(sf001, f"SELECT {PARSED} AS d, count(DISTINCT account_id) AS n FROM trans GROUP BY 1 HAVING d IS NOT NULL")
    want = {r.d.date() if hasattr(r.d, "date") else r.d: r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_approx_distinct_partners_within_tolerance(spark, sf001):
    got = {r["account_id"]: r["distinct_partners"] for r in lr.approx_distinct_partners(spark, sf001).collect()}
    exact = duck(sf001, "SELECT account_id, count(DISTINCT (coalesce(bank, '\\x00null'), account)) AS n FROM trans "
                        "WHERE account IS NOT NULL GROUP BY 1")
    want = dict(zip(exact.account_id, exact.n))
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def _rank_ok(values, q, p):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < q)
    hi = sum(1 for v in values if v <= q)
    target = p * n
    return q in values and (lo - 0.01 * n) <= target <= (hi + 0.01 * n)


def test_approx_amount_quantiles_rank_error(spark, sf001):
    t = spark.read.parquet(f"{sf001}/trans.parquet").dropDuplicates(["trans_id"]).filter(F.col("amount").isNotNull())
    by_type = {}
    for r in t.select("type", "amount").collect():
        by_type.setdefault(r["type"], []).append(r["amount"])
    for row in lr.approx_amount_quantiles(spark, sf001).collect():
        vals = by_type[row["type"]]
        assert row["n"] == len(vals)
        for name, p in (("p25", .25), ("p50", .5), ("p75", .75), ("p95", .95), ("p99", .99)):
            assert _rank_ok(vals, row[name], p), (row["type"], name)


def test_households_match_union_find(spark, sf001):
    edges = [(r["client_id"], r["account_id"]) for r in
             spark.read.parquet(f"{sf001}/disp.parquet").select("client_id", "account_id").collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    for c, a in edges:
        parent[find(("c", c))] = find(("a", a))
    clients, accounts = {}, {}
    for c, a in edges:
        root = find(("c", c))
        clients.setdefault(root, set()).add(c)
        accounts.setdefault(root, set()).add(a)
    want = sorted((c, min(clients[r]), len(clients[r]), len(accounts[r]))
                  for r in clients for c in clients[r])
    got = sorted(tuple(r) for r in cr.household_components(spark, sf001).collect())
    assert got == want
