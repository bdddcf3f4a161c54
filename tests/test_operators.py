"""Generic operators against hand cases and brute-force versions."""

import datetime as dt
import random
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.windows import assign_as_of, latest_per_key

TTL = dt.timedelta(days=30)
FEAT_SCHEMA = "k long, t timestamp_ntz, v long"
REQ_SCHEMA = "rid long, k long, ts timestamp_ntz"


def test_latest_per_key_takes_numerically_largest(spark):
    df = spark.createDataFrame([(1, 9, "a"), (1, 10, "b"), (2, 3, "c"), (2, 3, "c")], "k long, id long, x string")
    assert sorted(latest_per_key(df, ["k"], "id").collect()) == [(1, 10, "b"), (2, 3, "c")]


def test_assign_as_of_matches_per_date_filter(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 120, 3)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)] + [(999, None)], "id long, d date")
    dates = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    got = sorted(assign_as_of(df, "d", dates, 30).select("id", "feature_date").collect())
    want = sorted((i, a) for i, d in enumerate(days) for a in dates if a - dt.timedelta(days=30) <= d <= a)
    assert [tuple(r) for r in got] == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randint(1, 60), rnd.randint(100, 150)) for _ in range(70)] + [(1, 100), (1, 100)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for c, a in edges:
        parent[find(("c", c))] = find(("a", a))
    groups = {}
    for c, _ in edges:
        groups.setdefault(find(("c", c)), set()).add(c)
    want = sorted((c, min(g)) for g in groups.values() for c in g)
    df = spark.createDataFrame(edges, "client_id long, account_id long")
    got = sorted(tuple(r) for r in connected_components(spark, df, "client_id", "account_id").collect())
    assert got == want


def test_long_chains_of_links_keep_their_planned_size(spark):
    ids = random.Random(3).sample(range(1000), 120)
    edges = [(c, k + d) for k, c in enumerate(ids) for d in (0, 1)]
    df = connected_components(spark, spark.createDataFrame(edges, "client_id long, account_id long"), "client_id", "account_id")
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 30
    assert {tuple(r) for r in df.collect()} == {(c, min(ids)) for c in ids}
