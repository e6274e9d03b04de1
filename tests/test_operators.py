"""Operators against brute-force versions on small rows built here."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from depotflow.operators import assign_dense_ids, index_unique, last_wins, neighbour_value, running_aggregate
from depotflow.operators.graph import connected_components


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_dense_ids_follow_order(spark, buckets):
    rng = random.Random(buckets)
    orders = rng.sample(range(1, 10_000), 500)
    df = spark.createDataFrame([(f"m{o}", o) for o in orders], "member string, first bigint").repartition(7)
    got = {r["member"]: r["id"] for r in assign_dense_ids(df, "first", buckets=buckets).collect()}
    expected = {f"m{o}": i + 1 for i, o in enumerate(sorted(orders))}
    assert got == expected


@pytest.mark.parametrize("how,exclusive", [("sum", False), ("sum", True), ("max", False), ("max", True)])
def test_running_aggregate_matches_pandas(spark, how, exclusive):
    rng = random.Random(7)
    rows = []
    for i in range(1, 2001):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None])
        value = None if rng.random() < 0.1 else float(rng.randint(-50, 50))
        rows.append((i, key, value))
    df = spark.createDataFrame(rows, "o bigint, k string, v double").repartition(5)
    got = {r["o"]: r["r"] for r in running_aggregate(df, ["k"], "o", "v", "r", how, exclusive, chunks=8).collect()}
    pdf = pd.DataFrame(rows, columns=["o", "k", "v"]).sort_values("o")
    expected = {}
    state = {}
    for o, k, v in pdf.itertuples(index=False):
        prev = state.get(k, 0.0 if how == "sum" else None)
        v = None if pd.isna(v) else v
        if how == "sum":
            now = prev + (v or 0.0)
        else:
            now = prev if v is None else (v if prev is None else max(prev, v))
        expected[o] = prev if exclusive else now
        state[k] = now
    assert got == expected


@pytest.mark.parametrize("previous,chunks", [(True, 1), (True, 8), (False, 8), (False, 30)])
def test_neighbour_value_matches_brute_force(spark, previous, chunks):
    rng = random.Random(11)
    rows = []
    for i in rng.sample(range(1, 50_000), 1500):
        key = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None])
        value = None if rng.random() < 0.15 else f"v{rng.randint(0, 9)}"
        rows.append((i, key, value))
    df = spark.createDataFrame(rows, "o bigint, k string, v string").repartition(6)
    got = {r["o"]: r["n"] for r in neighbour_value(df, ["k"], "o", "v", "n", previous, chunks).collect()}
    expected = {}
    for k in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == k), key=lambda r: r[0])
        for j, (o, _, _) in enumerate(seq):
            near = j - 1 if previous else j + 1
            expected[o] = seq[near][2] if 0 <= near < len(seq) else None
    assert got == expected


def test_last_wins_takes_latest_row(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 3), ("b", None, 5), ("b", "z", 2), ("a", "w", 2)],
                               "k string, v string, o int")
    got = {r["k"]: r["v"] for r in last_wins(df, ["k"], ["v"], "o").collect()}
    assert got == {"a": "y", "b": None}


def test_index_unique_refuses_repeats(spark):
    good = spark.createDataFrame([("H", 1), ("h", 2)], "name string, v int")
    assert index_unique(good, "name").count() == 2
    bad = spark.createDataFrame([("H", 1), ("H", 2), ("P", 3)], "name string, v int")
    with pytest.raises(Exception, match="repeated name"):
        index_unique(bad, "name").collect()


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"p{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(40, 70)]
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(nd, ed).collect()}
    assert got == union_find(nodes, edges)
