"""Approximate results against exact ones, households against union-find, on the sf0.01 tables."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from depotflow.plans import jobs
from depotflow.plans.observations import clean_fact, var_key
from tests.test_operators import union_find


def rank_ok(values, got, p, n):
    """True when ``got`` is a value whose rank range meets p*n +- 0.01*n, widened to whole ranks
    (for a small group no integer rank may lie inside the band)."""
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    if hi < lo:
        return False
    return lo <= math.ceil(p * n + 0.01 * n) and hi >= math.floor(p * n - 0.01 * n)


def test_fact_quantiles_meet_rank_bounds(spark, sf001):
    got = {(r.var_key, r.operiod): r for r in jobs.approx_fact_quantiles_job(spark, sf001).collect()}
    obs = spark.read.parquet(f"{sf001}/observations.parquet").select(
        var_key("var_id").alias("k"), "operiod", clean_fact("fact").alias("f")).filter(
        "f is not null and k is not null and operiod is not null").collect()
    groups = defaultdict(list)
    for r in obs:
        groups[(r.k, r.operiod)].append(r.f)
    assert set(got) == set(groups)
    for key, values in groups.items():
        row, n = got[key], len(values)
        assert row.row_count == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert rank_ok(values, v, p, n), (key, p)


def test_price_quantiles_meet_rank_bounds(spark, sf001):
    got = {r.operation: r for r in jobs.approx_price_quantiles_by_operation_job(spark, sf001).collect()}
    rows = jobs.tasks(spark, sf001).filter("operation is not null and price_of_repair is not null").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.operation].append(r.price_of_repair)
    assert set(got) == set(groups)
    for op, values in groups.items():
        assert got[op].priced_tasks == len(values)
        assert rank_ok(values, got[op].median_price, 0.5, len(values))
        assert rank_ok(values, got[op].p90_price, 0.9, len(values))


def test_distinct_cars_within_tolerance(spark, sf001):
    got = {r.month: r.distinct_cars for r in jobs.approx_distinct_cars_per_month_job(spark, sf001).collect()}
    t = jobs.tasks(spark, sf001)
    from depotflow.plans.shop import with_task_dates
    exact = {r.m: r.n for r in with_task_dates(t).filter("car_key is not null and work_date is not null")
             .groupBy(F.trunc("work_date", "month").alias("m")).agg(F.countDistinct("car_key").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert (got[m] == n) if n < 20 else abs(got[m] - n) <= 0.05 * n


def test_households_match_union_find(spark, sf001):
    got = {r.passport: (r.household, r.household_size) for r in jobs.client_household_components_job(spark, sf001).collect()}
    staged = jobs.staged_clients(spark, sf001).filter("passport != ''").collect()
    nodes = sorted({r.passport for r in staged})
    by_car = defaultdict(set)
    for r in staged:
        key = r.vin.strip().upper()
        if key:
            by_car[key].add(r.passport)
    edges = [(min(ps), p) for ps in by_car.values() for p in ps]
    labels = union_find(nodes, edges)
    sizes = defaultdict(int)
    for v in labels.values():
        sizes[v] += 1
    assert got == {n: (labels[n], sizes[labels[n]]) for n in nodes}
    assert any(size > 1 for _, size in got.values())


def test_price_model_beats_operation_medians(spark, sf001):
    pred = {r.row_id: r.predicted_price for r in jobs.repair_price_model_job(spark, sf001).collect()}
    tasks = jobs.tasks(spark, sf001).filter("operation is not null").collect()
    assert set(pred) == {t.row_id for t in tasks}
    assert all(v is not None and math.isfinite(v) for v in pred.values())
    train = [t for t in tasks if t.row_id % 5 != 0 and t.price_of_repair is not None]
    by_op = defaultdict(list)
    for t in train:
        by_op[t.operation].append(t.price_of_repair)

    def lower_median(v):
        v = sorted(v)
        return v[(len(v) - 1) // 2]

    overall = lower_median([t.price_of_repair for t in train])
    held = [t for t in tasks if t.row_id % 5 == 0 and t.price_of_repair is not None]
    mae = sum(abs(pred[t.row_id] - t.price_of_repair) for t in held) / len(held)
    base = sum(abs((lower_median(by_op[t.operation]) if t.operation in by_op else overall) - t.price_of_repair)
               for t in held) / len(held)
    assert mae <= base + 1e-6


def test_segments_cover_every_client(spark, sf001):
    seg = jobs.client_segments_job(spark, sf001)
    spend = jobs.client_spend_summary_job(spark, sf001)
    assert seg.count() == spend.count()
    sizes = [row["count"] for row in seg.groupBy("segment").count().collect()]
    assert 2 <= len(sizes) <= 4 and max(sizes) < sum(sizes)
