"""Approximate, sampled and graph jobs checked against brute-force answers computed in plain
Python from the same inputs, on the small tables and the folder of odd rows."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest

from starmart.operators import anomalies, estimates, graphs
from starmart.operators.staging import stage_orders
from starmart.plans.context import ensure_checkpoint_dir
from starmart.plans.report_jobs import order_lines
from starmart.sources.feeds import SourceTables

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def inputs(request, spark, data_root):
    ensure_checkpoint_dir(spark)
    path = os.path.join(data_root, request.param)
    lines = order_lines(spark, path).cache()
    staged = stage_orders(SourceTables.read(spark, path)).cache()
    return lines, staged, [r.asDict() for r in lines.collect()], [r.asDict() for r in staged.collect()]


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _within(est, exact, rel):
    return est == exact if exact < 100 else abs(est - exact) <= rel * exact


def test_distinct_customers_per_month(inputs):
    _, staged, _, rows = inputs
    exact = collections.defaultdict(set)
    for r in rows:
        if r["customer_name"] is not None and r["customer_email"] is not None:
            exact[r["order_created_date"].strftime("%Y-%m")].add((r["customer_name"], r["customer_email"]))
    got = {r["report_period"]: r["customers"] for r in estimates.approx_distinct_customers_per_month(staged).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], len(v), 0.10) for k, v in exact.items())


def test_distinct_products_per_craftsman(inputs):
    lines, _, rows, _ = inputs
    exact = collections.defaultdict(set)
    for r in rows:
        exact[r["craftsman_id"]].add(r["product_id"])
    got = {r["craftsman_id"]: r["products"] for r in estimates.approx_distinct_products_per_craftsman(lines).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], len(v), 0.10) for k, v in exact.items())


def test_median_completion_rank_error(inputs):
    lines, _, rows, _ = inputs
    days = collections.defaultdict(list)
    for r in rows:
        if r["order_completion_date"] is not None:
            days[r["product_type"]].append((r["order_completion_date"] - r["order_created_date"]).days)
    got = {r["product_type"]: r for r in estimates.approx_median_completion_by_category(lines).collect()}
    assert set(got) == set(days)
    for k, values in days.items():
        values.sort()
        n = len(values)
        assert got[k]["completed_orders"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == got[k]["approx_median_days"]]
        assert ranks and min(abs(rank - n / 2) for rank in ranks) <= max(0.01 * n, 1)


def test_top_customers(inputs):
    _, staged, _, rows = inputs
    counts = collections.Counter((r["customer_name"], r["customer_email"]) for r in rows)
    n = len(rows)
    got = {(r["customer_name"], r["customer_email"]): r["est_rows"] for r in estimates.top_customers_by_rows(staged).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.005 * n
        assert counts[k] <= est <= counts[k] + 0.001 * n


def test_sampled_revenue_intervals_cover_truth(inputs):
    lines, _, rows, _ = inputs
    truth = collections.defaultdict(float)
    for r in rows:
        truth[(r["product_type"], r["report_period"])] += float(r["product_price"] or 0)
    out = estimates.sampled_monthly_revenue(lines, fraction=0.5, seed=7).collect()
    assert out
    covered = [r["ci_low"] <= truth[(r["product_type"], r["report_period"])] <= r["ci_high"] for r in out]
    # A 95% interval should cover the true total in most groups.
    assert sum(covered) / len(covered) >= 0.8
    assert estimates.sampled_monthly_revenue(lines, fraction=1.0).collect()
    tenth = estimates.sampled_monthly_revenue(lines).collect()
    assert {(r["product_type"], r["report_period"]) for r in tenth} == set(truth)


def test_components(inputs):
    lines, _, rows, _ = inputs
    uf = UnionFind()
    for r in rows:
        uf.union(("c", r["customer_id"]), ("m", r["craftsman_id"]))
    members = collections.defaultdict(list)
    for node in list(uf.parent):
        members[uf.find(node)].append(node)
    expected = {}
    for nodes in members.values():
        customers = [i for kind, i in nodes if kind == "c"]
        makers = [i for kind, i in nodes if kind == "m"]
        for c in customers:
            expected[c] = (min(customers), len(customers), len(makers))
    got = {
        r["customer_id"]: (r["component"], r["component_customers"], r["component_craftsmen"])
        for r in graphs.customer_craftsman_components(lines).collect()
    }
    assert got == expected


def test_pagerank(inputs):
    lines, _, rows, _ = inputs
    makers = sorted({r["craftsman_id"] for r in rows})
    customers = sorted({r["customer_id"] for r in rows})
    mi = {m: i for i, m in enumerate(makers)}
    ci = {c: i for i, c in enumerate(customers)}
    counts = np.zeros((len(makers), len(customers)))
    for r in rows:
        counts[mi[r["craftsman_id"]], ci[r["customer_id"]]] += 1
    to_customer = counts / counts.sum(axis=1, keepdims=True)
    to_maker = (counts / counts.sum(axis=0, keepdims=True)).T
    p = to_customer @ to_maker
    n = len(makers)
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        r = 0.15 / n + 0.85 * (r @ p)
    got = {row["craftsman_id"]: row["rank"] for row in graphs.craftsman_pagerank(lines).collect()}
    assert set(got) == set(makers)
    assert np.allclose([got[m] for m in makers], r, atol=1e-12)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_identity_resolution(inputs):
    _, staged, _, rows = inputs
    uf = UnionFind()
    records = set()
    for r in rows:
        name, email = r["customer_name"], r["customer_email"]
        if name is None or email is None:
            continue
        rec = (name, email)
        records.add(rec)
        uf.union(("rec", rec), ("email", email.strip().lower()))
        bday = r["customer_birthday"]
        if bday is not None and bday.isoformat() != "1900-01-01":
            uf.union(("rec", rec), ("nb", name, bday))
    clusters = collections.defaultdict(list)
    for rec in records:
        clusters[uf.find(("rec", rec))].append(rec)
    expected = {}
    for recs in clusters.values():
        smallest = min(recs, key=lambda t: (t[0].encode(), t[1].encode()))
        for rec in recs:
            expected[rec] = (smallest[0], smallest[1], len(recs))
    got = {
        (r["customer_name"], r["customer_email"]): (r["cluster_name"], r["cluster_email"], r["cluster_size"])
        for r in graphs.customer_identity_resolution(staged).collect()
    }
    assert got == expected


def test_price_anomalies_keep_every_row(inputs):
    lines, _, rows, _ = inputs
    out = anomalies.price_anomaly_flags(lines)
    assert out.count() == len(rows)
    flagged = out.where("is_anomaly").collect()
    assert all(r["reason"] is not None for r in flagged)
    assert 0 < len(flagged) < 0.1 * len(rows)
    missing = sum(1 for r in rows if r["product_price"] is None)
    assert out.where("reason = 'missing_price'").count() == missing
