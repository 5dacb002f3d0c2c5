"""Jobs that learn: their quality on days they did not see, and odd inputs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import orders, recommendations
from shoplake.operators.fraud_risk import score_fraud_risk
from shoplake.operators.recommendations import recommend_products
from shoplake.sources.tables import read_table

from .conftest import data_dir
from .rows import feed, feed_row


@pytest.fixture(scope="module")
def current(spark):
    return orders.keyed_orders(read_table(spark, data_dir("sf0.1"), "order_feed"), keep=("items",)).select(
        "order_id", "customer_id", "created_at", "is_fraud_suspect", "items.product_id").toPandas()


def test_suspect_orders_get_higher_scores(spark, current):
    scores = {r.order_id: r.risk_score for r in jobs.score_fraud_risk(spark, data_dir("sf0.1")).collect()}
    new = current[current.created_at >= current.created_at.max() - dt.timedelta(days=14)]
    assert set(scores) == set(new.order_id) and all(0 <= s <= 1 for s in scores.values())
    ranks = new.order_id.map(scores).rank()
    suspect = new.is_fraud_suspect.to_numpy(bool)
    n = suspect.sum()
    share = (ranks[suspect].sum() - n * (n + 1) / 2) / (n * (len(new) - n))
    assert n >= 50 and share >= 0.85, share


def test_scores_without_examples(spark):
    rows = orders.current_orders(feed(spark, [feed_row(1, "OLD", created_at="2026-08-01 00:00:00"), feed_row(2, "NEW", suspect=True)]))
    assert [tuple(r) for r in score_fraud_risk(rows).collect()] == [("NEW", 0.0)]


def test_recommended_products_are_bought(spark, current):
    source = data_dir("sf0.1")
    found = defaultdict(list)
    for r in jobs.recommend_products(spark, source).orderBy("customer_id", "rank").collect():
        found[r.customer_id].append(r)
    cutoff = current.created_at.max() - dt.timedelta(days=14)
    before, after, popular = defaultdict(set), defaultdict(set), Counter()
    for r in current.itertuples():
        wares = {p for p in (r.product_id if r.product_id is not None else []) if p}
        if r.created_at < cutoff:
            popular.update(wares)
        if r.customer_id and wares:
            (before if r.created_at < cutoff else after)[r.customer_id] |= wares
    products = {r.product_id for r in jobs.current_products(spark, source).collect()}
    assert set(before) <= set(found)
    for customer, rows in found.items():
        names = [r.product_id for r in rows]
        assert [r.rank for r in rows] == list(range(1, 1 + min(10, len(products - before[customer]))))
        assert len(set(names)) == len(names) and set(names) <= products - before[customer]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    buyers = [c for c in found if c in after]
    top = {p for p, _ in popular.most_common(10)}
    hit = sum(bool({r.product_id for r in found[c]} & after[c]) for c in buyers) / len(buyers)
    base = sum(bool(top & after[c]) for c in buyers) / len(buyers)
    assert len(buyers) >= 500 and hit >= 0.4 * base, (hit, base)


def test_customers_of_dropped_products_get_popular_ones(spark):
    bought = spark.createDataFrame([("ANN", "A"), ("ANN", "B"), ("BEN", "GONE"), (None, "A")], "customer_id string, product_id string")
    products = spark.createDataFrame([(p,) for p in "ABCD"], "product_id string")
    got = defaultdict(set)
    for r in recommend_products(bought, bought.limit(0), products, count=3).collect():
        got[r.customer_id].add(r.product_id)
    assert got["ANN"] == {"C", "D"} and {"A", "B"} <= got["BEN"] and len(got["BEN"]) == 3
    assert recommend_products(bought.limit(0), bought.limit(0), products).count() == 0


def test_customers_meet_products_once_whatever_they_bought(spark, monkeypatch):
    # Customer n bought the first n products and looked at a later one.
    bought = spark.createDataFrame([(f"C{n}", f"P{i}") for n in range(1, 8) for i in range(n)], "customer_id string, product_id string")
    seen = spark.createDataFrame([(f"C{n}", f"P{n + n % 3}") for n in range(1, 8)], "customer_id string, product_id string")
    products = spark.createDataFrame([(f"P{i}",) for i in range(10)], "product_id string")

    def best():
        found = recommend_products(bought, seen, products, count=4)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("CartesianProduct") + plan.count("BroadcastNestedLoopJoin") == 1
        return {(r.customer_id, r.rank): r.product_id for r in found.collect()}

    whole = best()
    for n in range(1, 8):
        names = {p for (c, _), p in whole.items() if c == f"C{n}"}
        assert len(names) == min(4, 10 - n) and not names & {f"P{i}" for i in range(n)}
    monkeypatch.setattr(recommendations, "_USERS", 2)
    monkeypatch.setattr(recommendations, "_ITEMS", 3)
    assert best() == whole
