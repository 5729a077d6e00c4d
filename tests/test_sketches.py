"""Approximate jobs checked against exact answers computed in DuckDB, within the error
each job promises."""

import math
import os

import pandas as pd
import pytest

from tests.compare import duck
from tidemark.plans import sketches


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _ts(s):
    s = pd.to_datetime(s)
    return s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s


def test_distinct_products_estimate(spark, data_dir):
    got = sketches.approx_distinct_products_5min(spark, data_dir).toPandas()
    exact = duck(data_dir).execute("""
        SELECT make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 300000000) AS window_start, user_id,
               count(DISTINCT product) AS exact, sum(amount) AS exact_total FROM web_orders GROUP BY 1, 2""").df()
    got["window_start"] = _ts(got["window_start"])
    m = got.merge(exact, on=["window_start", "user_id"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    err = (m["products_estimate"] - m["exact"]).abs()
    assert (err <= (0.05 * m["exact"]).clip(lower=1)).all()
    assert (m.loc[m["exact"] == 0, "products_estimate"] == 0).all()
    assert ((m["total"].isna() & m["exact_total"].isna()) | (m["total"] == m["exact_total"])).all()


def test_distinct_buyers_estimate(spark, data_dir):
    got = sketches.approx_distinct_buyers_hourly(spark, data_dir).toPandas()
    exact = duck(data_dir).execute("""
        WITH f AS (SELECT user_id, event_time FROM web_orders UNION ALL SELECT user_id, event_time FROM store_orders)
        SELECT make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AS window_start,
               count(DISTINCT user_id) AS exact, count(*) AS n FROM f GROUP BY 1""").df()
    got["window_start"] = _ts(got["window_start"])
    m = got.merge(exact, on="window_start", how="outer")
    assert len(m) == len(got) == len(exact)
    assert ((m["buyers_estimate"] - m["exact"]).abs() <= (0.05 * m["exact"]).clip(lower=2)).all()
    assert (m["lines"] == m["n"]).all()


def _rank_ok(values, v, q, tol):
    """True when ``v`` is present and one of its ranks lies within ``tol`` of ceil(q n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    lo = sum(1 for x in vals if x < v) + 1
    hi = sum(1 for x in vals if x <= v)
    return hi >= lo and lo - tol <= target <= hi + tol


def test_amount_quantiles(spark, data_dir):
    got = sketches.approx_amount_quantiles_hourly(spark, data_dir).toPandas()
    raw = duck(data_dir).execute("""
        SELECT make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AS window_start, amount
        FROM web_orders WHERE amount IS NOT NULL""").df()
    got["window_start"] = _ts(got["window_start"])
    groups = {k: list(g["amount"]) for k, g in raw.groupby("window_start")}
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = groups[r.window_start]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01 * r.n)
        assert _rank_ok(vals, r.p99, 0.99, 0.01 * r.n)


def test_arrival_delay_quantiles(spark, data_dir):
    got = sketches.arrival_delay_quantiles_daily(spark, data_dir).toPandas()
    raw = duck(data_dir).execute("""
        WITH f AS (SELECT 'web' AS feed, * FROM web_orders UNION ALL SELECT 'store' AS feed, * FROM store_orders)
        SELECT feed, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS order_day,
               (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay FROM f""").df()
    raw["order_day"] = pd.to_datetime(raw["order_day"]).dt.date
    groups = {k: list(g["delay"]) for k, g in raw.groupby(["feed", "order_day"])}
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = groups[(r.feed, r.order_day)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99), (0.999, r.p999)):
            assert _rank_ok(vals, v, q, 0.001 * r.n)


def test_frequent_products(spark, data_dir):
    got = sketches.approx_frequent_products_daily(spark, data_dir).toPandas()
    exact = duck(data_dir).execute("""
        WITH p AS (SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS order_day, product, count(*) AS c
                   FROM web_orders WHERE product IS NOT NULL GROUP BY 1, 2),
        d AS (SELECT order_day, sum(c) AS n FROM p GROUP BY 1)
        SELECT p.*, d.n FROM p JOIN d USING (order_day)""").df()
    exact["order_day"] = pd.to_datetime(exact["order_day"]).dt.date
    must = exact[exact["c"] >= 0.01 * exact["n"]]
    keys = set(zip(got["order_day"], got["product"]))
    assert set(zip(must["order_day"], must["product"])) <= keys
    m = got.merge(exact, on=["order_day", "product"])
    assert len(m) == len(got)
    assert (m["c"] >= 0.009 * m["n"]).all()
    assert ((m["count_estimate"] <= m["c"]) & (m["count_estimate"] >= m["c"] - 0.001 * m["n"])).all()
    assert (m["day_lines"] == m["n"]).all()
