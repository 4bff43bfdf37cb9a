"""Jobs without a SQL statement: sketch bounds, the JSON answer, the preview."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shopstream.operators import decode
from shopstream.plans import catalog
from shopstream.sources import tables as T


def test_dau_estimate_within_bounds_and_dates_exact(spark, sf001, odd):
    for folder in (sf001, odd):
        est = {r.log_date: r.dau_estimate for r in catalog.dau_daily_approx(spark, folder).collect()}
        exact = {r.log_date: r.dau for r in catalog.dau_daily(spark, folder).collect()}
        assert set(est) == set(exact)
        errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
        assert max(errors) <= 0.05
        assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_coupon_account_estimate_exact_below_100(spark, sf001, odd):
    for folder in (sf001, odd):
        est = {(r.mid, r.log_date): r.accounts_estimate for r in catalog.coupon_accounts_approx(spark, folder).collect()}
        events = decode.decode_event(T.read_table(spark, folder, T.EVENT_LOG))
        claims = events.where((F.col("evid") == "coupon") & F.col("uid").isNotNull())
        exact = {(r.mid, r.log_date): r.n for r in claims.groupBy("mid", "log_date").agg(F.countDistinct("uid").alias("n")).collect()}
        assert set(est) == set(exact)
        for key, n in exact.items():
            if n < 100:
                assert est[key] == n, key
            else:
                assert abs(est[key] - n) <= 0.05 * n


def test_report_json_round_trips_the_answers(spark, sf001):
    answers = {r.request_id: r for r in catalog.search_batch_job(spark, sf001).collect()}
    docs = {r.request_id: json.loads(r.json) for r in catalog.search_report_json(spark, sf001).collect()}
    assert set(docs) == set(answers)
    for rid, doc in docs.items():
        a = answers[rid]
        assert doc["total"] == a.total
        stat = {s["title"]: {o["name"]: o["value"] for o in s["options"]} for s in doc["stat"]}
        assert stat["gender"] == {"male": a.male, "female": a.female}
        assert stat["age"] == {"under_20": a.under_20, "over_30": a.over_30, "20_to_30": a.age_20_to_30}
        assert [d["order_detail_id"] for d in doc["detail"]] == list(a.page_ids)


def test_pages_are_disjoint_and_cover_all_hits(spark, sf001):
    ranks = catalog.search_rank(spark, sf001)
    pages = catalog.search_page(spark, sf001)
    assert pages.join(ranks, ["request_id", "order_detail_id"], "left_anti").count() == 0
    per_request = {r.request_id: r.n for r in ranks.groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    totals = {r.request_id: r.total for r in catalog.search_total(spark, sf001).collect()}
    assert all(totals[k] == v for k, v in per_request.items())


def test_hours_sum_to_days(spark, sf001):
    daily = {r.log_date: r.dau for r in catalog.dau_daily(spark, sf001).collect()}
    hourly = catalog.dau_hourly(spark, sf001).groupBy("log_date").agg(F.sum("devices").alias("n")).collect()
    assert {r.log_date: r.n for r in hourly} == daily
    gmv = {r.create_date: r.amount for r in catalog.gmv_daily(spark, sf001).collect()}
    hours = catalog.report_hours(spark, sf001).where("metric = 'order_amount'").groupBy("date").agg(F.sum("today").alias("t")).collect()
    for r in hours:
        assert abs(r.t - (gmv.get(r.date) or 0.0)) < 1e-6
