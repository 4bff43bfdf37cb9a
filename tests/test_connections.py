"""Rings, recommendations and channels with one key holding a third of the rows, against plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shopstream.operators.channels import order_channels
from shopstream.operators.products import _best_candidates, recommendations
from shopstream.operators.rings import coupon_rings

START = dt.datetime(2026, 3, 1)


def test_rings_follow_chains_and_hubs(spark):
    pick = random.Random(2)
    chain = [(f"d{i}", [f"a{i}", f"a{i + 1}"]) for i in pick.sample(range(40), 40)]
    hub = [("hub", [f"x{i}" for i in range(300)])] + [(f"h{i}", [f"x{i}"]) for i in range(100)]
    alone = [("é", ["é"]), ("same", ["same"]), ("same", ["same"])]
    found = {(r.kind, r.member): (r.ring_id, r.devices, r.accounts) for r in coupon_rings(spark.createDataFrame(chain + hub + alone, "mid string, uids array<string>")).collect()}
    expected = {}
    for rows, ring in ((chain, "d0"), (hub, "h0"), (alone[:1], "é"), (alone[1:], "same")):
        members = {("device", mid) for mid, _ in rows} | {("account", uid) for _, uids in rows for uid in uids}
        kinds = Counter(kind for kind, _ in members)
        expected |= {member: (ring, kinds["device"], kinds["account"]) for member in members}
    assert found == expected
    assert coupon_rings(spark.createDataFrame([], "mid string, uids array<string>")).count() == 0


@pytest.mark.parametrize("block", [7, 500])
def test_recommendations_with_a_buyer_of_everything(spark, block):
    pick = random.Random(5)
    rows = [("all", f"p{i}") for i in range(60)] + [(f"u{pick.randrange(30)}", f"p{pick.randrange(80)}") for _ in range(150)] + [(None, "p1"), ("u1", None)]
    found = {(r.user_id, r["rank"]): (r.sku_id, round(r.score, 9)) for r in recommendations(spark.createDataFrame(rows, "user_id string, sku_id string"), block_products=block).collect()}
    bought, buyers = defaultdict(set), defaultdict(set)
    for user, sku in rows:
        if user and sku:
            bought[user].add(sku)
            buyers[sku].add(user)
    expected = {}
    for user, own in bought.items():
        scores = {j: sum(len(buyers[i] & buyers[j]) / (len(buyers[i]) * len(buyers[j])) ** 0.5 for i in own) for j in buyers if j not in own}
        ranked = sorted((-round(score, 6), j) for j, score in scores.items() if score > 0)
        expected |= {(user, rank): (j, round(scores[j], 9)) for rank, (_, j) in enumerate(ranked[:10], 1)}
    assert found == expected


def test_recommendations_send_only_the_best_candidates(spark):
    pick = random.Random(8)
    rows = spark.createDataFrame([(f"u{pick.randrange(40)}", f"p{pick.randrange(90)}") for _ in range(600)], "user_id string, sku_id string")
    found = recommendations(rows, k=3, block_buyers=15, block_likenesses=2000)
    plain = lambda df: {(r.user_id, r["rank"]): (r.sku_id, round(r.score, 9)) for r in df.collect()}
    assert plain(found) == plain(recommendations(rows, k=3)) and len(plain(found)) == 120

    # One block of candidates answers with three rows a buyer, whatever the number of candidates.
    own = pa.table({"user_id": ["a", "a", "b"], "sku_id": ["p0", "p1", "p1"]})
    alike = pa.table({"sku_id": ["p0"] * 50 + ["p1"] * 50, "other": [f"p{i}" for i in range(1, 51)] + [f"p{i}" for i in range(2, 52)], "likeness": [0.5] * 100})
    best = _best_candidates(own, alike, 3).to_pylist()
    assert [(r["user_id"], r["sku_id"], r["score"]) for r in best] == [("a", "p10", 1.0), ("a", "p11", 1.0), ("a", "p12", 1.0), ("b", "p10", 0.5), ("b", "p11", 0.5), ("b", "p12", 0.5)]


def test_channels_with_a_busy_account(spark):
    pick = random.Random(1)
    zero = int((START - dt.datetime(1970, 1, 1)).total_seconds() * 1000) - 8 * 3_600_000
    account = lambda i: "busy" if i % 3 == 0 else f"u{pick.randrange(20)}"
    starts = [(account(i), zero + 1000 * pick.randrange(400_000), f"m{pick.randrange(3)}", pick.choice(["a", "b", None])) for i in range(1500)]
    starts += starts[:50] + [(None, zero, "m", "a")]
    orders = []
    for i in range(900):
        when = START + dt.timedelta(seconds=pick.randrange(500_000))
        orders.append((str(i), when.date(), when.strftime("%Y-%m-%d %H:%M:%S"), pick.choice([account(i), account(i), None, "nobody"]), None))
    found = order_channels(
        spark.createDataFrame(orders, "id string, create_date date, create_time string, user_id string, total_amount decimal(18,2)"),
        spark.createDataFrame(starts, "uid string, ts long, mid string, ch string"),
    ).collect()
    assert len(found) == len(orders)
    by_id = {r.id: (r.start_ts, r.mid, r.ch) for r in found}
    for id_, _, text, user, _ in orders:
        at = zero + int((dt.datetime.fromisoformat(text) - START).total_seconds() * 1000)
        earlier = [(-ts, mid, ch is not None, ch or "") for uid, ts, mid, ch in starts if uid == user and uid is not None and ts <= at]
        best = min(earlier, default=None)
        assert by_id[id_] == ((-best[0], best[1], best[3] if best[2] else None) if best else (None, None, None))
