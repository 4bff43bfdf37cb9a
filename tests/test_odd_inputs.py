"""Single odd values are set aside or handled; none stops a job.  All rows are made up for the tests."""

from __future__ import annotations

from shopstream.operators import alerts, changes, decode, search
from shopstream.sources import cdc

from . import builders as B

TS = 1_772_330_400_000


def test_text_behind_an_object_is_not_json(spark):
    good = f'{{"mid":"a","ts":{TS}}}'
    values = [good, f"  {good}\n", f"{good} xyz", f"{good}{good}", f"{good},{good}", f"{good}]", f"[{good}]", '"text"', "{"]
    records = B.topic(spark, values)
    assert sorted(r.msg_offset for r in decode.decode_startup(records).collect()) == [0, 1]
    rejects = decode.message_rejects(records, records.limit(0)).collect()
    assert {r.msg_offset: r.reason for r in rejects} == {i: "bad_json" for i in range(2, len(values))}


def test_times_without_a_date_are_set_aside(spark):
    records = B.topic(spark, [{"mid": "a", "ts": ts} for ts in (TS, TS * 1_000_000, -(2**63), 2**63 - 1, 2**63)])
    assert [r.ts for r in decode.decode_startup(records).collect()] == [TS]
    assert {r.reason for r in decode.message_rejects(records, records.limit(0)).collect()} == {"no_ts"}


def test_creation_time_with_a_line_feed_is_rejected(spark):
    rows = [B.order_row("1", "2026-03-01 10:00:00", "1.00"), B.order_row("2", "2026-03-01 10:00:00\n", "1.00")]
    feed = B.feed(spark, [B.entry(1, TS, "order_info", "ROWDATA", "INSERT", rows)])
    assert [r.id for r in changes.decode_orders(cdc.messages(feed, [cdc.ORDER_TOPIC])).collect()] == ["1"]


def test_an_empty_account_counts_in_the_estimate(spark):
    claims = [{"mid": "a", "uid": uid, "evid": "coupon", "ts": TS} for uid in ("", "u")]
    assert [r.accounts_estimate for r in alerts.coupon_accounts_approx(decode.decode_event(B.topic(spark, claims))).collect()] == [2]


def test_pages_far_past_the_last_hit_are_empty(spark):
    ranked = spark.createDataFrame([(r, i, f"line{i}") for r in (1, 2) for i in range(1, 26)], "request_id long, rank int, order_detail_id string")
    requests = spark.createDataFrame([(1, 30_000_000, 100), (2, 3, 10)], "request_id long, startpage int, size int")
    assert sorted(r["rank"] for r in search.page(ranked, requests).collect()) == [21, 22, 23, 24, 25]
