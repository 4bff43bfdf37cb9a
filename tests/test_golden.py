"""Golden cases: small inputs at the boundaries of each rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopstream.operators import activity, alerts, changes, decode, revenue, sales, search
from shopstream.plans import reports
from shopstream.sources import cdc

from . import builders as B

T0 = 1_655_827_200_000  # 2022-06-22 00:00:00 +08:00


def _startups(spark, pairs):
    return B.topic(spark, [{"mid": m, "uid": None, "ts": ts, "type": "startup"} for m, ts in pairs])


DAU_INPUT = [
    ("m1", 1655776800000),
    ("m1", 1655773200000),
    ("m2", 1655776800000),
    ("m1", 1655780400000),
    ("m2", 1655769600000),
    ("m3", 1655827199000),
    ("m1", 1655827200000),
]


def test_dau_day_hour_and_new_devices_in_named_zone(spark):
    for tz in ("Asia/Shanghai", "+08:00"):
        rows = decode.decode_startup(_startups(spark, DAU_INPUT), tz=tz)
        dau = activity.dau_table(rows, tz=tz)
        hours = {(str(r.log_date), r.log_hour): r.devices for r in activity.dau_hourly(dau).collect()}
        assert hours == {("2022-06-21", "08"): 1, ("2022-06-21", "09"): 1, ("2022-06-21", "23"): 1, ("2022-06-22", "00"): 1}
        daily = {str(r.log_date): r.dau for r in activity.dau_daily(dau).collect()}
        assert daily == {"2022-06-21": 3, "2022-06-22": 1}
        fresh = {str(r.log_date): r.new_devices for r in activity.new_devices(dau).collect()}
        assert fresh == {"2022-06-21": 3}


def test_dau_ties_go_to_lowest_fields_nulls_first(spark):
    msgs = [
        {"mid": "m", "uid": "b", "ts": 5},
        {"mid": "m", "uid": None, "ts": 5, "os": "x"},
        {"mid": "m", "uid": "a", "ts": 5},
    ]
    dau = activity.dau_table(decode.decode_startup(B.topic(spark, msgs)))
    (row,) = dau.collect()
    assert row.uid is None and row.os == "x"


def test_decoder_reasons(spark):
    # Made-up records covering each way a record can be invalid.
    msgs = [
        '{"mid": "a", "ts": 1}',
        '{"mid": "a", "ts": 1',
        "[1, 2]",
        '{"mid": "", "ts": 1}',
        '{"mid": 5, "ts": 1}',
        '{"ts": 1}',
        '{"mid": "a", "ts": "1"}',
        '{"mid": "a", "ts": 1.5}',
        '{"mid": "a", "ts": null}',
        '{"mid": "a"}',
        '  {"mid": " A ", "ts": 2, "debug": {"x": [1, 2]}, "uid": 7}',
    ]
    records = B.topic(spark, msgs)
    rejects = {r.msg_offset: r.reason for r in decode.message_rejects(records, records.limit(0)).collect()}
    assert rejects == {1: "bad_json", 2: "bad_json", 3: "no_mid", 4: "no_mid", 5: "no_mid", 6: "no_ts", 7: "no_ts", 8: "no_ts", 9: "no_ts"}
    ok = {r.msg_offset: (r.mid, r.uid, r.ts) for r in decode.decode_startup(records).collect()}
    assert ok == {0: ("a", None, 1), 10: (" A ", "7", 2)}


def test_redelivered_record_counts_once(spark):
    records = B.topic(spark, [{"mid": "a", "ts": 1}])
    twice = records.unionByName(records)
    assert decode.decode_startup(twice).count() == 1
    assert decode.decode_startup(twice, once=False).count() == 2


def _gmv_feed(spark):
    e = B.entry
    return B.feed(
        spark,
        [
            e(1, 100, None, "TRANSACTIONBEGIN", None, None),
            e(2, 100, "order_info", "ROWDATA", "INSERT", [B.order_row("1", "2022-06-27 09:15:00", "100.10")]),
            e(2, 100, "order_info", "ROWDATA", "INSERT", [B.order_row("1", "2022-06-27 09:15:00", "100.10")]),
            e(3, 101, "order_info", "ROWDATA", "INSERT", [B.order_row("2", "2022-06-27 09:59:59", "200.20")]),
            e(4, 102, "order_info", "ROWDATA", "INSERT", [B.order_row("3", "2022-06-27 10:00:00", "50.00")]),
            e(5, 103, "order_info", "ROWDATA", "INSERT", [B.order_row("4", "2022-06-26 23:59:59", "7.00")]),
            e(6, 104, "order_info", "ROWDATA", "UPDATE", [B.order_row("4", "2022-06-26 23:59:59", "999.00")]),
            e(7, 105, "order_info", "ROWDATA", "INSERT", [B.order_row("5", "2022-06-27T11:00:00", "1.00")]),
            e(8, 106, "order_info", "ROWDATA", "INSERT", [B.order_row("6", "2022-06-27 12:00:00", "")], db="shop_ops"),
        ],
    )


def test_gmv_daily_hourly_and_rejects(spark):
    msgs = cdc.messages(_gmv_feed(spark))
    orders = revenue.order_table(changes.decode_orders(msgs))
    daily = {str(r.create_date): (r.orders, r.amount) for r in revenue.gmv_daily(orders).collect()}
    assert daily == {"2022-06-27": (3, 350.30), "2022-06-26": (1, 7.0)}
    empty = spark.createDataFrame([], "log_date date, log_hour string, mid string")
    hours = {
        (str(r.date), r.metric, r.hour): (r.today, r.yesterday)
        for r in reports.report_hours(empty.select("mid", "log_date", "log_hour"), orders).collect()
        if r.today or r.yesterday
    }
    assert hours[("2022-06-27", "order_amount", "09")] == (300.30, 0.0)
    assert hours[("2022-06-27", "order_amount", "10")] == (50.0, 0.0)
    assert hours[("2022-06-27", "order_amount", "23")] == (0.0, 7.0)
    rejects = [(r.reason, r.image["id"]) for r in changes.change_rejects(msgs).collect()]
    assert rejects == [("bad_create_time", "5")]


def _events(spark, specs):
    msgs = []
    for mid, uid, sec, evid in specs:
        msgs.append({"mid": mid, "uid": uid, "ts": T0 + sec * 1000, "evid": evid, "itemid": "i" + str(sec)})
    return decode.decode_event(B.topic(spark, msgs))


def test_coupon_alert_rules(spark):
    specs = [
        ("d1", "u1", 0, "coupon"), ("d1", "u2", 5, "coupon"), ("d1", "u3", 10, "coupon"),
        ("d2", "u1", 0, "coupon"), ("d2", "u2", 5, "coupon"), ("d2", "u2", 7, "clickItem"), ("d2", "u3", 10, "coupon"),
        ("d3", "u1", 0, "coupon"), ("d3", "u1", 5, "coupon"), ("d3", "u2", 10, "coupon"),
        ("d4", "u1", 0, "coupon"), ("d4", "u2", 15, "coupon"), ("d4", "u3", 30, "coupon"),
    ]
    windows = alerts.window_activity(_events(spark, specs))
    hits = alerts.alert_windows(windows).collect()
    assert {r.mid for r in hits} == {"d1"}
    assert sorted((r.window_end - T0) // 1000 for r in hits) == [12, 15, 18, 21, 24, 27, 30]
    (alert,) = alerts.coupon_alerts(alerts.alert_windows(windows)).collect()
    assert alert.alert_id == "d127597120" and alert.ts == T0 + 30_000
    assert alert.uids == ["u1", "u2", "u3"] and alert.events == ["coupon", "coupon", "coupon"]
    activity_rows = alerts.device_window_activity(windows).collect()
    assert sum(r.n_events for r in activity_rows) == 10 * len(specs)


def _join_feed(spark):
    e = B.entry
    return B.feed(
        spark,
        [
            e(10, 100_000, "order_info", "ROWDATA", "INSERT", [B.order_row("1", "2022-06-27 09:15:00", "1.00", user_id="u1")]),
            e(11, 100_000, "order_detail", "ROWDATA", "INSERT", [B.line_row("1", "1")]),
            e(9, 80_000, "order_detail", "ROWDATA", "INSERT", [B.line_row("2", "1")]),
            e(13, 130_000, "order_detail", "ROWDATA", "INSERT", [B.line_row("3", "1")]),
            e(14, 131_000, "order_detail", "ROWDATA", "INSERT", [B.line_row("4", "1")]),
            e(15, 69_000, "order_detail", "ROWDATA", "INSERT", [B.line_row("5", "1")]),
            e(16, 100_000, "order_detail", "ROWDATA", "INSERT", [B.line_row("6", "9")]),
            e(5, 50_000, "user_info", "ROWDATA", "INSERT", [B.user_row("u1", "2002-07-01", "M")]),
            e(12, 80_000, "user_info", "ROWDATA", "UPDATE", [B.user_row("u1", "2002-07-04", "F")]),
            e(20, 200_000, "user_info", "ROWDATA", "UPDATE", [B.user_row("u1", None, None)]),
        ],
    )


def test_interval_join_bounds_and_reasons(spark):
    msgs = cdc.messages(_join_feed(spark))
    lines, orders = changes.decode_lines(msgs), changes.decode_orders(msgs)
    matched = {r.line_id for r in sales.order_line_interval_join(lines, orders).collect()}
    assert matched == {"1", "2", "3"}
    why = {r.id: r.reason for r in sales.unmatched_order_lines(lines, orders).collect()}
    assert why == {"4": "out_of_bound", "5": "out_of_bound", "6": "no_header"}


def test_age_in_365_day_years(spark):
    from shopstream.functions.time import age_in_years

    df = spark.createDataFrame([("2002-07-01",), ("2002-07-04",), (None,), ("2002-7-1",)], "b string")
    got = [r.a for r in df.select(age_in_years(F.lit(dt.date(2022, 6, 28)), F.col("b")).alias("a")).collect()]
    assert got == [20, 19, 0, 0]


def test_shares_round_half_up_and_keep_whole_remainders(spark):
    hits = spark.createDataFrame(
        [(1, "a", 19, "M"), (1, "b", 20, "M"), (1, "c", 30, "F"), (1, "d", 31, "F"), (1, "e", 45, "F"), (1, "f", 0, None)],
        "request_id long, order_detail_id string, user_age int, user_gender string",
    )
    requests = spark.createDataFrame([(1,), (2,)], "request_id long")
    counts = search.share_counts(hits, requests)
    ages = {r.request_id: (r.under_20, r.over_30, r.age_20_to_30) for r in search.share_age(counts).collect()}
    genders = {r.request_id: (r.male, r.female) for r in search.share_gender(counts).collect()}
    assert ages == {1: (33.3, 33.3, 33.0), 2: (0.0, 0.0, 100.0)}
    assert genders == {1: (33.3, 67.0), 2: (0.0, 100.0)}


def test_search_tokens_rank_and_page(spark):
    toks = spark.createDataFrame([("小米Play 4GB+64GB 手机",), ("  Pro 8GB+256GB 红色手机 ＲＥＤ",)], "sku_name string")
    got = {r.sku_name: r.tokens for r in search.sku_tokens(toks).collect()}
    assert got["小米Play 4GB+64GB 手机"] == ["小", "米", "play", "4gb", "64gb", "手", "机"]
    assert got["  Pro 8GB+256GB 红色手机 ＲＥＤ"] == ["pro", "8gb", "256gb", "红", "色", "手", "机", "ｒｅｄ"]

    day = dt.date(2022, 6, 27)
    rows = spark.createDataFrame(
        [("1", "red widget", day, 20, "M"), ("2", "red bolt", day, 20, "M"), ("3", "blue widget", day, 20, "F"), ("4", "old gear", day, 20, "F")],
        "order_detail_id string, sku_name string, dt date, user_age int, user_gender string",
    )
    when = dt.datetime(2022, 6, 27, tzinfo=dt.timezone.utc)
    req = spark.createDataFrame(
        [(1, when, "2022-06-27", "RED  widget", 1, 5), (2, when, "2022-06-27", "RED widget", 2, 2), (3, when, "2022-06-27", "wid", 1, 5),
         (4, when, "2022-06-27", "", 1, 5), (5, when, "2022-06-27", None, 1, 5), (6, when, "2022-06-28", "red", 1, 5)],
        B.REQUEST_SCHEMA,
    )
    requests = search.requests_once(req)
    hits = search.scored_hits(requests, search.documents(rows))
    ranked = {(r.request_id, r.rank): r.order_detail_id for r in search.ranked(hits).collect()}
    assert [ranked[(1, k)] for k in (1, 2, 3)] == ["1", "2", "3"]
    assert {k for k in ranked if k[0] in (3, 4, 5, 6)} == set()
    pages = {(r.request_id, r.rank): r.order_detail_id for r in search.page(search.ranked(hits), requests).collect()}
    assert pages[(2, 3)] == "3" and len([k for k in pages if k[0] == 2]) == 1
    totals = {r.request_id: r.total for r in search.search_total(hits, requests).collect()}
    assert totals == {1: 3, 2: 3, 3: 0, 4: 0, 5: 0, 6: 0}


def test_kafka_rows_map_to_the_landed_shape(spark):
    from shopstream.sources.topics import from_kafka

    when = dt.datetime(2022, 6, 21, tzinfo=dt.timezone.utc)
    kafka = spark.createDataFrame(
        [(None, bytearray(b'{"mid": "m", "ts": 5}'), "startup", 3, 17, when, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    landed = from_kafka(kafka)
    assert landed.columns == ["topic_partition", "msg_offset", "arrival_ts", "value"]
    (row,) = decode.decode_startup(landed).collect()
    assert (row.topic_partition, row.msg_offset, row.mid, row.ts) == (3, 17, "m", 5)


def test_seen_set_anti_join_matches_single_pass(spark):
    from pyspark.sql import functions as F

    msgs = [{"mid": m, "ts": ts} for m, ts in [("a", 10), ("a", 5), ("b", 7), ("c", 3), ("c", 1)]]
    rows = decode.decode_startup(B.topic(spark, msgs, arrival_ms=[100, 300, 300, 100, 300]), once=False)
    rows = rows.withColumn("arrival_ms", F.when(F.col("msg_offset").isin(0, 3), F.lit(100)).otherwise(F.lit(300)))
    single = {(r.mid, str(r.log_date), r.ts) for r in activity.dau_increment(rows, 200).collect()}
    stored = rows.where("arrival_ms <= 200").select("mid", "log_date").distinct()
    joined = {(r.mid, str(r.log_date), r.ts) for r in activity.unseen_device_days(rows.where("arrival_ms > 200"), stored).collect()}
    assert single == joined == {("b", "1970-01-01", 7)}
