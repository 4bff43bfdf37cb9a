"""Hot keys: results stay exact when one key holds a third of the rows.

Inputs are made up for the tests and checked against brute-force Python.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopstream.operators import alerts, cube, sales, search
from shopstream.operators.keyed import first_per_key

from . import builders as B


def _brute_as_of(sale_rows, versions):
    out = {}
    for sid, uid, es, ep in sale_rows:
        best = None
        for vid, s, p, level, birthday, gender in versions:
            if vid == uid and (s, p) < (es, ep) and (best is None or (s, p) > best[0]):
                best = ((s, p), (level, gender))
        out[sid] = best[1] if best else (None, None)
    return out


def test_as_of_lookup_with_a_hot_user(spark):
    rng = random.Random(7)
    users = ["hot"] + [f"u{i}" for i in range(30)]
    versions = []
    for n in range(400):
        uid = "hot" if n % 3 == 0 else rng.choice(users)
        versions.append((uid, n * 2, 1, str(n), "2000-01-01", rng.choice(["M", "F", None])))
    versions.append(versions[5])  # a redelivered copy
    sale_rows = []
    for n in range(3000):
        uid = "hot" if n % 3 == 0 else rng.choice(users + [None, "nobody"])
        sale_rows.append((f"s{n}", uid, rng.randrange(0, 800), rng.choice([1, 2])))
    sdf = spark.createDataFrame(
        [(sid, "o", "1001", "2022-01-01 00:00:00", uid, "k", None, "x", es, ep) for sid, uid, es, ep in sale_rows],
        "order_detail_id string, order_id string, order_status string, create_time string, user_id string, sku_id string, "
        "sku_price decimal(18,2), sku_name string, emit_seq long, emit_pos int",
    ).selectExpr("*", "DATE'2022-01-01' AS dt")
    vdf = spark.createDataFrame(versions, "id string, seq long, pos int, user_level string, birthday string, gender string")
    got = {r.order_detail_id: (r.user_level, r.user_gender) for r in sales.with_buyer_as_of(sdf, vdf).collect()}
    assert got == _brute_as_of(sale_rows, versions)


def test_window_counts_with_a_hot_device(spark):
    rng = random.Random(3)
    t0 = 1_700_000_000_000
    msgs, raw = [], []
    for n in range(1500):
        mid = "bot" if n % 3 == 0 else f"d{rng.randrange(20)}"
        ts = t0 + rng.randrange(0, 120_000)
        uid = rng.choice(["a", "b", "c", "d", None])
        evid = rng.choice(["coupon", "coupon", "clickItem", "addCart", None])
        msgs.append({"mid": mid, "uid": uid, "ts": ts, "evid": evid, "itemid": str(rng.randrange(5))})
        raw.append((mid, uid, ts, evid))
    from shopstream.operators import decode

    events = decode.decode_event(B.topic(spark, msgs))
    got = {(r.mid, r.window_end): (r.n_events, r.coupon_accounts, r.browsed) for r in alerts.device_window_activity(alerts.window_activity(events)).collect()}
    want = {}
    for mid, uid, ts, evid in raw:
        last = ts // 3000 * 3000
        for k in range(10):
            key = (mid, last - 3000 * k + 30_000)
            n, accounts, browsed = want.get(key, (0, set(), False))
            if evid == "coupon" and uid is not None:
                accounts = accounts | {uid}
            want[key] = (n + 1, accounts, browsed or evid == "clickItem")
    assert got == {k: (n, len(a), b) for k, (n, a, b) in want.items()}


def _exchanges(df):
    """What each shuffle of the plan deals its rows out by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def _claims(spark):
    """Actions made up for the tests: few devices and accounts, over half an hour."""
    pick = random.Random(9)
    rows = [(f"d{pick.randrange(4)}", f"a{pick.randrange(6)}", pick.choice(["coupon"] * 9 + ["clickItem", None]), str(i % 7), 1_700_000_000_000 + pick.randrange(1_800_000)) for i in range(900)]
    return rows, spark.createDataFrame(rows, "mid string, uid string, evid string, itemid string, ts long")


def test_actions_are_not_sent_once_per_window(spark):
    rows, events = _claims(spark)
    windows = alerts.window_activity(events)
    assert len(_exchanges(windows)) == 1 and "window_start" not in _exchanges(windows)[0]
    found = {(r.mid, r.window_start): r.n_events for r in windows.collect()}
    expected = {}
    for mid, _, _, _, ts in rows:
        for k in range(10):
            key = (mid, ts // 3000 * 3000 - 3000 * k)
            expected[key] = expected.get(key, 0) + 1
    assert found == expected


def _claimed(events):
    return alerts.alert_windows(alerts.window_activity(events, alerts.claimed_windows(events)))


def test_alerts_are_found_without_sending_windows(spark):
    events = _claims(spark)[1]
    found, expected = _claimed(events), alerts.alert_windows(alerts.window_activity(events))
    assert not [line for line in _exchanges(found) if "window_start" in line]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []


def test_accounts_shared_by_alerts_without_sending_windows(spark):
    events = _claims(spark)[1]
    found, expected = (alerts.shared_alert_accounts(alerts.coupon_alerts(rows)) for rows in (_claimed(events), alerts.alert_windows(alerts.window_activity(events))))
    assert not [line for line in _exchanges(found) if "window_start" in line]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []


def test_alerts_per_day_without_sending_windows(spark):
    events = _claims(spark)[1]
    found, expected = (alerts.alerts_per_day(alerts.coupon_alerts(rows)) for rows in (_claimed(events), alerts.alert_windows(alerts.window_activity(events))))
    assert not [line for line in _exchanges(found) if "window_start" in line]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []


def _delivered_twice(events):
    """The actions with their record keys, every third one delivered twice."""
    keyed = events.coalesce(1).select(F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("msg_offset"), "*")
    return keyed.unionByName(keyed.where("msg_offset % 3 = 0"))


def test_copies_of_actions_are_dropped_where_a_device_s_actions_meet(spark):
    events = _claims(spark)[1]
    found, expected = alerts.window_activity(_delivered_twice(events), copies=True), alerts.window_activity(events)
    assert len(_exchanges(found)) == 1 and "msg_offset" not in _exchanges(found)[0]
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []


def test_alerts_per_day_without_sending_actions_to_drop_copies(spark):
    events = _claims(spark)[1]
    twice = _delivered_twice(events)
    windows = alerts.window_activity(twice, alerts.claimed_windows(twice), copies=True)
    found, expected = (alerts.alerts_per_day(alerts.coupon_alerts(rows)) for rows in (alerts.alert_windows(windows), _claimed(events)))
    assert not [line for line in _exchanges(found) if "msg_offset" in line]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []


def test_only_windows_that_alert_are_claimed(spark):
    rows, events = _claims(spark)
    expected = alerts.alert_windows(alerts.window_activity(events)).select("mid", "window_start")
    found = sorted(map(tuple, alerts.claimed_windows(events).collect()))
    assert found == sorted(map(tuple, expected.collect())) != []
    last = {(mid, (start + 30_000) // 60_000): start for mid, start in found}
    latest = alerts.latest_per_minute(alerts.claimed_windows(events)).collect()
    assert sorted(map(tuple, latest)) == sorted((mid, start) for (mid, _), start in last.items())


def test_touched_windows_hold_an_action(spark):
    rows, events = _claims(spark)
    starts = [1_700_000_000_000 // 3000 * 3000 + 3000 * n for n in range(-20, 650)]
    windows = spark.createDataFrame([(f"d{i}", start) for i in range(5) for start in starts], "mid string, window_start long")
    expected = {(mid, start) for mid, _, _, _, ts in rows[:60] for start in starts if start <= ts < start + 30_000}
    few = spark.createDataFrame(rows[:60], events.schema)
    assert sorted(map(tuple, alerts.touched_windows(windows, few).collect())) == sorted(expected)


def test_cube_adds_up_figures_instead_of_ids(spark):
    # Sale rows made up for the test: order o1 has lines on two days, and one buyer has two orders.
    lines = [("o1", "2026-03-01", "b1", 19), ("o1", "2026-03-02", "b1", 19), ("o1", "2026-03-02", "b1", 19), ("o2", "2026-03-02", "b1", 19), ("o3", "2026-03-02", None, None)]
    rows = spark.createDataFrame(lines, "order_id string, dt string, user_id string, user_age int").selectExpr("order_id", "DATE(dt) AS dt", "user_id", "user_age", "'1' AS user_level", "'M' AS user_gender")
    orders = spark.createDataFrame([("o1", "7", 10), ("o2", "7", 5), ("o3", None, None)], "id string, province_id string, total_amount int").selectExpr("id", "province_id", "CAST(total_amount AS DECIMAL(18,2)) AS total_amount")
    found = cube.sales_cube(rows, orders)
    assert [line.count("#") for line in _exchanges(found) if "grouped_by" in line] == [6]
    figures = {(r.grouped_by, str(r.dt), r.province_id): (r.sales, r.orders, r.buyers, r.amount) for r in found.where("grouped_by in ('', 'dt', 'province_id')").collect()}
    assert figures == {
        ("", "None", None): (5, 3, 1, 15), ("dt", "2026-03-01", None): (1, 1, 1, 10), ("dt", "2026-03-02", None): (4, 3, 1, 15),
        ("province_id", "None", "7"): (4, 2, 1, 15), ("province_id", "None", None): (1, 1, 0, None),
    }


def test_first_per_key_with_a_hot_key(spark):
    rng = random.Random(11)
    rows = [("hot" if i % 3 == 0 else f"k{rng.randrange(50)}", rng.randrange(1000), rng.choice(["x", "y", None])) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, ts long, tag string")
    got = {r.k: (r.ts, r.tag) for r in first_per_key(df, ["k"], ["ts", "tag"]).collect()}
    want = {}
    for k, ts, tag in rows:
        cand = (ts, (tag is not None, tag or ""))
        if k not in want or cand < want[k][0]:
            want[k] = (cand, (ts, tag))
    assert got == {k: v for k, (_, v) in want.items()}


def test_search_hits_split_a_common_word(spark):
    # Every third sale row of the day holds "phone", and most searches ask for it.
    names = ["phone", "red case", "phone case", "blue lamp", "lamp", "phone phone red"]
    rows = [(f"l{i}", "2026-03-01", names[i % 6], i % 50, "M") for i in range(900)]
    docs = search.documents(spark.createDataFrame(rows, "order_detail_id string, dt string, sku_name string, user_age int, user_gender string").withColumn("dt", F.to_date("dt")))
    asked = [(n, None, "2026-03-01", "red phone" if n % 4 else "lamp", 1, 10) for n in range(40)]
    requests = search.requests_once(spark.createDataFrame(asked, "request_id long, request_ts timestamp, dt string, keyword string, startpage int, size int"))
    whole, split = (search.scored_hits(requests, docs, split_rows=size) for size in (10_000, 20))
    scores = lambda hits: {(r.request_id, r.order_detail_id): round(r.score, 9) for r in hits.collect()}
    expected = {(n, line) for n, _, _, keyword, _, _ in asked for line, _, name, _, _ in rows if set(keyword.split()) & set(name.split())}
    assert scores(whole) == scores(split) and set(scores(split)) == expected
    assert {(r.request_id, r.order_detail_id) for r in search.hits(requests, docs, split_rows=20).collect()} == expected
    index = search.term_table(docs)
    counts = search.token_counts(index)
    dealt = search._meetings(search._counted_terms(requests, counts, None), index, counts, 20).where("token = 'phone'").groupBy("piece").agg(F.count_distinct("order_detail_id").alias("rows")).collect()
    assert len(dealt) == 23 and max(r.rows for r in dealt) < 45


def _shop(spark):
    """Rows made up for the tests: 400 sale rows of six products on one day, and searches with many pages."""
    names = ["Red phone", "red Case", "phone case", "blue lamp", None, "red red phone"]
    rows = [(f"d{i * 37 % 400:03}", "2026-03-01", names[i * i % 7 % 6], i % 50, "MF"[i % 2] if i % 5 else None) for i in range(400)]
    asked = [(i, None, "2026-03-01", word, page, 1 + i % 60) for i, (word, page) in enumerate((w, p) for w in ["RED ", "phone red", "case", "lamp", "none"] for p in range(12))]
    docs = search.documents(spark.createDataFrame(rows, "order_detail_id string, dt string, sku_name string, user_age int, user_gender string").withColumn("dt", F.to_date("dt")))
    return docs, search.requests_once(spark.createDataFrame(asked, "request_id long, request_ts timestamp, dt string, keyword string, startpage int, size int"))


def test_searches_meet_each_product_text_once_however_often_it_sold(spark):
    docs, requests = _shop(spark)
    matches = search.Matches(requests, docs, split_rows=30)
    assert matches.titles.groupBy("search_id").count().agg(F.sum("count")).first()[0] <= 4 * 5
    found = matches.hits().collect()
    expected = {(r.request_id, d.order_detail_id) for r in requests.collect() for d in docs.where("sku_name is not null").collect() if set(r.keyword.lower().split()) & set(d.tokens)}
    assert len(found) == len(expected) and {(r.request_id, r.order_detail_id) for r in found} == expected


def test_matched_titles_are_sent_once_to_list_hits(spark):
    docs, requests = _shop(spark)
    words = spark.createDataFrame([("d ph",), ("lam",)], "word string")
    docs = search.materialize(search.dictionary_documents(docs.drop("tokens", "dl"), words), "test-documents")
    found = search.hits(requests, docs, search.dictionary_hits_terms(requests, words))
    assert not [line for line in _exchanges(found) if "hashpartitioning(search_id" in line and "title_id" in line]
    expected = {(r.request_id, d.order_detail_id) for r in requests.collect() for d in docs.where("sku_name is not null").collect() if _shares_a_word(r.keyword.lower(), d.sku_name.lower())}
    assert sorted((r.request_id, r.order_detail_id) for r in found.collect()) == sorted(expected)


def _shares_a_word(keyword, name):
    return bool(set(keyword.split()) & set(name.split())) or any(word in keyword and word in name for word in ("d ph", "lam"))


def test_pages_and_counts_agree_with_the_listed_hits(spark):
    docs, requests = _shop(spark)
    matches, rows = search.Matches(requests, docs), lambda df: sorted(map(tuple, df.collect()), key=str)
    listed = search.materialize(search.scored_hits(requests, docs), "listed-hits")
    assert rows(matches.pages(requests)) == rows(search.page(search.ranked(listed), requests))
    ranks = lambda df: {(r.request_id, r.order_detail_id): r["rank"] for r in df.collect()}
    assert ranks(matches.ranked()) == ranks(search.ranked(listed))
    assert rows(search.facet_top_k(matches.counts("user_age", "user_gender"))) == rows(search.facet_top_k(listed))
    assert rows(search.search_total(matches.counts(), requests)) == rows(search.search_total(listed, requests))
    banded = search.Matches(requests, search.in_share_bands(docs)).counts("user_age", "user_gender")
    assert rows(search.share_counts(banded, requests)) == rows(search.share_counts(listed, requests))


def test_dictionary_words_are_matched_by_product_text(spark):
    docs, requests = _shop(spark)
    words = spark.createDataFrame([("d ph",), ("lam",)], "word string")
    docs = search.dictionary_documents(docs.drop("tokens", "dl"), words)
    terms = search.dictionary_hits_terms(requests, words)
    assert search.Matches(requests, docs, terms).titles.count() <= 5 * 4
    assert search.hits(requests, docs, terms).count() == search.hits(requests, docs, terms).distinct().count() > 0
