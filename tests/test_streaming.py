"""Streaming jobs equal the batch operators, across micro-batches and restarts.

Each test lands a table of the sample as several files, runs a job over the
first half, restarts it from its checkpoint after the rest has landed, and
runs it once more with nothing new.  The stored table must equal the batch
result every time it is complete, and the idle restart must not change it.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstream.plans import catalog
from shopstream.sources import tables as T
from shopstream.streaming import jobs

from . import builders as B
from .compare import rows_of_spark
from .conftest import data_root

PARTS = 4


def _land(spark, src_dir: str, landing: str, name: str, order_col: str, parts: range) -> None:
    """Copy slices of a table, in arrival order, as separate files."""
    df = T.read_table(spark, src_dir, name)
    bucket = F.ntile(PARTS).over(Window.orderBy(order_col))
    sliced = df.withColumn("_part", bucket)
    for i in parts:
        sliced.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(T.table_path(landing, name))


def _same(a, b) -> bool:
    return sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def _two_runs(spark, src, landing, name, order_col, start):
    _land(spark, src, landing, name, order_col, range(0, PARTS // 2))
    jobs.run(start())
    _land(spark, src, landing, name, order_col, range(PARTS // 2, PARTS))
    jobs.run(start())


@pytest.fixture(params=["sf0.01", "odd"])
def sample(request):
    return f"{data_root()}/{request.param}"


def test_dau_job_equals_batch_and_survives_restart(spark, sample, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"

    def start():
        return jobs.start_dau_job(spark, landing, out, jobs.CATCH_UP)

    _two_runs(spark, sample, landing, T.STARTUP_LOG, "arrival_ts", start)
    first = jobs.read_dau(spark, out)
    assert _same(first, catalog.dau_table(spark, sample))
    before = sorted(rows_of_spark(first), key=repr)
    jobs.run(start())
    assert sorted(rows_of_spark(jobs.read_dau(spark, out)), key=repr) == before
    rejects = jobs.read_app_rejects(spark, out)
    assert _same(rejects, catalog.message_rejects(spark, sample).where(F.col("topic") == "startup"))


def test_documents_without_id_are_added_and_others_replaced(spark, scratch):
    def land(*records):
        B.topic(spark, list(records)).write.mode("append").parquet(T.table_path(scratch, T.STARTUP_LOG))
        jobs.run(jobs.start_document_job(spark, scratch, f"{scratch}/out", jobs.CATCH_UP))
        return sorted((row.doc_id or "", row.msg_offset, row.ts) for row in jobs.read_start_documents(spark, f"{scratch}/out").collect())

    ann, guest = {"mid": "m1", "uid": "ann", "ts": 5000}, {"mid": "m2", "ts": 1000}
    assert land(ann, guest, guest) == [("", 1, 1000), ("", 2, 1000), ("ann", 0, 5000)]
    # The guest's records come again under their offsets; the account's new record is older than the stored one.
    assert land({**ann, "ts": 4000}, guest, guest) == [("", 1, 1000), ("", 2, 1000), ("ann", 0, 5000)]
    assert land({**ann, "ts": 6000}) == [("", 1, 1000), ("", 2, 1000), ("ann", 0, 6000)]


def test_coupon_alert_job_equals_batch(spark, sample, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"

    def start():
        return jobs.start_coupon_alert_job(spark, landing, out, jobs.CATCH_UP)

    _two_runs(spark, sample, landing, T.EVENT_LOG, "arrival_ts", start)
    assert _same(jobs.read_coupon_alerts(spark, out), catalog.coupon_alerts(spark, sample))


def test_change_feed_jobs_equal_batch(spark, sample, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(spark, sample, landing, T.CDC_ENTRY, "seq", range(0, PARTS // 2))
    jobs.run(jobs.start_gmv_job(spark, landing, f"{out}/gmv", jobs.CATCH_UP))
    jobs.run(jobs.start_user_dimension_job(spark, landing, f"{out}/users", jobs.CATCH_UP))
    jobs.run(jobs.start_sale_detail_job(spark, landing, f"{out}/sales", f"{out}/users", jobs.CATCH_UP))
    jobs.run(jobs.start_cdc_routing_job(spark, landing, f"{out}/routing", jobs.CATCH_UP))
    _land(spark, sample, landing, T.CDC_ENTRY, "seq", range(PARTS // 2, PARTS))
    jobs.run(jobs.start_gmv_job(spark, landing, f"{out}/gmv", jobs.CATCH_UP))
    jobs.run(jobs.start_user_dimension_job(spark, landing, f"{out}/users", jobs.CATCH_UP))
    jobs.run(jobs.start_sale_detail_job(spark, landing, f"{out}/sales", f"{out}/users", jobs.CATCH_UP))
    jobs.run(jobs.start_cdc_routing_job(spark, landing, f"{out}/routing", jobs.CATCH_UP))

    assert _same(jobs.read_orders(spark, f"{out}/gmv"), catalog.order_table(spark, sample))
    order_rejects = catalog.order_rejects(spark, sample).where(F.col("topic") == "order_info")
    assert _same(jobs.read_order_rejects(spark, f"{out}/gmv"), order_rejects)
    assert _same(jobs.read_users(spark, f"{out}/users"), catalog.user_table(spark, sample))
    assert _same(jobs.read_sales(spark, f"{out}/sales", f"{out}/users"), catalog.sale_detail(spark, sample))
    routed = jobs.read_routed(spark, f"{out}/routing")
    flat = catalog.cdc_flatten(spark, sample)
    assert _same(routed.select("topic", "seq", "pos", "ts"), flat.select("topic", "seq", "pos", "ts"))
    parsed = routed.select("seq", "pos", F.from_json("value", "map<string,string>").alias("image"))
    assert _same(parsed, flat.select("seq", "pos", "image"))


def test_routing_drops_a_late_redelivery(spark, scratch):


    e = B.entry
    first = [
        e(1, 1_000, "order_info", "ROWDATA", "INSERT", [B.order_row("1", "2022-01-01 00:00:00", "1.00")]),
        e(2, 2_000, "user_info", "ROWDATA", "INSERT", [B.user_row("u", "2000-01-01", "M")]),
    ]
    # Made up for the test: seq 2 delivered again a day of commit time later.
    later = [
        e(3, 86_400_000, "order_detail", "ROWDATA", "INSERT", [B.line_row("1", "1")]),
        e(2, 2_000, "user_info", "ROWDATA", "INSERT", [B.user_row("u", "2000-01-01", "M")]),
    ]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    B.feed(spark, first).coalesce(1).write.mode("append").parquet(T.table_path(landing, T.CDC_ENTRY))
    jobs.run(jobs.start_cdc_routing_job(spark, landing, out, jobs.CATCH_UP))
    B.feed(spark, later).coalesce(1).write.mode("append").parquet(T.table_path(landing, T.CDC_ENTRY))
    jobs.run(jobs.start_cdc_routing_job(spark, landing, out, jobs.CATCH_UP))
    got = sorted((r.topic, r.seq, r.pos) for r in jobs.read_routed(spark, out).collect())
    assert got == [("order_detail", 3, 1), ("order_info", 1, 1), ("user_info", 2, 1)]


DAY_MS = 86_400_000
START = 1_772_330_400_000  # 2026-03-01 10:00 in the shop's zone


def _batches(spark, landing, name, frames, start):
    """Land each frame as its own file and catch up after it."""
    for df in frames:
        df.coalesce(1).write.mode("append").parquet(T.table_path(landing, name))
        jobs.run(start())


def _records(spark, first_offset, messages):
    return B.topic(spark, messages).withColumn("msg_offset", F.col("msg_offset") + first_offset)


def test_a_clock_far_ahead_costs_no_device_its_day(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    starts = [[{"mid": "ahead", "ts": START + 30 * DAY_MS}], [{"mid": "a", "ts": START}], [{"mid": "b", "ts": START + 5}, {"mid": "a", "ts": START - 5}]]
    frames = [_records(spark, 10 * i, messages) for i, messages in enumerate(starts)]
    _batches(spark, landing, T.STARTUP_LOG, frames, lambda: jobs.start_dau_job(spark, landing, out, jobs.CATCH_UP))
    assert {(r.mid, r.ts) for r in jobs.read_dau(spark, out).collect()} == {("ahead", START + 30 * DAY_MS), ("a", START - 5), ("b", START + 5)}


def test_a_clock_far_ahead_costs_no_alert(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    claim = lambda mid, uid, ts: {"mid": mid, "uid": uid, "evid": "coupon", "itemid": "1", "ts": ts}
    # One device's three claims arrive in three batches, behind another's clock 30 days ahead.
    batches = [[claim("ahead", "x", START + 30 * DAY_MS), claim("a", "u1", START)], [claim("a", "u2", START + 1000)], [claim("a", "u3", START + 2000)]]
    frames = [_records(spark, 10 * i, messages) for i, messages in enumerate(batches)]
    _batches(spark, landing, T.EVENT_LOG, frames, lambda: jobs.start_coupon_alert_job(spark, landing, out, jobs.CATCH_UP))
    found = jobs.read_coupon_alerts(spark, out)
    assert _same(found, catalog.coupon_alerts(spark, landing))
    assert {(r.mid, tuple(r.uids)) for r in found.collect()} == {("a", ("u1", "u2", "u3"))}


def test_a_commit_time_far_ahead_costs_no_sale_and_users_may_come_last(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    e, when = B.entry, "2026-03-01 10:00:00"
    frames = [
        [e(1, START, "user_info", "ROWDATA", "INSERT", [B.user_row("u1", "2000-01-01", "M")]),
         e(2, START + 30 * DAY_MS, "order_info", "ROWDATA", "INSERT", [B.order_row("1", when, "1.00")]),
         e(3, START + 30 * DAY_MS, "order_detail", "ROWDATA", "INSERT", [B.line_row("11", "1")])],
        [e(4, START, "order_detail", "ROWDATA", "INSERT", [B.line_row("21", "2")])],
        [e(5, START + 9000, "order_info", "ROWDATA", "INSERT", [B.order_row("2", when, "1.00")])],
    ]
    start = lambda: jobs.start_sale_detail_job(spark, landing, f"{out}/sales", f"{out}/users", jobs.CATCH_UP)
    _batches(spark, landing, T.CDC_ENTRY, [B.feed(spark, rows) for rows in frames], start)
    jobs.run(jobs.start_user_dimension_job(spark, landing, f"{out}/users", jobs.CATCH_UP))
    found = jobs.read_sales(spark, f"{out}/sales", f"{out}/users")
    assert _same(found, catalog.sale_detail(spark, landing))
    assert {(r.order_detail_id, r.user_gender) for r in found.collect()} == {("11", "M"), ("21", "M")}


def test_jobs_take_any_stream_in_the_landed_shape(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _records(spark, 0, [{"mid": "a", "ts": START}]).write.parquet(T.table_path(landing, T.STARTUP_LOG))
    source = T.read_table_stream(spark, landing, T.STARTUP_LOG).where("topic_partition = 0")
    jobs.run(jobs.start_dau_job(spark, source, out, jobs.CATCH_UP))
    assert [r.mid for r in jobs.read_dau(spark, out).collect()] == ["a"]


def _actions(spark, first_offset, *rows):
    return _records(spark, first_offset, [{"mid": m, "uid": u, "evid": e, "itemid": i, "ts": START + 60_000 * minute} for m, u, e, i, minute in rows])


def test_late_actions_join_sessions_as_one_batch_would(spark, scratch):
    batches = [
        _actions(spark, 0, ("a", "u1", "clickItem", "7", 0), ("a", "u2", "addCart", "7", 58), ("b", None, None, None, 0)),
        # The first record comes again; another closes the gap between two sessions; a third crosses midnight later on.
        _actions(spark, 0, ("a", "u1", "clickItem", "7", 0)).unionByName(_actions(spark, 10, ("a", "u1", "clickItem", "8", 29), ("a", None, "coupon", None, 58 + 30))),
        _actions(spark, 20, ("b", "u3", "addCart", "1", -29), *[("c", "u", "coupon", "1", 25 * n) for n in range(60)]),
    ]
    start = lambda: jobs.start_app_session_job(spark, f"{scratch}/landing", f"{scratch}/out", jobs.CATCH_UP)
    _batches(spark, f"{scratch}/landing", T.EVENT_LOG, batches, start)
    found = {(r.mid, (r.start_ts - START) // 60_000): ((r.end_ts - START) // 60_000, r.actions, r.accounts, r.items_viewed, r.carted) for r in jobs.read_app_sessions(spark, f"{scratch}/out").collect()}
    assert found == {
        ("a", 0): (58, 3, 2, 2, True), ("a", 88): (88, 1, 0, 0, False), ("b", -29): (0, 2, 1, 0, True), ("c", 0): (25 * 59, 60, 1, 0, False),
    }


def test_row_versions_do_not_depend_on_batches(spark, scratch):
    def change(seq, event, after, before, table="order_info"):
        row = lambda id_: {"id": id_, "v": str(seq)}
        return (seq, START + seq, "shop", table, "ROWDATA", event, [{} if x is None else row(x) for x in after], before and [row(x) for x in before])

    feed = [
        change(1, "INSERT", ["a", "b"], None), change(2, "UPDATE", ["c"], ["b"]), change(3, "DELETE", [None], ["a"]), change(4, "INSERT", ["a"], None),
        change(5, "UPDATE", ["z"], ["z"]), change(6, "INSERT", [""], None), change(7, None, ["a"], None), change(8, "DELETE", [None], None), change(9, "INSERT", ["a"], None, ""),
    ]
    outcomes = []
    for name, batches in (("one", [feed]), ("late", [feed[4:], feed[2:4] + feed[4:6], feed[:3]])):
        landing, out = f"{scratch}/{name}", f"{scratch}/{name}-out"
        _batches(spark, landing, T.CDC_ENTRY, [B.feed(spark, rows) for rows in batches], lambda: jobs.start_shop_history_job(spark, landing, out, jobs.CATCH_UP))
        versions = sorted((r.seq, r.pos, r.id, r.to_ts and r.to_ts - START) for r in jobs.read_shop_history(spark, out).collect())
        current = sorted((r.id, r.seq) for r in jobs.read_current_rows(spark, out).collect())
        rejects = sorted((r.seq, r.reason) for r in jobs.row_reject_table(out).read(spark).collect())
        outcomes.append((versions, current, rejects))
    assert outcomes[0] == outcomes[1] == (
        [(1, 1, "a", 3), (1, 2, "b", 2), (2, 1, "c", None), (4, 1, "a", None), (5, 1, "z", None)], [("a", 4), ("c", 2), ("z", 5)],
        [(6, "no_id"), (7, "no_event"), (8, "no_id"), (9, "no_table")],
    )


def test_row_history_holds_no_landed_file_in_memory(spark, scratch, monkeypatch):
    cached, landing = [], f"{scratch}/landing"
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda self, *level: cached.append(self) or self)
    rows = [B.entry(1, START, "user_info", "ROWDATA", "INSERT", [{"id": "1", "name": "a"}])]
    _batches(spark, landing, T.CDC_ENTRY, [B.feed(spark, rows)], lambda: jobs.start_shop_history_job(spark, landing, scratch, jobs.CATCH_UP))
    assert not cached and jobs.read_shop_history(spark, scratch).count() == jobs.read_current_rows(spark, scratch).count() == 1


def test_alert_job_decodes_only_the_fields_it_stores(spark, sf001, scratch, monkeypatch):
    asked, classify = [], jobs.decode.classify_records
    monkeypatch.setattr(jobs.decode, "classify_records", lambda records, fields, *rest: asked.append(set(fields)) or classify(records, fields, *rest))
    for query in jobs.start_coupon_alert_job(spark, sf001, scratch, jobs.CATCH_UP):
        query.stop()
    assert asked and all(fields <= set(jobs.ACTION_SCHEMA.names) for fields in asked)


def test_app_records_are_decoded_once_for_alerts_and_rejects(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    act = lambda evid, uid, ms: {"mid": "a", "uid": uid, "evid": evid, "itemid": "1", "ts": START + ms}
    started, alerts_after = [], []

    def start():
        started.append(jobs.start_coupon_alert_job(spark, landing, out, jobs.CATCH_UP))
        return started[-1]

    # Made up for the test: claims and broken records, a view that comes later, then more claims beside it.
    batches = [[act("coupon", f"u{n}", n) for n in range(3)] + ["{broken", {"ts": START}], [act("clickItem", "u1", 5)], [act("coupon", "u4", 6), {"mid": "a"}]]
    for i, messages in enumerate(batches):
        _batches(spark, landing, T.EVENT_LOG, [_records(spark, 10 * i, messages)], start)
        alerts_after.append(jobs.read_coupon_alerts(spark, out).count())
    assert alerts_after == [1, 0, 0] and {len(queries) for queries in started} == {1}
    rejects = jobs.read_app_rejects(spark, out)
    assert sorted((r.topic, r.msg_offset, r.reason, r.value) for r in rejects.collect()) == [
        ("event", 3, "bad_json", "{broken"), ("event", 4, "no_mid", '{"ts": %d}' % START), ("event", 21, "no_ts", '{"mid": "a"}')
    ]
    assert jobs.action_table(out).read(spark).count() == 5


def test_old_messages_expire_by_feed_position(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    e, when = B.entry, "2026-03-01 10:00:00"
    frames = [
        [e(1, START, "order_detail", "ROWDATA", "INSERT", [B.line_row("11", "1")]), e(2, START, "order_detail", "ROWDATA", "INSERT", [B.line_row("21", "2")]),
         e(3, START + 1000, "order_info", "ROWDATA", "INSERT", [B.order_row("2", when, "1.00")])],
        [e(100, START, "order_detail", "ROWDATA", "INSERT", [B.line_row("31", "3")])],
        [e(101, START, "order_info", "ROWDATA", "INSERT", [B.order_row(i, when, "1.00")]) for i in ("1", "3")],
    ]
    start = lambda: jobs.start_sale_detail_job(spark, landing, out, f"{out}/users", jobs.CATCH_UP)
    _batches(spark, landing, T.CDC_ENTRY, [B.feed(spark, rows) for rows in frames[:2]], start)
    jobs.expire_messages(spark, out, entries=50)
    assert [r.id for r in jobs.line_message_table(out).read(spark).collect()] == ["31"]
    _batches(spark, landing, T.CDC_ENTRY, [B.feed(spark, frames[2])], start)
    assert sorted(r.order_detail_id for r in jobs.sale_table(out).read(spark).collect()) == ["21", "31"]


def test_times_far_beyond_the_calendar_are_kept(spark, scratch):
    far = 316_000_000_000_000  # in the year 11983
    _records(spark, 0, [{"mid": "a", "uid": "u", "evid": "coupon", "ts": far}, {"mid": "a", "ts": 2**63 - 1}]).write.parquet(T.table_path(scratch, T.EVENT_LOG))
    found = catalog.decode_event(spark, scratch).selectExpr("ts", "year(log_date) AS year").collect()
    assert [(r.ts, r.year) for r in found] == [(far, 11983)]
    jobs.run(jobs.start_coupon_alert_job(spark, scratch, f"{scratch}/out", jobs.CATCH_UP))
    assert jobs.action_table(f"{scratch}/out").read(spark).count() == 1 and jobs.read_coupon_alerts(spark, f"{scratch}/out").count() == 0
