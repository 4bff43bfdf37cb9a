"""Named jobs over a folder of landed tables.

Each function takes a session and the folder that holds the tables
(``startup_log.parquet``, ``event_log.parquet``, ``cdc_entry.parquet``,
``search_request.parquet``, ``search_dict.parquet``) and returns a DataFrame
without running it.  They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import millis
from shopstream.operators import activity, alerts, changes, channels, corrections, cube, decode, delivery, fields, fulfilment, payments, products, revenue, rings, sales, search, users
from shopstream.plans import reports
from shopstream.session import configure
from shopstream.sources import tables as T
from shopstream.sources import cdc, topics

# Arrival cutoff separating the stored DAU set from a later batch.
INCREMENT_CUTOFF = _dt.datetime(2026, 3, 8, tzinfo=_dt.timezone.utc)


def _startup(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(configure(spark), data_dir, T.STARTUP_LOG)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(configure(spark), data_dir, T.EVENT_LOG)


# ---- app logs -------------------------------------------------------------


def decode_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed startup rows with local date and hour, each record once."""
    return decode.decode_startup(_startup(spark, data_dir))


def decode_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed app action rows with local date and hour, each record once."""
    return decode.decode_event(_events(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup and event records that cannot be decoded, with the reason."""
    return decode.message_rejects(_startup(spark, data_dir), _events(spark, data_dir))


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the app logs and the change feed with their types, counts and first and last day."""
    parts = [fields.record_fields(_startup(spark, data_dir), topics.STARTUP_TOPIC), fields.record_fields(_events(spark, data_dir), topics.EVENT_TOPIC)]
    return fields.message_fields(cdc.union_all([*parts, fields.image_fields(_cdc(spark, data_dir))]))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records delivered more than once, with their copy count."""
    return topics.redelivered(_startup(spark, data_dir), topics.STARTUP_TOPIC).unionByName(
        topics.redelivered(_events(spark, data_dir), topics.EVENT_TOPIC)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late startup and event records arrive, per topic and local day."""
    lags = delivery.with_lag(_startup(spark, data_dir), decode.STARTUP_FIELDS, topics.STARTUP_TOPIC).unionByName(
        delivery.with_lag(_events(spark, data_dir), decode.EVENT_FIELDS, topics.EVENT_TOPIC)
    )
    return delivery.late_arrivals(lags)


# ---- daily active devices -------------------------------------------------


def _dau(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = decode.decode_startup(_startup(spark, data_dir), once=False)
    return activity.dau_table(rows)


def dau_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DAU table: earliest start per device and local day."""
    return _dau(spark, data_dir)


def dau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per local day."""
    return activity.dau_daily(_dau(spark, data_dir))


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per day by the hour of their first start."""
    return activity.dau_hourly(_dau(spark, data_dir))


def seen_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices seen on each local day."""
    return activity.seen_devices(decode.decode_startup(_startup(spark, data_dir), once=False))


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices first seen on each local day."""
    return activity.new_devices(_dau(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-day cohort of devices: size and day-1 and day-7 returns."""
    return activity.device_retention(_dau(spark, data_dir))


def dau_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days that arrivals after the cutoff add to the stored DAU."""
    raw = _startup(spark, data_dir)
    classified = decode.classify_records(raw, decode.STARTUP_FIELDS)
    rows = decode.decoded(classified.withColumn("arrival_ms", millis("arrival_ts")), decode.STARTUP_FIELDS + ["arrival_ms"])
    cutoff_ms = int(INCREMENT_CUTOFF.timestamp() * 1000)
    return activity.dau_increment(rows, cutoff_ms)


def dau_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct devices per local day."""
    rows = decode.decode_startup(_startup(spark, data_dir), once=False)
    return activity.dau_daily_approx(rows)


# ---- change feed ----------------------------------------------------------


def _cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(configure(spark), data_dir, T.CDC_ENTRY)


def cdc_row_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-data entries of the shop database, each entry once."""
    rows = cdc.row_entries(_cdc(spark, data_dir))
    out = rows.select("seq", "ts", "table_name", "event_type", cdc.row_count(F.col("rows")).alias("n_rows"))
    return cdc.entries_once(out)


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed entries with their topic and row count."""
    routed = cdc.route(_cdc(spark, data_dir))
    out = routed.select("seq", "ts", "topic", cdc.row_count(F.col("rows")).alias("n_rows"))
    return cdc.entries_once(out)


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per changed row of a routed entry, with its after-image."""
    return cdc.messages(_cdc(spark, data_dir))


def decode_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded order messages with typed amount and local date and hour.

    Redelivered entries decode to identical rows, removed after decoding.
    """
    return _order_msgs(spark, data_dir, True)


def decode_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded order-line messages with their message time."""
    return _line_msgs(spark, data_dir, True)


def decode_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded user messages with their feed position."""
    return _user_messages(spark, data_dir, True)


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed messages that fail decoding, with the reason."""
    return changes.change_rejects(cdc.messages(_cdc(spark, data_dir)))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = cdc.messages(_cdc(spark, data_dir), [cdc.ORDER_TOPIC], once=False)
    return revenue.order_table(changes.decode_orders(msgs))


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table: one row per order id."""
    return _orders(spark, data_dir)


def gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and order value per local creation day."""
    return revenue.gmv_daily(_orders(spark, data_dir))


def gmv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and order value per local creation day and hour."""
    return revenue.gmv_hourly(_orders(spark, data_dir))


def gmv_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and order value per creation day and status code."""
    return revenue.gmv_by_status(_orders(spark, data_dir))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, order value and count band per province."""
    return revenue.sales_by_province(_orders(spark, data_dir))


def _user_messages(spark: SparkSession, data_dir: str, once: bool = False) -> DataFrame:
    rows = changes.decode_users(cdc.messages(_cdc(spark, data_dir), [cdc.USER_TOPIC], once=False))
    return rows.distinct() if once else rows


def user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension: current row per user id."""
    return users.user_dimension(_user_messages(spark, data_dir))


# ---- dashboard reports ----------------------------------------------------


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: active devices, new devices and order amount."""
    return reports.report_totals(_dau(spark, data_dir), _orders(spark, data_dir))


def report_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly comparison of each day with the day before, all 24 hours."""
    return reports.report_hours(_dau(spark, data_dir), _orders(spark, data_dir))


def hour_map_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse hour-to-value maps per day for active devices and order amount."""
    dau = _dau(spark, data_dir)
    orders = _orders(spark, data_dir)
    return reports.hour_map_series(activity.dau_hourly(dau), revenue.gmv_hourly(orders))


# ---- coupon alerts --------------------------------------------------------


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.window_activity(decode.app_actions(_events(spark, data_dir)), copies=True)


def _alert_windows(spark: SparkSession, data_dir: str, latest: bool = False) -> DataFrame:
    """Alerting windows, or only the ``latest`` of each device and minute.

    The decoded actions and the windows that alert are written once and read twice.
    """
    actions = search.materialize(decode.app_actions(_events(spark, data_dir)), "app-actions")
    claimed = alerts.claimed_windows(actions)
    claimed = search.materialize(alerts.latest_per_minute(claimed) if latest else claimed, "claimed-windows")
    return alerts.alert_windows(alerts.window_activity(actions, claimed, copies=True))


def device_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and 30 s window: records, coupon accounts and items, browsing."""
    return alerts.device_window_activity(_windows(spark, data_dir))


def alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alerting window per device, before the one-per-minute limit."""
    return _alert_windows(spark, data_dir)


def coupon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one coupon-abuse alert per device and minute."""
    return alerts.coupon_alerts(_alert_windows(spark, data_dir, latest=True))


def coupon_alert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon alerts per local day with the devices and accounts involved."""
    return alerts.alerts_per_day(coupon_alerts(spark, data_dir))


def alert_account_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts shared by the alerts of several devices on one day."""
    return alerts.shared_alert_accounts(coupon_alerts(spark, data_dir))


def coupon_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and accounts of coupon abuse grouped by what they share."""
    return rings.coupon_rings(_alert_windows(spark, data_dir))


def coupon_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct coupon accounts per device and day."""
    return alerts.coupon_accounts_approx(decode.decode_event(_events(spark, data_dir), once=False))


# ---- orders, lines and sale rows -------------------------------------------


def _order_msgs(spark: SparkSession, data_dir: str, once: bool) -> DataFrame:
    rows = changes.decode_orders(cdc.messages(_cdc(spark, data_dir), [cdc.ORDER_TOPIC], once=False))
    return rows.distinct() if once else rows


def _line_msgs(spark: SparkSession, data_dir: str, once: bool) -> DataFrame:
    rows = changes.decode_lines(cdc.messages(_cdc(spark, data_dir), [cdc.LINE_TOPIC], once=False))
    return rows.distinct() if once else rows


def order_line_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids with their header messages, line ids and match status."""
    return sales.order_line_full_outer(_order_msgs(spark, data_dir, True), _line_msgs(spark, data_dir, False))


def order_line_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and order messages of one order within 30 s of each other."""
    return sales.order_line_interval_join(_line_msgs(spark, data_dir, False), _order_msgs(spark, data_dir, False))


def unmatched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line messages the 30 s join drops, with the reason."""
    return sales.unmatched_order_lines(_line_msgs(spark, data_dir, False), _order_msgs(spark, data_dir, False))


def order_line_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day, the distribution of the time between an order's commit and its lines'."""
    return sales.order_line_lag(_line_msgs(spark, data_dir, True), _order_msgs(spark, data_dir, True))


def _matched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.matched_sales(_line_msgs(spark, data_dir, False), _order_msgs(spark, data_dir, False))


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sale row per matched order line, with the buyer as of emission."""
    return sales.with_buyer_as_of(_matched_sales(spark, data_dir), _user_messages(spark, data_dir))


def sale_user_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows rebuilt with each buyer's current profile."""
    return sales.with_current_buyer(_matched_sales(spark, data_dir), user_table(spark, data_dir))


def order_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the channel of its buyer's last app start before it."""
    starts = decode.decode_startup(_startup(spark, data_dir), once=False)
    return channels.order_channels(_orders(spark, data_dir), starts)


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation day, how many orders get paid, shipped or cancelled and how fast."""
    return fulfilment.order_fulfilment(_order_msgs(spark, data_dir, False), fulfilment.status_times(_cdc(spark, data_dir)))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by every combination of day, province, buyer level, gender and age band."""
    return cube.sales_cube(sale_detail(spark, data_dir), _orders(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was ordered and what was paid, per order; payments that name neither are stored as rejects."""
    received = payments.payment_messages(_cdc(spark, data_dir))
    search.materialize(payments.payment_rejects(received), "payment-rejects")
    return payments.reconciled(_orders(spark, data_dir), received)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, carters and buyers of every product and day."""
    return products.product_funnel(decode.decode_event(_events(spark, data_dir), once=False), _matched_sales(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every buyer, from purchases they share with others."""
    bought = _matched_sales(spark, data_dir).select("user_id", "sku_id").where("user_id is not null and sku_id is not null").distinct()
    return products.recommendations(search.materialize(bought, "purchases"))


# ---- search -------------------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.requests_once(T.read_table(configure(spark), data_dir, T.SEARCH_REQUEST))


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.dictionary_words(T.read_table(configure(spark), data_dir, T.SEARCH_DICT))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's sale rows with their search tokens, computed once."""
    return search.materialize(search.documents(sale_detail(spark, data_dir)))


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.hits(_requests(spark, data_dir), _documents(spark, data_dir))


def _matches(spark: SparkSession, data_dir: str) -> search.Matches:
    return search.Matches(_requests(spark, data_dir), _documents(spark, data_dir))


def _share_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, docs = _requests(spark, data_dir), _documents(spark, data_dir)
    return search.share_counts(search.Matches(requests, search.in_share_bands(docs)).counts("user_age", "user_gender"), requests)


def _answers(requests: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every search's answer, and the rows of its page."""
    matches = search.Matches(requests, search.in_share_bands(docs))
    rows = search.materialize(matches.pages(requests), "search-pages")
    return search.search_answers(requests, search.share_counts(matches.counts("user_age", "user_gender"), requests), rows), rows


def sku_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search tokens of every distinct product name."""
    return search.sku_tokens(_line_msgs(spark, data_dir, False))


def dictionary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-name tokens plus the dictionary words each name contains."""
    return search.with_dictionary(search.sku_tokens(_line_msgs(spark, data_dir, False)), "sku_name", _words(spark, data_dir))


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows of the request's day sharing a token with its keyword."""
    return _hits(spark, data_dir).select("request_id", "order_detail_id")


def keyword_hits_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search hits with dictionary words added to names and keywords."""
    requests = _requests(spark, data_dir)
    words = _words(spark, data_dir)
    docs = search.materialize(search.dictionary_documents(sale_detail(spark, data_dir), words))
    terms = search.dictionary_hits_terms(requests, words)
    return search.hits(requests, docs, terms).select("request_id", "order_detail_id")


def search_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit count of every logged search."""
    return search.search_total(_matches(spark, data_dir).counts(), _requests(spark, data_dir))


def search_zero_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged searches without a hit per searched day and keyword."""
    requests = _requests(spark, data_dir)
    return search.zero_hit_searches(search.search_total(_matches(spark, data_dir).counts(), requests), requests)


def search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """A product word for every searched word that no product name contains."""
    known = corrections.known_words(sku_tokens(spark, data_dir))
    return corrections.search_corrections(corrections.unknown_words(_requests(spark, data_dir), known), known)


def facet_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per search and buyer age."""
    return search.facet_age(_matches(spark, data_dir).counts("user_age"))


def facet_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per search and stored buyer gender."""
    return search.facet_gender(_matches(spark, data_dir).counts("user_gender"))


def share_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age shares of every search's hits."""
    return search.share_age(_share_counts(spark, data_dir))


def share_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender shares of every search's hits."""
    return search.share_gender(_share_counts(spark, data_dir))


def search_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of every search with BM25 score and rank."""
    return _matches(spark, data_dir).ranked()


def search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested page of ranked hits of every search."""
    return _matches(spark, data_dir).pages(_requests(spark, data_dir))


def facet_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent age and gender buckets of every search."""
    return search.facet_top_k(_matches(spark, data_dir).counts("user_age", "user_gender"))


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day term statistics of product names for relevance scoring."""
    return search.term_stats(_documents(spark, data_dir))


def search_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search answered: hit count, shares and page ids."""
    requests = _requests(spark, data_dir)
    return _answers(requests, _documents(spark, data_dir))[0]


def search_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search as the JSON document the dashboard receives."""
    requests = _requests(spark, data_dir)
    docs = _documents(spark, data_dir)
    answers, rows = _answers(requests, docs)
    return search.report_documents(answers, rows, docs.select(*sales.SALE_COLUMNS))
