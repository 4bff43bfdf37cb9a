"""Coupon-abuse alerts over sliding event-time windows per device.

Windows are ``[start, start + 30 s)`` with ``start`` a multiple of 3 s since
the epoch, so every record lies in exactly ten windows.  A window alerts
when coupons were claimed from at least three distinct accounts and no item
was viewed.  At most one alert is kept per device and minute: the alerting
window with the latest end.

The batch plan deals records out by device and stretch, a few minutes of window
starts.  All records of a window then lie in one task, so slots and windows are
summed up where they are, and a record is sent once instead of ten times.
Stretches also spread a very busy device over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import MINUTE_MS, SHOP_TZ, local_date
from shopstream.operators.decode import ACTION_FIELDS, DECODE_EVENT_SQL
from shopstream.operators.keyed import last_per_key
from shopstream.sources.topics import RECORD_KEY, delivered_once

WINDOW_MS = 30_000
SLIDE_MS = 3_000
# Windows that start in one stretch.  A tenth of the records reach into two.
STRETCH_WINDOWS = 100
WINDOW_KEY = ["mid", "window_end"]
MIN_ACCOUNTS = 3
# Actions that matter to the rule.
COUPON = "coupon"
CLICK_ITEM = "clickItem"

# Precision of the per-device account sketches: 2^14 registers.
SKETCH_LG_K = 14


def window_starts(ts_ms: Column, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> Column:
    """Array of the starts of every window that holds ``ts_ms``."""
    last = F.floor(ts_ms / F.lit(slide_ms)).cast("bigint") * F.lit(slide_ms)
    n = window_ms // slide_ms
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: last - k * F.lit(slide_ms))


def in_stretches(events: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Actions with the number of the ``stretch`` in which their windows start, once for each if there are several."""
    last = F.floor(F.col("ts") / F.lit(slide_ms)).cast("bigint") * F.lit(slide_ms)
    first = last - F.lit((window_ms // slide_ms - 1) * slide_ms)
    return events.select("*", F.explode(F.sequence(_stretch(first, slide_ms), _stretch(last, slide_ms))).alias("stretch"))


def _stretch(window_start: Column, slide_ms: int) -> Column:
    return F.floor(window_start / F.lit(STRETCH_WINDOWS * slide_ms)).cast("bigint")


def slot_activity(events: DataFrame, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Each device's actions in a stretch summed up per slot, by which windows slide.

    All actions of a slot lie in the same windows, so a busy device's actions
    are combined before they are placed in any.
    """
    evid = F.col("evid")
    is_coupon = evid == F.lit(COUPON)
    slot = (F.floor(F.col("ts") / F.lit(slide_ms)).cast("bigint") * F.lit(slide_ms)).alias("slot")
    return events.groupBy("mid", "stretch", slot).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.collect_set(F.when(is_coupon, F.col("uid"))).alias("uids"),
        F.collect_set(F.when(is_coupon, F.col("itemid"))).alias("item_ids"),
        F.coalesce(F.bool_or(evid == F.lit(CLICK_ITEM)), F.lit(False)).alias("browsed"),
        F.collect_list(F.when(evid.isNotNull(), F.struct("ts", "evid"))).alias("events"),
    )


def window_sums() -> list[Column]:
    """Per-window summary of a device's slots; the evidence sets are sorted."""
    members = lambda name: F.flatten(F.collect_list(name))
    return [
        F.sum("n_events").alias("n_events"),
        *[F.array_sort(F.array_distinct(members(name))).alias(name) for name in ("uids", "item_ids")],
        F.bool_or("browsed").alias("browsed"),
        F.transform(F.array_sort(members("events")), lambda x: x["evid"]).alias("events"),
    ]


def claimed_windows(events: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """``mid, window_start`` of the windows with enough coupon accounts and no item viewed.

    Only claims and views are placed in windows, and only counted, so the evidence of
    all other windows is never gathered.  Claims that no alert can name are dropped
    before that: those in a slot with a view, as all its windows hold the view, and
    those in a stretch with too few accounts.  A busy device then costs little more than its slots.
    """
    claim = (F.col("evid") == F.lit(COUPON)) & F.col("uid").isNotNull()
    slot = (F.floor(F.col("ts") / F.lit(SLIDE_MS)).cast("bigint") * F.lit(SLIDE_MS)).alias("ts")
    # A view stands as a row without account.
    told = events.where(claim | (F.col("evid") == F.lit(CLICK_ITEM))).select("mid", F.when(claim, F.col("uid")).alias("uid"), slot)
    dealt = in_stretches(told).repartition("mid", "stretch").distinct()
    is_view = F.col("uid").isNull()
    free = dealt.select("*", F.count_if(is_view).over(Window.partitionBy("mid", "stretch", "ts")).alias("views")).where(is_view | (F.col("views") == 0))
    named = free.select("*", F.size(F.collect_set("uid").over(Window.partitionBy("mid", "stretch"))).alias("named")).where(F.col("named") >= min_accounts)
    begin = F.col("stretch") * F.lit(STRETCH_WINDOWS * SLIDE_MS)
    first = F.greatest(F.col("ts") - F.lit(WINDOW_MS - SLIDE_MS), begin)
    last = F.least(F.col("ts"), begin + F.lit((STRETCH_WINDOWS - 1) * SLIDE_MS))
    starts = F.explode(F.sequence(first, last, F.lit(SLIDE_MS).cast("bigint"))).alias("window_start")
    accounts = named.select("mid", "stretch", "uid", starts).distinct()
    counted = accounts.groupBy("mid", "stretch", "window_start").agg(F.count("uid").alias("accounts"), F.count_if(is_view).alias("views"))
    return counted.where((F.col("accounts") >= min_accounts) & (F.col("views") == 0)).select("mid", "window_start")


def latest_per_minute(windows: DataFrame) -> DataFrame:
    """Of the ``windows`` (``mid, window_start``) of a device that end in one minute, the last: the only one an alert is kept of."""
    minute = F.floor((F.col("window_start") + F.lit(WINDOW_MS)) / F.lit(MINUTE_MS)).alias("minute")
    return windows.groupBy("mid", minute).agg(F.max("window_start").alias("window_start")).drop("minute")


def touched_windows(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Those of the ``windows`` (``mid, window_start``) that hold one of the actions.

    The windows are looked up by their slots, so the actions need not be placed in windows.
    """
    slots = F.sequence(F.col("window_start"), F.col("window_start") + F.lit(WINDOW_MS - SLIDE_MS), F.lit(SLIDE_MS).cast("bigint"))
    slot = (F.floor(F.col("ts") / F.lit(SLIDE_MS)).cast("bigint") * F.lit(SLIDE_MS)).alias("slot")
    return windows.select("*", F.explode(slots).alias("slot")).join(events.select("mid", slot), ["mid", "slot"], "left_semi").drop("slot").distinct()


def window_activity(
    events: DataFrame, only: DataFrame | None = None, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS, copies: bool = False
) -> DataFrame:
    """Each device's actions summarised for every window that holds one of them.

    ``events`` holds decoded app actions, each delivered record once.  With ``copies`` it
    may hold records as often as they came, with their key: copies are then dropped where
    a device's actions have met, without a shuffle of their own.  ``only``
    names the windows wanted (``mid, window_start``), all if left out; it is read twice, so
    store it first if it is costly.  Only actions of its stretches are then shuffled.
    Columns: ``mid, window_start, window_end, n_events, uids, item_ids,
    browsed, events``.
    """
    if copies:
        events = events.select(*RECORD_KEY, *ACTION_FIELDS, "ts")
    once = delivered_once if copies else lambda rows: rows
    dealt, starts = in_stretches(events, window_ms, slide_ms), window_starts(F.col("slot"), window_ms, slide_ms)
    if only is None:
        slots = slot_activity(once(dealt.repartition("mid", "stretch")), slide_ms)
        starts = F.filter(starts, lambda start: _stretch(start, slide_ms) == F.col("stretch"))
    else:
        placed = only.select("mid", _stretch(F.col("window_start"), slide_ms).alias("stretch"), "window_start")
        wanted = placed.groupBy("mid", "stretch").agg(F.collect_set("window_start").alias("wanted"))
        near = dealt.join(placed.select("mid", "stretch"), ["mid", "stretch"], "left_semi").repartition("mid", "stretch")
        slots = slot_activity(once(near), slide_ms).join(wanted, ["mid", "stretch"])
        starts = F.array_intersect(starts, F.col("wanted"))
    return (
        slots.select("*", F.explode(starts).alias("window_start"))
        .groupBy("mid", "stretch", "window_start")
        .agg(*window_sums())
        .select("mid", "window_start", (F.col("window_start") + F.lit(window_ms)).alias("window_end"), "n_events", "uids", "item_ids", "browsed", "events")
    )


def device_window_activity(windows: DataFrame) -> DataFrame:
    """Counts per device and window: records, coupon accounts and items, browsing."""
    return windows.select(
        "mid",
        "window_end",
        "n_events",
        F.size("uids").cast("bigint").alias("coupon_accounts"),
        F.size("item_ids").cast("bigint").alias("coupon_items"),
        "browsed",
    )


def candidates(windows: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows with enough coupon accounts to alert, browsed or not.

    Accounts only accumulate, so a window leaves this set never; a window
    that alerted can stop alerting only by a later ``clickItem``, which keeps
    it here.  Storing these is enough to keep the alert table exact.
    """
    return windows.where(F.size("uids") >= min_accounts)


def alerting(windows: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows that break the rule: enough coupon accounts and no item viewed."""
    return windows.where((F.size("uids") >= min_accounts) & ~F.col("browsed"))


def alert_windows(windows: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Every alerting window, before the one-per-minute limit."""
    return alerting(windows, min_accounts).select("mid", "window_start", "window_end", "uids", "item_ids", "events")


def alert_id(mid: Column, window_end: Column) -> Column:
    """Device id followed by the epoch minute of the window end."""
    return F.concat(mid, F.floor(window_end / F.lit(MINUTE_MS)).cast("bigint").cast("string"))


def coupon_alerts(alert_rows: DataFrame) -> DataFrame:
    """At most one alert per device and minute: the window with the latest end."""
    keyed = alert_rows.select(alert_id(F.col("mid"), F.col("window_end")).alias("alert_id"), "window_end", "mid", "uids", "item_ids", "events")
    best = last_per_key(keyed, ["alert_id"], ["window_end"])
    return best.select("alert_id", "mid", "uids", "item_ids", "events", F.col("window_end").alias("ts"))


def alerts_per_day(alert_rows: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Per local day of the alert: alerts, devices and distinct accounts involved."""
    day = alert_rows.select(local_date("ts", tz).alias("log_date"), "mid", "uids")
    counts = day.groupBy("log_date").agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices"))
    accounts = (
        day.select("log_date", F.explode("uids").alias("uid")).distinct().groupBy("log_date").agg(F.count(F.lit(1)).alias("accounts"))
    )
    return counts.join(accounts, "log_date", "left").select(
        "log_date", "alerts", "devices", F.coalesce("accounts", F.lit(0)).alias("accounts")
    )


def shared_alert_accounts(alert_rows: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Accounts named in alerts of more than one device on the same local day.

    One row per day and account with the number of distinct alerting
    devices; the pairs are made distinct first, so a busy device counts once.
    """
    pairs = alert_rows.select(local_date("ts", tz).alias("log_date"), "mid", F.explode("uids").alias("uid")).distinct()
    per_account = pairs.groupBy("log_date", "uid").agg(F.count(F.lit(1)).alias("devices"))
    return per_account.where(F.col("devices") > 1)


def coupon_accounts_approx(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketch estimate of distinct coupon accounts per device and local day.

    Sketches skip empty text, so every account gets a letter in front.
    """
    claims = events.where((F.col("evid") == F.lit(COUPON)) & F.col("uid").isNotNull())
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), F.col("uid")), lg_k)).cast("bigint")
    return claims.groupBy("mid", "log_date").agg(estimate.alias("accounts_estimate"))


# Result statements in DuckDB SQL.
WINDOW_ACTIVITY_SQL = f"""
WITH e AS ({DECODE_EVENT_SQL}),
w AS (SELECT e.*, (ts // 3000) * 3000 - 3000 * k AS window_start FROM e, range(10) r(k))
SELECT mid, window_start, window_start + 30000 AS window_end, count(*) AS n_events,
  coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon'))), []) AS uids,
  coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), []) AS item_ids,
  coalesce(bool_or(evid = 'clickItem'), false) AS browsed,
  coalesce(list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL), []) AS events
FROM w GROUP BY mid, window_start
"""
DEVICE_WINDOW_ACTIVITY_SQL = f"""
SELECT mid, window_end, n_events, CAST(len(uids) AS BIGINT) AS coupon_accounts,
  CAST(len(item_ids) AS BIGINT) AS coupon_items, browsed FROM ({WINDOW_ACTIVITY_SQL})
"""
ALERT_WINDOWS_SQL = f"""
SELECT mid, window_start, window_end, uids, item_ids, events FROM ({WINDOW_ACTIVITY_SQL})
WHERE len(uids) >= 3 AND NOT browsed
"""
COUPON_ALERT_SQL = f"""
SELECT alert_id, mid, uids, item_ids, events, window_end AS ts FROM (
  SELECT *, mid || CAST(window_end // 60000 AS VARCHAR) AS alert_id,
    row_number() OVER (PARTITION BY mid || CAST(window_end // 60000 AS VARCHAR) ORDER BY window_end DESC) AS rn
  FROM ({ALERT_WINDOWS_SQL})
) WHERE rn = 1
"""
COUPON_ALERT_DAILY_SQL = f"""
WITH a AS (
  SELECT DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS log_date, mid, uids
  FROM ({COUPON_ALERT_SQL})
)
SELECT log_date, count(*) AS alerts, count(DISTINCT mid) AS devices,
  (SELECT count(DISTINCT u) FROM (SELECT unnest(b.uids) AS u FROM a b WHERE b.log_date = a.log_date)) AS accounts
FROM a GROUP BY log_date
"""
ALERT_ACCOUNT_OVERLAP_SQL = f"""
WITH p AS (
  SELECT DISTINCT DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS log_date, mid, unnest(uids) AS uid
  FROM ({COUPON_ALERT_SQL})
)
SELECT log_date, uid, count(*) AS devices FROM p GROUP BY log_date, uid HAVING count(*) > 1
"""
