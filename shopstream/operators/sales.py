"""Sale rows: order headers joined to their lines within 30 s, plus the buyer.

Order lines carry no time of their own, so both sides use their message
time, the commit time of their change entry.  A line matches an order
message of its order whose time is within 30 s either way, bounds included;
lines that arrive before their order match as well as later ones.

The buyer profile is the user's version current when the sale row is
emitted: the latest user message before the later of the order and line
positions in the feed.  That is an as-of join on feed position, done by
giving each user version the feed interval in which it is current and
joining each sale to the one interval that holds its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.money import parse_amount
from shopstream.functions.time import age_in_years
from shopstream.operators.changes import DECODE_ORDER_LINE_SQL, DECODE_ORDER_SQL, DECODE_USER_SQL

JOIN_BOUND_MS = 30_000

# Columns of the stored sale row, in order.
SALE_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
    "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt",
]

MATCHED = "matched"
HEADER_ONLY = "header_only"
LINE_ONLY = "line_only"
NO_HEADER = "no_header"
OUT_OF_BOUND = "out_of_bound"


def _line_side(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("seq").alias("line_seq"),
        F.col("pos").alias("line_pos"),
        F.col("ts").alias("line_ts"),
        F.timestamp_millis("ts").alias("line_time"),
        F.col("id").alias("line_id"),
        "order_id",
        "sku_id",
        "sku_name",
        "order_price",
    )


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("seq").alias("order_seq"),
        F.col("pos").alias("order_pos"),
        F.col("ts").alias("order_ts"),
        F.timestamp_millis("ts").alias("order_time"),
        F.col("id").alias("header_id"),
        "order_status",
        "create_time",
        "user_id",
        "create_date",
    )


def line_side(lines: DataFrame) -> DataFrame:
    """Decoded line messages renamed for the join, with ``line_time``."""
    return _line_side(lines)


def order_side(orders: DataFrame) -> DataFrame:
    """Decoded order messages renamed for the join, with ``order_time``."""
    return _order_side(orders)


def join_within(l: DataFrame, o: DataFrame, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Inner join of prepared sides on order id and message time within the bound.

    The range is stated on the event-time columns, so the same condition
    serves whole tables and the stored messages around a micro-batch.
    """
    bound = F.make_dt_interval(secs=F.lit(bound_ms / 1000))
    cond = (
        (l["order_id"] == o["header_id"])
        & (l["line_time"] >= o["order_time"] - bound)
        & (l["line_time"] <= o["order_time"] + bound)
    )
    return l.join(o, cond, "inner")


def order_line_full_outer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order id: order messages, distinct line ids, and the match status.

    ``orders`` must hold each message once.  Both sides are reduced to one
    row per order id before the join, so the join is one-to-one.
    """
    headers = orders.groupBy(F.col("id").alias("order_id")).agg(F.count(F.lit(1)).alias("header_messages"))
    items = lines.groupBy("order_id").agg(F.count_distinct("id").alias("line_ids"))
    joined = headers.join(items, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("header_messages", F.lit(0)).alias("header_messages"),
        F.coalesce("line_ids", F.lit(0)).alias("line_ids"),
    )
    status = (
        F.when((F.col("header_messages") > 0) & (F.col("line_ids") > 0), F.lit(MATCHED))
        .when(F.col("line_ids") == 0, F.lit(HEADER_ONLY))
        .otherwise(F.lit(LINE_ONLY))
    )
    return joined.select("order_id", "header_messages", "line_ids", status.alias("status"))


def interval_pairs(lines: DataFrame, orders: DataFrame, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Every (line message, order message) of one order within ``bound_ms``.

    An equi-join on the order id with a range condition on message time:
    Spark shuffles both sides once by order id and checks the range inside
    each key.
    """
    return join_within(_line_side(lines), _order_side(orders), bound_ms)


def order_line_interval_join(lines: DataFrame, orders: DataFrame, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Matched pairs named by both positions, with ``delta_ms`` = line - order time.

    Redelivered copies are removed after the join; every output column is
    fixed by the two positions, so whole-row ``distinct`` does it with a hash
    aggregate.
    """
    pairs = interval_pairs(lines, orders, bound_ms).select(
        "order_id",
        "line_seq",
        "line_pos",
        "order_seq",
        "order_pos",
        "line_id",
        (F.col("line_ts") - F.col("order_ts")).alias("delta_ms"),
    )
    once = pairs.distinct()
    return once.select("line_seq", "line_pos", "order_seq", "order_pos", "line_id", "order_id", "delta_ms")


def order_line_lag(lines: DataFrame, orders: DataFrame, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Per order day, how far apart in time orders and their lines are committed.

    Both inputs must hold each message once.  Every pair of one order counts,
    however far apart.  Percentiles are exact: pairs are first counted per
    day and distance, so only distinct distances are put in order.
    """
    o = orders.select(F.col("id").alias("header_id"), F.col("ts").alias("order_ts"), "create_date")
    gaps = lines.select("order_id", "ts").join(o, F.col("order_id") == F.col("header_id")).select("create_date", (F.col("ts") - F.col("order_ts")).alias("gap"))
    counts = gaps.groupBy("create_date", F.abs("gap").alias("distance")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("gap") < 0).alias("early")
    )
    day = Window.partitionBy("create_date")
    placed = counts.withColumns({"upto": F.sum("n").over(day.orderBy("distance")), "total": F.sum("n").over(day)})

    def percentile(p: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("distance"))).alias(f"p{p}_ms")

    return placed.groupBy("create_date").agg(
        F.sum("n").alias("pairs"),
        F.sum("early").alias("early"),
        F.coalesce(F.sum(F.when(F.col("distance") > bound_ms, F.col("n"))), F.lit(0)).alias("over_30s"),
        *[percentile(p) for p in (50, 95, 99)],
        F.max("distance").alias("max_ms"),
    )


def unmatched_order_lines(lines: DataFrame, orders: DataFrame, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Line messages with no order message within the bound, and why.

    One left join on the order id carries the time gap to every order
    message of the line's order; one aggregate per line message then tells
    "no header at all" from "only headers out of bound".
    """
    l = _line_side(lines)
    o = orders.select(F.col("id").alias("header_id"), F.col("ts").alias("order_ts"))
    joined = l.join(o, l["order_id"] == o["header_id"], "left")
    gap = F.abs(F.col("line_ts") - F.col("order_ts"))
    per_line = joined.groupBy("order_id", "line_seq", "line_pos", "line_id", "line_ts").agg(
        F.coalesce(F.bool_or(gap <= F.lit(bound_ms)), F.lit(False)).alias("matched"),
        F.count("header_id").alias("headers"),
    )
    reason = F.when(F.col("headers") == 0, F.lit(NO_HEADER)).otherwise(F.lit(OUT_OF_BOUND))
    return per_line.where(~F.col("matched")).select(
        F.col("line_seq").alias("seq"),
        F.col("line_pos").alias("pos"),
        F.col("line_id").alias("id"),
        "order_id",
        F.col("line_ts").alias("ts"),
        reason.alias("reason"),
    )


def matched_sales(lines: DataFrame, orders: DataFrame, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """One row per matched line id, before the buyer is added."""
    return sales_from_pairs(interval_pairs(lines, orders, bound_ms))


def sales_from_pairs(pairs: DataFrame) -> DataFrame:
    """One row per line id of matched pairs, before the buyer is added.

    The line and the order message are those at the greatest positions
    among the line's matches; their positions are kept as the row's version.
    ``emit_seq, emit_pos`` is the later of the two: the point in the feed
    where the sale row is emitted.
    """
    best = pairs.groupBy("line_id").agg(
        F.max(F.struct("line_seq", "line_pos", "sku_id", "sku_name", "order_price")).alias("l"),
        F.max(F.struct("order_seq", "order_pos", "header_id", "order_status", "create_time", "user_id", "create_date")).alias("o"),
    )
    line_pos = F.struct(F.col("l.line_seq").alias("s"), F.col("l.line_pos").alias("p"))
    order_pos = F.struct(F.col("o.order_seq").alias("s"), F.col("o.order_pos").alias("p"))
    emit = F.greatest(line_pos, order_pos)
    return best.select(
        F.col("line_id").alias("order_detail_id"),
        F.col("o.header_id").alias("order_id"),
        F.col("o.order_status").alias("order_status"),
        F.col("o.create_time").alias("create_time"),
        F.col("o.user_id").alias("user_id"),
        F.col("l.sku_id").alias("sku_id"),
        parse_amount(F.col("l.order_price")).alias("sku_price"),
        F.col("l.sku_name").alias("sku_name"),
        F.col("o.create_date").alias("dt"),
        emit["s"].alias("emit_seq"),
        emit["p"].alias("emit_pos"),
        F.col("l.line_seq").alias("line_seq"),
        F.col("l.line_pos").alias("line_pos"),
        F.col("o.order_seq").alias("order_seq"),
        F.col("o.order_pos").alias("order_pos"),
    )


def _profile(user_level, birthday, gender):
    return F.struct(user_level.alias("user_level"), birthday.alias("birthday"), gender.alias("gender"))


def _finish(sales: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Sale columns from a frame holding ``profile`` (NULL for no buyer)."""
    return sales.select(
        "order_detail_id",
        "order_id",
        "order_status",
        "create_time",
        "user_id",
        "sku_id",
        F.col("profile.gender").alias("user_gender"),
        age_in_years(F.col("dt"), F.col("profile.birthday")).alias("user_age"),
        F.col("profile.user_level").alias("user_level"),
        "sku_price",
        "sku_name",
        "dt",
        *keep,
    )


def user_versions(users: DataFrame) -> DataFrame:
    """Each user version with the feed interval in which it is current.

    A version at position ``(seq, pos)`` holds until the user's next
    version.  The window runs over user messages only, which are few per
    user, never over sales.
    """
    once = users.select("id", "seq", "pos", "user_level", "birthday", "gender").distinct()
    by_feed = Window.partitionBy("id").orderBy("seq", "pos")
    nxt = F.lead(F.struct(F.col("seq").alias("s"), F.col("pos").alias("p"))).over(by_feed)
    return once.select(
        F.col("id").alias("_uid"),
        F.struct(F.col("seq").alias("s"), F.col("pos").alias("p")).alias("_from"),
        nxt.alias("_until"),
        _profile(F.col("user_level"), F.col("birthday"), F.col("gender")).alias("profile"),
    )


def _buyer_key(sales: DataFrame) -> list:
    """Join key of a sale: its user id, or a never-matching key for no user.

    Sales without a user id keep a key of their own (flagged, and spread by
    line id), so one left join serves every sale and no NULL key gathers in
    one partition.
    """
    missing = F.col("user_id").isNull()
    return [missing.alias("_no_user"), F.when(missing, F.col("order_detail_id")).otherwise(F.col("user_id")).alias("_key")]


def with_buyer_as_of(sales: DataFrame, users: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sale rows with the buyer's profile current at their emit position.

    Each sale meets the one version of its user whose interval holds the
    sale's position: an equi-join on the user id with a range condition,
    so at most one row comes out per sale.  The join is a plain shuffle
    join, so AQE splits a user with a very large share of the sales over
    several tasks.
    """
    sale_cols = [c for c in sales.columns]
    versions = user_versions(users).select(F.lit(False).alias("_v_no_user"), "*")
    keyed = sales.select("*", *_buyer_key(sales))
    at = F.struct(keyed["emit_seq"].alias("s"), keyed["emit_pos"].alias("p"))
    cond = (
        (keyed["_key"] == versions["_uid"])
        & (keyed["_no_user"] == versions["_v_no_user"])
        & (versions["_from"] < at)
        & (versions["_until"].isNull() | (at <= versions["_until"]))
    )
    resolved = keyed.join(versions, cond, "left").select(*sale_cols, "profile")
    return _finish(resolved, keep)


def with_current_buyer(sales: DataFrame, user_table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sale rows with each buyer's current profile from the user table.

    A left join on the user id; AQE splits a hot user's partition.  Sales
    without a user id carry a never-matching key spread by line id.
    """
    sale_cols = [c for c in sales.columns]
    dim = user_table.select(
        F.lit(False).alias("_v_no_user"),
        F.col("id").alias("_uid"),
        _profile(F.col("user_level"), F.col("birthday"), F.col("gender")).alias("profile"),
    )
    keyed = sales.select("*", *_buyer_key(sales))
    cond = (keyed["_key"] == dim["_uid"]) & (keyed["_no_user"] == dim["_v_no_user"])
    return _finish(keyed.join(dim, cond, "left").select(*sale_cols, "profile"), keep)


# Result statements in DuckDB SQL.
_PAIRS_SQL = f"""
SELECT l.seq AS ls, l.pos AS lp, l.ts AS lts, l.id AS line_id, l.sku_id, l.sku_name, l.order_price,
       o.seq AS os, o.pos AS op, o.ts AS ots, o.id AS order_id, o.order_status, o.create_time, o.user_id, o.create_date
FROM ({DECODE_ORDER_LINE_SQL}) l JOIN ({DECODE_ORDER_SQL}) o
  ON l.order_id = o.id AND l.ts BETWEEN o.ts - 30000 AND o.ts + 30000
"""
ORDER_LINE_INTERVAL_JOIN_SQL = f"""
SELECT DISTINCT ls AS line_seq, CAST(lp AS INTEGER) AS line_pos, os AS order_seq, CAST(op AS INTEGER) AS order_pos,
  line_id, order_id, lts - ots AS delta_ms FROM ({_PAIRS_SQL})
"""
ORDER_LINE_FULL_OUTER_SQL = f"""
WITH h AS (SELECT id AS order_id, count(*) AS n FROM (SELECT DISTINCT seq, pos, id FROM ({DECODE_ORDER_SQL})) GROUP BY id),
     d AS (SELECT order_id, count(DISTINCT id) AS n FROM ({DECODE_ORDER_LINE_SQL}) GROUP BY order_id)
SELECT coalesce(h.order_id, d.order_id) AS order_id, coalesce(h.n, 0) AS header_messages, coalesce(d.n, 0) AS line_ids,
  CASE WHEN h.n > 0 AND d.n > 0 THEN 'matched' WHEN d.n IS NULL THEN 'header_only' ELSE 'line_only' END AS status
FROM h FULL OUTER JOIN d ON h.order_id = d.order_id
"""
ORDER_LINE_LAG_SQL = f"""
WITH l AS (SELECT DISTINCT seq, pos, order_id, ts FROM ({DECODE_ORDER_LINE_SQL})),
     o AS (SELECT DISTINCT seq, pos, id, ts, create_date FROM ({DECODE_ORDER_SQL})),
     p AS (SELECT create_date, l.ts - o.ts AS gap FROM l JOIN o ON l.order_id = o.id)
SELECT create_date, count(*) AS pairs, count(*) FILTER (gap < 0) AS early, count(*) FILTER (abs(gap) > 30000) AS over_30s,
  quantile_disc(abs(gap), 0.5) AS p50_ms, quantile_disc(abs(gap), 0.95) AS p95_ms, quantile_disc(abs(gap), 0.99) AS p99_ms,
  max(abs(gap)) AS max_ms
FROM p GROUP BY create_date
"""
UNMATCHED_ORDER_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT seq, pos, id, order_id, ts FROM ({DECODE_ORDER_LINE_SQL})),
     o AS ({DECODE_ORDER_SQL})
SELECT seq, CAST(pos AS INTEGER) AS pos, id, order_id, ts,
  CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.id = l.order_id) THEN 'no_header' ELSE 'out_of_bound' END AS reason
FROM l WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.id = l.order_id AND abs(l.ts - o.ts) <= 30000)
"""
_SALES_BASE_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
lb AS (SELECT DISTINCT ON (line_id) line_id, ls, lp, sku_id, sku_name, order_price FROM p ORDER BY line_id, ls DESC, lp DESC),
ob AS (SELECT DISTINCT ON (line_id) line_id, os, op, order_id, order_status, create_time, user_id, create_date FROM p ORDER BY line_id, os DESC, op DESC)
SELECT lb.*, ob.* EXCLUDE (line_id),
  CASE WHEN ls > os OR (ls = os AND lp > op) THEN ls ELSE os END AS es,
  CASE WHEN ls > os OR (ls = os AND lp > op) THEN lp ELSE op END AS ep
FROM lb JOIN ob USING (line_id)
"""
_AGE_SQL = (
    "coalesce(CAST(floor(date_diff('day', CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE) END, create_date) / 365) AS INTEGER), 0)"
)
SALE_DETAIL_SQL = f"""
WITH s AS ({_SALES_BASE_SQL}), u AS ({DECODE_USER_SQL}),
cand AS (
  SELECT s.line_id, u.gender, u.user_level, u.birthday,
    row_number() OVER (PARTITION BY s.line_id ORDER BY u.seq DESC, u.pos DESC) AS rn
  FROM s JOIN u ON u.id = s.user_id AND (u.seq < s.es OR (u.seq = s.es AND u.pos < s.ep))
)
SELECT s.line_id AS order_detail_id, s.order_id, s.order_status, s.create_time, s.user_id, s.sku_id,
  c.gender AS user_gender, {_AGE_SQL.replace('birthday', 'c.birthday').replace('create_date', 's.create_date')} AS user_age,
  c.user_level, TRY_CAST(nullif(s.order_price, '') AS DECIMAL(18,2)) AS sku_price, s.sku_name, s.create_date AS dt
FROM s LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (line_id)
"""
SALE_USER_ENRICH_SQL = f"""
WITH s AS ({_SALES_BASE_SQL}), d AS (
  SELECT id, user_level, birthday, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn FROM ({DECODE_USER_SQL})
  ) WHERE rn = 1
)
SELECT s.line_id AS order_detail_id, s.order_id, s.order_status, s.create_time, s.user_id, s.sku_id,
  d.gender AS user_gender, {_AGE_SQL.replace('birthday', 'd.birthday').replace('create_date', 's.create_date')} AS user_age,
  d.user_level, TRY_CAST(nullif(s.order_price, '') AS DECIMAL(18,2)) AS sku_price, s.sku_name, s.create_date AS dt
FROM s LEFT JOIN d ON d.id = s.user_id
"""
