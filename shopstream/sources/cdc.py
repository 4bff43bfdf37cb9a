"""The shop database's change feed: entries, routing and flattening.

An entry carries ``seq`` (its feed position, increasing in commit order),
``ts`` (commit time in epoch ms), the database and table, the entry and
event type, and ``rows``: the after-image of each changed row as a
column-name to text map.  A reconnect can deliver an entry again with the
same ``seq``; the copies are identical.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHOP_DB = "shop"
ROW_DATA = "ROWDATA"

# Routing rules: (table, event types, topic).  Everything else is dropped,
# including every DELETE, order UPDATEs and schema changes.
ROUTES = [
    ("order_info", ("INSERT",), "order_info"),
    ("order_detail", ("INSERT",), "order_detail"),
    ("user_info", ("INSERT", "UPDATE"), "user_info"),
]
ORDER_TOPIC = "order_info"
LINE_TOPIC = "order_detail"
USER_TOPIC = "user_info"


def row_count(rows: Column) -> Column:
    """Number of changed rows of an entry; 0 when ``rows`` is null."""
    return F.coalesce(F.size(rows), F.lit(0))


def row_entries(entries: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Row-data entries of one database; markers and other databases dropped.

    The filter is pushed into the Parquet scan.
    """
    return entries.where((F.col("db_name") == db) & (F.col("entry_type") == ROW_DATA))


def topic_of(table: Column, event: Column) -> Column:
    """Topic of an entry under ``ROUTES``; NULL when it is not routed."""
    cases = [
        (table == t) & event.isin(*events) for t, events, _ in ROUTES
    ]
    expr = F.when(cases[0], F.lit(ROUTES[0][2]))
    for cond, (_, _, topic) in zip(cases[1:], ROUTES[1:]):
        expr = expr.when(cond, F.lit(topic))
    return expr


def route(entries: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Routed row-data entries with their ``topic``; unrouted ones dropped."""
    rows = row_entries(entries, db)
    return rows.select("*", topic_of(F.col("table_name"), F.col("event_type")).alias("topic")).where(
        F.col("topic").isNotNull()
    )


def entries_once(entries: DataFrame) -> DataFrame:
    """Each entry once: redelivered copies share ``seq`` and are identical.

    Rows without map columns are deduplicated whole with a hash aggregate;
    maps cannot be grouped on, so rows holding them keep one row per ``seq``.
    """
    has_map = any("map<" in f.dataType.simpleString() for f in entries.schema.fields)
    return entries.dropDuplicates(["seq"]) if has_map else entries.distinct()


def flatten(routed: DataFrame) -> DataFrame:
    """One message per changed row: ``seq, pos`` (1-based), ``ts, topic, image``."""
    return routed.select(
        "seq", "ts", "topic", F.posexplode("rows").alias("pos0", "image")
    ).select("seq", (F.col("pos0") + 1).cast("int").alias("pos"), "ts", "topic", "image")


def messages(entries: DataFrame, topics: list[str] | None = None, db: str = SHOP_DB, once: bool = True) -> DataFrame:
    """Routed messages of the feed, optionally only some topics.

    With ``once`` the entries are deduplicated on ``seq`` after routing and
    projection, so the shuffle carries only routed entries.  Jobs whose
    result keeps the greatest position per key can skip it: copies cannot
    change a maximum.
    """
    routed = route(entries, db).select("seq", "ts", "topic", "rows")
    if topics is not None:
        routed = routed.where(F.col("topic").isin(*topics))
    if once:
        routed = entries_once(routed)
    return flatten(routed)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Result statements in DuckDB SQL.
CDC_ROW_ENTRIES_SQL = """
SELECT DISTINCT seq, ts, table_name, event_type, coalesce(len(rows), 0) AS n_rows
FROM cdc_entry WHERE db_name = 'shop' AND entry_type = 'ROWDATA'
"""
CDC_ROUTED_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN table_name = 'order_info' AND event_type = 'INSERT' THEN 'order_info'
      WHEN table_name = 'order_detail' AND event_type = 'INSERT' THEN 'order_detail'
      WHEN table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user_info'
    END AS topic,
    row_number() OVER (PARTITION BY seq) AS copy_no
  FROM cdc_entry WHERE db_name = 'shop' AND entry_type = 'ROWDATA'
) WHERE topic IS NOT NULL AND copy_no = 1
"""
CDC_ROUTE_SQL = f"SELECT seq, ts, topic, coalesce(len(rows), 0) AS n_rows FROM ({CDC_ROUTED_SQL})"
CDC_FLATTEN_SQL = f"""
SELECT seq, CAST(pos AS INTEGER) AS pos, ts, topic, image FROM (
  SELECT seq, ts, topic, unnest(rows) AS image, generate_subscripts(rows, 1) AS pos
  FROM ({CDC_ROUTED_SQL}) WHERE len(rows) > 0
)
"""
