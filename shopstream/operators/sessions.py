"""Device sessions: runs of a device's actions without a long pause.

Actions are first summed up per device and slot, a stretch of time as long as
the pause that ends a session.  Two actions of one slot always belong to one
session, so a slot never splits, whatever comes late; sessions are read off the
slots, of which even the busiest device has only a few a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.alerts import CLICK_ITEM
from shopstream.operators.decode import DECODE_EVENT_SQL

GAP_MS = 1_800_000
ADD_CART = "addCart"

SLOT_KEY = ["mid", "slot"]


def slot_of(ts_ms: Column, gap_ms: int = GAP_MS) -> Column:
    """The number of the slot that holds an instant."""
    return F.floor(ts_ms / F.lit(gap_ms)).cast("bigint")


def slot_activity(actions: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Each device's actions summed up per slot; ``actions`` holds every record once."""
    evid = F.col("evid")
    return actions.groupBy("mid", slot_of(F.col("ts"), gap_ms).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("actions"),
        F.array_sort(F.collect_set("uid")).alias("accounts"), F.array_sort(F.collect_set(F.when(evid == CLICK_ITEM, F.col("itemid")))).alias("items"),
        F.coalesce(F.bool_or(evid == ADD_CART), F.lit(False)).alias("carted"),
    )


def sessions(slots: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per session: its span, actions, distinct accounts and viewed items, and whether it reached the cart."""
    earlier = Window.partitionBy("mid").orderBy("slot")
    begins = F.coalesce(F.col("first_ts") - F.lag("last_ts").over(earlier) >= gap_ms, F.lit(True))
    placed = slots.withColumn("begins", begins).withColumn("start_ts", F.max(F.when(F.col("begins"), F.col("first_ts"))).over(earlier))
    # A slot's sums ride on one entry of their own, so accounts and items can be told apart in the same pass.
    own = F.array(F.struct(F.lit("slot").alias("kind"), F.lit("").alias("id"), "last_ts", "actions", "carted"))
    member = lambda kind, ids: F.transform(ids, lambda id_: F.struct(F.lit(kind).alias("kind"), id_.alias("id"), F.col("last_ts"), F.lit(0).cast("bigint").alias("actions"), F.lit(False).alias("carted")))
    entries = placed.select("mid", "start_ts", F.inline(F.concat(own, member("account", "accounts"), member("item", "items"))))
    each = entries.groupBy("mid", "start_ts", "kind", "id").agg(F.max("last_ts").alias("last_ts"), F.sum("actions").alias("actions"), F.bool_or("carted").alias("carted"))
    return each.groupBy("mid", "start_ts").agg(
        F.max("last_ts").alias("end_ts"), F.sum("actions").alias("actions"), F.count_if(F.col("kind") == "account").alias("accounts"),
        F.count_if(F.col("kind") == "item").alias("items_viewed"), F.bool_or("carted").alias("carted"),
    )


# Result statement in DuckDB SQL.
APP_SESSION_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) >= {GAP_MS}, true) AS begins FROM ({DECODE_EVENT_SQL})
), placed AS (
  SELECT *, max(CASE WHEN begins THEN ts END) OVER (PARTITION BY mid ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_ts FROM marked
)
SELECT mid, start_ts, max(ts) AS end_ts, count(*) AS actions, count(DISTINCT uid) AS accounts,
  count(DISTINCT CASE WHEN evid = 'clickItem' THEN itemid END) AS items_viewed, coalesce(bool_or(evid = 'addCart'), false) AS carted
FROM placed GROUP BY mid, start_ts
"""
