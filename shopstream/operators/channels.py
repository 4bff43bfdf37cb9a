"""The channel that brought each order: the buyer's last app start before it.

Starts and orders meet per account and hour, so a busy account is split over
its hours.  An order without an earlier start in its own hour takes over the
last start of the hours before, which needs one row per account and hour only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import DAY_MS, HOUR_MS, SHOP_TZ, offset_ms
from shopstream.operators.decode import DECODE_STARTUP_SQL
from shopstream.operators.revenue import ORDER_TABLE_SQL

ORDER_COLUMNS = ["id", "create_date", "user_id", "total_amount"]


def creation_ms(create_date: Column, create_time: Column, offset: int) -> Column:
    """Epoch milliseconds of a local creation time."""
    seconds = sum((F.substring(create_time, at, 2).cast("bigint") * size for at, size in ((12, 3600), (15, 60), (18, 1))), F.lit(0))
    return F.unix_date(create_date).cast("bigint") * DAY_MS + seconds * 1000 - offset


def order_channels(orders: DataFrame, starts: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Each order with ``start_ts, mid, ch`` of its buyer's last start at or before it.

    Ties go to the lowest device, then the lowest channel, null first.  Orders
    without a buyer or an earlier start stay, with nulls.  Repeated starts change nothing.
    """
    hour = F.floor(F.col("at") / F.lit(HOUR_MS)).cast("bigint").alias("hour")
    first = F.min(F.struct("mid", "ch")).alias("best")
    seen = starts.where("uid is not null").groupBy(F.col("uid").alias("account"), F.col("ts").alias("at")).agg(first)
    seen = seen.select("account", hour, "at", F.struct(F.col("at").alias("ts"), "best.mid", "best.ch").alias("start"))
    timed = orders.select(*ORDER_COLUMNS, F.col("user_id").alias("account"), creation_ms(F.col("create_date"), F.col("create_time"), offset_ms(tz)).alias("at"))
    bought = timed.select("account", hour, "at", F.struct(*ORDER_COLUMNS).alias("order"))
    known = bought.where("account is not null")

    hours = (
        seen.select("account", "hour", "start", F.lit(False).alias("ordered"))
        .unionByName(known.select("account", "hour", F.lit(None).alias("start"), F.lit(True).alias("ordered")))
        .groupBy("account", "hour").agg(F.max("start").alias("start"), F.bool_or("ordered").alias("ordered"))
    )
    before = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("start", F.last("start", ignorenulls=True).over(before)).where("ordered and start is not null")
    carried = carried.select("account", "hour", F.col("start.ts").alias("at"), "start")

    # At one instant a start comes before an order.
    events = seen.unionByName(carried).withColumn("order", F.lit(None)).unionByName(known.withColumn("start", F.lit(None)))
    upto = Window.partitionBy("account", "hour").orderBy("at", F.col("order").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("start", F.last("start", ignorenulls=True).over(upto)).where("order is not null").select("order", "start")
    unknown = bought.where("account is null").select("order", F.lit(None).cast(found.schema["start"].dataType).alias("start"))
    return found.unionByName(unknown).select("order.*", F.col("start.ts").alias("start_ts"), "start.mid", "start.ch")


# Result statement in DuckDB SQL.
ORDER_CHANNEL_SQL = f"""
WITH timed AS (
  SELECT id, create_date, user_id, total_amount, epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 28800000 AS at FROM ({ORDER_TABLE_SQL})
)
SELECT id, create_date, user_id, total_amount, start_ts, mid, ch FROM (
  SELECT timed.*, s.ts AS start_ts, s.mid, s.ch, row_number() OVER (PARTITION BY timed.id ORDER BY s.ts DESC NULLS LAST, s.mid, s.ch NULLS FIRST) AS place
  FROM timed LEFT JOIN ({DECODE_STARTUP_SQL}) s ON s.uid = timed.user_id AND s.ts <= timed.at
) WHERE place = 1
"""
