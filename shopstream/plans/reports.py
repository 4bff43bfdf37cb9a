"""Dashboard reports over the DAU and order tables.

Each report reads each of its inputs once and ends in one aggregate, with
no join: Spark cannot share a scan between branches that prune columns
differently, so a second branch over the DAU or order table would decode
the raw logs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.activity import DAU_TABLE_SQL
from shopstream.operators.revenue import ORDER_TABLE_SQL

# Metric ids of the dashboard.
DAU = "dau"
NEW_MID = "new_mid"
ORDER_AMOUNT = "order_amount"
HOURS = [f"{h:02d}" for h in range(24)]

_VALUE = "decimal(38,2)"


def report_totals(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date: active devices, new devices and order amount, as id/value rows.

    One pass over each input: a DAU row is new when its date is the
    device's first, found with a window over that device's own rows (at
    most one per day); the order amounts join by a union and one aggregate.
    """
    first = F.min("log_date").over(Window.partitionBy("mid"))
    devices = dau.select("log_date", first.alias("first_day")).select(
        F.col("log_date").alias("date"),
        F.lit(1).cast(_VALUE).alias("dau"),
        F.when(F.col("log_date") == F.col("first_day"), 1).otherwise(0).cast(_VALUE).alias("new_mid"),
        F.lit(None).cast(_VALUE).alias("amount"),
    )
    money = orders.select(
        F.col("create_date").alias("date"),
        F.lit(None).cast(_VALUE).alias("dau"),
        F.lit(None).cast(_VALUE).alias("new_mid"),
        F.col("total_amount").cast(_VALUE).alias("amount"),
    )
    per_day = devices.unionByName(money).groupBy("date").agg(
        F.coalesce(F.sum("dau"), F.lit(0)).alias("dau"),
        F.coalesce(F.sum("new_mid"), F.lit(0)).alias("new_mid"),
        F.sum("amount").alias("amount"),
    )
    rows = F.array(
        F.struct(F.lit(DAU).alias("id"), F.col("dau").cast("double").alias("value")),
        F.struct(F.lit(NEW_MID).alias("id"), F.col("new_mid").cast("double").alias("value")),
        F.struct(F.lit(ORDER_AMOUNT).alias("id"), F.col("amount").cast("double").alias("value")),
    )
    return per_day.select("date", F.inline(rows))


def hourly_facts(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """(date, metric, hour, value) for every date and hour that has rows.

    Order hours whose amounts are all NULL stay, with value 0, so every
    order date is present.
    """
    devices = dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("v")).select(
        F.col("log_date").alias("date"), F.lit(DAU).alias("metric"), F.col("log_hour").alias("hour"), F.col("v").cast(_VALUE).alias("value")
    )
    amount = orders.groupBy("create_date", "create_hour").agg(F.sum("total_amount").alias("v")).select(
        F.col("create_date").alias("date"),
        F.lit(ORDER_AMOUNT).alias("metric"),
        F.col("create_hour").alias("hour"),
        F.coalesce(F.col("v"), F.lit(0)).cast(_VALUE).alias("value"),
    )
    return devices.unionByName(amount)


def report_hours(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """All 24 hours of each report date and metric, today beside the day before.

    Each hourly fact emits its own cell, the same figure shifted to the
    next day as "yesterday", and the 48 empty cells of its date (both
    metrics, all hours), so the inputs are read once and no join is needed.
    The facts are at most 24 rows per date and metric, which bounds the
    empty cells.
    """
    zero = F.lit(0).cast(_VALUE)
    cell = "struct<date:date,metric:string,hour:string,today:decimal(38,2),yesterday:decimal(38,2),listed:boolean>"
    own = F.struct(F.col("date"), F.col("metric"), F.col("hour"), F.col("value").alias("today"), zero.alias("yesterday"), F.lit(True).alias("listed"))
    shifted = F.struct(
        F.date_add("date", 1).alias("date"), F.col("metric"), F.col("hour"), zero.alias("today"), F.col("value").alias("yesterday"), F.lit(False).alias("listed")
    )
    spine = F.array(
        *[
            F.struct(F.col("date"), F.lit(m).alias("metric"), F.lit(h).alias("hour"), zero.alias("today"), zero.alias("yesterday"), F.lit(True).alias("listed"))
            for m in (DAU, ORDER_AMOUNT)
            for h in HOURS
        ]
    )
    cells = hourly_facts(dau, orders).select(F.inline(F.concat(F.array(own, shifted).cast(f"array<{cell}>"), spine.cast(f"array<{cell}>"))))
    return (
        cells.groupBy("date", "metric", "hour")
        .agg(F.sum("today").alias("today"), F.sum("yesterday").alias("yesterday"), F.bool_or("listed").alias("listed"))
        .where(F.col("listed"))
        .select("date", "metric", "hour", F.col("today").cast("double").alias("today"), F.col("yesterday").cast("double").alias("yesterday"))
    )


def hour_map_series(dau_hourly: DataFrame, gmv_hourly: DataFrame) -> DataFrame:
    """One sparse hour-to-value map per date and metric; hours without data absent.

    Every day of the hourly inputs keeps its row, with an empty map when no
    hour has a value.
    """
    points = dau_hourly.select(
        F.col("log_date").alias("date"), F.lit(DAU).alias("metric"), F.col("log_hour").alias("hour"), F.col("devices").cast("double").alias("value")
    ).unionByName(
        gmv_hourly.select(
            F.col("create_date").alias("date"), F.lit(ORDER_AMOUNT).alias("metric"), F.col("create_hour").alias("hour"), F.col("amount").alias("value")
        )
    )
    # Hours with a NULL amount are left out of the map, but their day keeps a row.
    point = F.when(F.col("value").isNotNull(), F.struct("hour", "value"))
    series = F.map_from_entries(F.array_sort(F.collect_list(point)))
    return points.groupBy("date", "metric").agg(series.alias("series"))


# Result statements in DuckDB SQL.
REPORT_TOTALS_SQL = f"""
WITH dau AS ({DAU_TABLE_SQL}), orders AS ({ORDER_TABLE_SQL}),
dates AS (SELECT log_date AS date FROM dau UNION SELECT create_date FROM orders),
firsts AS (SELECT mid, min(log_date) AS d FROM dau GROUP BY mid)
SELECT date, 'dau' AS id, CAST((SELECT count(*) FROM dau WHERE log_date = date) AS DOUBLE) AS value FROM dates
UNION ALL
SELECT date, 'new_mid', CAST((SELECT count(*) FROM firsts WHERE d = date) AS DOUBLE) FROM dates
UNION ALL
SELECT date, 'order_amount', CAST((SELECT sum(total_amount) FROM orders WHERE create_date = date) AS DOUBLE) FROM dates
"""
HOUR_MAP_SERIES_SQL = f"""
WITH dau AS ({DAU_TABLE_SQL}), orders AS ({ORDER_TABLE_SQL}),
points AS (
  SELECT log_date AS date, 'dau' AS metric, log_hour AS hour, CAST(count(*) AS DOUBLE) AS value FROM dau GROUP BY ALL
  UNION ALL
  SELECT create_date, 'order_amount', create_hour, CAST(sum(total_amount) AS DOUBLE) FROM orders GROUP BY ALL
)
SELECT date, metric,
  map_from_entries(coalesce(list(struct_pack(k := hour, v := value) ORDER BY hour) FILTER (WHERE value IS NOT NULL), [])) AS series
FROM points GROUP BY date, metric
"""
REPORT_HOURS_SQL = f"""
WITH dau AS ({DAU_TABLE_SQL}), orders AS ({ORDER_TABLE_SQL}),
dates AS (SELECT log_date AS date FROM dau UNION SELECT create_date FROM orders),
facts AS (
  SELECT log_date AS date, 'dau' AS metric, log_hour AS hour, CAST(count(*) AS DECIMAL(38,2)) AS v FROM dau GROUP BY ALL
  UNION ALL
  SELECT create_date, 'order_amount', create_hour, sum(total_amount) FROM orders WHERE total_amount IS NOT NULL GROUP BY ALL
),
spine AS (
  SELECT date, metric, lpad(CAST(h AS VARCHAR), 2, '0') AS hour
  FROM dates, (VALUES ('dau'), ('order_amount')) m(metric), range(24) r(h)
)
SELECT s.date, s.metric, s.hour,
  CAST(coalesce(t.v, 0) AS DOUBLE) AS today, CAST(coalesce(y.v, 0) AS DOUBLE) AS yesterday
FROM spine s
LEFT JOIN facts t ON t.date = s.date AND t.metric = s.metric AND t.hour = s.hour
LEFT JOIN facts y ON y.date = s.date - INTERVAL 1 DAY AND y.metric = s.metric AND y.hour = s.hour
"""
