"""Order value (GMV): the order table and its daily, hourly and map reports.

The order table keeps one row per order id, the decoded INSERT message at
the greatest feed position.  Amounts are summed as DECIMAL and converted to
DOUBLE only at the end, so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.money import exact_sum_as_double
from shopstream.operators.changes import DECODE_ORDER_SQL, ORDER_FIELDS, POSITION
from shopstream.operators.keyed import last_per_key

ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]

# Width of the order-count bands that colour the province map.
PROVINCE_BAND_WIDTH = 100


def order_table(orders: DataFrame) -> DataFrame:
    """One row per order id: its decoded message at the greatest position.

    Redelivered copies need not be removed first: they cannot change the
    maximum.
    """
    latest = last_per_key(orders.select(*POSITION, *ORDER_COLUMNS), ["id"], POSITION)
    return latest.select(*ORDER_COLUMNS)


def _amount_and_count(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), exact_sum_as_double(F.col("total_amount")).alias("amount")
    )


def gmv_daily(orders: DataFrame) -> DataFrame:
    """Orders and exact order value per local creation day."""
    return _amount_and_count(orders, ["create_date"]).select("create_date", "orders", "amount")


def gmv_hourly(orders: DataFrame) -> DataFrame:
    """Orders and exact order value per local creation day and hour."""
    return _amount_and_count(orders, ["create_date", "create_hour"]).select(
        "create_date", "create_hour", "orders", "amount"
    )


def gmv_by_status(orders: DataFrame) -> DataFrame:
    """Orders and exact order value per creation day and inserted status code."""
    return _amount_and_count(orders, ["create_date", "order_status"]).select("create_date", "order_status", "orders", "amount")


def sales_by_province(orders: DataFrame, width: int = PROVINCE_BAND_WIDTH) -> DataFrame:
    """Orders and value per province, with ``floor(orders / width)`` as band."""
    per = _amount_and_count(orders.where(F.col("province_id").isNotNull()), ["province_id"])
    return per.select(
        "province_id", "orders", "amount", F.floor(F.col("orders") / F.lit(width)).cast("bigint").alias("band")
    )


# Result statements in DuckDB SQL.
ORDER_TABLE_SQL = f"""
SELECT {", ".join(ORDER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn FROM ({DECODE_ORDER_SQL})
) WHERE rn = 1
"""
GMV_DAILY_SQL = f"""
SELECT create_date, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS amount
FROM ({ORDER_TABLE_SQL}) GROUP BY create_date
"""
GMV_HOURLY_SQL = f"""
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS amount
FROM ({ORDER_TABLE_SQL}) GROUP BY create_date, create_hour
"""
SALES_BY_PROVINCE_SQL = f"""
SELECT province_id, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS amount,
  CAST(count(*) // 100 AS BIGINT) AS band
FROM ({ORDER_TABLE_SQL}) WHERE province_id IS NOT NULL GROUP BY province_id
"""
GMV_BY_STATUS_SQL = f"""
SELECT create_date, order_status, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS amount
FROM ({ORDER_TABLE_SQL}) GROUP BY create_date, order_status
"""
