"""Payments set against the orders they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.money import parse_amount
from shopstream.operators.keyed import last_per_key
from shopstream.operators.revenue import ORDER_TABLE_SQL
from shopstream.sources.cdc import row_entries


def payment_messages(entries: DataFrame) -> DataFrame:
    """Inserted payments with their feed position; ``usable`` if they name themselves and an order."""
    rows = row_entries(entries).where("table_name = 'payment_info' and event_type = 'INSERT'").select("seq", F.posexplode("rows").alias("pos", "image"))
    fields = rows.select("seq", "pos", *[F.col("image")[name].alias(name) for name in ("id", "order_id", "total_amount")])
    filled = lambda name: F.coalesce(F.col(name) != "", F.lit(False))
    return fields.withColumn("usable", filled("id") & filled("order_id")).distinct()


def payment_rejects(payments: DataFrame) -> DataFrame:
    return payments.where("not usable").drop("usable")


def reconciled(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order that exists or is paid for: what was ordered and received, and whether they agree.

    Of several payments with one id the last in the feed counts.  A missing
    amount on either side makes an order unclear.
    """
    paid = last_per_key(payments.where("usable").drop("usable"), ["id"], ["seq", "pos"]).withColumn("amount", parse_amount(F.col("total_amount")))
    per_order = paid.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("received"), F.count_if(F.col("amount").isNull()).alias("unknown"))
    known = orders.select(F.col("id").alias("order_id"), "create_date", F.col("total_amount").alias("ordered"), F.lit(True).alias("exists"))
    both = known.join(per_order, "order_id", "full").withColumn("received", F.coalesce("received", F.lit(0)).cast("decimal(28,2)"))
    state = (
        F.when(F.col("exists").isNull(), "no_order").when(F.col("payments").isNull(), "unpaid").when(F.col("ordered").isNull() | (F.col("unknown") > 0), "unclear")
        .when(F.col("received") == F.col("ordered"), "settled").when(F.col("received") < F.col("ordered"), "short").otherwise("over")
    )
    return both.select("order_id", "create_date", "ordered", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), "received", state.alias("state"))


# Result statement in DuckDB SQL.
PAYMENT_RECONCILIATION_SQL = f"""
WITH images AS (
  SELECT seq, unnest(rows) AS image, generate_subscripts(rows, 1) AS pos FROM cdc_entry
  WHERE db_name = 'shop' AND entry_type = 'ROWDATA' AND table_name = 'payment_info' AND event_type = 'INSERT'
), paid AS (
  SELECT image['order_id'] AS order_id, TRY_CAST(nullif(image['total_amount'], '') AS DECIMAL(18,2)) AS amount,
    row_number() OVER (PARTITION BY image['id'] ORDER BY seq DESC, pos DESC) AS place
  FROM images WHERE coalesce(image['id'], '') <> '' AND coalesce(image['order_id'], '') <> ''
), per_order AS (
  SELECT order_id, count(*) AS payments, coalesce(sum(amount), 0) AS received, count(*) - count(amount) AS unknown FROM paid WHERE place = 1 GROUP BY order_id
)
SELECT coalesce(o.id, p.order_id) AS order_id, o.create_date, o.total_amount AS ordered, coalesce(p.payments, 0) AS payments, coalesce(p.received, 0) AS received,
  CASE WHEN o.id IS NULL THEN 'no_order' WHEN p.order_id IS NULL THEN 'unpaid' WHEN o.total_amount IS NULL OR p.unknown > 0 THEN 'unclear'
    WHEN p.received = o.total_amount THEN 'settled' WHEN p.received < o.total_amount THEN 'short' ELSE 'over' END AS state
FROM ({ORDER_TABLE_SQL}) o FULL JOIN per_order p ON p.order_id = o.id
"""
