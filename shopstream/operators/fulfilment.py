"""How many orders get paid, shipped or cancelled, and how long it takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.changes import DECODE_ORDER_SQL, POSITION
from shopstream.operators.keyed import last_per_key
from shopstream.sources.cdc import row_entries

STATUSES = {"paid": "1002", "cancelled": "1003", "shipped": "1004"}
PERCENTILES = (50, 95)


def status_times(entries: DataFrame) -> DataFrame:
    """Per order id, the first commit time at which it had each status; null if never.

    Takes the raw feed: entries delivered again cannot change a minimum.
    """
    changed = row_entries(entries).where("table_name = 'order_info' and event_type in ('INSERT', 'UPDATE')").select("ts", F.explode("rows").alias("image"))
    rows = changed.select(F.col("image")["id"].alias("id"), F.col("image")["order_status"].alias("status"), "ts").where(F.col("status").isin(*STATUSES.values()))
    return rows.groupBy("id").agg(*[F.min(F.when(F.col("status") == code, F.col("ts"))).alias(name) for name, code in STATUSES.items()])


def order_fulfilment(orders: DataFrame, times: DataFrame) -> DataFrame:
    """Per creation day: orders, how many reach each status, and the time to payment and shipping.

    ``orders`` holds decoded order messages; an order counts with the one at the
    greatest position.  Percentiles are exact: orders are first counted per day
    and duration, so only distinct durations are put in order.
    """
    latest = last_per_key(orders.select(*POSITION, "id", "create_date", "ts"), ["id"], POSITION).join(times, "id", "left")
    steps = {"pay": F.col("paid") - F.col("ts"), "ship": F.col("shipped") - F.col("ts")}
    # One row for the order itself and one for each step it has taken.
    taken = [F.struct(F.lit(name).alias("step"), took.alias("took")) for name, took in steps.items()]
    reached = {name: F.col(name).isNotNull() for name in STATUSES}
    own = F.struct(F.lit("order").alias("step"), F.lit(None).cast("bigint").alias("took"))
    rows = latest.select("create_date", *[flag.alias(name) for name, flag in reached.items()], F.inline(F.array(own, *taken))).where("step = 'order' or took is not null")
    counts = rows.groupBy("create_date", "step", "took").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(name).alias(name) for name in STATUSES])
    step = Window.partitionBy("create_date", "step")
    placed = counts.withColumns({"upto": F.sum("n").over(step.orderBy("took")), "total": F.sum("n").over(step)})
    order = F.col("step") == "order"
    percentile = lambda name, p: F.min(F.when((F.col("step") == name) & (F.col("upto") * 100 >= F.col("total") * p), F.col("took"))).alias(f"{name}_p{p}_ms")
    return placed.groupBy("create_date").agg(
        F.sum(F.when(order, F.col("n"))).alias("orders"), *[F.sum(F.when(order, F.col(name))).alias(name) for name in ("paid", "shipped", "cancelled")],
        *[percentile(name, p) for name in steps for p in PERCENTILES],
    )


# Result statement in DuckDB SQL.
ORDER_FULFILMENT_SQL = f"""
WITH changed AS (
  SELECT ts, unnest(rows) AS image FROM cdc_entry
  WHERE db_name = 'shop' AND entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE')
), times AS (
  SELECT image['id'] AS id, min(CASE WHEN image['order_status'] = '1002' THEN ts END) AS paid,
    min(CASE WHEN image['order_status'] = '1003' THEN ts END) AS cancelled, min(CASE WHEN image['order_status'] = '1004' THEN ts END) AS shipped
  FROM changed GROUP BY ALL
), orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS place FROM ({DECODE_ORDER_SQL})) WHERE place = 1
)
SELECT create_date, count(*) AS orders, count(paid) AS paid, count(shipped) AS shipped, count(cancelled) AS cancelled,
  quantile_disc(paid - ts, 0.5) AS pay_p50_ms, quantile_disc(paid - ts, 0.95) AS pay_p95_ms,
  quantile_disc(shipped - ts, 0.5) AS ship_p50_ms, quantile_disc(shipped - ts, 0.95) AS ship_p95_ms
FROM orders LEFT JOIN times USING (id) GROUP BY create_date
"""
