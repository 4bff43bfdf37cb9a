"""Sales broken down by every combination of day, province and buyer."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.revenue import ORDER_TABLE_SQL
from shopstream.operators.sales import SALE_DETAIL_SQL
from shopstream.operators.search import materialize
from shopstream.sources.cdc import union_all

DIMENSIONS = ["dt", "province_id", "user_level", "user_gender", "age_band"]


def sales_cube(sale_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Sale rows, distinct orders and buyers, and order value for every subset of the dimensions.

    ``grouped_by`` names the subset; dimensions outside it are null.  An order
    counts once per group, however many of its lines are in it.  Each order and
    each buyer first lists the different values it has, and enters every group
    that they lead to once; only figures per group are added up from there.
    """
    age = F.when(F.col("user_age") < 20, "under_20").when(F.col("user_age") > 30, "over_30").otherwise("20_to_30")
    known = orders.select(F.col("id").alias("order_id"), "province_id", F.col("total_amount").alias("amount"))
    lines = sale_rows.join(known, "order_id", "left").withColumn("age_band", age)
    base = materialize(lines.groupBy(*DIMENSIONS, "order_id", "user_id", "amount").agg(F.count(F.lit(1)).alias("sales")), "sales-by-order")

    no, one, values = F.lit(0).cast("bigint"), F.lit(1).cast("bigint"), F.struct(*DIMENSIONS)
    seen, none = F.collect_set(values).alias("seen"), F.lit(None).cast(base.schema["amount"].dataType)
    figures = lambda sales, orders, buyers, amount: [sales.alias("sales"), orders.alias("orders"), buyers.alias("buyers"), amount.alias("amount")]
    parts = [
        base.groupBy(*DIMENSIONS).agg(F.sum("sales").alias("sales")).select(F.array(values).alias("seen"), *figures(F.col("sales"), no, no, none)),
        base.groupBy("order_id").agg(seen, F.max("amount").alias("amount")).select("seen", *figures(no, one, no, F.col("amount"))),
        base.where("user_id is not null").groupBy("user_id").agg(seen).select("seen", *figures(no, no, one, none)),
    ]

    subsets = [chosen for size in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, size)]
    value = lambda row, name, chosen: (row[name] if name in chosen else F.lit(None).cast(base.schema[name].dataType)).alias(name)
    group = lambda chosen: lambda row: F.struct(F.lit(",".join(chosen)).alias("grouped_by"), *[value(row, name, chosen) for name in DIMENSIONS])
    groups = F.flatten(F.array(*[F.array_distinct(F.transform("seen", group(chosen))) for chosen in subsets]))
    placed = union_all(parts).select("sales", "orders", "buyers", "amount", F.inline(groups))
    return placed.groupBy("grouped_by", *DIMENSIONS).agg(
        *[F.sum(name).alias(name) for name in ("sales", "orders", "buyers")], F.sum("amount").cast("decimal(28,2)").alias("amount")
    )


# Result statement in DuckDB SQL.
SALES_CUBE_SQL = f"""
WITH lines AS (
  SELECT s.dt, o.province_id, s.user_level, s.user_gender, s.order_id, s.user_id, o.total_amount AS total,
    CASE WHEN s.user_age < 20 THEN 'under_20' WHEN s.user_age > 30 THEN 'over_30' ELSE '20_to_30' END AS age_band
  FROM ({SALE_DETAIL_SQL}) s LEFT JOIN ({ORDER_TABLE_SQL}) o ON o.id = s.order_id
), groups AS (
  SELECT dt, province_id, user_level, user_gender, age_band, count(*) AS sales, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
    list_distinct(list({{'id': order_id, 'total': total}})) AS totals,
    concat_ws(',', {", ".join(f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in DIMENSIONS)}) AS grouped_by
  FROM lines GROUP BY CUBE (dt, province_id, user_level, user_gender, age_band)
)
SELECT grouped_by, dt, province_id, user_level, user_gender, age_band, sales, orders, buyers, list_sum(list_transform(totals, lambda x: x.total)) AS amount
FROM groups WHERE sales > 0
"""
