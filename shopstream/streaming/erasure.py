"""Erase deleted users from the tables that the streaming jobs keep.

Each table first stores the list of deleted users with the rows that hold them,
then is rewritten in one step.  An erasure that was cut off is finished by
running it again: tables already done don't change, and the counts stay in the lists.
From the list on, micro-batches clear the same users themselves, so messages
delivered or replayed later bring nothing back.  A micro-batch that was being
written at that moment is cleared by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import erasure
from shopstream.operators.search import materialize
from shopstream.sources.cdc import union_all
from shopstream.streaming import jobs
from shopstream.streaming.keyed_table import KeyedTable


def stored_tables(dau_dir: str, gmv_dir: str, sales_dir: str, alerts_dir: str, users_dir: str) -> dict[str, KeyedTable]:
    """The tables that name users, by job.  Users come last: sale rows still need their profiles."""
    return {
        "dau_job": jobs.dau_table(dau_dir),
        "gmv_job": jobs.order_table(gmv_dir),
        "sale_detail_job": jobs.sale_table(sales_dir),
        "coupon_alert_job": jobs.window_table(alerts_dir),
        "user_dimension_job": jobs.user_table(users_dir),
    }


def erase_users(spark: SparkSession, entries: DataFrame, dau_dir: str, gmv_dir: str, sales_dir: str, alerts_dir: str, users_dir: str) -> DataFrame:
    """Erase every user whose last change in the feed is a deletion; the jobs may run on.

    Returns how many rows of each table held each user.  The files before the
    erasure stay for readers that started earlier; delete the folders that
    ``KeyedTable.replaced_folders`` names to be rid of them.  The actions and
    messages that jobs keep to match late ones are not covered.
    """
    tables = stored_tables(dau_dir, gmv_dir, sales_dir, alerts_dir, users_dir)
    deleted = materialize(erasure.deleted_users(entries), "deleted-users")
    holders = {
        "dau_job": jobs.read_dau(spark, dau_dir).select(F.col("uid").alias("user_id")),
        "gmv_job": jobs.read_orders(spark, gmv_dir).select("user_id"),
        "sale_detail_job": tables["sale_detail_job"].read(spark).select("user_id"),
        "coupon_alert_job": jobs.read_coupon_alerts(spark, alerts_dir).select(F.explode("uids").alias("user_id")),
        "user_dimension_job": jobs.read_users(spark, users_dir).select(F.col("id").alias("user_id")),
    }
    for name, table in tables.items():
        table.list_erased(spark, _counted(deleted, holders[name], table.erased(spark)))
    for name, table in tables.items():
        users = table.erased(spark)
        profiles = lambda rows: erasure.with_kept_profile(rows, tables["user_dimension_job"].read_versions(spark), users)
        table.compact(spark, before_erasing=profiles if name == "sale_detail_job" else None)
    return union_all([
        table.erased(spark).where("rows > 0").select("user_id", F.lit(name).alias("table_name"), "rows") for name, table in tables.items()
    ])


def _counted(deleted: DataFrame, holders: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Deleted users with the rows that hold them, or held them before an earlier erasure."""
    found = holders.join(deleted, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    if earlier is not None:
        found = found.unionByName(earlier.select("user_id", "rows")).groupBy("user_id").agg(F.max("rows").alias("rows"))
    return deleted.join(found, "user_id", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
