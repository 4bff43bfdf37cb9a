"""Rings of coupon abuse: devices and accounts connected by alerts, however indirectly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.search import materialize

# Devices sort before accounts, so a ring's smallest member is a device.
DEVICE, ACCOUNT = "0", "1"


def coupon_rings(alert_rows: DataFrame) -> DataFrame:
    """Every device and account of the alerting windows with its ring, named after the lowest device."""
    links = alert_rows.select(F.concat(F.lit(DEVICE), "mid").alias("a"), F.explode("uids").alias("uid")).select("a", F.concat(F.lit(ACCOUNT), "uid").alias("b"))
    members = ring_members(links).select(F.left("member", F.lit(1)).alias("kind"), F.expr("substring(member, 2)").alias("member"), F.expr("substring(ring, 2)").alias("ring_id"))
    sizes = members.groupBy("ring_id").agg(F.count_if(F.col("kind") == DEVICE).alias("devices"), F.count_if(F.col("kind") == ACCOUNT).alias("accounts"))
    kind = F.when(F.col("kind") == DEVICE, "device").otherwise("account").alias("kind")
    return members.join(sizes, "ring_id").select(kind, "member", "ring_id", "devices", "accounts")


def ring_members(links: DataFrame) -> DataFrame:
    """``member`` and ``ring``, the smallest member it is connected with, for links between texts ``a`` and ``b``.

    Each round points every member's larger neighbours at the smallest one, then
    its smaller neighbours, which halves long chains.  It ends when no link changes.
    A member's smallest neighbour is an aggregate combined before the shuffle, and
    joining it back lets a member with very many links be split over tasks.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "ring-links")
    before = None
    while (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        both = links.union(links.select("low", "high"))
        outward = _pointed(both, "low > high").where("high <> low").distinct()
        links, before = materialize(_pointed(outward, "true").where("high <> low").distinct(), "ring-links"), state
    return links.select(F.col("high").alias("member"), F.col("low").alias("ring")).union(links.select("low", "low").distinct())


def _pointed(links: DataFrame, which: str) -> DataFrame:
    """Links from the chosen neighbours of each member, and itself, to the smallest of them all."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    moved = links.join(smallest, "high").where(which).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest)
