"""Daily active devices: first start per device and day, and its reports.

The DAU table holds one row per ``(mid, log_date)``: that day's startup record
with the lowest ``ts`` (ties to the lowest uid, appid, ... , NULL first).  It
is an aggregate, so re-sent records, arrival order and batch boundaries do
not change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import SHOP_TZ, local_hour
from shopstream.operators.decode import DECODE_STARTUP_SQL, STARTUP_FIELDS
from shopstream.operators.keyed import first_per_key

DAU_KEY = ["mid", "log_date"]
# Tie-break order after ts: the remaining startup fields in wire order.
DAU_ORDER = ["ts"] + [f for f in STARTUP_FIELDS if f != "mid"]
# What makes one start of an account later than another.
START_ORDER = ["ts", "topic_partition", "msg_offset"]
DAU_COLUMNS = STARTUP_FIELDS + ["ts", "log_date", "log_hour"]

# Precision of the HyperLogLog sketches: 2^14 registers, about 0.8% error.
SKETCH_LG_K = 14


def dau_table(startup: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Earliest start of each device on each local day.

    ``startup`` holds decoded startup rows; copies need not be removed
    because the minimum ignores them.
    """
    rows = startup.select(*DAU_KEY, *DAU_ORDER)
    first = first_per_key(rows, DAU_KEY, DAU_ORDER)
    return first.select(*[F.col(c) for c in DAU_COLUMNS if c != "log_hour"], local_hour("ts", tz).alias("log_hour")).select(
        *DAU_COLUMNS
    )


def dau_daily(dau: DataFrame) -> DataFrame:
    """Active devices per local day."""
    return dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def dau_hourly(dau: DataFrame) -> DataFrame:
    """Devices per day by the hour of their first start; hours sum to the day."""
    return dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("devices"))


def seen_devices(startup: DataFrame) -> DataFrame:
    """Distinct ``(log_date, mid)`` pairs: the state that blocks recounting."""
    return startup.select("log_date", "mid").distinct()


def device_first_days(dau: DataFrame) -> DataFrame:
    """Each device's first local day."""
    return dau.groupBy("mid").agg(F.min("log_date").alias("log_date"))


def new_devices(dau: DataFrame) -> DataFrame:
    """Devices first seen on each day."""
    return device_first_days(dau).groupBy("log_date").agg(F.count(F.lit(1)).alias("new_devices"))


def device_retention(dau: DataFrame, offsets: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Per first-day cohort: its size and how many devices start again k days later.

    Each device's first day comes from a window over that device's own DAU
    rows (at most one per day), so the only shuffle is by device and no
    device can grow a group beyond the number of days.
    """
    first = F.min("log_date").over(Window.partitionBy("mid"))
    rows = dau.select("mid", "log_date", first.alias("first_day")).select(
        "first_day", F.datediff("log_date", "first_day").alias("offset")
    )
    counts = [F.count_if(F.col("offset") == 0).alias("cohort")] + [
        F.count_if(F.col("offset") == k).alias(f"day{k}") for k in offsets
    ]
    rates = [(F.col(f"day{k}") / F.col("cohort")).alias(f"day{k}_rate") for k in offsets]
    return rows.groupBy("first_day").agg(*counts).select("first_day", "cohort", *[f"day{k}" for k in offsets], *rates)


def unseen_device_days(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Device-days of a batch that the stored seen set does not hold yet.

    ``batch`` holds decoded rows, ``seen`` the stored ``(mid, log_date)``
    pairs.  Each new pair keeps its lowest ``ts`` of the batch.  The batch is
    aggregated before the anti-join, so both sides arrive hash-partitioned on
    the pair and the join adds no shuffle.
    """
    firsts = batch.groupBy(*DAU_KEY).agg(F.min("ts").alias("ts"))
    return firsts.join(seen.select(*DAU_KEY), DAU_KEY, "left_anti").select("mid", "log_date", "ts")


def dau_increment(startup: DataFrame, cutoff_ms: int) -> DataFrame:
    """Device-days that records arriving after ``cutoff_ms`` add to the stored DAU.

    ``startup`` holds decoded rows with their ``arrival_ms``; the stored set
    is what arrived at or before the cutoff.  When both sides come from one
    log, a single aggregate per device-day answers it: whether any record
    was stored, and the lowest ``ts`` among the later ones.  That decodes
    the log once and shuffles it once; ``unseen_device_days`` is the
    anti-join for a seen set kept as its own table.
    """
    late = F.col("arrival_ms") > F.lit(cutoff_ms)
    per_day = startup.groupBy(*DAU_KEY).agg(
        F.coalesce(F.bool_or(~late), F.lit(False)).alias("stored"),
        F.min(F.when(late, F.col("ts"))).alias("ts"),
    )
    return per_day.where(~F.col("stored") & F.col("ts").isNotNull()).select("mid", "log_date", "ts")


def dau_daily_approx(startup: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct devices per day from a mergeable HyperLogLog sketch.

    The state per day is a fixed-size sketch; partial sketches are merged
    map-side, so the shuffle carries one small sketch per task and day.
    """
    sketch = F.hll_sketch_agg(F.col("mid"), lg_k)
    return startup.groupBy("log_date").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("dau_estimate"))


# Result statements in DuckDB SQL, composed over the decoded startup rows.
DAU_TABLE_SQL = f"""
SELECT mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY mid, log_date
    ORDER BY ts, uid NULLS FIRST, appid NULLS FIRST, area NULLS FIRST, os NULLS FIRST,
             ch NULLS FIRST, type NULLS FIRST, vs NULLS FIRST) AS rn
  FROM ({DECODE_STARTUP_SQL})
) WHERE rn = 1
"""
START_DOCUMENT_SQL = f"""
WITH s AS (SELECT topic_partition, msg_offset, uid AS doc_id, mid, ch, vs, ts, log_date FROM ({DECODE_STARTUP_SQL}))
SELECT * FROM s WHERE doc_id IS NULL
UNION ALL
(SELECT DISTINCT ON (doc_id) * FROM s WHERE doc_id IS NOT NULL ORDER BY doc_id, ts DESC, topic_partition DESC, msg_offset DESC)
"""
DAU_DAILY_SQL = f"SELECT log_date, count(*) AS dau FROM ({DAU_TABLE_SQL}) GROUP BY log_date"
DAU_HOURLY_SQL = f"SELECT log_date, log_hour, count(*) AS devices FROM ({DAU_TABLE_SQL}) GROUP BY log_date, log_hour"
SEEN_DEVICES_SQL = f"SELECT DISTINCT log_date, mid FROM ({DECODE_STARTUP_SQL})"
NEW_DEVICES_SQL = f"""
SELECT first_day AS log_date, count(*) AS new_devices
FROM (SELECT mid, min(log_date) AS first_day FROM ({DAU_TABLE_SQL}) GROUP BY mid) GROUP BY first_day
"""
# Stored set: arrivals up to 2026-03-08 00:00:00 UTC.
DAU_INCREMENT_SQL = f"""
WITH d AS (
  SELECT s.mid, s.log_date, s.ts, epoch_ms(r.arrival_ts) AS arrival_ms
  FROM ({DECODE_STARTUP_SQL}) s
  JOIN (SELECT DISTINCT topic_partition, msg_offset, arrival_ts FROM startup_log) r
  USING (topic_partition, msg_offset)
), stored AS (SELECT DISTINCT mid, log_date FROM d WHERE arrival_ms <= 1772928000000)
SELECT mid, log_date, min(ts) AS ts FROM d
WHERE arrival_ms > 1772928000000
  AND NOT EXISTS (SELECT 1 FROM stored t WHERE t.mid = d.mid AND t.log_date = d.log_date)
GROUP BY mid, log_date
"""
DEVICE_RETENTION_SQL = f"""
WITH d AS (SELECT mid, log_date, min(log_date) OVER (PARTITION BY mid) AS first_day FROM ({DAU_TABLE_SQL}))
SELECT first_day, count(*) FILTER (WHERE log_date = first_day) AS cohort,
  count(*) FILTER (WHERE log_date = first_day + 1) AS day1, count(*) FILTER (WHERE log_date = first_day + 7) AS day7,
  count(*) FILTER (WHERE log_date = first_day + 1) / count(*) FILTER (WHERE log_date = first_day) AS day1_rate,
  count(*) FILTER (WHERE log_date = first_day + 7) / count(*) FILTER (WHERE log_date = first_day) AS day7_rate
FROM d GROUP BY first_day
"""
