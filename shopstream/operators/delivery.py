"""Delivery monitoring of the app-log topics: redeliveries and lateness.

Lateness sizes the watermarks of the streaming jobs: how long after its
event time a record can still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import DAY_MS, MINUTE_MS, SHOP_TZ, millis
from shopstream.operators import decode
from shopstream.operators.decode import DECODE_EVENT_SQL, DECODE_STARTUP_SQL
from shopstream.sources.topics import RECORD_KEY, delivered_once

# Lateness thresholds of the report.
LATE_SHORT_MS = 10 * MINUTE_MS
LATE_LONG_MS = DAY_MS


def with_lag(records: DataFrame, fields: list[str], topic: str, tz: str = SHOP_TZ) -> DataFrame:
    """Valid records, each delivered record once, with ``lag_ms``."""
    classified = decode.classify_records(records, fields, tz).withColumn("arrival_ms", millis("arrival_ts"))
    valid = decode.keep_where(classified, F.col("reason").isNull(), [*RECORD_KEY, "ts", "log_date", "arrival_ms"])
    once = delivered_once(valid)
    return once.select(F.lit(topic).alias("topic"), "log_date", (F.col("arrival_ms") - F.col("ts")).alias("lag_ms"))


def late_arrivals(lags: DataFrame) -> DataFrame:
    """Per topic and local day: records, late ones past 10 min and 1 day, max lag."""
    lag = F.col("lag_ms")
    return lags.groupBy("topic", "log_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > LATE_SHORT_MS).alias("late_10m"),
        F.count_if(lag > LATE_LONG_MS).alias("late_1d"),
        F.max(lag).alias("max_lag_ms"),
    )


# Result statements in DuckDB SQL.
REDELIVERED_RECORDS_SQL = """
SELECT 'startup' AS topic, topic_partition, msg_offset, count(*) AS copies FROM startup_log
GROUP BY topic_partition, msg_offset HAVING count(*) > 1
UNION ALL
SELECT 'event', topic_partition, msg_offset, count(*) FROM event_log
GROUP BY topic_partition, msg_offset HAVING count(*) > 1
"""
LATE_ARRIVALS_SQL = f"""
WITH lags AS (
  SELECT 'startup' AS topic, d.log_date, epoch_ms(r.arrival_ts) - d.ts AS lag_ms
  FROM ({DECODE_STARTUP_SQL}) d JOIN (SELECT DISTINCT topic_partition, msg_offset, arrival_ts FROM startup_log) r
  USING (topic_partition, msg_offset)
  UNION ALL
  SELECT 'event', d.log_date, epoch_ms(r.arrival_ts) - d.ts
  FROM ({DECODE_EVENT_SQL}) d JOIN (SELECT DISTINCT topic_partition, msg_offset, arrival_ts FROM event_log) r
  USING (topic_partition, msg_offset)
)
SELECT topic, log_date, count(*) AS records, count(*) FILTER (WHERE lag_ms > 600000) AS late_10m,
  count(*) FILTER (WHERE lag_ms > 86400000) AS late_1d, max(lag_ms) AS max_lag_ms
FROM lags GROUP BY topic, log_date
"""
