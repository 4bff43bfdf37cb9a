"""App-log topics as landed: one row per delivered record.

A record is named by ``(topic_partition, msg_offset)``.  At-least-once
delivery can land the same record twice; the copies are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ["topic_partition", "msg_offset"]

# Topic names used in monitoring outputs.
STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"


def delivered_once(records: DataFrame) -> DataFrame:
    """One row per delivered record.

    Copies of a record are identical rows, so whole-row ``distinct`` removes
    them.  Unlike ``dropDuplicates`` on the key, which keeps ``first`` of every
    other column and so needs a sort-based aggregate for text columns, it
    runs as a hash aggregate combined map-side.  Rows hash on the record id
    among other columns, so a hot device does not skew the shuffle.
    """
    return records.distinct()


def redelivered(records: DataFrame, topic: str) -> DataFrame:
    """Records delivered more than once, with their number of copies.

    Only the two key columns are read; the count is combined map-side.
    """
    return (
        records.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(topic).alias("topic"), *RECORD_KEY, "copies")
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka source rows in the landed-topic shape.

    Kafka gives ``partition, offset, timestamp, value`` (binary); the jobs
    read ``topic_partition, msg_offset, arrival_ts, value`` (text), which is
    also how landed topics are stored, so every job runs on either.
    """
    return records.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_stream(spark, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A topic read as a stream from Kafka, in the landed-topic shape.

    Needs the Spark Kafka connector on the classpath.  Offsets live in the
    query's checkpoint, so a restart resumes where it stopped.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return from_kafka(raw)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Routed messages as Kafka sink rows: ``topic`` and ``value``."""
    return messages.select(F.col("topic"), F.col("value"))


# Result statement in DuckDB SQL: both topics' records, each once.
TOPIC_ARCHIVE_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{topic}' AS topic, topic_partition, msg_offset, arrival_ts, value, CAST(epoch_ms(epoch_ms(arrival_ts) + 28800000) AS DATE) AS arrival_date FROM {table}"
    for topic, table in ((STARTUP_TOPIC, "startup_log"), (EVENT_TOPIC, "event_log"))
)
