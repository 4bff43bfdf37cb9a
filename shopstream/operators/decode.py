"""Decoding of app-log records into typed rows, with a rejects side.

A record is valid when its value is a JSON object whose ``mid`` is a
non-empty string and whose ``ts`` is a JSON integer.  Every record is either
decoded or rejected with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import json as J
from shopstream.functions.time import SHOP_TZ, has_date, local_date, local_hour
from shopstream.sources.topics import RECORD_KEY, delivered_once

# Fields of a startup message, in wire order.
STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
# Fields of an app action message, in wire order.
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]
# Those of them that tell who did what with which item.
ACTION_FIELDS = ["mid", "uid", "evid", "itemid"]

# Reject reasons, in the order they are tested.
BAD_JSON = "bad_json"
NO_MID = "no_mid"
NO_TS = "no_ts"


def classify_records(records: DataFrame, fields: list[str], tz: str = SHOP_TZ) -> DataFrame:
    """Parse each record once and attach its fields and its reject reason.

    The result keeps the record key, ``arrival_ts`` and ``value``; ``reason``
    is NULL for valid records.  A ``ts`` beyond what DATE can hold, some
    five million years away, counts as missing.  The JSON text is
    parsed a single time per row, and each field is looked up once: the reason
    is told from columns.
    """
    v = F.col("_v")
    enclosed = records.select(*RECORD_KEY, "arrival_ts", "value", J.parse_enclosed(F.col("value")).alias("_e"))
    parsed = enclosed.select(*RECORD_KEY, "arrival_ts", "value", J.whole_object(F.col("_e")).alias("_v"))
    found = parsed.select(
        *RECORD_KEY,
        "arrival_ts",
        "value",
        v.isNull().alias("_bad_json"),
        J.string_field(v, "mid").alias("_mid"),
        J.field_type(v, "mid").alias("_mid_type"),
        F.try_variant_get(v, "$.ts", "bigint").alias("_ts"),
        J.field_type(v, "ts").alias("_ts_type"),
        *[J.string_field(v, f).alias(f) for f in fields],
    )
    ts = F.col("_ts")
    has_mid = (F.col("_mid_type") == "STRING") & (F.col("_mid") != "")
    reason = (
        F.when(F.col("_bad_json"), F.lit(BAD_JSON))
        .when(~F.coalesce(has_mid, F.lit(False)), F.lit(NO_MID))
        .when(~F.coalesce(F.col("_ts_type").isin(*J.INTEGER_TYPES) & has_date(ts), F.lit(False)), F.lit(NO_TS))
    )
    dated = found.select(*RECORD_KEY, "arrival_ts", "value", reason.alias("reason"), *fields, F.when(has_date(ts), ts).alias("ts"))
    return dated.select("*", local_date("ts", tz).alias("log_date"), local_hour("ts", tz).alias("log_hour"))


def keep_where(df: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """Rows meeting ``condition`` projected to ``columns``, as a generator.

    A plain filter would be pushed below the projection that parses the
    JSON, and Catalyst would then inline the parse into the filter and the
    projection, parsing each record several times.  Emitting a zero-or-one
    element array through ``inline`` keeps the condition above the parse,
    so every record is parsed exactly once.
    """
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def decoded(classified: DataFrame, fields: list[str]) -> DataFrame:
    """Valid records as typed rows: key, fields, ts, log_date, log_hour."""
    return keep_where(classified, F.col("reason").isNull(), [*RECORD_KEY, *fields, "ts", "log_date", "log_hour"])


def app_actions(records: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Who did what when: valid action records as ``ACTION_FIELDS`` and ``ts`` with their key, copies included."""
    return keep_where(classify_records(records, ACTION_FIELDS, tz), F.col("reason").isNull(), [*RECORD_KEY, *ACTION_FIELDS, "ts"])


def told_records(records: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """All records as actions, copies included; undecodable ones have a ``reason`` and keep their ``value``."""
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return classify_records(records, ACTION_FIELDS, tz).select(*RECORD_KEY, *ACTION_FIELDS, "ts", "reason", value)


def rejected(classified: DataFrame, topic: str) -> DataFrame:
    """Invalid records with their reason and the raw value."""
    cols = [F.lit(topic).alias("topic"), *RECORD_KEY, "reason", "value"]
    return keep_where(classified, F.col("reason").isNotNull(), cols)


def decode_startup(records: DataFrame, tz: str = SHOP_TZ, once: bool = True) -> DataFrame:
    """Startup messages as typed rows, each delivered record once."""
    rows = decoded(classify_records(records, STARTUP_FIELDS, tz), STARTUP_FIELDS)
    return delivered_once(rows) if once else rows


def decode_event(records: DataFrame, tz: str = SHOP_TZ, once: bool = True) -> DataFrame:
    """App action messages as typed rows, each delivered record once."""
    rows = decoded(classify_records(records, EVENT_FIELDS, tz), EVENT_FIELDS)
    return delivered_once(rows) if once else rows


def message_rejects(startup: DataFrame, events: DataFrame) -> DataFrame:
    """Undecodable startup and event records, each delivered record once.

    Only the JSON checks are evaluated here: field extraction is pruned.
    """
    parts = [
        rejected(classify_records(startup, STARTUP_FIELDS), "startup"),
        rejected(classify_records(events, EVENT_FIELDS), "event"),
    ]
    return parts[0].unionByName(parts[1]).distinct()


# Result statement in DuckDB SQL for the app-log decoders; {table} is the landed topic.
DECODE_APP_SQL = """
WITH raw AS (
  SELECT DISTINCT topic_partition, msg_offset, arrival_ts, value FROM {table}
), typed AS (
  SELECT *,
    CASE WHEN json_valid(value) THEN json_type(value) END AS top_type,
    CASE WHEN json_valid(value) THEN json_type(value, '$.mid') END AS mid_type,
    CASE WHEN json_valid(value) THEN json_type(value, '$.ts') END AS ts_type
  FROM raw
), classified AS (
  SELECT *,
    CASE
      WHEN top_type IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
      WHEN mid_type IS DISTINCT FROM 'VARCHAR' OR json_extract_string(value, '$.mid') = '' THEN 'no_mid'
      WHEN ts_type NOT IN ('UBIGINT', 'BIGINT') OR ts_type IS NULL THEN 'no_ts'
    END AS reason
  FROM typed
)
SELECT topic_partition, msg_offset, arrival_ts, value, reason,
  {fields},
  CASE WHEN reason IS NULL THEN CAST(json_extract(value, '$.ts') AS BIGINT) END AS ts
FROM classified
"""


def decode_app_sql(table: str, fields: list[str]) -> str:
    cols = ",\n  ".join(
        f"CASE WHEN top_type = 'OBJECT' THEN json_extract_string(value, '$.{f}') END AS {f}" for f in fields
    )
    return DECODE_APP_SQL.format(table=table, fields=cols)


def _local_sql(ts: str) -> str:
    return (
        f"DATE '1970-01-01' + CAST(floor(({ts} + 28800000) / 86400000) AS INTEGER) AS log_date, "
        f"lpad(CAST((({ts} + 28800000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS log_hour"
    )


DECODE_STARTUP_SQL = (
    "SELECT topic_partition, msg_offset, "
    + ", ".join(STARTUP_FIELDS)
    + ", ts, "
    + _local_sql("ts")
    + " FROM ("
    + decode_app_sql("startup_log", STARTUP_FIELDS)
    + ") WHERE reason IS NULL"
)

DECODE_EVENT_SQL = (
    "SELECT topic_partition, msg_offset, "
    + ", ".join(EVENT_FIELDS)
    + ", ts, "
    + _local_sql("ts")
    + " FROM ("
    + decode_app_sql("event_log", EVENT_FIELDS)
    + ") WHERE reason IS NULL"
)

MESSAGE_REJECTS_SQL = (
    "SELECT 'startup' AS topic, topic_partition, msg_offset, reason, value FROM ("
    + decode_app_sql("startup_log", STARTUP_FIELDS)
    + ") WHERE reason IS NOT NULL UNION ALL "
    + "SELECT 'event' AS topic, topic_partition, msg_offset, reason, value FROM ("
    + decode_app_sql("event_log", EVENT_FIELDS)
    + ") WHERE reason IS NOT NULL"
)
