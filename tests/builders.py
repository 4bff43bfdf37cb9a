"""Small landed tables built in tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = "topic_partition INT, msg_offset BIGINT, arrival_ts TIMESTAMP, value STRING"
CDC_SCHEMA = (
    "seq BIGINT, ts BIGINT, db_name STRING, table_name STRING, entry_type STRING, event_type STRING, "
    "rows ARRAY<MAP<STRING,STRING>>, before_rows ARRAY<MAP<STRING,STRING>>"
)
REQUEST_SCHEMA = "request_id BIGINT, request_ts TIMESTAMP, dt STRING, keyword STRING, startpage INT, size INT"


def topic(spark: SparkSession, messages: list[dict | str], arrival_ms: list[int] | None = None) -> DataFrame:
    """Topic records with offsets in order; dicts are sent as JSON."""
    rows = []
    for i, m in enumerate(messages):
        value = m if isinstance(m, str) else json.dumps(m)
        ms = arrival_ms[i] if arrival_ms else 1_655_000_000_000 + i
        rows.append((0, i, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc), value))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def entry(seq: int, ts: int, table: str | None, entry_type: str, event: str | None, rows: list[dict] | None, db: str = "shop"):
    return (seq, ts, db, table, entry_type, event, rows, None)


def feed(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    return spark.createDataFrame(entries, CDC_SCHEMA)


def order_row(oid: str, create_time: str | None, amount: str | None, user_id: str | None = "u1", province: str = "1", status: str = "1001") -> dict:
    return {
        "id": oid, "province_id": province, "order_status": status, "user_id": user_id,
        "total_amount": amount, "create_time": create_time, "consignee": "made-up name",
    }


def line_row(lid: str, oid: str, name: str = "red widget", price: str | None = "9.90") -> dict:
    return {"id": lid, "order_id": oid, "sku_name": name, "sku_id": "s" + lid, "order_price": price, "sku_num": "1"}


def user_row(uid: str, birthday: str | None, gender: str | None, level: str = "1") -> dict:
    return {"id": uid, "login_name": "made-up", "user_level": level, "birthday": birthday, "gender": gender}
