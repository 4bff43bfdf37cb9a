"""Field monitoring against Python's own JSON reader, over both samples."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shopstream.plans import catalog
from shopstream.sources import tables as T

from .conftest import data_root

TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
EPOCH = dt.date(1970, 1, 1)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_fields_match_plain_python(spark, sample):
    folder, seen = f"{data_root()}/{sample}", {}

    def add(source, values, ms):
        day = EPOCH + dt.timedelta(days=(ms + 28_800_000) // 86_400_000)
        for name, value in values.items():
            n, first, last = seen.get(key := (source, name, TYPES[type(value)]), (0, day, day))
            seen[key] = (n + 1, min(first, day), max(last, day))

    for name, source in ((T.STARTUP_LOG, "startup"), (T.EVENT_LOG, "event")):
        for row in T.read_table(spark, folder, name).selectExpr("topic_partition", "msg_offset", "unix_millis(arrival_ts) AS ms", "value").distinct().collect():
            try:
                record = json.loads(row.value)
            except ValueError:
                continue
            if isinstance(record, dict):
                add(source, record, row.ms)
    entries = {row.seq: row for row in T.read_table(spark, folder, T.CDC_ENTRY).where("db_name = 'shop' and entry_type = 'ROWDATA'").collect()}
    for row in entries.values():
        if row.table_name is not None and row.event_type in ("INSERT", "UPDATE"):
            for image in row.rows or []:
                add(f"shop.{row.table_name}", image, row.ts)
    found = {(r.source, r.field, r.type): (r.messages, r.first_day, r.last_day) for r in catalog.message_fields(spark, folder).collect()}
    assert found == seen
