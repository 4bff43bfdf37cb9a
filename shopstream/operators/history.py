"""Every version of each database row, from the change feed.

A change writes a version of the row that its after-image names, ends the row
that its before-image names, or both when an UPDATE changes the id.  Changes
apply in feed order, so versions do not depend on when entries arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.sources.cdc import row_entries

WRITES = ("INSERT", "UPDATE")
DELETE = "DELETE"

NO_TABLE = "no_table"
NO_EVENT = "no_event"
NO_ID = "no_id"


def row_changes(entries: DataFrame) -> DataFrame:
    """One row per changed row of the shop database, with both images and the reason if it is unusable.

    Schema changes and other events without rows of their own are left out.
    """
    count = F.coalesce(F.greatest(F.size("rows"), F.size("before_rows")), F.lit(0))
    places = F.when(count > 0, F.sequence(F.lit(1), count))
    images = {"image": F.get("rows", F.col("pos") - 1), "before_id": F.get("before_rows", F.col("pos") - 1)["id"]}
    changes = row_entries(entries).select("seq", "ts", "table_name", "event_type", "rows", "before_rows", F.explode(places).alias("pos"))
    changes = changes.select("seq", "pos", "ts", "table_name", "event_type", *[column.alias(name) for name, column in images.items()])
    event = F.col("event_type")
    missing = lambda value: F.coalesce(value, F.lit("")) == ""
    named = F.when(event == DELETE, F.col("before_id")).otherwise(F.col("image")["id"])
    reason = F.when(missing(F.col("table_name")), NO_TABLE).when(missing(event), NO_EVENT).when(missing(named), NO_ID)
    return changes.where(missing(event) | event.isin(*WRITES, DELETE)).withColumn("reason", reason)


def written_and_ended(changes: DataFrame) -> DataFrame:
    """What usable changes do: ``image`` is the version written under ``id``, or null where the row ends."""
    writes, before = F.col("event_type").isin(*WRITES), F.col("before_id")
    entry = lambda condition, id_, image: F.when(condition, F.struct(id_.alias("id"), image.alias("image")))
    ends = (~writes) | ((F.col("event_type") == "UPDATE") & (before != "") & (before != F.col("image")["id"]))
    done = F.array_compact(F.array(entry(writes, F.col("image")["id"], F.col("image")), entry(ends, before, F.lit(None).cast("map<string,string>"))))
    return changes.where("reason is null").select("seq", "pos", "ts", "table_name", F.inline(done))


def versions(done: DataFrame) -> DataFrame:
    """One row per version written, valid from its own change to the next change of the same row."""
    order = Window.partitionBy("table_name", "id").orderBy("seq", "pos")
    return done.withColumn("to_ts", F.lead("ts").over(order)).where("image is not null").select(
        "seq", "pos", "table_name", "id", "image", F.col("ts").alias("from_ts"), "to_ts"
    )


def as_of(history: DataFrame, ts_ms: int | Column) -> DataFrame:
    """The rows of the database as they stood at an instant."""
    at = F.lit(ts_ms) if isinstance(ts_ms, int) else ts_ms
    return history.where((F.col("from_ts") <= at) & (F.col("to_ts").isNull() | (F.col("to_ts") > at)))


# Result statement in DuckDB SQL.
SHOP_HISTORY_SQL = """
WITH entries AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy_no FROM cdc_entry WHERE db_name = 'shop' AND entry_type = 'ROWDATA')
  WHERE copy_no = 1 AND coalesce(table_name, '') <> '' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
), changed AS (
  SELECT seq, ts, table_name, event_type, CAST(pos AS INTEGER) AS pos, rows[pos] AS image, before_rows[pos]['id'] AS before_id
  FROM (SELECT *, unnest(range(1, greatest(coalesce(len(rows), 0), coalesce(len(before_rows), 0)) + 1)) AS pos FROM entries)
), done AS (
  SELECT seq, pos, ts, table_name, image['id'] AS id, image FROM changed WHERE event_type <> 'DELETE' AND coalesce(image['id'], '') <> ''
  UNION ALL
  SELECT seq, pos, ts, table_name, before_id, NULL FROM changed
  WHERE coalesce(before_id, '') <> '' AND (event_type = 'DELETE' OR event_type = 'UPDATE' AND coalesce(image['id'], '') <> '' AND image['id'] <> before_id)
)
SELECT seq, pos, table_name, id, image, ts AS from_ts, to_ts
FROM (SELECT *, lead(ts) OVER (PARTITION BY table_name, id ORDER BY seq, pos) AS to_ts FROM done) WHERE image IS NOT NULL
"""
