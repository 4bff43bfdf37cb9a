"""Structured Streaming jobs of the shop.

Every job reads a landed table as a stream, or any streaming DataFrame in that
table's shape, reuses the batch operators for
its transformations, and writes through a checkpointed sink, so a restart
resumes where it stopped and a replayed micro-batch rewrites only its own
output.  ``trigger`` is ``{"processingTime": "3 seconds"}`` for live runs and
``{"availableNow": True}`` to catch up and stop.

Layout under a job's output folder: ``_checkpoints/<query>`` for stream
state and offsets, and one folder per stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shopstream.functions.time import HOUR_MS, SHOP_TZ, local_date, millis
from shopstream.operators import activity, alerts, changes, decode, erasure, history, sales, sessions
from shopstream.operators.changes import ORDER_FIELDS, USER_FIELDS
from shopstream.operators.decode import STARTUP_FIELDS
from shopstream.sources import cdc
from shopstream.sources import tables as T
from shopstream.sources.topics import EVENT_TOPIC, RECORD_KEY, STARTUP_TOPIC
from shopstream.streaming.keyed_table import BATCH_COLUMN, KeyedTable

LIVE = {"processingTime": "3 seconds"}
CATCH_UP = {"availableNow": True}

# Rows shown per micro-batch in the operators' preview.
PREVIEW_ROWS = 10

_S = StringType()


def _fields(names: list[str], t=_S) -> list[StructField]:
    return [StructField(n, t) for n in names]


DAU_SCHEMA = StructType(
    _fields(STARTUP_FIELDS) + [StructField("ts", LongType()), StructField("log_date", DateType()), StructField("log_hour", _S)]
)
ORDER_SCHEMA = StructType(
    [StructField("seq", LongType()), StructField("pos", IntegerType())]
    + [StructField(f, DecimalType(18, 2) if f == "total_amount" else _S) for f in ORDER_FIELDS]
    + [StructField("create_date", DateType()), StructField("create_hour", _S)]
)
USER_SCHEMA = StructType(
    [StructField("seq", LongType()), StructField("pos", IntegerType()), StructField("ts", LongType())] + _fields(USER_FIELDS)
)
_POSITIONS = [StructField(c, t) for side in ("line", "order") for c, t in ((f"{side}_seq", LongType()), (f"{side}_pos", IntegerType()))]
SALE_SCHEMA = StructType(
    _fields(["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id"])
    + [StructField("sku_price", DecimalType(18, 2)), StructField("sku_name", _S), StructField("dt", DateType())]
    + [StructField("emit_seq", LongType()), StructField("emit_pos", IntegerType()), *_POSITIONS]
    # The profile at the sale, once the buyer is erased from the user table.
    + [StructField("buyer", StructType([StructField("user_gender", _S), StructField("user_age", IntegerType()), StructField("user_level", _S)]))]
)
START_DOCUMENT_SCHEMA = StructType(
    [StructField("topic_partition", IntegerType()), StructField("msg_offset", LongType())]
    + _fields(["doc_id", "mid", "ch", "vs"])
    + [StructField("ts", LongType()), StructField("log_date", DateType())]
)
# Hours since the epoch by which stored messages are partitioned, so that a batch reads only those near its own times.
_HOUR = StructField("epoch_hour", LongType())
_MESSAGE = [StructField("seq", LongType()), StructField("pos", IntegerType()), StructField("ts", LongType())]
LINE_MESSAGE_SCHEMA = StructType(_MESSAGE + _fields(["id", "order_id", "sku_id", "sku_name", "order_price"]) + [_HOUR])
ORDER_MESSAGE_SCHEMA = StructType(
    _MESSAGE + _fields(["id", "order_status", "create_time", "user_id"]) + [StructField("create_date", DateType()), _HOUR]
)
ACTION_SCHEMA = StructType(
    [StructField("topic_partition", IntegerType()), StructField("msg_offset", LongType())]
    + _fields(["mid", "uid", "evid", "itemid"])
    + [StructField("ts", LongType()), _HOUR]
)
# Undecodable records are written along with the actions, in a partition without an hour.
RECORD_SCHEMA = StructType(ACTION_SCHEMA.fields + _fields(["reason", "value"]))
CLAIMED_SCHEMA = StructType([StructField("mid", _S), StructField("window_start", LongType())])
WINDOW_SCHEMA = StructType(
    [
        StructField("mid", _S),
        StructField("window_start", LongType()),
        StructField("window_end", LongType()),
        StructField("n_events", LongType()),
        StructField("uids", ArrayType(_S)),
        StructField("item_ids", ArrayType(_S)),
        StructField("browsed", BooleanType()),
        StructField("events", ArrayType(_S)),
    ]
)
SLOT_SCHEMA = StructType(
    [StructField("mid", _S)]
    + _fields(["slot", "first_ts", "last_ts", "actions"], LongType())
    + _fields(["accounts", "items"], ArrayType(_S))
    + [StructField("carted", BooleanType())]
)
ROW_CHANGE_SCHEMA = StructType(_MESSAGE + _fields(["table_name", "id"]) + [StructField("image", MapType(_S, _S))])
ROW_REJECT_SCHEMA = StructType(_MESSAGE + _fields(["table_name", "event_type", "before_id", "reason"]) + [StructField("image", MapType(_S, _S))])
CHANGE_REJECT_SCHEMA = StructType(
    [StructField("seq", LongType()), StructField("pos", IntegerType()), StructField("topic", _S), StructField("reason", _S)]
    + [StructField("image", MapType(_S, _S))]
)
ARCHIVE_SCHEMA = StructType(
    [StructField("topic", _S), StructField("topic_partition", IntegerType()), StructField("msg_offset", LongType())]
    + [StructField("arrival_ts", TimestampType()), StructField("value", _S), StructField("arrival_date", DateType())]
)
ROUTED_SCHEMA = StructType(
    [StructField("topic", _S), StructField("seq", LongType()), StructField("pos", IntegerType()), StructField("ts", LongType()), StructField("value", _S)]
)
PREVIEW_SCHEMA = StructType([StructField("stream", _S), StructField("position", IntegerType()), StructField("row", _S)])


# ---- tables ---------------------------------------------------------------------


def dau_table(out_dir: str) -> KeyedTable:
    """Earliest start per device and local day, partitioned by day."""
    return KeyedTable(f"{out_dir}/dau", DAU_SCHEMA, activity.DAU_KEY, activity.DAU_ORDER, "first", ["log_date"], erase=erasure.clear_columns("uid"))


def order_table(out_dir: str) -> KeyedTable:
    """Orders by id, latest feed position wins, partitioned by creation day."""
    clear = erasure.clear_columns("user_id", *erasure.ORDER_PERSONAL)
    return KeyedTable(f"{out_dir}/orders", ORDER_SCHEMA, ["id"], ["seq", "pos"], "last", ["create_date"], erase=clear)


def order_rejects_table(out_dir: str) -> KeyedTable:
    """Routed messages that failed decoding, by feed position."""
    return KeyedTable(f"{out_dir}/order_rejects", CHANGE_REJECT_SCHEMA, ["seq", "pos"], [], "last")


def user_table(out_dir: str) -> KeyedTable:
    """Every user version; the table view keeps the latest per id."""
    return KeyedTable(f"{out_dir}/users", USER_SCHEMA, ["id"], ["seq", "pos"], "last", keep_versions=True, erase=erasure.drop_versions)


def sale_table(out_dir: str) -> KeyedTable:
    """One sale row per order line, partitioned by order day; among copies one with a kept profile wins."""
    version = ["line_seq", "line_pos", "order_seq", "order_pos", "buyer"]
    return KeyedTable(f"{out_dir}/sale_detail", SALE_SCHEMA, ["order_detail_id"], version, "last", ["dt"], erase=erasure.clear_columns("user_id"))


def action_table(out_dir: str) -> KeyedTable:
    """Decoded app actions by hour; redelivered ones are identical copies."""
    return KeyedTable(f"{out_dir}/actions", ACTION_SCHEMA, RECORD_KEY, [], "last", ["epoch_hour"], only="epoch_hour IS NOT NULL")


def record_table(out_dir: str) -> KeyedTable:
    """The files of the action table with the undecodable records in them."""
    return KeyedTable(f"{out_dir}/actions", RECORD_SCHEMA, RECORD_KEY, [], "last", ["epoch_hour"])


def line_message_table(out_dir: str) -> KeyedTable:
    """Order-line messages by hour of commit."""
    return KeyedTable(f"{out_dir}/line_messages", LINE_MESSAGE_SCHEMA, ["seq", "pos"], [], "last", ["epoch_hour"])


def order_message_table(out_dir: str) -> KeyedTable:
    """Order messages by hour of commit."""
    return KeyedTable(f"{out_dir}/order_messages", ORDER_MESSAGE_SCHEMA, ["seq", "pos"], [], "last", ["epoch_hour"])


def start_document_table(out_dir: str) -> KeyedTable:
    """Latest app start per account, and every guest start."""
    return KeyedTable(f"{out_dir}/start_documents", START_DOCUMENT_SCHEMA, ["doc_id"], activity.START_ORDER, append_unkeyed=True)


def window_table(out_dir: str) -> KeyedTable:
    """Current summary of each window that alerts or did; later batches replace it."""
    return KeyedTable(f"{out_dir}/windows", WINDOW_SCHEMA, alerts.WINDOW_KEY, [], "last", erase=erasure.clear_members(alerts.WINDOW_KEY, "uids"))


def claimed_table(out_dir: str) -> KeyedTable:
    """The windows that each micro-batch looks at again."""
    return KeyedTable(f"{out_dir}/claimed", CLAIMED_SCHEMA, ["mid", "window_start"], [], "last")


def archive_table(out_dir: str) -> KeyedTable:
    """Raw app-log records by topic and day of arrival; redelivered ones are identical copies."""
    return KeyedTable(f"{out_dir}/archive", ARCHIVE_SCHEMA, ["topic", *RECORD_KEY], [], "last", ["topic", "arrival_date"])


def slot_table(out_dir: str) -> KeyedTable:
    """Current sums of each device's slots; later batches replace them."""
    return KeyedTable(f"{out_dir}/session_slots", SLOT_SCHEMA, sessions.SLOT_KEY, [], "last")


def row_change_table(out_dir: str) -> KeyedTable:
    """Every version written and every end of a database row."""
    return KeyedTable(f"{out_dir}/changes", ROW_CHANGE_SCHEMA, ["seq", "pos", "id"], [], "last")


def current_row_table(out_dir: str) -> KeyedTable:
    """The last change of every database row; rows that ended have no image."""
    return KeyedTable(f"{out_dir}/current", ROW_CHANGE_SCHEMA, ["table_name", "id"], ["seq", "pos"], "last")


def row_reject_table(out_dir: str) -> KeyedTable:
    """Changes that name no table, event or row."""
    return KeyedTable(f"{out_dir}/rejects", ROW_REJECT_SCHEMA, ["seq", "pos"], [], "last")


def preview_table(out_dir: str, stream: str) -> KeyedTable:
    """First rows of each micro-batch of a stream."""
    return KeyedTable(f"{out_dir}/preview_{stream}", PREVIEW_SCHEMA, ["position"], [], "last")


def _cached(write):
    """Wrap a micro-batch writer that reads its batch more than once.

    Every action on an uncached batch re-runs its plan, stateful operators
    included, so such writers cache the batch for the duration of the write.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def _start(df: DataFrame, out_dir: str, name: str, trigger: dict, **kw) -> StreamingQuery:
    """Start one query with its own checkpoint folder."""
    writer = df.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").trigger(**trigger)
    if "foreach_batch" in kw:
        return writer.outputMode(kw.get("mode", "append")).foreachBatch(kw["foreach_batch"]).start()
    writer = writer.format("parquet").option("path", kw["path"])
    if kw.get("partition_by"):
        writer = writer.partitionBy(*kw["partition_by"])
    return writer.start()


def _write_preview(rows: DataFrame, batch_id: int, out_dir: str, stream: str, n: int = PREVIEW_ROWS) -> None:
    """Keep the first ``n`` rows of a micro-batch, as JSON, for operators."""
    first = rows.limit(n).select(F.to_json(F.struct(*rows.columns)).alias("row"))
    numbered = first.select(F.lit(stream).alias("stream"), F.monotonically_increasing_id().alias("_i"), "row")
    table = preview_table(out_dir, stream)
    ranked = numbered.select("stream", F.row_number().over(Window.orderBy("_i")).cast("int").alias("position"), "row")
    table.write_batch(ranked, batch_id)


# ---- app logs -------------------------------------------------------------------


def start_dau_job(
    spark: SparkSession, source: str | DataFrame, out_dir: str, trigger: dict = LIVE, tz: str = SHOP_TZ
) -> list[StreamingQuery]:
    """Startup messages into the DAU table, with a rejects output.

    Each micro-batch stores its earliest start per device and day, and the
    table keeps the lowest over all batches.  No streaming state is held, so
    a record counts however late it comes and whatever other clocks say.
    """
    raw = T.stream_of(spark, source, T.STARTUP_LOG)
    classified = decode.classify_records(raw, STARTUP_FIELDS, tz)
    rejects = decode.rejected(classified, "startup")
    q_rejects = _start(rejects, out_dir, "rejects", trigger, path=f"{out_dir}/rejects")
    table = dau_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(activity.dau_table(batch), batch_id)

    return [q_rejects, _start(decode.decoded(classified, STARTUP_FIELDS), out_dir, "dau", trigger, foreach_batch=write)]


def read_dau(spark: SparkSession, out_dir: str) -> DataFrame:
    return dau_table(out_dir).read(spark).select(*activity.DAU_COLUMNS)


def read_app_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejects").drop(BATCH_COLUMN).dropDuplicates(["topic", *RECORD_KEY])


def _store_actions(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Store a micro-batch's actions by hour and its rejects, decoding each record once; returns the actions."""
    session, records = batch.sparkSession, record_table(out_dir)
    records.write_batch(batch.withColumn("epoch_hour", F.when(F.col("reason").isNull(), _hour(F.col("ts")))), batch_id)
    rejects = records.read_batch(session, batch_id).where("epoch_hour IS NULL").select(F.lit(EVENT_TOPIC).alias("topic"), *RECORD_KEY, "reason", "value")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/{BATCH_COLUMN}={batch_id:012d}")
    return action_table(out_dir).read_batch(session, batch_id)


def start_document_job(
    spark: SparkSession, source: str | DataFrame, out_dir: str, trigger: dict = LIVE, tz: str = SHOP_TZ
) -> list[StreamingQuery]:
    """Startup messages into documents: an account's replace each other, guests' add up.

    A replayed batch rewrites its own folder and a redelivered record is an
    exact copy, so neither adds a document twice.
    """
    classified = decode.classify_records(T.stream_of(spark, source, T.STARTUP_LOG), STARTUP_FIELDS, tz)
    table = start_document_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.withColumnRenamed("uid", "doc_id"), batch_id)

    return [_start(decode.decoded(classified, STARTUP_FIELDS), out_dir, "start_documents", trigger, foreach_batch=write)]


def read_start_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    return start_document_table(out_dir).read(spark)


def start_coupon_alert_job(
    spark: SparkSession, source: str | DataFrame, out_dir: str, trigger: dict = LIVE, tz: str = SHOP_TZ, preview: bool = False
) -> list[StreamingQuery]:
    """App actions into per-device 30 s windows sliding by 3 s, and alerts.

    Each micro-batch stores its decoded actions by hour, then looks again at the
    windows it touched, over the stored actions of the hours they reach into.  Windows that
    alert are upserted.  One that is stored already is rewritten when it changes, so a
    later ``clickItem`` cancels its alert.
    No streaming state is held, so a record counts however late it comes.
    Alerts are read from the window table.
    """
    actions, claimed, table = action_table(out_dir), claimed_table(out_dir), window_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = _store_actions(batch, batch_id, out_dir)
        near = _near(actions.read_versions(session).drop(BATCH_COLUMN), new, 2 * alerts.WINDOW_MS)
        # Copies of an action don't change which windows alert.
        told = near.where(F.col("evid").isin(alerts.COUPON, alerts.CLICK_ITEM)).join(new.select("mid").distinct(), "mid", "left_semi")
        stored = table.read_versions(session).select("mid", "window_start")
        claimed.write_batch(alerts.touched_windows(alerts.claimed_windows(told).unionByName(stored), new), batch_id)
        table.write_batch(alerts.window_activity(near, claimed.read_batch(session, batch_id), copies=True), batch_id)
        if preview:
            _write_preview(alerts.alert_windows(table.read_batch(session, batch_id)), batch_id, out_dir, "alerts")

    records = decode.told_records(T.stream_of(spark, source, T.EVENT_LOG), tz)
    return [_start(records, out_dir, "windows", trigger, foreach_batch=write)]


def _hour(ts_ms: Column) -> Column:
    return F.floor(ts_ms / F.lit(HOUR_MS)).cast("bigint")


def _near(stored: DataFrame, new: DataFrame, reach_ms: int) -> DataFrame:
    """Stored rows of the hours that lie within reach of a micro-batch's times.

    The hours, a few even when records come days late, prune the stored partitions.
    """
    hours = new.select(F.explode(F.sequence(_hour(F.col("ts") - reach_ms), _hour(F.col("ts") + reach_ms)))).distinct()
    return stored.where(F.col("epoch_hour").isin([row[0] for row in hours.collect()]))


def read_coupon_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts; erased accounts still count towards them but are not listed."""
    found = alerts.coupon_alerts(alerts.alert_windows(window_table(out_dir).read(spark)))
    return found.withColumn("uids", F.array_compact("uids"))


def start_topic_archive_job(
    spark: SparkSession, startup: str | DataFrame, event: str | DataFrame, out_dir: str, trigger: dict = LIVE, tz: str = SHOP_TZ
) -> list[StreamingQuery]:
    """The raw records of both app-log topics into a table by topic and day of arrival.

    Each topic comes from a folder or as any stream in the landed shape.  A
    record delivered again lands on the same day as an identical copy, which
    readers and compaction drop, so no state remembers offsets.  How much a
    batch takes of a backlog is the source's limit (``FILES_PER_BATCH`` for folders).
    """
    topics = {STARTUP_TOPIC: T.stream_of(spark, startup, T.STARTUP_LOG), EVENT_TOPIC: T.stream_of(spark, event, T.EVENT_LOG)}
    day = local_date(millis("arrival_ts"), tz).alias("arrival_date")
    records = cdc.union_all([rows.select(F.lit(topic).alias("topic"), *RECORD_KEY, "arrival_ts", "value", day) for topic, rows in topics.items()])
    table = archive_table(out_dir)
    return [_start(records, out_dir, "archive", trigger, foreach_batch=table.write_batch)]


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every archived record once; name a topic and days to open only their files."""
    return archive_table(out_dir).read_once(spark).select(*ARCHIVE_SCHEMA.names)


def start_app_session_job(
    spark: SparkSession, source: str | DataFrame, out_dir: str, trigger: dict = LIVE, gap_ms: int = sessions.GAP_MS
) -> list[StreamingQuery]:
    """App actions into device sessions, with a rejects output.

    Each micro-batch stores its actions by hour and sums up again the slots it
    touched, from the stored actions of just those hours.  A late record changes
    its slot alone; sessions that it lengthens or joins are read off the slots,
    so none has to be removed and none has a greatest length.
    """
    actions, slots = action_table(out_dir), slot_table(out_dir)
    slot = sessions.slot_of(F.col("ts"), gap_ms)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = _store_actions(batch, batch_id, out_dir)
        touched = new.select("mid", slot.alias("slot")).distinct()
        near = _near(actions.read_once(session), new, gap_ms).withColumn("slot", slot).join(touched, sessions.SLOT_KEY, "left_semi")
        slots.write_batch(sessions.slot_activity(near, gap_ms), batch_id)

    records = decode.told_records(T.stream_of(spark, source, T.EVENT_LOG))
    return [_start(records, out_dir, "sessions", trigger, foreach_batch=write)]


def read_app_sessions(spark: SparkSession, out_dir: str, gap_ms: int = sessions.GAP_MS) -> DataFrame:
    return sessions.sessions(slot_table(out_dir).read(spark), gap_ms)


# ---- change feed ------------------------------------------------------------------


def topic_table(out_dir: str, topic: str) -> KeyedTable:
    """Routed messages of one topic, one folder per topic."""
    return KeyedTable(f"{out_dir}/topics/{topic}", ROUTED_SCHEMA, ["seq", "pos"], [], "last")


def start_cdc_routing_job(spark: SparkSession, source: str | DataFrame, out_dir: str, trigger: dict = LIVE) -> list[StreamingQuery]:
    """The shop database's feed into one folder per topic of JSON messages.

    Each micro-batch writes its messages to its own folder in each topic,
    overwriting it on replay, so a restart neither loses nor repeats a
    batch.  A redelivered entry can land in any later batch; its messages
    are identical copies, which readers drop, so no state has to remember
    every ``seq`` ever seen.
    """
    routed = cdc.route(T.stream_of(spark, source, T.CDC_ENTRY)).select("seq", "ts", "topic", "rows")
    msgs = cdc.flatten(routed).select("topic", "seq", "pos", "ts", F.to_json("image").alias("value"))
    tables = {topic: topic_table(out_dir, topic) for _, _, topic in cdc.ROUTES}

    def write(batch: DataFrame, batch_id: int) -> None:
        for topic, table in tables.items():
            table.write_batch(batch.where(F.col("topic") == topic), batch_id)

    return [_start(msgs, out_dir, "topics", trigger, foreach_batch=_cached(write))]


def read_routed(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [topic_table(out_dir, topic).read_once(spark) for _, _, topic in cdc.ROUTES]
    return cdc.union_all(parts).select("topic", "seq", "pos", "ts", "value")


def start_gmv_job(spark: SparkSession, source: str | DataFrame, out_dir: str, trigger: dict = LIVE) -> list[StreamingQuery]:
    """Routed order messages into the order table, with a rejects table.

    Stateless: each micro-batch decodes its messages and upserts them; the
    table keeps the greatest feed position per order id, so redelivered
    entries and replays change nothing.
    """
    msgs = cdc.messages(T.stream_of(spark, source, T.CDC_ENTRY), [cdc.ORDER_TOPIC], once=False)
    orders, rejects = order_table(out_dir), order_rejects_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        orders.write_batch(changes.decode_orders(batch), batch_id)
        rejects.write_batch(changes.change_rejects(batch), batch_id)

    return [_start(msgs, out_dir, "orders", trigger, foreach_batch=_cached(write))]


def read_order_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return order_rejects_table(out_dir).read(spark).select("seq", "pos", "topic", "reason", "image")


def read_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return order_table(out_dir).read(spark).select(*ORDER_FIELDS, "create_date", "create_hour")


def start_user_dimension_job(spark: SparkSession, source: str | DataFrame, out_dir: str, trigger: dict = LIVE) -> list[StreamingQuery]:
    """Routed user messages into the user table, every version kept."""
    msgs = cdc.messages(T.stream_of(spark, source, T.CDC_ENTRY), [cdc.USER_TOPIC], once=False)
    users = user_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        users.write_batch(changes.decode_users(batch), batch_id)

    return [_start(msgs, out_dir, "users", trigger, foreach_batch=write)]


def read_users(spark: SparkSession, out_dir: str) -> DataFrame:
    current = user_table(out_dir).read(spark)
    return current.select(*USER_FIELDS, F.col("seq").alias("version_seq"))


def start_shop_history_job(spark: SparkSession, source: str | DataFrame, out_dir: str, trigger: dict = LIVE) -> list[StreamingQuery]:
    """The shop database's changes into its row versions, its current rows and a rejects table.

    Stateless: what a change writes or ends depends on the change alone, and
    readers order the stored changes by feed position.  The current rows come
    from the changes just stored, since a cached batch unfolds every landed file in the memory of one task.
    """
    written, current, rejects = row_change_table(out_dir), current_row_table(out_dir), row_reject_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        written.write_batch(history.written_and_ended(batch), batch_id)
        current.write_batch(written.read_batch(batch.sparkSession, batch_id), batch_id)
        rejects.write_batch(batch.where("reason is not null"), batch_id)

    changed = history.row_changes(T.stream_of(spark, source, T.CDC_ENTRY))
    return [_start(changed, out_dir, "history", trigger, foreach_batch=write)]


def read_shop_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every version of every row, with the time it was valid."""
    return history.versions(row_change_table(out_dir).read(spark))


def read_current_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_row_table(out_dir).read(spark).where("image is not null")


def start_sale_detail_job(
    spark: SparkSession, source: str | DataFrame, out_dir: str, users_dir: str, trigger: dict = LIVE, preview: bool = False
) -> list[StreamingQuery]:
    """Order headers and lines joined within 30 s into the sale table.

    Each micro-batch stores its line and order messages by hour of commit and
    matches the orders it touched against the stored messages within the bound of its
    own times, so both arrival orders work and no commit time, however far ahead,
    makes others late.  ``expire_messages`` drops what can't match any more.  The
    table holds no buyer fields: ``read_sales`` adds the buyer as of each
    row's feed position, whether the user job ran before or after.
    ``users_dir`` serves the preview alone.
    """
    msgs = cdc.messages(T.stream_of(spark, source, T.CDC_ENTRY), [cdc.ORDER_TOPIC, cdc.LINE_TOPIC], once=False)
    lines, orders, table = line_message_table(out_dir), order_message_table(out_dir), sale_table(out_dir)
    hour = _hour(F.col("ts")).alias("epoch_hour")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines.write_batch(changes.decode_lines(batch).select("*", hour), batch_id)
        orders.write_batch(changes.decode_orders(batch).select("*", hour), batch_id)
        new_lines, new_orders = lines.read_batch(session, batch_id), orders.read_batch(session, batch_id)
        new = new_lines.select("ts").union(new_orders.select("ts"))
        touched = new_lines.select("order_id").union(new_orders.select("id")).distinct()
        near_lines = _near(lines.read_once(session), new, sales.JOIN_BOUND_MS).join(touched, "order_id", "left_semi")
        near_orders = _near(orders.read_once(session), new, sales.JOIN_BOUND_MS)
        table.write_batch(sales.matched_sales(near_lines, near_orders).withColumn("buyer", F.lit(None)), batch_id)
        if preview:
            found = sales.with_buyer_as_of(table.read_batch(session, batch_id).limit(PREVIEW_ROWS), user_table(users_dir).read_versions(session))
            _write_preview(found, batch_id, out_dir, "sales")

    return [_start(msgs, out_dir, "sales", trigger, foreach_batch=_cached(write))]


def expire_messages(spark: SparkSession, out_dir: str, entries: int = 10_000_000) -> None:
    """Drop stored line and order messages that lie more than ``entries`` feed positions back, matched or not.

    The feed is in commit order, so the 30 s bound spans few positions; a clock
    far ahead cannot make others expire.  Sale rows already written stay.
    """
    stored = [line_message_table(out_dir), order_message_table(out_dir)]
    newest = max((table.read_versions(spark).agg(F.max("seq")).first()[0] or 0) for table in stored)
    for table in stored:
        table.compact(spark, keep=F.col("seq") > newest - entries)


def read_sales(spark: SparkSession, out_dir: str, users_dir: str) -> DataFrame:
    """Sale rows with the buyer's profile as of each row's feed position."""
    found = sales.with_buyer_as_of(sale_table(out_dir).read(spark), user_table(users_dir).read_versions(spark), ("buyer",))
    return found.select(*[erasure.profile_column(name) if name in erasure.PROFILE else name for name in sales.SALE_COLUMNS])


def read_preview(spark: SparkSession, out_dir: str, stream: str) -> DataFrame:
    rows = preview_table(out_dir, stream).read_versions(spark)
    return rows.select("stream", "batch_id", "position", "row")


def run(queries: list[StreamingQuery]) -> None:
    """Wait for catch-up queries to finish, failing on the first error."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))

