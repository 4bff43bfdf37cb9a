"""Decoding of routed change messages: orders, order lines and users.

Every value of an after-image is text.  Fields are taken by name (missing
names give NULL, extra names are ignored), money is cast to a decimal with
``try_cast``, and messages that cannot be decoded go to a rejects output
with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.money import parse_amount
from shopstream.functions.time import is_local_datetime, text_date, text_hour
from shopstream.sources.cdc import CDC_FLATTEN_SQL, LINE_TOPIC, ORDER_TOPIC, USER_TOPIC

# Order header fields, in table order.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]
# Order line fields, in table order.
LINE_FIELDS = ["id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"]
# User fields the reports use, in table order.
USER_FIELDS = ["id", "login_name", "user_level", "birthday", "gender"]

POSITION = ["seq", "pos"]

# Reject reasons.
NO_ID = "no_id"
NO_ORDER_ID = "no_order_id"
BAD_CREATE_TIME = "bad_create_time"


def field(name: str) -> Column:
    return F.col("image").getItem(name)


def _filled(name: str) -> Column:
    return F.coalesce(field(name) != "", F.lit(False))


def order_reason() -> Column:
    return F.when(~_filled("id"), F.lit(NO_ID)).when(
        ~F.coalesce(is_local_datetime(field("create_time")), F.lit(False)), F.lit(BAD_CREATE_TIME)
    )


def line_reason() -> Column:
    return F.when(~_filled("id"), F.lit(NO_ID)).when(~_filled("order_id"), F.lit(NO_ORDER_ID))


def user_reason() -> Column:
    return F.when(~_filled("id"), F.lit(NO_ID))


def decode_orders(msgs: DataFrame) -> DataFrame:
    """Order messages as typed rows with local creation date and hour.

    ``create_time`` is already local time, so there is no zone shift.
    """
    ok = msgs.where((F.col("topic") == ORDER_TOPIC) & order_reason().isNull())
    cols = [
        parse_amount(field(f)).alias(f) if f == "total_amount" else field(f).alias(f) for f in ORDER_FIELDS
    ]
    return ok.select(*POSITION, "ts", *cols).select(
        "*", text_date("create_time").alias("create_date"), text_hour("create_time").alias("create_hour")
    )


def decode_lines(msgs: DataFrame) -> DataFrame:
    """Order-line messages as text fields with their message time."""
    ok = msgs.where((F.col("topic") == LINE_TOPIC) & line_reason().isNull())
    return ok.select(*POSITION, "ts", *[field(f).alias(f) for f in LINE_FIELDS])


def decode_users(msgs: DataFrame) -> DataFrame:
    """User messages as text fields with their feed position."""
    ok = msgs.where((F.col("topic") == USER_TOPIC) & user_reason().isNull())
    return ok.select(*POSITION, "ts", *[field(f).alias(f) for f in USER_FIELDS])


def change_rejects(msgs: DataFrame) -> DataFrame:
    """Routed messages that their decoder rejects, with the reason."""
    topic = F.col("topic")
    reason = (
        F.when(topic == ORDER_TOPIC, order_reason())
        .when(topic == LINE_TOPIC, line_reason())
        .when(topic == USER_TOPIC, user_reason())
    )
    return msgs.select(*POSITION, "topic", reason.alias("reason"), "image").where(F.col("reason").isNotNull())


# Result statements in DuckDB SQL over the flattened messages.
_DT_OK = (
    "(regexp_full_match(coalesce({c}, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)
_ORDER_OK = "coalesce(image['id'], '') <> '' AND " + _DT_OK.format(c="image['create_time']")
DECODE_ORDER_SQL = (
    "SELECT seq, pos, ts, "
    + ", ".join(
        ("TRY_CAST(nullif(image['total_amount'], '') AS DECIMAL(18,2)) AS total_amount" if f == "total_amount" else f"image['{f}'] AS {f}")
        for f in ORDER_FIELDS
    )
    + ", CAST(substr(image['create_time'], 1, 10) AS DATE) AS create_date, substr(image['create_time'], 12, 2) AS create_hour"
    + f" FROM ({CDC_FLATTEN_SQL}) WHERE topic = 'order_info' AND {_ORDER_OK}"
)
DECODE_ORDER_LINE_SQL = (
    "SELECT seq, pos, ts, "
    + ", ".join(f"image['{f}'] AS {f}" for f in LINE_FIELDS)
    + f" FROM ({CDC_FLATTEN_SQL}) WHERE topic = 'order_detail'"
    + " AND coalesce(image['id'], '') <> '' AND coalesce(image['order_id'], '') <> ''"
)
DECODE_USER_SQL = (
    "SELECT seq, pos, ts, "
    + ", ".join(f"image['{f}'] AS {f}" for f in USER_FIELDS)
    + f" FROM ({CDC_FLATTEN_SQL}) WHERE topic = 'user_info' AND coalesce(image['id'], '') <> ''"
)
ORDER_REJECTS_SQL = f"""
SELECT seq, pos, topic, reason, image FROM (
  SELECT *, CASE
    WHEN coalesce(image['id'], '') = '' THEN 'no_id'
    WHEN topic = 'order_detail' AND coalesce(image['order_id'], '') = '' THEN 'no_order_id'
    WHEN topic = 'order_info' AND NOT {_DT_OK.format(c="image['create_time']")} THEN 'bad_create_time'
  END AS reason FROM ({CDC_FLATTEN_SQL})
) WHERE reason IS NOT NULL
"""
