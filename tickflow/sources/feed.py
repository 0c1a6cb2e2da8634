"""Normalize raw exchange socket frames into trades, rejects and skips.

A frame becomes a trade when its payload is valid UTF-8, is one JSON object
whose key ``e`` is exactly ``trade``, has a string ``s`` and has ``p`` and
``q`` absent, null, JSON numbers or numeric text. Other message types are
skipped silently. Frames that cannot be normalized are rejected with the
first reason that applies:

``not_utf8`` -> ``not_json_object`` -> ``no_symbol`` -> ``bad_number``.

Keys are case-sensitive (``E`` is the event time, ``e`` the message type;
``T`` the trade time, ``t`` the trade id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.json import BOOLEAN, LENIENT_NUMBER, LONG, STRING, decode_fields, keep_last_of_repeated_keys, parse_object, utf8_text

TRADE = "trade"
REJECT = "reject"
SKIP = "skip"

# Rejection reasons, in the order they are checked.
REJECT_REASONS = ["not_utf8", "not_json_object", "no_symbol", "bad_number"]

INVALID_TYPE = "(invalid)"
NO_TYPE = "(none)"

FEED_TRADE_COLUMNS = [
    "frame_id",
    "symbol",
    "event_time",
    "trade_id",
    "price",
    "quantity",
    "trade_time",
    "is_buyer_maker",
]


FEED_FIELDS = [
    ("kind", "e", STRING),
    ("symbol", "s", STRING),
    ("event_time", "E", LONG),
    ("trade_id", "t", LONG),
    ("price", "p", LENIENT_NUMBER),
    ("quantity", "q", LENIENT_NUMBER),
    ("trade_time", "T", LONG),
    ("is_buyer_maker", "m", BOOLEAN),
]


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add ``status``, ``reason``, ``msg_type`` and the normalized trade fields to each frame.

    The payload is decoded and parsed once per frame.
    """
    keep_last_of_repeated_keys(frames)
    keep = frames.columns
    text = utf8_text(F.col("payload"))
    parsed = frames.select(*keep, text.isNotNull().alias("_utf8"), parse_object(text).alias("_parsed"))
    decoded = decode_fields(parsed, "_parsed", FEED_FIELDS, keep + ["_utf8"])
    kind = F.col("kind")
    status_reason = (
        F.when(~F.col("_utf8"), F.struct(F.lit(REJECT), F.lit("not_utf8")))
        .when(~F.col("is_object"), F.struct(F.lit(REJECT), F.lit("not_json_object")))
        .when(kind.isNull() | (kind != F.lit("trade")), F.struct(F.lit(SKIP), F.lit(None).cast("string")))
        .when(F.col("symbol").isNull(), F.struct(F.lit(REJECT), F.lit("no_symbol")))
        .when(~(F.col("price_ok") & F.col("quantity_ok")), F.struct(F.lit(REJECT), F.lit("bad_number")))
        .otherwise(F.struct(F.lit(TRADE), F.lit(None).cast("string")))
    )
    msg_type = F.when(~F.col("is_object"), F.lit(INVALID_TYPE)).otherwise(F.coalesce(kind, F.lit(NO_TYPE)))
    return decoded.select(
        *keep,
        status_reason.getField("col1").alias("status"),
        status_reason.getField("col2").alias("reason"),
        msg_type.alias("msg_type"),
        "symbol",
        "event_time",
        "trade_id",
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"),
        "trade_time",
        "is_buyer_maker",
    )


def normalize_frames(frames: DataFrame) -> DataFrame:
    """One typed trade row per frame that normalizes (replayed frames yield again)."""
    return classify_frames(frames).where(F.col("status") == TRADE).select(*FEED_TRADE_COLUMNS)


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Frames that cannot be normalized, unchanged, with the first reason that applies."""
    return (
        classify_frames(frames)
        .where(F.col("status") == REJECT)
        .select("frame_id", "conn_id", "recv_time", "payload", "reason")
    )


def read_raw_feed(spark, path: str, stream: bool = False) -> DataFrame:
    """Landed raw messages as a ``value`` text column, one message per line of the text files
    under ``path``; a parallel scan in batch, or new files as they land when ``stream`` is set."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path)


def messages_as_frames(messages: DataFrame, text_col: str = "value") -> DataFrame:
    """Give text messages the ``payload`` bytes that :func:`classify_frames` reads (UTF-8)."""
    return messages.withColumn("payload", F.encode(F.col(text_col), "UTF-8"))
