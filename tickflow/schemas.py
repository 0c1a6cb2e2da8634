"""Declared schemas and metric field definitions.

Every table is read with a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRADE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("trade_time", T.LongType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
    ]
)

# The seven trade fields, in the order they are written to the log.
TRADE_FIELDS = [f.name for f in TRADE_SCHEMA.fields]

FEED_FRAMES_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("conn_id", T.LongType()),
        T.StructField("recv_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

METRIC_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

CLOCK_PROBES_SCHEMA = T.StructType(
    [
        T.StructField("observer", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("server_ms", T.LongType()),
    ]
)

FEED_POLLS_SCHEMA = T.StructType(
    [
        T.StructField("observer", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("poll_ms", T.LongType()),
        T.StructField("event_time", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "trade_log": TRADE_LOG_SCHEMA,
    "trade_ticks": TRADE_SCHEMA,
    "feed_frames": FEED_FRAMES_SCHEMA,
    "metric_entries": METRIC_ENTRIES_SCHEMA,
    "clock_probes": CLOCK_PROBES_SCHEMA,
    "feed_polls": FEED_POLLS_SCHEMA,
}

# Suffix that turns a symbol into its metric-store key.
KEY_SUFFIX = "_volume_agg"

# The three metric families and their store field names.
CUMULATIVE_FIELDS = ["volume", "trade_count", "global_vwap", "event_time"]
SLIDING_FIELDS = ["vwap_1m", "volume_1m", "volatility_1m", "spread_1m"]
CANDLE_FIELDS = [
    "open_1m",
    "high_1m",
    "low_1m",
    "close_1m",
    "volume_1m_tumble",
    "candle_end_time",
]
METRIC_FIELDS = CUMULATIVE_FIELDS + SLIDING_FIELDS + CANDLE_FIELDS

# How each stored field is read back: its type and the default used when it is absent.
FIELD_KINDS = {
    "volume": "double",
    "trade_count": "long",
    "global_vwap": "double",
    "event_time": "long",
    "vwap_1m": "double",
    "volume_1m": "double",
    "volatility_1m": "double",
    "spread_1m": "double",
    "open_1m": "double",
    "high_1m": "double",
    "low_1m": "double",
    "close_1m": "double",
    "volume_1m_tumble": "double",
    "candle_end_time": "text",
}
FIELD_DEFAULTS = {"double": 0.0, "long": 0, "text": "N/A"}

# Reference durations of the live job, in milliseconds.
WATERMARK_DELAY_MS = 3_000
SLIDE_MS = 5_000
WINDOW_MS = 60_000
