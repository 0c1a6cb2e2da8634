"""Decode records of the keyed trade log.

Each record carries a UTF-8 JSON object with the seven trade fields. Fields
are read by name; a field that is absent, JSON null or of the wrong JSON type
(integers for the times and the id, numbers for price and quantity, a boolean
for the side flag, a string for the symbol) decodes as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.json import BOOLEAN, DOUBLE, LONG, STRING, decode_fields, keep_last_of_repeated_keys, parse_object, utf8_text

LOG_POSITION = ["topic", "partition", "offset"]


TRADE_LOG_FIELDS = [
    ("event_time", "event_time", LONG),
    ("symbol", "symbol", STRING),
    ("trade_id", "trade_id", LONG),
    ("price", "price", DOUBLE),
    ("quantity", "quantity", DOUBLE),
    ("trade_time", "trade_time", LONG),
    ("is_buyer_maker", "is_buyer_maker", BOOLEAN),
]


def decode_log(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``is_object`` and the seven decoded trade fields (nulls kept as null).

    ``keep`` lists the log columns carried along (default: position and log_time).
    """
    keep = keep if keep is not None else LOG_POSITION + ["log_time"]
    keep_last_of_repeated_keys(log)
    parsed = log.select(*keep, parse_object(utf8_text(F.col("value"))).alias("_parsed"))
    return decode_fields(parsed, "_parsed", TRADE_LOG_FIELDS, keep)


def log_trades(log: DataFrame, keep: list[str] | None = None, unnamed: bool = False) -> DataFrame:
    """Trades of the log as the metric jobs read them.

    Records that are not JSON objects or (unless ``unnamed``) carry no symbol are dropped; null
    price and quantity count as 0.0; repeated records are all kept.
    """
    decoded = decode_log(log, keep)
    wanted = F.col("is_object") if unnamed else F.col("is_object") & F.col("symbol").isNotNull()
    return decoded.where(wanted).withColumns(
        {
            "price": F.coalesce(F.col("price"), F.lit(0.0)),
            "quantity": F.coalesce(F.col("quantity"), F.lit(0.0)),
        }
    ).drop("is_object")
