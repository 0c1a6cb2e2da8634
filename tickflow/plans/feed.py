"""Jobs over raw exchange socket frames (``feed_frames``).

Frames are classified once (see :mod:`tickflow.sources.feed`): normalized
trades, rejects with a reason, and skipped message types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import hour_start, utc_day
from tickflow.operators.sessions import max_gap_ms, repeated_runs
from tickflow.schemas import TRADE_FIELDS
from tickflow.sources import feed
from tickflow.sources.publish import encode_records
from tickflow.sources.sinks import append_new, job_output, read_output
from tickflow.sources.tables import read_table
from tickflow.sources.trade_log import decode_log


INGEST_LOG_SCHEMA = "frame_id bigint, key binary, value binary"


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_frames")


def _recv_hour() -> F.Column:
    return hour_start(F.unix_millis(F.col("recv_time")))


def with_recv_date(frames: DataFrame) -> DataFrame:
    """Add ``recv_date``, the UTC date a frame was received, used to partition frame sinks."""
    return frames.withColumn("recv_date", utc_day(F.unix_millis("recv_time")))


def quarantine(spark: SparkSession, rejects: DataFrame, out_dir: str) -> DataFrame:
    """Append rejected frames to a quarantine table keyed by frame_id, partitioned by receive
    date; returns the stored table."""
    rejects = with_recv_date(rejects)
    append_new(spark, rejects, out_dir, ["recv_date", "frame_id"], ["recv_date"])
    return read_output(spark, out_dir, rejects.schema)


def rejected_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine frames that cannot be normalized, with the first reason that applies."""
    out_dir = out_dir or job_output(spark, "feed_quarantine", data_dir)
    stored = quarantine(spark, feed.rejected_frames(_frames(spark, data_dir)), out_dir)
    return stored.select("frame_id", "conn_id", "recv_time", "payload", "reason")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected frames per UTC hour and reason, with the connections they came from."""
    rejects = feed.rejected_frames(_frames(spark, data_dir))
    return rejects.groupBy(_recv_hour().alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("frames"), F.count_distinct("conn_id").alias("connections")
    )


def message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per UTC hour by message type: '(invalid)', '(none)' or the exact ``e`` value."""
    classified = feed.classify_frames(_frames(spark, data_dir))
    return classified.groupBy(_recv_hour().alias("hour"), "msg_type").agg(F.count(F.lit(1)).alias("frames"))


def connection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per socket connection: span, frames, trades, rejects and the longest silence."""
    frames = _frames(spark, data_dir)
    classified = feed.classify_frames(frames)
    counts = classified.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.min("recv_time").alias("first_recv"),
        F.max("recv_time").alias("last_recv"),
        F.count(F.when(F.col("status") == feed.TRADE, 1)).alias("trades"),
        F.count(F.when(F.col("status") == feed.REJECT, 1)).alias("rejects"),
    )
    gaps = max_gap_ms(frames.select("conn_id", "frame_id", "recv_time"))
    return counts.join(gaps, "conn_id").select(
        "conn_id", "frames", "first_recv", "last_recv", "trades", "rejects", "max_gap_ms"
    )


def replayed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames repeating the frame just before them on the same connection (byte-identical)."""
    return repeated_runs(_frames(spark, data_dir).select("conn_id", "frame_id", "payload"))


def ingest(spark: SparkSession, frames: DataFrame, log_dir: str, quarantine_dir: str) -> None:
    """Normalize frames, quarantine rejects and append one log record per trade.

    Both sinks are keyed by frame_id and partitioned by receive date, so a
    rerun over the same frames appends nothing twice and reads back only the
    days it covers. Frames are classified once and the result is checkpointed
    in the shared folder so that both sinks read it without decoding twice.
    """
    classified = feed.classify_frames(frames).where(F.col("status") != feed.SKIP)
    classified = classified.checkpoint(eager=True)
    rejects = classified.where(F.col("status") == feed.REJECT).select(
        "frame_id", "conn_id", "recv_time", "payload", "reason"
    )
    quarantine(spark, rejects, quarantine_dir)
    trades = with_recv_date(classified.where(F.col("status") == feed.TRADE))
    records = encode_records(trades, extra=["frame_id", "recv_date"])
    append_new(spark, records, log_dir, ["recv_date", "frame_id"], ["recv_date"])


def ingest_feed(spark: SparkSession, data_dir: str, log_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Turn landed frames into keyed trade-log records; returns the log decoded back to typed rows."""
    from tickflow.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    log_dir = log_dir or job_output(spark, "ingest_log", data_dir)
    quarantine_dir = quarantine_dir or job_output(spark, "ingest_quarantine", data_dir)
    ingest(spark, _frames(spark, data_dir), log_dir, quarantine_dir)
    return decoded_ingest_log(read_output(spark, log_dir, INGEST_LOG_SCHEMA))


def decoded_ingest_log(log: DataFrame) -> DataFrame:
    """Typed rows of an ingest log (``frame_id``, ``key``, ``value``)."""
    decoded = decode_log(log, keep=["frame_id"])
    return decoded.select("frame_id", "symbol", *[c for c in TRADE_FIELDS if c != "symbol"])


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and hour of event time: feed trades, how many reached the log, and the rest."""
    feed_trades = (
        feed.normalize_frames(_frames(spark, data_dir))
        .where(F.col("event_time").isNotNull() & F.col("trade_id").isNotNull())
        .select("symbol", hour_start(F.col("event_time")).alias("hour"), "trade_id")
        .distinct()
    )
    logged = (
        decode_log(read_table(spark, data_dir, "trade_log"), keep=[])
        .where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
        .select("symbol", "trade_id", F.lit(True).alias("_seen"))
        .distinct()
    )
    return (
        feed_trades.join(logged, ["symbol", "trade_id"], "left")
        .groupBy("symbol", "hour")
        .agg(F.count(F.lit(1)).alias("feed_trades"), F.count("_seen").alias("delivered"))
        .withColumn("missing", F.col("feed_trades") - F.col("delivered"))
    )


# Every frame classified: trade, reject (with the first reason) or skip, with its normalized fields.
_CLASSIFIED_FRAMES_SQL = r"""
with f as (select *, try(decode(payload)) as t from feed_frames),
c as (select *, coalesce(case when json_valid(t) then json_type(t) = 'OBJECT' end, false) as obj from f),
k as (
  select *,
    case when obj and json_type(t, '$.e') = 'VARCHAR' then json_extract_string(t, '$.e') end as kind,
    case when obj and json_type(t, '$.s') = 'VARCHAR' then json_extract_string(t, '$.s') end as sym,
    case when obj then json_type(t, '$.p') end as tp, case when obj then json_type(t, '$.q') end as tq,
    case when obj then json_extract_string(t, '$.p') end as sp, case when obj then json_extract_string(t, '$.q') end as sq
  from c),
n as (
  select *,
    tp is null or tp = 'NULL' or tp in ('BIGINT', 'UBIGINT', 'DOUBLE')
      or (tp = 'VARCHAR' and regexp_full_match(sp, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) as p_ok,
    tq is null or tq = 'NULL' or tq in ('BIGINT', 'UBIGINT', 'DOUBLE')
      or (tq = 'VARCHAR' and regexp_full_match(sq, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) as q_ok
  from k),
classified as (
  select *,
    case when t is null then 'reject' when not obj then 'reject'
         when kind is null or kind <> 'trade' then 'skip'
         when sym is null then 'reject' when not (p_ok and q_ok) then 'reject' else 'trade' end as status,
    case when t is null then 'not_utf8' when not obj then 'not_json_object'
         when kind is null or kind <> 'trade' then null
         when sym is null then 'no_symbol' when not (p_ok and q_ok) then 'bad_number' end as reason,
    case when not obj then '(invalid)' else coalesce(kind, '(none)') end as msg_type
  from n)
"""

REJECTED_MESSAGES_SQL = _CLASSIFIED_FRAMES_SQL + """
select frame_id, conn_id, timezone('UTC', recv_time) as recv_time, payload, reason from classified where status = 'reject'
"""

REJECT_SUMMARY_SQL = _CLASSIFIED_FRAMES_SQL + """
select timezone('UTC', date_trunc('hour', recv_time)) as hour, reason, count(*) as frames, count(distinct conn_id) as connections
from classified where status = 'reject' group by 1, 2
"""

MESSAGE_TYPE_COUNTS_SQL = _CLASSIFIED_FRAMES_SQL + """
select timezone('UTC', date_trunc('hour', recv_time)) as hour, msg_type, count(*) as frames from classified group by 1, 2
"""

INGEST_FEED_SQL = _CLASSIFIED_FRAMES_SQL + """
select frame_id, sym as symbol,
  case when obj and json_type(t, '$.E') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(t, '$.E') as bigint) end as event_time,
  case when obj and json_type(t, '$.t') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(t, '$.t') as bigint) end as trade_id,
  coalesce(case when tp = 'VARCHAR' then cast(trim(sp) as double) when tp <> 'NULL' then cast(sp as double) end, 0.0) as price,
  coalesce(case when tq = 'VARCHAR' then cast(trim(sq) as double) when tq <> 'NULL' then cast(sq as double) end, 0.0) as quantity,
  case when obj and json_type(t, '$.T') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(t, '$.T') as bigint) end as trade_time,
  case when obj and json_type(t, '$.m') = 'BOOLEAN' then cast(json_extract(t, '$.m') as boolean) end as is_buyer_maker
from classified where status = 'trade'
"""

CONNECTION_SUMMARY_SQL = _CLASSIFIED_FRAMES_SQL + """
select conn_id, count(*) as frames, timezone('UTC', min(recv_time)) as first_recv, timezone('UTC', max(recv_time)) as last_recv,
  count(*) filter (where status = 'trade') as trades, count(*) filter (where status = 'reject') as rejects,
  coalesce(max(step), 0) as max_gap_ms
from (select *, floor((epoch_us(recv_time) - lag(epoch_us(recv_time)) over (partition by conn_id order by frame_id)) / 1000)::bigint as step
      from classified)
group by conn_id
"""

REPLAYED_FRAMES_SQL = """
with o as (select frame_id, conn_id, payload, row_number() over (partition by conn_id order by frame_id) as pos,
                  lag(payload) over (partition by conn_id order by frame_id) as prev from feed_frames),
s as (select *, prev is null or prev <> payload as start from o),
r as (select *, max(case when start then frame_id end) over w as first_id, max(case when start then pos end) over w as first_pos
      from s window w as (partition by conn_id order by frame_id rows between unbounded preceding and current row))
select frame_id, conn_id, first_id as original_frame_id, pos - first_pos as copy_number from r where not start
"""


DELIVERY_RECONCILIATION_SQL = _CLASSIFIED_FRAMES_SQL.rstrip() + """,
feed_ids as (
  select distinct sym as symbol, make_timestamp((e // 3600000) * 3600000 * 1000) as hour, tid as trade_id from (
    select sym, case when json_type(t, '$.E') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(t, '$.E') as bigint) end as e,
           case when json_type(t, '$.t') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(t, '$.t') as bigint) end as tid
    from classified where status = 'trade')
  where e is not null and tid is not null),
lv as (select try(decode(value)) as lt from trade_log),
logged as (
  select distinct json_extract_string(lt, '$.symbol') as symbol, try_cast(json_extract(lt, '$.trade_id') as bigint) as trade_id
  from lv where coalesce(case when json_valid(lt) then json_type(lt) = 'OBJECT'
                                and json_type(lt, '$.symbol') = 'VARCHAR'
                                and json_type(lt, '$.trade_id') in ('BIGINT', 'UBIGINT') end, false))
select f.symbol, f.hour, count(*) as feed_trades, count(l.trade_id) as delivered, count(*) - count(l.trade_id) as missing
from feed_ids f left join logged l on l.symbol = f.symbol and l.trade_id = f.trade_id
group by 1, 2
"""
