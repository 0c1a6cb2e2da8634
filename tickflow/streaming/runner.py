"""Starting streaming queries and making their sinks replay-safe."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    checkpoint: str,
    *,
    output_mode: str = "append",
    path: str | None = None,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    kafka: dict[str, str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a Parquet file sink (``path``), a Kafka topic or a ``foreachBatch`` function.

    Progress and state live in ``checkpoint``; restarting with the same
    checkpoint resumes where the last run stopped.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    if kafka is not None:
        return writer.format("kafka").options(**kafka).start()
    return writer.format("parquet").start(path)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder; a replayed batch replaces what it wrote before."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
