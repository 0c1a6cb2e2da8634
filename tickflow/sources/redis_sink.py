"""Optional key-value target for the metric store: one Redis hash per key, ``HSET`` per field.

Rows are written from the executors with ``foreachPartition``; each
partition opens one client and sends its commands in pipelined chunks. The
``redis`` package is imported only when a partition is written, so the rest
of the library works without it. This sink has been exercised with a fake
client only, not against a live server.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame


def hset_commands(rows: Iterable) -> Iterator[tuple[str, dict[str, str]]]:
    """Group consecutive ``(key, field, value)`` rows into ``HSET key mapping`` commands.

    Null values are skipped, so a reader falls back to the field's default.
    """
    key, mapping = None, {}
    for row in rows:
        if row["value"] is None:
            continue
        if row["key"] != key and mapping:
            yield key, mapping
            mapping = {}
        key = row["key"]
        mapping[row["field"]] = row["value"]
    if mapping:
        yield key, mapping


def _default_client(host: str, port: int):
    import redis

    return redis.Redis(host=host, port=port)


def write_hashes(
    rows: DataFrame,
    host: str,
    port: int = 6379,
    chunk: int = 500,
    client_factory: Callable[[str, int], object] | None = None,
) -> None:
    """Write resolved ``(key, field, value)`` rows as Redis hashes, fields of a key together."""
    factory = client_factory or _default_client
    ordered = rows.select("key", "field", "value").repartition("key").sortWithinPartitions("key")

    def write_partition(part):
        client = factory(host, port)
        pipe = client.pipeline(transaction=False)
        pending = 0
        for key, mapping in hset_commands(part):
            pipe.hset(key, mapping=mapping)
            pending += 1
            if pending >= chunk:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    ordered.foreachPartition(write_partition)
