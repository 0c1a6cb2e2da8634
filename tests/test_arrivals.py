"""Counting what a reader should have seen, compared with looking at every record."""

import random

from tickflow.operators.arrivals import count_newer


def test_count_newer_equals_looking_at_every_record(spark):
    rng = random.Random(5)
    at = lambda: 1_704_067_200_000 + rng.choice([rng.randrange(40), rng.randrange(100_000), rng.randrange(10**9)])
    records = [(rng.choice("aab"), at(), at()) for _ in range(400)]
    records += [records[0], ("a", None, at()), ("a", 2**63 - 1, at()), ("a", -5, at())]
    asked = [(n, rng.choice("abc"), at(), at()) for n in range(150)]
    # limits that equal a record's times, lie before all times, or follow them by centuries
    asked += [(200, *records[0]), (201, "a", records[0][1] - 1, records[0][2]), (202, "a", 0, -7), (203, "a", 0, 2**50)]
    counted = count_newer(
        spark.createDataFrame(asked, "n int, symbol string, event_time long, until_ms long"),
        spark.createDataFrame(records, "symbol string, event_time long, stored_ms long"),
        chunk_ms=1000,
    )
    expected = {
        n: sum(1 for s, e, t in records if s == symbol and e is not None and e > event and t <= until)
        for n, symbol, event, until in asked
    }
    assert {r.n: r.newer_records for r in counted.collect()} == expected
    assert expected[203] > 200


def _rows_shuffled(plan) -> int:
    own = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(_rows_shuffled(children.apply(i)) for i in range(children.size()))


def test_count_newer_shuffles_few_rows_for_each_record(spark):
    records = spark.range(20_000).selectExpr("'a' as symbol", "1704067200000 + id * 97 as event_time", "1704067200050 + id * 97 as stored_ms")
    asked = spark.createDataFrame([("a", 1_704_067_200_000, 1_704_067_200_000 + 97 * 9_999)], "symbol string, event_time long, until_ms long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what it shuffled
    try:
        counted = count_newer(asked, records)
        assert [r.newer_records for r in counted.collect()] == [9_998]
        assert 20_000 < _rows_shuffled(counted._jdf.queryExecution().executedPlan()) < 7 * 20_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
