"""Sums that do not depend on the order of rows. All numbers are made up."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tickflow.functions.sums import exact_sum, merged_sum, total
from tickflow.operators import metrics


def sum_of(spark, values, parts=1):
    """The sum of ``values`` dealt over ``parts`` tasks, in two steps of aggregation."""
    table = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
    return table.groupBy(F.spark_partition_id()).agg(*exact_sum("s", F.col("v"))).agg(*merged_sum("s")).select(total("s")).first()[0]


def test_sums_are_exact_in_any_order(spark):
    draw = random.Random(6)
    values = [round(draw.uniform(-1, 1) * 10 ** draw.randint(-3, 9), 8) for _ in range(500)]
    exact = float(sum(Fraction(repr(v)) for v in values))
    for parts in (1, 5):
        draw.shuffle(values)
        assert sum_of(spark, values, parts) == exact
    assert sum_of(spark, [0.1, 0.2, None]) == 0.3


def test_numbers_without_an_exact_sum(spark):
    assert sum_of(spark, [1e300, 1.0]) == 1e300
    assert sum_of(spark, [math.inf, 1.0]) == math.inf
    assert math.isnan(sum_of(spark, [math.nan, 1.0]))
    assert sum_of(spark, [None]) is None


def test_totals_have_the_same_digits_in_any_order(spark):
    draw = random.Random(1)
    rows = [("A", i, draw.random() * 100, draw.random(), i) for i in range(2000)]
    found = set()
    for parts in (1, 5, 8):
        draw.shuffle(rows)
        trades = spark.createDataFrame(rows, "symbol string, event_time bigint, price double, quantity double, trade_id bigint")
        found.add(tuple(metrics.cumulative_metrics(trades.repartition(parts)).first()))
    assert len(found) == 1
