"""Physical-plan properties that keep the jobs cheap at scale."""

from pyspark.sql import functions as F

from tickflow.plans import archive, log
from tickflow.sources.tables import read_table
from tickflow.sources.trade_log import decode_log


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candles_aggregate_by_hash_with_pruned_scan(spark, sf001):
    plan = plan_of(archive.candles(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "trade_time" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_batch_sliding_windows_expand_panes_not_trades(spark, sf001):
    plan = plan_of(archive.sliding_metrics(spark, sf001))
    assert "Expand" not in plan
    # the pane aggregate (partial + final) sits below the twelve-fold generator
    before_generate = plan.split("Generate")[1]
    assert before_generate.count("HashAggregate") >= 2


def test_filters_on_decoded_fields_do_not_reparse(spark, sf001):
    decoded = decode_log(read_table(spark, sf001, "trade_log")).where(F.col("symbol").isNotNull())
    plan = plan_of(decoded)
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert filters and not any("parseJson" in line or "schemaOfVariant" in line for line in filters)


def test_dedup_decodes_the_log_once(spark, sf001):
    plan = plan_of(log.deduplicated(read_table(spark, sf001, "trade_log")))
    assert "Union" not in plan
