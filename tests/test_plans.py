"""Plan shape: built-in expressions only, fact rows never broadcast, keep-last map-side combined."""

import pytest
from pyspark.sql import functions as F
from statloom.plans import  prices, trade
from statloom.sources.tables import read_table, spread_rows


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()  # finalises adaptive plans
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [trade.reshape, trade.revision_report, trade.text_in_numbers, trade.copies])
def test_trade_plans_have_no_python_and_no_broadcast_grid(spark, sf0001, job):
    plan = _plan(job(read_table(spark, sf0001, "trade_grid")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A broadcast side never carries the grid's cell arrays.
    for part in plan.split("BroadcastExchange")[1:]:
        scan = part.split("FileScan", 1)
        if len(scan) > 1 and "Exchange" not in scan[0]:
            assert "cells:array" not in scan[1].split("\n", 1)[0]


def test_keep_last_is_a_hash_aggregation(spark, sf0001):
    plan = _plan(trade.reshape(read_table(spark, sf0001, "trade_grid")))
    keep_last = [line for line in plan.splitlines() if "max_by(trade_values" in line]
    assert keep_last and all("HashAggregate" in line for line in keep_last)


@pytest.mark.parametrize("job", [trade.trade_revision_report, trade.trade_chapter_revisions])
def test_files_are_compared_without_shuffling_a_row_per_month(spark, sf0001, job):
    shuffles = [line for line in _plan(job(spark, sf0001)).splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not any("country#" in line and "month#" in line for line in shuffles)


@pytest.mark.parametrize("job", [prices.cpi_latest_index, prices.price_duplicate_keys
                                 ])
def test_feed_plans_are_built_in(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan


def test_rows_of_a_dense_file_are_spread_by_their_number(spark, tmp_path):
    spark.range(10_000).selectExpr("id % 2 AS k").coalesce(1).write.parquet(str(tmp_path / "feed.parquet"))
    feed = read_table(spark, str(tmp_path), "feed")
    sizes = [r["count"] for r in spread_rows(feed, rows_per_task=1000).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and sum(sizes) == 10_000 and max(sizes) < 1500
    assert spread_rows(feed) is feed
