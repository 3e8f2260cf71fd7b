"""One trade figure from two publications: commodity extracts against entry-point workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import letters_upper, squish
from statloom.plans import entry_points, trade
from statloom.sources.tables import read_table


def trade_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, month and direction: exports and imports in RM million of either source, and how far they differ.

    States match by their letters.  A source without a figure has NULL, and so has the difference.
    """
    commodity = trade.reshaped(spark, data_dir).select(
        "state", "month", "type_of_trade", (F.col("trade_values") / 1e6).alias("commodity"), F.lit(None).cast("double").alias("point"))
    points = entry_points.points(read_table(spark, data_dir, "point_grid"), entry_points.DEFAULT_AS_OF).select(
        F.col("State").alias("state"), F.col("Date").alias("month"), F.concat(F.lower("type_of_trade"), F.lit("s")).alias("type_of_trade"),
        F.lit(None).cast("double").alias("commodity"), F.col("value_rm_mil").alias("point"))
    both = commodity.unionByName(points).groupBy(letters_upper(F.col("state")).alias("_state"), "month", "type_of_trade").agg(
        F.max(F.upper(squish(F.col("state")))).alias("state"),
        F.sum("commodity").alias("commodity_rm_mil"), F.sum("point").alias("point_rm_mil"))
    difference: Column = F.col("commodity_rm_mil") - F.col("point_rm_mil")
    return both.select("state", "month", "type_of_trade", "commodity_rm_mil", "point_rm_mil", difference.alias("difference"),
                       F.when(F.col("point_rm_mil") != 0, difference / F.col("point_rm_mil")).alias("relative"))
