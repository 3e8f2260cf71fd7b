"""Published tables keep their rows when a write fails, and load periods whole."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from statloom.sinks.replace import append_periods, append_rows, guarded_replace, read_published, replace_table, upsert_table


def _failing(spark, rows):
    """Rows whose last one can't be computed, so that a write dies midway."""
    return spark.range(rows).select(F.when(F.col("id") < rows - 1, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))


def test_a_failed_replace_leaves_the_table_and_its_guard(spark, tmp_path):
    target = str(tmp_path / "table")
    assert guarded_replace(spark, spark.range(100), target)
    with pytest.raises(Exception, match="stop"):
        replace_table(_failing(spark, 200), target)
    assert read_published(spark, target).count() == 100
    assert not guarded_replace(spark, spark.range(50), target)
    assert guarded_replace(spark, spark.range(95), target)
    assert read_published(spark, target).count() == 95


def test_a_writer_that_dies_between_files_hides_nothing(spark, tmp_path):
    target = str(tmp_path / "table")
    replace_table(spark.range(100), target)
    left = tmp_path / "table" / "_versions" / ("0" * 11 + "9-dead") / "part"
    left.mkdir(parents=True)
    (left / "part-0.parquet").write_bytes(b"")  # what a lost writer leaves: files, but no completion marker
    assert read_published(spark, target).count() == 100
    assert not guarded_replace(spark, spark.range(1), target)
    replace_table(spark.range(98), target)
    assert read_published(spark, target).count() == 98


def test_overlapping_appends_keep_all_rows(spark, tmp_path):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda k: append_rows(spark.range(k * 10, k * 10 + 10), str(tmp_path / "table")), range(4)))
    assert sorted(r.id for r in read_published(spark, str(tmp_path / "table")).collect()) == list(range(40))


def test_a_plain_parquet_folder_is_a_table(spark, tmp_path):
    target = str(tmp_path / "table")
    spark.range(10).write.parquet(target)
    assert append_rows(spark.range(10, 15), target) == 5
    assert read_published(spark, target).count() == 15
    replace_table(spark.range(3), target)
    assert read_published(spark, target).count() == 3
    assert read_published(spark, str(tmp_path / "absent")) is None


def test_a_failed_append_is_repaired_and_a_repeated_one_adds_nothing(spark, tmp_path):
    target = str(tmp_path / "table")
    rows = spark.range(100).select("id", F.make_date(F.lit(2024), (F.col("id") % 4 + 1).cast("int"), F.lit(1)).alias("month"))
    append_periods(rows.where("month < date'2024-03-01'"), target, "month")
    bad = _failing(spark, 100).withColumn("month", F.lit(dt.date(2024, 3, 1)))
    with pytest.raises(Exception, match="stop"):
        append_periods(bad, target, "month")
    assert append_periods(rows, target, "month") == 50
    assert append_periods(rows, target, "month") == 0
    assert sorted(r.id for r in read_published(spark, target).collect()) == list(range(100))


def test_upsert_replaces_keys_and_keeps_the_rest(spark, tmp_path):
    target = str(tmp_path / "table")
    upsert_table(spark, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), target, ["k"])
    out = upsert_table(spark, spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"), target, ["k"])
    assert {tuple(r) for r in out.collect()} == {("a", 1), ("b", 3), ("c", 4)}
