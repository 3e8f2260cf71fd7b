"""Generic operators on small built rows, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from statloom.functions import dates, text
from statloom.operators import  joins, reshape, sets


def test_melt_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, None)], "k string, x double, y double")
    assert sorted([tuple(r) for r in reshape.melt(df, ["k"], ["x", "y"]).collect()], key=repr) == \
        sorted([("a", "x", 1.0), ("a", "y", None)], key=repr)


def test_pivot_first_drops_null_keys_and_empty_rows(spark):
    df = spark.createDataFrame([("d1", "nominal", 1.0), ("d1", "real", None), ("d1", "real", 2.0),
                                ("d2", None, 5.0), ("d3", "real", None)], "d string, m string, v double")
    out = {r.d: (r.nominal, r.real) for r in reshape.pivot_first(df, ["d"], "m", "v", ["nominal", "real"]).collect()}
    assert out == {"d1": (1.0, 2.0)}


def test_pivot_strict(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("b", "x", None)], "k string, m string, v double")
    wide, repeated = reshape.pivot_strict(df, ["k"], "m", "v", ["x"])
    assert {r.k: r.x for r in wide.collect()} == {"a": 1.0, "b": None} and repeated.isEmpty()
    assert reshape.pivot_strict(df.union(df.limit(1)), ["k"], "m", "v", ["x"])[1].count() == 2


def test_enrich_joins_on_the_keys_that_both_sides_have(spark):
    rows = spark.createDataFrame([("Johor", None, 2020, 1), ("Johor", "Muar", 2020, 2), ("Kedah", None, 2020, 3)], "state string, district string, year int, v int")
    by_place = spark.createDataFrame([("Johor", None, 2020, 9, 7.0)], "state string, district string, year int, v int, line double")
    out = {(r.state, r.district): (r.v, r.v_extra, r.line) for r in joins.enrich(rows, by_place, ["state", "district", "year"]).collect()}
    assert out == {("Johor", None): (1, 9, 7.0), ("Johor", "Muar"): (2, None, None), ("Kedah", None): (3, None, None)}
    by_state = by_place.drop("district", "v")
    assert [r.line for r in joins.enrich(rows, by_state, ["state", "district", "year"]).orderBy("v").collect()] == [7.0, 7.0, None]


def test_melt_paired(spark):
    df = spark.createDataFrame([(2020, 5, 50.0, 5, 50.0, 10, 100.0)],
                               "year int, public_bil int, public_pct double, private_bil int, private_pct double, "
                               "jumlah_bil int, jumlah_pct double")
    out = {r.category: (r["count"], r.percent) for r in reshape.melt_paired(df, ["year"], ["public", "private", "jumlah"]).collect()}
    assert out == {"public": (5, 50.0), "private": (5, 50.0), "jumlah": (10, 100.0)}


def test_melt_by_pattern(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0, 3.0)], "area string, pop_total_2020 double, pop_male_2020 double, pop_total_2010 double")
    out = {(r.sub, r.year): r.pop for r in reshape.melt_by_pattern(df, ["area"]).collect()}
    assert out == {(None, 2020): 1.0, ("male", 2020): 2.0, (None, 2010): 3.0}


def test_sets(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "x"), (1, None), (1, None)], "k int, v string")
    assert sets.same_rows(a, b)
    assert not sets.same_rows(a, b.limit(2))
    c = spark.createDataFrame([(3,)], "k int")
    u = sets.union_drifted([a, c])
    assert u.count() == 4 and u.filter("k = 3").first().v is None
    s = sets.splice_history(a, c, F.col("k") < 2)
    assert sorted(r.k for r in s.collect()) == [1, 1, 3]


def test_merge_topics_skips_missing_and_matches_null_keys(spark):
    a = spark.createDataFrame([("J", None, 1.0), ("K", "d", 2.0)], "state string, district string, gini double")
    b = spark.createDataFrame([("J", None, 10.0)], "state string, district string, mean double")
    out = {(r.state, r.district): (r.gini, r.mean) for r in joins.merge_topics([a, None, b], ["state", "district"]).collect()}
    assert out == {("J", None): (1.0, 10.0), ("K", "d"): (2.0, None)}


def test_classify(spark):
    df = spark.createDataFrame([("Hospital beds",), ("clinic count",), ("other",), (None,)], "v string")
    rules = [("bed", "beds"), ("hospital|clinic", "facilities")]
    assert [r[0] for r in df.select(text.classify(F.col("v"), rules, "unknown")).collect()] == \
        ["beds", "facilities", "unknown", "unknown"]


def test_release_and_base_year(spark):
    df = spark.createDataFrame([("House Price 2019 Q4 2021.xlsx",), ("index (2015=100)",), ("2005-2021 series",), ("x120245",)], "v string")
    assert [r[0] for r in df.select(dates.release_year(F.col("v"))).collect()] == [2021, 2015, 2021, None]
    assert [r[0] for r in df.select(dates.base_year(F.col("v"))).collect()] == [None, 2015, 2021, None]
