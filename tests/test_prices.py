import datetime as dt

import pytest
from pyspark.sql import functions as F

from statloom.plans import prices
from statloom.sinks.replace import read_published
from tests.oracle import assert_same

CASES = [
    ("cpi_state_refresh", prices.cpi_state_refresh, prices.CPI_STATE_REFRESH_SQL),
    ("cpi_national_refresh", prices.cpi_national_refresh, prices.CPI_NATIONAL_REFRESH_SQL),
    ("cpi_core_refresh", prices.cpi_core_refresh, prices.CPI_CORE_REFRESH_SQL),
    ("ppi_refresh", prices.ppi_refresh, prices.PPI_REFRESH_SQL),
    ("cpi_latest_index", prices.cpi_latest_index, prices.CPI_LATEST_INDEX_SQL),
    ("price_duplicate_keys", prices.price_duplicate_keys, prices.PRICE_DUPLICATE_KEYS_SQL),
    ("guarded_replace_check", prices.guarded_replace_check, prices.GUARDED_REPLACE_CHECK_SQL),
    ("lossless_text_roundtrip", prices.lossless_text_roundtrip, prices.LOSSLESS_TEXT_ROUNDTRIP_SQL),
    ("dated_snapshot_write", prices.dated_snapshot_write, prices.DATED_SNAPSHOT_WRITE_SQL),
    ("cpi_diff_rows", prices.cpi_diff_rows, prices.CPI_DIFF_ROWS_SQL),
    ("cpi_diff_values", prices.cpi_diff_values, prices.CPI_DIFF_VALUES_SQL),
    ("cpi_diff_summary", prices.cpi_diff_summary, prices.CPI_DIFF_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _live(spark, rows):
    return spark.createDataFrame(rows, prices.LIVE_SCHEMA)


def test_append_keeps_history_and_takes_live_style(spark):
    live = _live(spark, [(0, "1980-01-01", None, None, None, "1.0", None),
                         (1, "2026-03-01", None, None, None, "2.0", None),
                         (2, "2026-04-01", None, None, None, "3.0", None)])
    new = spark.createDataFrame([(dt.date(2026, 4, 1), 9.0), (dt.date(2026, 5, 1), 12345678.0)], "date date, index double")
    out = prices.append_new_periods(live, new).collect()
    assert len(out) == 4
    added = [r for r in out if r.line is None]
    assert [(r.date, r["index"]) for r in added] == [("2026-05-01", "12345678.0")]


def test_append_day_first_style_and_empty_live(spark):
    live = _live(spark, [(5, "01/03/2026", None, None, None, "1.0", None),
                         (9, " 2026-04-01 ", None, None, None, "NA", None)])
    new = spark.createDataFrame([(dt.date(2026, 4, 15), 1.0), (dt.date(2026, 6, 1), None),
                                 (dt.date(2026, 6, 1), None)], "date date, index double")
    out = prices.delta_rows(live, new).collect()
    assert [(r.date, r["index"]) for r in out] == [("01/06/2026", None), ("01/06/2026", None)]
    empty = _live(spark, [])
    assert [r.date for r in prices.delta_rows(empty, new).collect()] == ["2026-04-15", "2026-06-01", "2026-06-01"]


def test_drifted_columns_come_back_null(spark):
    live = _live(spark, [(0, "2020-01-01", "Johor", "01", "abs", "1.0", "0.5")])
    new = spark.createDataFrame([(dt.date(2020, 2, 1), 2.0)], "date date, index double")
    row = [r for r in prices.append_new_periods(live, new).collect() if r.line is None][0]
    assert (row.state, row.series, row.index_sa, row["index"]) == (None, None, None, "2.0")


def test_rerun_appends_nothing(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/price_feed.parquet")
    history = spark.read.parquet(f"{sf0001}/price_history.parquet")
    live_path = str(tmp_path / "live")
    prices.live_rows(history, "cpi_state").write.parquet(live_path)
    new = prices.feed_rows(feed, "cpi_state")
    first = prices.append_to_live(spark, live_path, new)
    assert first > 0
    assert prices.append_to_live(spark, live_path, new) == 0
    assert read_published(spark, live_path).count() == history.filter("dataset = 'cpi_state'").count() + first


def test_diff_of_a_table_with_itself_is_empty(spark, sf0001):
    feed = prices.diff_after(spark.read.parquet(f"{sf0001}/price_feed.parquet"))
    s = prices.diffs.summary(feed, feed, prices.DIFF_KEY, ["index"]).first()
    assert (s.removed, s.added, s.dupes_removed, s.values_changed) == (0, 0, 0, 0)


def test_tolerance(spark):
    b = spark.createDataFrame([("a", 0.2, 1), ("b", None, 1), ("c", 1.0, 1)], "k string, v double, line int")
    a = spark.createDataFrame([("a", 0.205), ("b", None), ("c", 1.0 + 1e-7)], "k string, v double")
    out = prices.diffs.value_changes(b, a, ["k"], ["v"], before_order="line").collect()
    assert [r.k for r in out] == ["a"]


def test_lossless_odd_cells(spark, tmp_path):
    rows = [(1, "", None, " a\tb ", "NA", "01", "é\nx"), (2, 'q"uote', "null", "", None, " ", "")]  # made-up cells for the test
    df = spark.createDataFrame(rows, prices.LIVE_SCHEMA)
    p = str(tmp_path / "t")
    prices.write_text_table(df, p)
    back = prices.read_text_table(spark, p, prices.LIVE_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    p2 = str(tmp_path / "t2")
    prices.write_text_table(back, p2)
    assert sorted(prices.read_text_table(spark, p2, prices.LIVE_SCHEMA).collect()) == sorted(df.collect())


def test_damaged_months_are_rebuilt_and_sound_ones_stay(spark):
    live = spark.createDataFrame([
        (1, "cpi_state", "01/01/2020", "Johor", "1", None, "", "NA"), (2, "cpi_state", "2020-01-01", "Kedah", "01", "NA", "90.0", ""), (3, "cpi_state", "2020-02-01", "Johor", "01", None, "101.5", ""),
        (4, "cpi_state", "soon", "Johor", "01", None, "1", "")], "line long, dataset string, date string, state string, division string, series string, index string, index_sa string")
    feed = spark.createDataFrame([("cpi_state", s, "01", None, dt.date(2020, m, 1), v, None) for s, m, v in (
        ("Johor", 1, 100.0), ("Kedah", 1, 95.0), ("Johor", 2, 999.0), ("Johor", 3, 103.0), ("Perak", 1, 5.0), ("Kedah", 2, None))], prices.FEED_SCHEMA)
    out = prices.repaired_history(live, feed)
    assert {(r.state, r.division, r.month.month, r["index"], r.source) for r in out.collect()} == {
        ("Johor", "01", 1, 100.0, "feed"), ("Kedah", "01", 1, 95.0, "feed"), ("Johor", "01", 2, 101.5, "live")}


def test_inflation_compares_the_same_month_of_the_year_before(spark):
    def row(dataset, state, series, year, month, index):
        return (dataset, state, "01", series, dt.date(year, month, 1), index, None)

    feed = spark.createDataFrame([row("cpi_state", "Johor", None, 2020, 1, 100.0), row("cpi_state", "Johor", None, 2021, 1, 110.0), row("cpi_state", "Johor", None, 2021, 1, 110.0),
                                  row("cpi_state", "Johor", None, 2021, 2, 120.0), row("cpi_state", "Johor", None, 2022, 2, None), row("cpi_headline", None, "abs", 2020, 1, 50.0),
                                  row("cpi_headline", None, "abs", 2021, 1, 51.0), row("cpi_headline", None, "growth_yoy", 2021, 1, 9.0)], prices.FEED_SCHEMA)
    found = {r.month: (r.inflation, r.national_inflation) for r in prices.inflation(feed).collect()}
    assert len(found) == 4 and found[dt.date(2021, 1, 1)] == (pytest.approx(10), pytest.approx(2))
    assert found[dt.date(2021, 2, 1)] == found[dt.date(2022, 2, 1)] == found[dt.date(2020, 1, 1)] == (None, None)
