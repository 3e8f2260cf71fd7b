"""House prices, unsold property, new launches and the joint publication over small made-up workbooks."""

import datetime as dt

import pytest
from statloom.plans import housing

GRID = "folder string, file string, sheet string, sheet_no int, row int, cells array<string>"
TYPES = ["Single Storey Terrace", "2 - 3 Storey Terrace", "Single Storey Semi-Detached", "2-3 STOREY SEMI-DETACHED", "Detached", "Town-house",
         "CLUSTER", "Low-Cost House", "Low-Cost Flat", "Flat", "Condominium/ Apartment", "Total"]


def _sheet(folder, file, name, no, *cells):
    return [(folder, file, name, no, i, c) for i, c in enumerate(cells)]


def _prices(year, johor="100"):
    return _sheet("house", f"Prices {year}.xlsx", "KESELURUHAN ", 0, ["Title"], ["Country / State", "Min", "25%", "Mean", "Median", "75%", "Max"], [None, "RM"],
                  ["JOHOR ", johor, "-", "NaN", "200", "1d", "300"], ["WP LABUAN", "1", "2", "3", "4", "5", "6"], [None], ["Source: office"])


def _unsold(file, units="10"):
    head, rows = ["State", "Price Range", "Semi- Detach", "Low Cost House", "TOTAL"], []
    for no, table in enumerate(("TABLE 2", " Table 4 ", "TABLE 6")):
        rows += _sheet("unsold", file, table, no, ["Title"], head, ["MALAYSIA"], ["Unit Launched", "RM0 - RM100", "9", "9", "9"], ["Unsold Units", None, "8", "8", "8"],
                       ["Value (RM Million)", None, "7", "7", "7"], [None], ["KEDAH"], [None, "RM0 - RM100", units, "1", "5"], [None, None, None, None, None], [None, None, "2.5", "-", "9"],
                       [None, "TOTAL", "1", "1", "1"], [None, None, "1", "1", "1"], [None, None, "1", "1", "1"])
    return rows


def _launch(file, quarter, units):
    row = [x for v in [units, *["-"] * 10, "99"] for x in (v, "50.0")]
    return _sheet("launch", file, "PULAU PINANG", 0, ["Table"], ["State & District", "Price Range", "Quarter & Year", None, *[x for t in TYPES for x in (t, None)]],
                  ["PULAU PINANG"], [f"LAUNCHED IN {quarter}"], [None, "RM100 Or Less"], [None, None, quarter, "Unit Launched", *row],
                  ["TIMUR LAUT"], [f"LAUNCHED WITHIN {quarter}"], [None, "RM100 Or Less"], [None, None, quarter, "Unit Launched", *row], [None, None, "Within 3 Months", "Sold Units", *row],
                  [None, "TOTAL"], [None, None, quarter, "Unit Launched", *row],
                  ["LAUNCHED WITHIN 3 QUARTERS"], [None, "RM100 Or Less"], [None, None, "Within 3 Months", "Sold Units", *["7"] * 24])


def _books(spark, *parts):
    return spark.createDataFrame([r for p in parts for r in p], GRID)


def _problems(table):
    return {(r.gate, r.detail) for r in table[1].collect()}


def test_house_prices_are_read_by_position(spark):
    table = housing.house_prices(_books(spark, _prices(2019), _prices(2020)))
    found = {(r.state, r.measure): r.house_price for r in table[0].collect()}
    assert len(found) == 9 and {r.Year for r in table[0].collect()} == {2020} and not _problems(table)
    assert {m: v for (s, m), v in found.items() if s == "Johor"} == {"Minimum": 100.0, "Median": 200.0, "Maximum": 300.0} and found["Labuan", "Mean"] == 3.0
    assert _problems(housing.house_prices(_books(spark, _prices(2020), _prices(2022)))) == {("missing period", "2021-01-01")}
    assert ("sheets", "b 2021.xls: 0") in _problems(housing.house_prices(_books(spark, _prices(2020), _sheet("house", "b 2021.xls", "Nota", 0, ["x"]))))


def test_unsold_measures_follow_the_order_of_the_first_block(spark):
    table = housing.unsold_property(_books(spark, _unsold("2021Q2 a.xlsx"), _unsold("2021Q2 a.xlsx"), _unsold("2021Q2 a.xls"), _unsold("Q1 2021.xlsx")))
    rows = {(r.status, r.property_type): tuple(r)[5:] for r in table[0].collect()}
    assert rows == {(s, t): v for s in housing.STATUS_TABLES.values() for t, v in (("Semi-detached", (10.0, None, 2.5)), ("Low-cost house", (1.0, None, None)))}
    assert {(r.Date, r.state, r.price_range) for r in table[0].collect()} == {(dt.date(2021, 4, 1), "Kedah", "0-100")} and not _problems(table)


def test_copies_of_a_release_that_differ_stop_the_publish(spark):
    found = _problems(housing.unsold_property(_books(spark, _unsold("2021Q2 a.xlsx"), _unsold("2021Q2 a.xls", units="11"))))
    assert ("copies differ", "2021-04-01") in found


def test_newest_release_owns_each_launch_cell_and_no_section_leaks(spark):
    table = housing.new_launches(_books(spark, _launch("2021Q3 L.xlsx", "Q3 2021", "5"), _launch("LAUNCHQ42021.xlsx", "Q3 2021", "6")))
    rows = table[0].collect()
    assert len(rows) == 11 and {(r.Date, r.district, r.price_range, r.updated_as_of) for r in rows} == {(dt.date(2021, 7, 1), "Timur Laut", "100 or less", dt.date(2021, 10, 1))}
    assert {r.property_type: (r.launched, r.sold_3_months, r.sold_6_months) for r in rows if r.launched} == {"Single storey terrace": (6.0, 6.0, None)}
    assert not _problems(table)
