"""Topic publications and cross-source reports over small made-up tables."""

import datetime as dt
import zipfile

import pytest

from statloom.plans import trade
from statloom.sources.workbooks import decode_files
from tests.test_workbooks import WORKBOOK

COLUMNS = ("feed string, topic string, year int, state string, district string, place string, category string, sector string, "
           "label string, gender string, quarter string, value double, mean double, median double, gini double, "
           "poverty_absolute double, poverty_relative double, poverty_line double")


@pytest.fixture
def feed(spark, tmp_path):
    """Writes made-up feed rows, given as dicts, and returns the data folder."""
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def write(*rows):
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], COLUMNS).write.parquet(str(tmp_path / "topic_feed.parquet"))
        return str(tmp_path)

    return write


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_chapter_revisions_add_up_to_the_published_totals(spark, sf001):
    found = {(r.hs, r.month, r.type_of_trade): r for r in trade.trade_chapter_revisions(spark, sf001).collect()}
    totals = trade.reshaped(spark, sf001).groupBy("hs", "month", "type_of_trade").sum("trade_values").collect()
    assert found
    for r in totals:
        if (r.hs, r.month, r.type_of_trade) in found:
            assert found[r.hs, r.month, r.type_of_trade].last_total == pytest.approx(r[3] or 0)


def test_a_damaged_workbook_gives_its_problem_and_no_cells(spark, tmp_path):
    def book(parts):
        with zipfile.ZipFile(tmp_path / "book", "w") as z:
            for name, body in parts.items():
                z.writestr(name, body)
        return bytearray((tmp_path / "book").read_bytes())

    # made-up files: a good workbook, one with a broken second sheet, and a web page saved as a workbook
    files = [("good.xlsx", book(WORKBOOK)), ("half.xlsx", book(WORKBOOK | {"xl/worksheets/sheet2.xml": "<worksheet"})), ("page.xls", bytearray(b"<html>"))]
    rows = decode_files(spark.createDataFrame(files, "file string, content binary")).collect()
    assert {(r.file, r.problem is None) for r in rows} == {("good.xlsx", True), ("half.xlsx", False), ("page.xls", False)}
    assert len([r for r in rows if r.problem]) == 2 and all(r.cells is None for r in rows if r.problem)
