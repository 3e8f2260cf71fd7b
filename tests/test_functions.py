import datetime as dt

import pytest
from pyspark.sql import functions as F

from statloom.functions import dates, numbers, text


def _col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_release_quarter(spark):
    names = ["2011Q3 x", "PINANGQ12022", "x Q3 2024 y", "Penang Q32021(Revise08122021)", "2020 H1", "q12019"]
    got = [r[0] for r in _col(spark, names).select(dates.release_quarter(F.col("v"))).collect()]
    assert got == [dt.date(2011, 7, 1), dt.date(2022, 1, 1), dt.date(2024, 7, 1), dt.date(2021, 7, 1), None,
                   dt.date(2019, 1, 1)]


def test_sheet_dates(spark):
    vals = ["44104", "Sep-20", "2024-07-01", "  ", None, "2020", "someday", "Jan-98", "44104.7"]
    df = _col(spark, vals)
    got = [r[0] for r in df.select(dates.sheet_date(F.col("v"))).collect()]
    assert got == [dt.date(2020, 9, 30), dt.date(2020, 9, 1), dt.date(2024, 7, 1), None, None, None, None,
                   dt.date(1998, 1, 1), dt.date(2020, 9, 30)]
    assert sorted(r.v for r in dates.sheet_date_violations(df, "v").collect()) == ["2020", "someday"]


def test_day_first_or_iso(spark):
    got = [r[0] for r in _col(spark, ["01/02/2020", " 2020-03-01 ", "2020-13-01", "junk", None]).select(
        dates.day_first_or_iso(F.col("v"))).collect()]
    assert got == [dt.date(2020, 2, 1), dt.date(2020, 3, 1), None, None, None]


def test_decimal_text(spark):
    got = [r[0] for r in _col(spark, [101.0, 0.5, 12345678.0, 1e-4, None, -2.25, 0.0,
                                   0.000123456789012345, -1.5e20, 123456789.25], "double").select(
        numbers.decimal_text(F.col("v"))).collect()]
    assert got == ["101.0", "0.5", "12345678.0", "0.0001", None, "-2.25", "0.0",
                   "0.000123456789012345", "-150000000000000000000.0", "123456789.25"]


def test_plain_number(spark):
    got = [r[0] for r in _col(spark, ["1", "-2.5", "+.5", "1,234", "-", "", None, "1e3", " 7", "5\n"]).select(
        numbers.plain_number(F.col("v"))).collect()]
    assert got == [1.0, -2.5, 0.5, None, None, None, None, None, None, None]


def test_title_case_keeps_letters_after_punctuation(spark):
    got = [r[0] for r in _col(spark, ["LAIN-LAIN", "KLIA, SEPANG", "pulau pinang", None, "o'neil"]).select(
        text.title_case(F.col("v"))).collect()]
    assert got == ["Lain-Lain", "Klia, Sepang", "Pulau Pinang", None, "O'Neil"]


def test_pad_code(spark):
    got = [r[0] for r in _col(spark, ['="5"', "05", "5", "123", "abc", None]).select(
        text.pad_code(F.col("v"))).collect()]
    assert got == ["05", "05", "05", "123", "abc", None]


def test_clean_name(spark):
    got = [r[0] for r in _col(spark, ["May 2026 Imports Value (MYR)", "  No. ", None]).select(
        text.clean_name(F.col("v"))).collect()]
    assert got == ["may_2026_imports_value_myr", "no", ""]
