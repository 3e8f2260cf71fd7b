"""Period parsing and printing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "yyyy-MM-dd"
DAY_FIRST = "dd/MM/yyyy"


def day_first_or_iso(c: Column) -> Column:
    """Trimmed text read as ``dd/MM/yyyy`` or ``yyyy-MM-dd``; anything else is NULL."""
    s = F.trim(c)
    return F.coalesce(F.try_to_date(s, DAY_FIRST), F.try_to_date(s, ISO))


def is_iso_text(c: Column) -> Column:
    return F.coalesce(F.trim(c).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.lit(False))


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def quarter_start(c: Column) -> Column:
    return F.trunc(c, "quarter")


def make_quarter(year: Column, quarter: Column) -> Column:
    """First day of quarter ``quarter`` of ``year`` (the ``Q`` pattern letter cannot parse)."""
    return F.make_date(year.try_cast("int"), quarter.try_cast("int") * 3 - 2, F.lit(1))


def release_quarter(name: Column) -> Column:
    """Quarter start from the first ``YYYY Qn`` or ``Qn YYYY`` in a file name.

    Spaces are optional, case is ignored, and the year may not sit inside a longer digit run:
    ``2019Q4 ...``, ``Q1 2023 ...``, ``PINANGQ12022``, ``...Q32021(Revise08122021)``.
    """
    low = F.lower(name)
    yq = r"(?<![0-9])([0-9]{4})\s*q([1-4])"
    qy = r"q([1-4])\s*([0-9]{4})(?![0-9])"
    pos_yq = F.regexp_instr(low, F.lit(yq))
    pos_qy = F.regexp_instr(low, F.lit(qy))
    from_yq = make_quarter(F.regexp_extract(low, yq, 1), F.regexp_extract(low, yq, 2))
    from_qy = make_quarter(F.regexp_extract(low, qy, 2), F.regexp_extract(low, qy, 1))
    return (
        F.when((pos_yq > 0) & ((pos_qy == 0) | (pos_yq <= pos_qy)), from_yq)
        .when(pos_qy > 0, from_qy)
    )


# Month abbreviations of ``Mon-yy`` cells.
MONTH_ABBREVIATIONS = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
                       "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12}
SHEET_EPOCH = "1899-12-30"
SERIAL_RANGE = (32874, 73051)


def sheet_date(c: Column) -> Column:
    """A sheet date cell: a day serial in 32874-73051 counted from 1899-12-30 (floored),
    ``Mon-yy`` text (the month's first day; years 69-99 are 1900s), or an ISO date.
    Blank and anything else give NULL; :func:`sheet_date_violations` reports the latter."""
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    num = F.when(s.rlike(r"^[0-9]+(\.[0-9]+)?$"), s.try_cast("double"))
    serial = F.when(num.between(*SERIAL_RANGE),
                    F.date_add(F.lit(SHEET_EPOCH).cast("date"), F.floor(num).cast("int")))
    m = r"^([A-Za-z]{3})-([0-9]{2})$"
    month_map = F.create_map(*[F.lit(x) for kv in MONTH_ABBREVIATIONS.items() for x in kv])
    month_no = F.try_element_at(month_map, F.lower(F.regexp_extract(s, m, 1)))
    yy = F.regexp_extract(s, m, 2).try_cast("int")
    mon = F.when(s.rlike(m) & month_no.isNotNull(),
                 F.make_date(F.when(yy >= 69, yy + 1900).otherwise(yy + 2000), month_no, F.lit(1)))
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, ISO))
    return F.coalesce(serial, mon, iso)


def sheet_date_violations(df, col: str):
    """Rows whose non-blank date cell is none of the accepted forms (empty means all parse)."""
    s = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return df.filter((F.coalesce(s, F.lit("")) != "") & sheet_date(F.col(col)).isNull())


def release_year(name: Column) -> Column:
    """The last standalone ``20xx`` in a name (not inside a longer digit run), else NULL."""
    years = F.regexp_extract_all(name, F.lit(r"(?<![0-9])(20[0-9]{2})(?![0-9])"), 1)
    return F.try_element_at(years, F.lit(-1)).try_cast("int")


def base_year(text: Column) -> Column:
    """Base year from ``(2015=100)`` or the end of a ``2005-2021`` span, else NULL."""
    eq = F.regexp_extract(text, r"\((20[0-9]{2})\s*=\s*100\)", 1)
    span = F.regexp_extract(text, r"(?:19|20)[0-9]{2}\s*-\s*(20[0-9]{2})", 1)
    return F.coalesce(F.nullif(eq, F.lit("")), F.nullif(span, F.lit(""))).try_cast("int")
