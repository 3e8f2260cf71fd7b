"""House prices, unsold property and new launches from their workbooks, and the joint property publication.

All three come as decoded grids in one table of workbooks, where ``folder`` names the publication.  Each
function returns the rows to publish and the findings of its checks, so that a caller can check several
tables before it writes any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import make_quarter, release_quarter, release_year, sheet_date, sheet_date_violations
from statloom.functions.numbers import cell_number
from statloom.functions.text import classify, recode, squish, title_case
from statloom.operators.gates import GateError, contract_breaks, duplicate_keys, findings, missing_periods, raise_if_any
from statloom.operators.joins import null_safe_join
from statloom.operators.reshape import pivot_strict
from statloom.plans import property_sales
from statloom.session import scratch_dir, stored
from statloom.sinks.publish import with_printed_headers
from statloom.sinks.replace import guarded_replace
from statloom.sources.files import WORKBOOK_EXTENSIONS
from statloom.sources.grids import GRID_CONTRACT, below_header, carried, cell, kept_rows, on_sheets
from statloom.sources.tables import read_table

PRICES_AFTER = 2019
UNSOLD_FROM = dt.date(2021, 4, 1)
#: The published statistics, in the order of the price columns.
STATISTICS = ("Minimum", "25th Percentile", "Mean", "Median", "75th Percentile", "Maximum")
#: Status tables of unsold property, and what each counts.
STATUS_TABLES = {"TABLE 2": "Overhang", "TABLE 4": "Under construction", "TABLE 6": "Not constructed"}
#: Beginnings of the row labels of unsold property, and the columns they fill.
UNSOLD_MEASURES = {"unit": "units_launched", "unsold": "units_unsold", "value": "value_unsold_rm_mil"}
#: Letters of the unit columns of new launches, left to right, and the published types.
LAUNCH_TYPES = {
    "singlestoreyterrace": "Single storey terrace",
    "storeyterrace": "2/3 storey terrace",
    "singlestoreysemidetached": "Single storey semi-detached",
    "storeysemidetached": "2/3 storey semi-detached",
    "detached": "Detached",
    "townhouse": "Townhouse",
    "cluster": "Cluster",
    "lowcosthouse": "Low-cost house",
    "lowcostflat": "Low-cost flat",
    "flat": "Flat",
    "condominiumapartment": "Condominium/apartment",
}
LAUNCH_MEASURES = ["launched", "sold_3_months", "sold_6_months", "sold_9_months", "sold_12_months"]
LAUNCH_KEY = ["Date", "district", "property_type", "price_range"]
UNSOLD_KEY = ["Date", "status", "state", "price_range", "property_type"]
PRINTED = {
    "house_price": "House price", "status": "Status of property", "price_range": "Price range", "property_type": "Type",
    "units_launched": "Number of units launched", "units_unsold": "Number of unsold units", "value_unsold_rm_mil": "Unsold value (RM mil)",
    "launched": "Newly launches", "updated_as_of": "Updated as of", **{f"sold_{n}_months": f"Sold units (W{n})" for n in (3, 6, 9, 12)},
}


def _text(c: Column) -> Column:
    return squish(F.coalesce(c, F.lit("")))


def _sentence(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def _sheets(books: DataFrame, folder: str, pattern: str) -> DataFrame:
    return on_sheets(kept_rows(books.where(F.col("folder") == folder), WORKBOOK_EXTENSIONS), pattern)


def _sheet_counts(books: DataFrame, folder: str, rows: DataFrame, expected: int) -> DataFrame:
    """Findings for workbooks in which not exactly ``expected`` sheets gave rows."""
    files = kept_rows(books.where(F.col("folder") == folder), WORKBOOK_EXTENSIONS).select("file").distinct()
    counts = files.join(rows.groupBy("file").agg(F.count_distinct("sheet_no").alias("n")), "file", "left")
    return findings("sheets", counts.where(F.coalesce("n", F.lit(0)) != expected), F.concat_ws(": ", "file", F.coalesce("n", F.lit(0)).cast("string")))


def _checks(out: DataFrame, key: list[str], period: str, first: dt.date | None, step: str) -> DataFrame:
    """Findings on a table to publish: NULL or missing periods, repeated keys, no rows."""
    nothing = findings("no rows", out.agg(F.count("*").alias("n")).where("n = 0"), F.lit(None))
    repeated = findings("duplicate key", duplicate_keys(out, key), F.concat_ws(" ", *key))
    start = first or out.agg(F.min(period)).first()[0]
    gaps = findings("missing period", missing_periods(out, period, start.isoformat(), step), F.col(period)) if start else nothing
    return contract_breaks(out, {period: "date"}, (period,)).union(nothing).union(repeated).union(gaps)


# ---------------------------------------------------------------------------- house prices

def house_prices(books: DataFrame, after: int = PRICES_AFTER) -> tuple[DataFrame, DataFrame]:
    """(Year, state, measure, house_price) for the country and its states, and the findings.

    The year stands in the file name.  Prices are read by position, because their headings vary; missing
    ones are left out.
    """
    dated = books.withColumn("year", release_year(F.col("file"))).where((F.col("year") > after) | F.col("year").isNull())
    rows = below_header(_sheets(dated, "house", "Keseluruhan.*"), lambda c: _text(c).rlike(r"(?i)^country\s*/\s*state$"))
    name = F.regexp_replace(title_case(_text(cell(F.col("col")))), r"^Wp\b\s*", "")
    prices = F.array(*[F.struct(F.lit(x).alias("measure"), cell_number(cell(F.col("col") + i)).alias("house_price")) for i, x in enumerate(STATISTICS, 1)])
    out = rows.select("file", F.col("year").alias("Year"), recode(name, {"Pulau Pinang": "Penang"}).alias("state"), F.inline(prices))
    out = stored(out.where("state <> '' and house_price is not null"), "house-prices")
    undated = findings("no year", kept_rows(dated.where("folder = 'house' and year is null"), WORKBOOK_EXTENSIONS).select("file").distinct(), F.col("file"))
    yearly = out.withColumn("Date", F.make_date("Year", F.lit(1), F.lit(1)))
    problems = _checks(yearly, ["Year", "state", "measure"], "Date", dt.date(after + 1, 1, 1), "1 year")
    return out.drop("file"), problems.union(undated).union(_sheet_counts(dated, "house", rows, 1))


# ---------------------------------------------------------------------------- unsold property

def property_type(c: Column) -> Column:
    """A type's heading without the spellings that drift between releases."""
    label = F.regexp_replace(_sentence(_text(c)), r"\s*([-/])\s*", "$1")
    label = F.regexp_replace(F.regexp_replace(label, r"\b([dD])etach(ed)*\b", "$1etached"), r"\bterraced\b", "terrace")
    return F.replace(label, F.lit("Low cost"), F.lit("Low-cost"))


def unsold_property(books: DataFrame, since: dt.date = UNSOLD_FROM) -> tuple[DataFrame, DataFrame]:
    """Units launched, units unsold and their value per UNSOLD_KEY, and the findings.

    A price range has a row per measure.  The measures are named only in the first block of a sheet, and every
    block keeps their order.  A release saved more than once counts once; copies that differ are a finding.
    """
    dated = books.withColumn("Date", release_quarter(F.col("file"))).where((F.col("Date") >= F.lit(since)) | F.col("Date").isNull())
    rows = stored(below_header(_sheets(dated, "unsold", "|".join(STATUS_TABLES)), lambda c: F.lower(_text(c)) == "state").where(
        F.lower(_text(F.get("header", F.col("col") + 1))) == "price range"), "unsold-rows")
    label, price = _text(cell(F.col("col"))), _text(cell(F.col("col") + 1))
    is_state = (label != "") & (label == F.upper(label))
    named = rows.where((label != "") & ~is_state).groupBy("file", "sheet_no", F.lower(label).alias("label")).agg(F.min("row").alias("first"))
    order = named.groupBy("file", "sheet_no").agg(F.array_sort(F.collect_list(F.struct("first", "label"))).alias("labels"))
    places = F.sequence(F.col("col") + 2, F.size("header") - 1)
    typed = F.filter(F.transform(places, lambda i: F.struct(property_type(F.get("header", i)).alias("property_type"), cell_number(cell(i)).alias("value"))),
                     lambda x: ~F.lower(x["property_type"]).isin("", "total"))
    body = rows.withColumns({"state": carried(F.when(is_state, title_case(label))), "price_range": carried(F.when(price != "", price)),
                             "from_row": carried(F.when(price != "", F.col("row"))), "values": typed}).where(
        F.exists("values", lambda x: x["value"].isNotNull()))
    body = body.join(order, ["file", "sheet_no"], "left").withColumn("label", F.get("labels", F.col("row") - F.col("from_row"))["label"])
    measure = classify(F.col("label"), [(f"^{start}", name) for start, name in UNSOLD_MEASURES.items()])
    status = recode(F.upper(_text(F.col("sheet"))), STATUS_TABLES)
    long = stored(body.select("file", "Date", status.alias("status"), "state", F.regexp_replace(squish(F.replace("price_range", F.lit("RM"), F.lit(""))), r"\s*([-/])\s*", "$1").alias(
        "price_range"), measure.alias("measure"), F.inline("values")).where("lower(price_range) <> 'total' and state <> 'Malaysia'"), "unsold-cells")
    each, repeated = pivot_strict(long, ["file", *UNSOLD_KEY], "measure", "value", list(UNSOLD_MEASURES.values()))
    copies = each.groupBy("Date").agg(F.count_distinct("file").alias("files"))
    out = each.groupBy(*[c for c in each.columns if c != "file"]).agg(F.count("*").alias("_held"))
    differing = null_safe_join(out, copies, ["Date"]).where("_held <> files").select("Date").distinct()
    out = stored(out.drop("_held"), "unsold-property")
    problems = (_checks(out, UNSOLD_KEY, "Date", since, "3 months")
                .union(findings("copies differ", differing, F.col("Date")))
                .union(findings("row label", long.where("measure is null").select("file", "status").distinct(), F.concat_ws(" ", "file", "status")))
                .union(findings("duplicate cell", repeated, F.concat_ws(" ", "file", *UNSOLD_KEY)))
                .union(_sheet_counts(dated, "unsold", rows, len(STATUS_TABLES))))
    return out, problems


# ---------------------------------------------------------------------------- new launches

def new_launches(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Units launched, and sold within 3 to 12 months, per LAUNCH_KEY, and the findings.

    A sheet has a section per district and launch quarter, named once.  A section without a quarter, such as
    ``LAUNCHED WITHIN 3 QUARTERS``, belongs to none.  Releases repeat earlier quarters; the newest owns each cell.
    """
    dated = books.withColumn("updated_as_of", release_quarter(F.col("file")))
    rows = below_header(_sheets(dated, "launch", "PULAU PINANG"), lambda c: _text(c).rlike(r"(?i)^state\s*&\s*district$"))
    section, price = _text(cell(F.col("col"))), _text(cell(F.col("col") + 1))
    launched, quarter = section.rlike("(?i)^launched (with)?in "), r"(?i)q([1-4])\s*([0-9]{4})"
    launch = F.when(section.rlike(quarter), make_quarter(F.regexp_extract(section, quarter, 2), F.regexp_extract(section, quarter, 1)))
    span, what = _text(cell(F.col("col") + 2)), F.lower(_text(cell(F.col("col") + 3)))
    months = F.regexp_extract(span, r"(?i)^within ([0-9]+) months$", 1)
    measure = F.when(what == "unit launched", "launched").when(months != "", F.concat(F.lit("sold_"), months, F.lit("_months")))
    heads = F.transform(F.filter("header", lambda c: _text(c) != ""), lambda c: F.regexp_replace(F.lower(c), "[^a-z]", ""))
    units = F.array(*[F.struct(F.lit(x).alias("property_type"), cell_number(cell(F.col("col") + 4 + 2 * i)).alias("value")) for i, x in enumerate(LAUNCH_TYPES.values())])
    rows = stored(rows.select(
        "file", "sheet_no", "updated_as_of", F.slice(heads, 4, 99).alias("heads"), carried(launch, launched).alias("Date"),
        carried(F.when((section != "") & ~launched, title_case(section))).alias("district"), carried(F.when(price != "", price)).alias("price"),
        measure.alias("measure"), units.alias("units")), "launch-rows")
    kept = rows.where("Date is not null and measure is not null and district <> 'Pulau Pinang' and upper(price) <> 'TOTAL'")
    price_range = _sentence(F.regexp_replace(squish(F.replace("price", F.lit("RM"), F.lit(""))), r"\s*([-/])\s*", "$1"))
    long = stored(kept.where(F.exists("units", lambda x: x["value"].isNotNull())).select(
        "file", "updated_as_of", "Date", "district", price_range.alias("price_range"), "measure", F.inline("units")), "launch-cells")
    wide, repeated = pivot_strict(long, ["updated_as_of", *LAUNCH_KEY], "measure", "value", LAUNCH_MEASURES)
    out = stored(property_sales.latest_release(wide, LAUNCH_KEY, "updated_as_of"), "new-launches")
    changed = rows.where(F.col("heads") != F.array(*map(F.lit, [*LAUNCH_TYPES, "total"]))).select("file").distinct()
    problems = (_checks(out, LAUNCH_KEY, "Date", None, "3 months")
                .union(findings("headings", changed, F.col("file")))
                .union(findings("no release quarter", rows.where("updated_as_of is null").select("file").distinct(), F.col("file")))
                .union(findings("duplicate cell", repeated, F.concat_ws(" ", "file", *LAUNCH_KEY)))
                .union(_sheet_counts(dated, "launch", rows, 1)))
    return out, problems


# ---------------------------------------------------------------------------- publications

def _published(spark: SparkSession, name: str, table: tuple[DataFrame, DataFrame], target: str | None) -> DataFrame:
    out, problems = table
    raise_if_any(problems, f"{name} cannot be published")
    if not guarded_replace(spark, with_printed_headers(property_sales.sheet_text(out), PRINTED), target or f"{scratch_dir(spark, name)}/published", property_sales.MAX_SHRINK):
        raise GateError(f"{name} would shrink the published table by more than 10%")
    return out


def house_prices_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Six price statistics per state and year after 2019, checked and published."""
    return _published(spark, "house-prices", house_prices(read_table(spark, data_dir, "book_grid")), target)


def unsold_property_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Unsold property per state, status, price range and type from 2021 Q2, checked and published."""
    return _published(spark, "unsold-property", unsold_property(read_table(spark, data_dir, "book_grid")), target)


def new_launches_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """New launches per district, type and price range, the newest release owning each cell, checked and published."""
    return _published(spark, "new-launches", new_launches(read_table(spark, data_dir, "book_grid")), target)


def property_release_publish(spark: SparkSession, data_dir: str, targets: dict[str, str] | None = None) -> DataFrame:
    """Check all four property tables, then write each to its own target; (output, n_rows, newest, written).

    A finding in any table stops the run before the first write.  A write that fails, or is refused because the
    target would lose more than a tenth of its rows, doesn't stop the others; the run then fails and names it.
    """
    books, sales = read_table(spark, data_dir, "book_grid"), read_table(spark, data_dir, "property_grid")
    raise_if_any(contract_breaks(books, GRID_CONTRACT | {"folder": "string"}, ("folder", "file", "row", "cells")), "the workbooks are not as declared")
    tables = {"transactions": property_sales.transactions_with_findings(sales), "house_prices": house_prices(books),
              "unsold": unsold_property(books), "newly_launched": new_launches(books)}
    problems = None
    for name, (_, found) in tables.items():
        named = found.select(F.lit(name).alias("output"), "gate", "detail")
        problems = named if problems is None else problems.union(named)
    raise_if_any(problems, "no property table was written")
    root, done, failed = scratch_dir(spark, "property-release"), [], {}
    for name, (out, _) in tables.items():
        newest = F.make_date(F.max("Year"), F.lit(1), F.lit(1)) if name == "house_prices" else F.max("Date")
        done.append((name, *out.agg(F.count("*"), newest).first(), True))
        printed = PRINTED if name != "transactions" else property_sales.PRINTED
        try:
            if not guarded_replace(spark, with_printed_headers(property_sales.sheet_text(out), printed), (targets or {}).get(name, f"{root}/{name}"), property_sales.MAX_SHRINK):
                failed[name] = "would lose more than 10% of its rows"
        except Exception as error:  # whatever stops one write must not stop the others
            failed[name] = str(error)
    if failed:
        raise GateError(f"property tables not written: {failed}")
    return spark.createDataFrame(done, "output string, n_rows long, newest date, written boolean")


def parsed_tab(tab: DataFrame) -> DataFrame:
    """A live tab with ``date`` as a date: day numbers, ``Sep-20`` and ISO text are read, and blanks are NULL.

    Any other date stops the run; all of them are stored with their rows.
    """
    raise_if_any(sheet_date_violations(tab, "date"), "dates of the live tab can't be read")
    return tab.withColumn("date", sheet_date(F.col("date")))


def sheet_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live property tabs with their mixed date cells parsed."""
    return parsed_tab(read_table(spark, data_dir, "live_tab"))
