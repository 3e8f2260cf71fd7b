"""Monthly commodity-trade extracts: one state per file, partner countries by HS chapter, with
one value column per month and trade direction.

Files carry 0-3 title rows above the header, headers vary in spelling, case and order, and
re-issued files revise earlier ones.  The reshape finds each file's header row and column
roles as a per-file table, melts each data row into one row per value column, and keeps the
last file by name for every key.  Reports on the reshaped rows follow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.numbers import DECIMAL_WITH_EXPONENT, PLAIN_DECIMAL, plain_number
from statloom.functions.text import clean_name, letters_upper, pad_code, recode, strip
from statloom.operators.gates import GateError, missing_periods
from statloom.session import scratch_dir, stored
from statloom.sinks.replace import append_periods
from statloom.sinks.snapshots import write_snapshot
from statloom.sources.files import TRADE_EXTENSIONS, inbox_files
from statloom.sources.grids import cell, first_index, kept_rows
from statloom.sources.tables import read_table, tasks_for

KEY = ["state", "type_of_trade", "hs", "country", "month"]
HEADER_SCAN_ROWS = 8
# Sheet rows whose keys one task compares between files.
ROWS_PER_TASK = 250_000
# Partner spellings that differ between extracts, mapped to one name.
COUNTRY_ALIASES = {
    "ANTIGUA & BARBUDA": "ANTIGUA AND BARBUDA",
    "OTHER COUNTRIES,NES": "OTHER COUNTRIES, NES.",
    "UNITED STATE MINOR OUTLYING ISLANDS": "UNITED STATES MINOR OUTLYING ISLANDS",
}
# Aggregate rows that are not a state (upper-cased, letters only).
NON_STATE_ROWS = ("", "PENMSIA")
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
SERIES_START = "2016-01-01"


# ---------------------------------------------------------------------------- inbox

def inbox_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox files with their extension, whether the trade job reads them, and their row counts."""
    return inbox_files(read_table(spark, data_dir, "trade_grid"), TRADE_EXTENSIONS)


# ---------------------------------------------------------------------------- headers

def first_sheet(grid: DataFrame) -> DataFrame:
    return kept_rows(grid, TRADE_EXTENSIONS).filter(F.col("sheet_no") == 0)


def header_rows(grid: DataFrame) -> DataFrame:
    """Per kept file: the header row (first of rows 0-7 with whole cells 'state' and 'chapter',
    else 0) and its cleaned column names.  One partial aggregation over the top rows only."""
    top = first_sheet(grid).filter(F.col("row") < HEADER_SCAN_ROWS)
    norm = F.transform("cells", lambda c: F.lower(F.trim(c)))
    is_header = F.array_contains(norm, "state") & F.array_contains(norm, "chapter")
    agg = top.groupBy("file").agg(
        F.min(F.when(is_header, F.struct("row", "cells"))).alias("hdr"),
        F.max(F.when(F.col("row") == 0, F.col("cells"))).alias("row0"),
    )
    return agg.select(
        "file",
        F.coalesce(F.col("hdr.row"), F.lit(0)).alias("header_row"),
        F.transform(F.coalesce(F.col("hdr.cells"), F.col("row0")), clean_name).alias("columns"),
    )


def titled_header_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row of each commodity-trade file below its title rows, with cleaned column names."""
    return header_rows(read_table(spark, data_dir, "trade_grid"))


def month_of_name(name: Column) -> Column:
    """First day of the month named by a cleaned header (first 20xx year; earliest month token)."""
    year = F.regexp_extract(name, r"(20[0-9]{2})", 1)
    month_no = F.lit(None).cast("int")
    for i, abbr in reversed(list(enumerate(MONTH_ABBREVIATIONS, start=1))):
        month_no = F.when(name.rlike(f"(?<![a-z]){abbr}"), F.lit(i)).otherwise(month_no)
    return F.when(year != "", F.make_date(year.try_cast("int"), month_no, F.lit(1)))


def value_columns(headers: DataFrame) -> DataFrame:
    """One row per file and value column: position, cleaned name, month and trade direction."""
    cols = headers.select("file", F.posexplode("columns").alias("position", "column"))
    name = F.col("column")
    month = month_of_name(name)
    return cols.filter((name.contains("import") | name.contains("export")) & month.isNotNull()).select(
        "file", F.col("position").cast("int").alias("position"), "column", month.alias("month"),
        F.when(name.contains("import"), "imports").otherwise("exports").alias("type_of_trade"),
    )


def trade_file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and trade direction of each value column header of each commodity-trade file."""
    return value_columns(header_rows(read_table(spark, data_dir, "trade_grid")))


def file_layouts(grid: DataFrame) -> DataFrame:
    """Per kept file: header row, the state, chapter and partner positions, its value columns, and
    the file's rank in name order.

    The table has one row per file and is stored once: it is joined to every data row.  The rank turns "later file, then later row" into one ``long``
    (``file_rank << 32 | row``), so keep-last aggregations stay in hash aggregation; the window
    that assigns it runs over file names only.
    """
    headers = header_rows(grid)
    cols = F.col("columns")
    hs_exact = first_index(cols, lambda c: c == "chapter")
    hs_loose = first_index(cols, lambda c: c.contains("chapter") & ~c.contains("desc"))
    country = F.coalesce(first_index(cols, lambda c: c.contains("country")),
                         first_index(cols, lambda c: c.contains("partner")))
    roles = headers.select(
        "file", "header_row",
        first_index(cols, lambda c: c.contains("state")).alias("state_pos"),
        F.coalesce(hs_exact, hs_loose).alias("hs_pos"),
        country.alias("country_pos"),
    )
    values = value_columns(headers).groupBy("file").agg(
        F.collect_list(F.struct("position", "month", "type_of_trade")).alias("values")
    )
    names = roles.select("file").withColumn("file_rank", F.row_number().over(Window.orderBy("file")))
    return stored(roles.join(values, "file").join(names, "file"), "trade-layouts")


# ---------------------------------------------------------------------------- reshape

def data_rows(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every data row below each file's header, with its state, chapter, partner and the file's value columns.

    Non-state rows (blank state, ``PEN M'SIA``, ``Grand Total`` with state 0, footers) are dropped.
    The per-file layout table has one row per file; AQE broadcasts it when its measured size
    is small and shuffles both sides by file otherwise.
    """
    body = first_sheet(grid).join(layouts, "file").filter(F.col("row") > F.col("header_row"))
    state = cell(F.col("state_pos"))
    body = body.filter(~letters_upper(state).isin(*NON_STATE_ROWS))
    country = cell(F.col("country_pos"))
    return body.select(
        "file", "row", F.col("file_rank").alias("_rank"),
        ((F.col("file_rank").cast("long") * F.lit(1 << 32)) + F.col("row")).alias("_order"),
        state.alias("state"),
        pad_code(cell(F.col("hs_pos"))).alias("hs"),
        recode(country, COUNTRY_ALIASES).alias("country"),
        "cells", "values",
    )


def melted_rows(grid: DataFrame) -> DataFrame:
    """Every data row below each file's header, one row per value column, with file and row."""
    return data_rows(grid, file_layouts(grid)).withColumn("v", F.explode("values")).select(
        "file", "row", "_rank", "_order", "state", "hs", "country",
        F.col("v.month").alias("month"), F.col("v.type_of_trade").alias("type_of_trade"),
        plain_number(cell(F.col("v.position"))).alias("trade_values"),
    )


def values_by_file(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per file and key: the file's rank in name order and its value ``v``, that of its last row with the key.

    The sheet rows are dealt out by state, chapter and partner before they are melted, so these texts travel once
    for all months of a row, and grouping the result by key moves nothing again.  The number of tasks follows the
    number of rows, which bounds the keys that one task holds.
    """
    tasks = max(grid.sparkSession.sparkContext.defaultParallelism, tasks_for(grid, ROWS_PER_TASK))
    values = F.transform("values", lambda v: F.struct(v["month"].alias("month"), v["type_of_trade"].alias("type_of_trade"), cell(v["position"]).alias("text")))
    rows = data_rows(grid, layouts).select("_rank", "row", "state", "hs", "country", values.alias("values"))
    melted = rows.repartition(tasks, "state", "hs", "country").select("_rank", "row", "state", "hs", "country", F.inline("values"))
    return melted.groupBy("_rank", *KEY).agg(F.max_by(plain_number(F.col("text")), "row").alias("v"))


def last_file_wins(rows: DataFrame, by_file: bool = False) -> DataFrame:
    """One row per key: the value of the last file by name, then the last row.

    A partial hash aggregation (``max_by`` on the file-rank/row ``long``) rather than a window,
    so a hot key is combined map-side.  With ``by_file`` the rule applies within each file only.
    """
    keys = (["file"] if by_file else []) + KEY
    order = F.col("row") if by_file else F.col("_order")
    return rows.groupBy(*keys).agg(F.max_by("trade_values", order).alias("trade_values"))


def reshape(grid: DataFrame) -> DataFrame:
    """Long rows per state, direction, chapter, partner and month; the last file wins each key."""
    return last_file_wins(melted_rows(grid)).select(*KEY, "trade_values")


def reshaped(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape(read_table(spark, data_dir, "trade_grid"))


def trade_by_commodity_append(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                              target: str | None = None) -> DataFrame:
    """Reshape the extracts, write dated CSV and Parquet snapshots, append unseen months to the live table.

    Returns the reshaped rows (read back from the Parquet snapshot, so they are computed once).
    """
    run_date = run_date or dt.date.today()
    root = scratch_dir(spark, "trade-commodity")
    out = reshaped(spark, data_dir)
    snap = write_snapshot(out, f"{root}/parquet", run_date, "parquet")
    result = spark.read.parquet(snap)
    write_snapshot(result, f"{root}/csv", run_date, "csv", csv_date_format="yyyy/MM/dd")
    append_periods(result, target or f"{root}/live", "month")
    return result


# ---------------------------------------------------------------------------- reports

def monthly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("state", "month", "type_of_trade").agg(
        F.sum("trade_values").alias("total_value"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("trade_values").isNull()).alias("n_null"),
        F.count_distinct("country").alias("n_partners"),
    )


def trade_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total exports and imports per state and month, with row and partner counts."""
    return monthly_totals(reshaped(spark, data_dir))


def top_partners(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest partners per month and direction.  The ranking window runs on the
    per-country sums, one small group per month and direction."""
    sums = (
        rows.filter(F.col("trade_values").isNotNull())
        .groupBy("month", "type_of_trade", "country")
        .agg(F.sum("trade_values").alias("total_value"))
    )
    w = Window.partitionBy("month", "type_of_trade").orderBy(F.desc("total_value"), F.asc_nulls_first("country"))
    return sums.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "month", "type_of_trade", "rank", "country", "total_value"
    )


def trade_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest partner countries per month and trade direction, summed over states."""
    return top_partners(reshaped(spark, data_dir))


def chapter_share(rows: DataFrame) -> DataFrame:
    per_hs = rows.groupBy("state", "month", "type_of_trade", "hs").agg(F.sum("trade_values").alias("value"))
    totals = per_hs.groupBy("state", "month", "type_of_trade").agg(F.sum("value").alias("total"))
    j = per_hs.join(totals, ["state", "month", "type_of_trade"])
    return j.select(
        "state", "month", "type_of_trade", "hs", "value", "total",
        F.when(F.col("total") != 0, F.col("value") / F.col("total")).alias("share"),
    )


def trade_chapter_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each HS chapter's share of a state's monthly exports or imports."""
    return chapter_share(reshaped(spark, data_dir))


def month_gaps(rows: DataFrame) -> DataFrame:
    return missing_periods(rows, "month", SERIES_START, "1 month", by=["state"])


def trade_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing from each state's series between January 2016 and its newest month.

    An empty input fails the gate.
    """
    rows = stored(reshaped(spark, data_dir).select("state", "month").distinct(), "state-months")
    if rows.isEmpty():
        raise GateError("no commodity-trade rows: cannot check month coverage")
    return month_gaps(rows)


def revision_report(grid: DataFrame) -> DataFrame:
    """Keys present in two or more files whose first and last file values differ.

    Files are compared by their rank in name order, so both aggregations are hash aggregations;
    the file names are joined back from the per-file table.
    """
    layouts = file_layouts(grid)
    g = values_by_file(grid, layouts).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("_rank").alias("_first"), F.max("_rank").alias("_last"),
        F.min_by("v", "_rank").alias("first_value"), F.max_by("v", "_rank").alias("last_value"),
    ).filter((F.col("n_files") >= 2) & ~F.col("first_value").eqNullSafe(F.col("last_value")))
    names = layouts.select(F.col("file_rank").alias("_r"), "file")
    first = names.select(F.col("_r").alias("_first"), F.col("file").alias("first_file"))
    last = names.select(F.col("_r").alias("_last"), F.col("file").alias("last_file"))
    return g.join(first, "_first").join(last, "_last").select(
        *KEY, "first_file", "last_file", "first_value", "last_value", "n_files")


def trade_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade values revised between files covering the same key: first and last file value."""
    return revision_report(read_table(spark, data_dir, "trade_grid"))


def trade_chapter_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chapter, month and direction: how far revised files moved the published total.

    A key counts with its value in the first and in the last file that holds it.
    """
    grid = read_table(spark, data_dir, "trade_grid")
    keys = values_by_file(grid, file_layouts(grid)).groupBy(*KEY).agg(F.min_by("v", "_rank").alias("first"), F.max_by("v", "_rank").alias("last"))
    totals = keys.groupBy("hs", "month", "type_of_trade").agg(
        F.coalesce(F.sum("first"), F.lit(0.0)).alias("first_total"), F.coalesce(F.sum("last"), F.lit(0.0)).alias("last_total"),
        F.count(F.lit(1)).alias("n_keys"), F.count_if(~F.col("first").eqNullSafe(F.col("last"))).alias("n_revised"))
    change = F.col("last_total") - F.col("first_total")
    return totals.where("n_revised > 0").select(
        "hs", "month", "type_of_trade", "first_total", "last_total", change.alias("change"),
        F.when(F.col("first_total") != 0, change / F.col("first_total")).alias("change_share"), "n_keys", "n_revised")


def profile(rows: DataFrame, approx: bool = False, lg_k: int = 14) -> DataFrame:
    """Per month and overall (month NULL): rows, blank values, distinct states, countries, chapters.

    ``approx`` uses mergeable HLL sketches: exact for small counts, about 1% error above, and no
    shuffle of distinct values.
    """
    def distinct(c: str) -> Column:
        if approx:
            return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")
        return F.count_distinct(c)

    return rows.rollup("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("trade_values").isNull()).alias("blank_values"),
        distinct("state").alias("states"),
        distinct("country").alias("countries"),
        distinct("hs").alias("chapters"),
    )


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of commodity trade: row, blank and distinct counts, plus a whole-input row."""
    return profile(reshaped(spark, data_dir))


def period_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-month profile with approximate distinct counts, for very large histories."""
    return profile(reshaped(spark, data_dir), approx=True)


def value_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per chapter and direction (rank error <= n/accuracy)."""
    q = F.percentile_approx("trade_values", [0.5, 0.9], accuracy)
    return (
        rows.filter(F.col("trade_values").isNotNull())
        .groupBy("hs", "type_of_trade")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("hs", "type_of_trade", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def trade_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of trade values per HS chapter and direction."""
    return value_quantiles(reshaped(spark, data_dir))


def text_in_numbers(grid: DataFrame, n: int = 5) -> DataFrame:
    """Per file, the first ``n`` distinct non-numeric texts (code-point order) in value cells of kept rows."""
    layouts = file_layouts(grid)
    body = first_sheet(grid).join(layouts, "file").filter(F.col("row") > F.col("header_row"))
    body = body.filter(~letters_upper(cell(F.col("state_pos"))).isin(*NON_STATE_ROWS))
    texts = body.select("file", F.explode(F.transform("values", lambda v: cell(v["position"]))).alias("raw"))
    t = F.regexp_replace(strip(F.col("raw")), r"^'+", "")
    found = texts.select("file", t.alias("value")).filter(
        F.col("value").isNotNull() & (F.col("value") != "") & ~F.col("value").rlike(DECIMAL_WITH_EXPONENT)
    ).distinct()
    w = Window.partitionBy("file").orderBy("value")
    return found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select("file", "rank", "value")


def trade_text_in_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade file, the first five distinct non-numeric texts found in value cells."""
    return text_in_numbers(read_table(spark, data_dir, "trade_grid"))


def sheet_safe(grid: DataFrame) -> DataFrame:
    """Cells rendered so a sheet never reads them as formulas: NULL to '', and an apostrophe before
    text starting with =, +, - or @ unless it is a plain number."""
    def safe(c: Column) -> Column:
        c = F.coalesce(c, F.lit(""))
        risky = c.rlike(r"^[=+\-@]") & ~c.rlike(PLAIN_DECIMAL)
        return F.when(risky, F.concat(F.lit("'"), c)).otherwise(c)

    return kept_rows(grid, TRADE_EXTENSIONS).select("file", "row", F.transform("cells", safe).alias("cells"))


def sheet_safe_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity-trade extract rows rendered as sheet-safe text."""
    return sheet_safe(read_table(spark, data_dir, "trade_grid"))


def copies(grid: DataFrame) -> DataFrame:
    """Files saved more than once (``name (n).ext``): whether all copies hold the same rows.

    Rows compare as (sheet_no, cells) multisets: each distinct row and its count per file must
    occur in every file of the group.  Only counts are shuffled, never whole files.
    """
    base = F.regexp_replace("file", r" \([0-9]+\)(\.[^.]*)$", "$1")
    g = grid.select(base.alias("base"), "file", "sheet_no", "cells")
    files = g.groupBy("base").agg(F.count_distinct("file").alias("n_files"), F.min("file").alias("first_file"))
    files = files.filter(F.col("n_files") >= 2)
    per_file = g.join(files.select("base"), "base", "left_semi").groupBy("base", "file", "sheet_no", "cells").agg(
        F.count(F.lit(1)).alias("cnt"))
    spread = per_file.groupBy("base", "sheet_no", "cells", "cnt").agg(F.count(F.lit(1)).alias("holders"))
    j = spread.join(files, "base")
    same = j.groupBy("base").agg(F.bool_and(F.col("holders") == F.col("n_files")).alias("identical"))
    out = files.join(same, "base", "left")
    return out.select(
        "base", F.col("n_files").cast("bigint").alias("n_files"),
        F.coalesce(F.col("identical"), F.lit(True)).alias("identical"),
        F.when(F.coalesce(F.col("identical"), F.lit(True)), F.col("first_file")).alias("kept"),
    )


def reconcile_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of files saved more than once and whether the copies hold the same rows."""
    return copies(read_table(spark, data_dir, "trade_grid"))


# ---------------------------------------------------------------------------- DuckDB statements

_MONTH_CASE = "CASE " + " ".join(
    f"WHEN regexp_matches(\"column\", '(^|[^a-z]){m}') THEN {i}" for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
) + " END"

TRADE_LAYOUT_SQL = f"""
WITH kept AS (
  SELECT * FROM trade_grid
  WHERE contains(file, '.') AND lower(regexp_extract(file, '\\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
    AND NOT starts_with(file, '~$') AND sheet_no = 0
), hdr AS (
  SELECT file, coalesce(min(CASE WHEN list_contains(list_transform(cells, lambda c: lower(trim(c))), 'state')
                                  AND list_contains(list_transform(cells, lambda c: lower(trim(c))), 'chapter') THEN row END), 0) AS header_row
  FROM kept WHERE row < 8 GROUP BY file
), headers AS (
  SELECT h.file, h.header_row,
         list_transform(k.cells, lambda c: trim(regexp_replace(lower(coalesce(c, '')), '[^a-z0-9]+', '_', 'g'), '_')) AS columns
  FROM hdr h JOIN kept k ON k.file = h.file AND k.row = h.header_row
), cols AS (
  SELECT file, unnest(columns) AS "column", unnest(generate_series(0, len(columns) - 1)) AS position FROM headers
), vc AS (
  SELECT file, position::INT AS position, "column",
         make_date(regexp_extract("column", '(20[0-9]{{2}})', 1)::INT, {_MONTH_CASE}, 1) AS month,
         CASE WHEN contains("column", 'import') THEN 'imports' ELSE 'exports' END AS type_of_trade
  FROM cols
  WHERE (contains("column", 'import') OR contains("column", 'export'))
    AND regexp_extract("column", '(20[0-9]{{2}})', 1) <> '' AND {_MONTH_CASE} IS NOT NULL
), roles AS (
  SELECT file, header_row,
    list_filter(generate_series(0, len(columns) - 1), lambda i: contains(columns[i + 1], 'state'))[1] AS state_pos,
    coalesce(list_filter(generate_series(0, len(columns) - 1), lambda i: columns[i + 1] = 'chapter')[1],
             list_filter(generate_series(0, len(columns) - 1), lambda i: contains(columns[i + 1], 'chapter')
                                                                      AND NOT contains(columns[i + 1], 'desc'))[1]) AS hs_pos,
    coalesce(list_filter(generate_series(0, len(columns) - 1), lambda i: contains(columns[i + 1], 'country'))[1],
             list_filter(generate_series(0, len(columns) - 1), lambda i: contains(columns[i + 1], 'partner'))[1]) AS country_pos
  FROM headers
), body AS (
  SELECT k.file, k.row, k.cells, r.state_pos, r.hs_pos, r.country_pos
  FROM kept k JOIN roles r ON k.file = r.file AND k.row > r.header_row
  WHERE regexp_replace(upper(coalesce(k.cells[r.state_pos + 1], '')), '[^\\p{{L}}]', '', 'g') NOT IN ('', 'PENMSIA')
    AND EXISTS (SELECT 1 FROM vc WHERE vc.file = k.file)
)
"""

TRADE_MELTED_SQL = TRADE_LAYOUT_SQL + """
, melted AS (
  SELECT b.file, b.row, b.cells[b.state_pos + 1] AS state, vc.type_of_trade,
    CASE WHEN regexp_replace(b.cells[b.hs_pos + 1], '[^0-9]', '', 'g') = '' THEN b.cells[b.hs_pos + 1]
         WHEN length(regexp_replace(b.cells[b.hs_pos + 1], '[^0-9]', '', 'g')) < 2
           THEN lpad(regexp_replace(b.cells[b.hs_pos + 1], '[^0-9]', '', 'g'), 2, '0')
         ELSE regexp_replace(b.cells[b.hs_pos + 1], '[^0-9]', '', 'g') END AS hs,
    CASE b.cells[b.country_pos + 1]
      WHEN 'ANTIGUA & BARBUDA' THEN 'ANTIGUA AND BARBUDA'
      WHEN 'OTHER COUNTRIES,NES' THEN 'OTHER COUNTRIES, NES.'
      WHEN 'UNITED STATE MINOR OUTLYING ISLANDS' THEN 'UNITED STATES MINOR OUTLYING ISLANDS'
      ELSE b.cells[b.country_pos + 1] END AS country,
    vc.month,
    CASE WHEN regexp_full_match(b.cells[vc.position + 1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN TRY_CAST(b.cells[vc.position + 1] AS DOUBLE) END AS trade_values
  FROM body b JOIN vc ON vc.file = b.file
)
"""

TRADE_RESHAPED_SQL = TRADE_MELTED_SQL + """
, reshaped AS (
  SELECT state, type_of_trade, hs, country, month, arg_max_null(trade_values, (file, row)) AS trade_values
  FROM melted GROUP BY state, type_of_trade, hs, country, month
)
"""

TITLED_HEADER_DETECT_SQL = TRADE_LAYOUT_SQL + "SELECT file, header_row::INT AS header_row, columns FROM headers"
TRADE_FILE_MONTHS_SQL = TRADE_LAYOUT_SQL + "SELECT file, position, \"column\", month, type_of_trade FROM vc"
TRADE_BY_COMMODITY_APPEND_SQL = TRADE_RESHAPED_SQL + "SELECT * FROM reshaped"
TRADE_MONTHLY_TOTALS_SQL = TRADE_RESHAPED_SQL + """
SELECT state, month, type_of_trade, sum(trade_values) AS total_value, count(*) AS n_rows,
       count(*) FILTER (WHERE trade_values IS NULL) AS n_null, count(DISTINCT country) AS n_partners
FROM reshaped GROUP BY ALL
"""
TRADE_TOP_PARTNERS_SQL = TRADE_RESHAPED_SQL + """
, sums AS (SELECT month, type_of_trade, country, sum(trade_values) AS total_value FROM reshaped
           WHERE trade_values IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month, type_of_trade ORDER BY total_value DESC, country ASC NULLS FIRST) AS rank FROM sums)
SELECT month, type_of_trade, rank::INT AS rank, country, total_value FROM ranked WHERE rank <= 10
"""
TRADE_CHAPTER_SHARE_SQL = TRADE_RESHAPED_SQL + """
, v AS (SELECT state, month, type_of_trade, hs, sum(trade_values) AS value FROM reshaped GROUP BY ALL),
t AS (SELECT state, month, type_of_trade, sum(value) AS total FROM v GROUP BY ALL)
SELECT v.state, v.month, v.type_of_trade, hs, value, total, CASE WHEN total <> 0 THEN value / total END AS share
FROM v JOIN t ON v.state = t.state AND v.month = t.month AND v.type_of_trade = t.type_of_trade
"""
TRADE_MONTH_GAPS_SQL = TRADE_RESHAPED_SQL + """
, newest AS (SELECT state, max(month) AS newest FROM reshaped GROUP BY state),
grid AS (SELECT state, unnest(generate_series(DATE '2016-01-01', newest, INTERVAL 1 MONTH))::DATE AS month FROM newest)
SELECT g.state, g.month FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM reshaped r WHERE r.state = g.state AND r.month = g.month)
"""
PERIOD_PROFILE_SQL = TRADE_RESHAPED_SQL + """
SELECT month, count(*) AS rows, count(*) FILTER (WHERE trade_values IS NULL) AS blank_values,
       count(DISTINCT state) AS states, count(DISTINCT country) AS countries, count(DISTINCT hs) AS chapters
FROM reshaped GROUP BY ROLLUP (month)
"""
TRADE_REVISION_REPORT_SQL = TRADE_MELTED_SQL + """
, per_file AS (
  SELECT file, state, type_of_trade, hs, country, month, arg_max_null(trade_values, row) AS v
  FROM melted GROUP BY ALL
), g AS (
  SELECT state, type_of_trade, hs, country, month, count(*) AS n_files, min((file, v)) AS f, max((file, v)) AS l
  FROM per_file GROUP BY state, type_of_trade, hs, country, month
)
SELECT state, type_of_trade, hs, country, month, f[1] AS first_file, l[1] AS last_file, f[2] AS first_value,
       l[2] AS last_value, n_files
FROM g WHERE n_files >= 2 AND f[2] IS DISTINCT FROM l[2]
"""
TRADE_TEXT_IN_NUMBERS_SQL = TRADE_LAYOUT_SQL + """
, t AS (
  SELECT DISTINCT b.file, regexp_replace(regexp_replace(b.cells[vc.position + 1], '^\\s+|\\s+$', '', 'g'), '^''+', '') AS value
  FROM body b JOIN vc ON vc.file = b.file
), r AS (
  SELECT file, value, row_number() OVER (PARTITION BY file ORDER BY value) AS rank FROM t
  WHERE value IS NOT NULL AND value <> ''
    AND NOT regexp_full_match(value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT file, rank::INT AS rank, value FROM r WHERE rank <= 5
"""
INBOX_FILE_FILTER_SQL = """
SELECT file, CASE WHEN contains(file, '.') THEN lower(regexp_extract(file, '\\.([^.]*)$', 1)) ELSE '' END AS extension,
       contains(file, '.') AND lower(regexp_extract(file, '\\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
         AND NOT starts_with(file, '~$') AS kept,
       count(*) AS n_rows
FROM trade_grid GROUP BY file
"""
SHEET_SAFE_EXPORT_SQL = """
SELECT file, row, list_transform(cells, lambda c: CASE
  WHEN regexp_matches(coalesce(c, ''), '^[=+\\-@]') AND NOT regexp_full_match(coalesce(c, ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  THEN '''' || coalesce(c, '') ELSE coalesce(c, '') END) AS cells
FROM trade_grid
WHERE contains(file, '.') AND lower(regexp_extract(file, '\\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls') AND NOT starts_with(file, '~$')
"""
RECONCILE_COPIES_SQL = """
WITH g AS (SELECT regexp_replace(file, ' \\([0-9]+\\)(\\.[^.]*)$', '\\1') AS base, file, sheet_no, cells FROM trade_grid),
files AS (SELECT base, count(DISTINCT file) AS n_files, min(file) AS first_file FROM g GROUP BY base HAVING count(DISTINCT file) >= 2),
pf AS (SELECT base, file, sheet_no, cells, count(*) AS cnt FROM g WHERE base IN (SELECT base FROM files) GROUP BY ALL),
sp AS (SELECT base, sheet_no, cells, cnt, count(*) AS holders FROM pf GROUP BY ALL),
same AS (SELECT sp.base, bool_and(holders = n_files) AS identical FROM sp JOIN files USING (base) GROUP BY sp.base)
SELECT base, n_files, identical, CASE WHEN identical THEN first_file END AS kept FROM files JOIN same USING (base)
"""
