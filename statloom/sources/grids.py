"""Decoded spreadsheet and CSV publications as grids.

A grid has one row per sheet row: ``file, sheet, sheet_no, row, cells array<string>`` with
col 0 first.  Layouts differ per file, so anchors, headers and column roles are computed as
small per-file (or per-sheet) tables and joined back, never held in driver variables.
Windows over a grid are partitioned by file and sheet: a sheet is bounded in size, and
sheets are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from statloom.functions.text import blank_to_null, squish
from statloom.sources.files import kept_file

GRID_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("sheet", StringType()),
    StructField("sheet_no", IntegerType()),
    StructField("row", IntegerType()),
    StructField("cells", ArrayType(StringType())),
])

#: What a job needs of a grid: column types as Spark prints them.
GRID_CONTRACT = {field.name: field.dataType.simpleString() for field in GRID_SCHEMA}


def kept_rows(grid: DataFrame, extensions: tuple[str, ...]) -> DataFrame:
    """Rows of files a job reads (listed extension, not a lock file)."""
    return grid.filter(kept_file(F.col("file"), extensions))


def cell(i: Column | int) -> Column:
    """The i-th cell (0-based); NULL beyond the row's end."""
    return F.get(F.col("cells"), i if isinstance(i, Column) else F.lit(i))


def on_sheets(rows: DataFrame, pattern: str) -> DataFrame:
    """The rows of sheets whose trimmed name matches ``pattern`` in any case, each row once.

    A sheet has one name, so rows that lack it belong to it too; ``sheet`` comes back trimmed, with single spaces.
    """
    names = rows.groupBy("file", "sheet_no").agg(squish(F.max("sheet")).alias("sheet")).where(F.col("sheet").rlike(f"(?i)^({pattern})$"))
    return rows.drop("sheet").dropDuplicates(["file", "sheet_no", "row"]).join(names, ["file", "sheet_no"])


def below_header(rows: DataFrame, is_label, tier: int = 0) -> DataFrame:
    """The rows below each sheet's first row with a cell for which ``is_label`` holds.

    Adds ``header_row``, ``col`` (the place of that cell) and ``header`` (all cells of that row).  Sheets without such a
    row are left out.  For headers of two tiers, ``tier`` is where the other one lies, -1 above or 1 below; its cells
    come as ``other``.
    """
    at = first_index(F.col("cells"), is_label)
    first = rows.where(at.isNotNull()).groupBy("file", "sheet_no").agg(
        F.min(F.struct(F.col("row").alias("header_row"), at.alias("col"), F.col("cells").alias("header"))).alias("h")).select("file", "sheet_no", "h.*")
    if tier:
        first = first.join(rows.select("file", "sheet_no", (F.col("row") - tier).alias("header_row"), F.col("cells").alias("other")), ["file", "sheet_no", "header_row"])
    return rows.join(first, ["file", "sheet_no"]).where(F.col("row") > F.col("header_row") + max(tier, 0))


def tiered_cells(upper: str, lower: str) -> Column:
    """Cells of a row under a header of two tiers: array of (group, label, value).

    A label of the upper tier spans its own column and the next.  Columns without a group or a label are left out.
    """
    places = F.sequence(F.col("col") + 1, F.size(lower) - 1)
    each = F.transform(places, lambda i: F.struct(
        F.coalesce(blank_to_null(F.get(upper, i)), blank_to_null(F.get(upper, i - 1))).alias("group"),
        blank_to_null(F.get(lower, i)).alias("label"), F.get("cells", i).alias("value")))
    return F.filter(each, lambda x: x["group"].isNotNull() & x["label"].isNotNull())


def carried(value: Column, starts: Column | None = None) -> Column:
    """``value`` of the last row up to this one, within the sheet, where it isn't NULL; with ``starts``, where that holds.

    With ``starts`` a NULL carries too, so a section without the value doesn't inherit that of the one before.
    """
    so_far = Window.partitionBy("file", "sheet_no").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if starts is None:
        return F.last(value, ignorenulls=True).over(so_far)
    return F.last(F.when(starts, F.struct(value.alias("v"))), ignorenulls=True).over(so_far)["v"]


def first_index(arr: Column, pred) -> Column:
    """0-based index of the first element satisfying ``pred``; NULL when none does."""
    idx = F.sequence(F.lit(0), F.size(arr) - 1)
    hits = F.filter(idx, lambda i: F.coalesce(pred(F.get(arr, i)), F.lit(False)))
    return F.get(hits, 0)
