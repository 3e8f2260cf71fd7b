"""Inbox folders of workbooks and CSV extracts decoded into grids on the executors.

``binaryFile`` lists and reads the files; each task decodes whole files (a spreadsheet is
bounded in size) into grid rows ``file, sheet, sheet_no, row, cells``, numbering rows while
decoding so row order never depends on partitioning.  ``.xlsx`` values are read with the
standard library (a workbook is a zip of XML parts); ``.csv`` with the csv module.  A file that
can't be read whole gives one row that states the problem, and no cells.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statloom.session import scratch_dir, stored
from statloom.sinks.replace import replace_table
from statloom.sources.files import TRADE_EXTENSIONS, kept_file
from statloom.sources.grids import GRID_SCHEMA
from statloom.sources.tables import read_table

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def xlsx_rows(name: str, content: bytes) -> Iterator[tuple]:
    """Grid rows of every sheet of one workbook, in sheet and row order (values as stored)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        parts = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in parts:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for sheet_no, sh in enumerate(book.findall("m:sheets/m:sheet", _NS)):
            t = target.get(sh.get(f"{{{_NS['r']}}}id"), "")
            path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
            if path not in parts:
                raise ValueError(f"sheet {sh.get('name')!r} is missing")
            ws = ElementTree.fromstring(z.read(path))
            for i, row in enumerate(ws.findall("m:sheetData/m:row", _NS)):
                cells: dict[int, str | None] = {}
                for j, c in enumerate(row.findall("m:c", _NS)):
                    m = _REF.match(c.get("r", ""))
                    col = _column_index(m.group(1)) if m else j
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        cells[col] = shared[int(v.text)]
                    elif kind == "inlineStr":
                        cells[col] = _text(c)
                    elif v is not None:
                        cells[col] = v.text
                r_attr = row.get("r")
                row_no = int(r_attr) - 1 if r_attr and r_attr.isdigit() else i
                filled = {k: v for k, v in cells.items() if v}
                if filled:
                    yield name, sh.get("name"), sheet_no, row_no, [filled.get(k) for k in range(max(filled) + 1)]


def csv_rows(name: str, content: bytes) -> Iterator[tuple]:
    """Grid rows of one CSV file (UTF-8, BOM tolerated); empty cells stay ''."""
    text = content.decode("utf-8-sig", errors="replace")
    for i, cells in enumerate(csv.reader(io.StringIO(text, newline=""))):
        yield name, None, 0, i, cells


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [*GRID_SCHEMA.names, "problem"]
    for batch in batches:
        for name, content in zip(batch["file"], batch["content"], strict=True):
            try:
                rows = [(*row, None) for row in (csv_rows if name.lower().endswith(".csv") else xlsx_rows)(name, content or b"")]
            except Exception as error:  # whatever is wrong with one file is a finding about that file
                rows = [(name, None, None, None, None, f"{type(error).__name__}: {error}")]
            frame = pd.DataFrame(rows, columns=columns)
            yield frame.astype({"sheet_no": "Int32", "row": "Int32"})


def decode_files(files: DataFrame) -> DataFrame:
    """Grid rows of ``files`` (file, content) with a NULL ``problem``, and one row per unreadable file naming its problem."""
    return files.select("file", "content").mapInPandas(_decode, StructType([*GRID_SCHEMA.fields, StructField("problem", StringType())]))


def scan_inbox(spark: SparkSession, inbox: str, extensions: tuple[str, ...] = TRADE_EXTENSIONS) -> DataFrame:
    """Files of an inbox folder a job reads: listed extension (any case), not a lock file.

    Names are filtered here rather than with ``pathGlobFilter``, which is case-sensitive and
    keeps ``~$`` lock files.  (Spark skips files whose names start with ``_`` or ``.``.)
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(inbox)
    name = F.element_at(F.split("path", "/"), -1)
    return files.filter(kept_file(name, extensions)).select("path", "content")


def scan_workbooks(spark: SparkSession, inbox: str, extensions: tuple[str, ...] = TRADE_EXTENSIONS) -> DataFrame:
    """Decode every kept file of an inbox into one grid, files spread over tasks."""
    return decode_inbox(spark, inbox, extensions).where("problem is null").select(*GRID_SCHEMA.names)


def decode_inbox(spark: SparkSession, inbox: str, extensions: tuple[str, ...] = TRADE_EXTENSIONS) -> DataFrame:
    """The kept files of an inbox folder, decoded, with a row for each file that can't be read whole."""
    files = scan_inbox(spark, inbox, extensions)
    return decode_files(files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))


def inbox_workbook_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every workbook of the download inbox; the grid and the unreadable files are also stored as tables."""
    name = F.lower("file")
    files = read_table(spark, data_dir, "inbox_files").where((name.endswith(".xlsx") | name.endswith(".xls")) & ~F.col("file").startswith("~$"))
    decoded = stored(decode_files(files), "decoded-inbox")
    root = scratch_dir(spark, "inbox")
    replace_table(decoded.where("problem is null").drop("problem"), f"{root}/grid")
    replace_table(decoded.where("problem is not null").select("file", "problem"), f"{root}/findings")
    return decoded
