"""Inbox decoding with small made-up workbook and CSV files written by the test."""

import zipfile

from statloom.plans import trade
from statloom.sources.workbooks import scan_workbooks

WORKBOOK = {
    "[Content_Types].xml": "<Types xmlns='http://schemas.openxmlformats.org/package/2006/content-types'/>",
    "xl/workbook.xml": (
        "<workbook xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main' "
        "xmlns:r='http://schemas.openxmlformats.org/officeDocument/2006/relationships'><sheets>"
        "<sheet name='Kandungan' sheetId='1' r:id='rId1'/><sheet name='JAD 12' sheetId='2' r:id='rId2'/>"
        "</sheets></workbook>"),
    "xl/_rels/workbook.xml.rels": (
        "<Relationships xmlns='http://schemas.openxmlformats.org/package/2006/relationships'>"
        "<Relationship Id='rId1' Target='worksheets/sheet1.xml'/>"
        "<Relationship Id='rId2' Target='worksheets/sheet2.xml'/></Relationships>"),
    "xl/sharedStrings.xml": (
        "<sst xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'>"
        "<si><t>EKSPORT</t></si><si><t>JOHOR</t></si></sst>"),
    "xl/worksheets/sheet1.xml": (
        "<worksheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'><sheetData>"
        "<row r='1'><c r='A1' t='inlineStr'><is><t>Senarai</t></is></c></row></sheetData></worksheet>"),
    "xl/worksheets/sheet2.xml": (
        "<worksheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'><sheetData>"
        "<row r='1'><c r='C1' t='s'><v>0</v></c></row>"
        "<row r='3'><c r='A3' t='s'><v>1</v></c><c r='C3'><v>12.5</v></c></row></sheetData></worksheet>"),
}


def _inbox(tmp_path):
    # Made-up files: one workbook, one CSV extract, a lock file and a text file.
    with zipfile.ZipFile(tmp_path / "JAD12_2024_05.xlsx", "w") as z:
        for name, body in WORKBOOK.items():
            z.writestr(name, body)
    (tmp_path / "METS_JOHOR_202405.CSV").write_text(
        "Title\nNo.,State,Chapter,Chapter Description,Partner Country,May 2024 Imports Value (MYR)\n"
        '1,JOHOR,="5","Oil, crude",CHINA,"1,234"\n2,JOHOR,12,Seeds,JAPAN,77\n', encoding="utf-8")
    (tmp_path / "~$JAD12_2024_05.xlsx").write_bytes(b"lock")
    (tmp_path / "readme.txt").write_text("not data")
    return str(tmp_path)


def test_decode_inbox(spark, tmp_path):
    grid = scan_workbooks(spark, _inbox(tmp_path))
    rows = {(r.file, r.sheet_no, r.row): (r.sheet, list(r.cells)) for r in grid.collect()}
    assert rows[("JAD12_2024_05.xlsx", 0, 0)] == ("Kandungan", ["Senarai"])
    assert rows[("JAD12_2024_05.xlsx", 1, 0)] == ("JAD 12", [None, None, "EKSPORT"])
    assert rows[("JAD12_2024_05.xlsx", 1, 2)] == ("JAD 12", ["JOHOR", None, "12.5"])
    assert rows[("METS_JOHOR_202405.CSV", 0, 2)] == (None, ["1", "JOHOR", '="5"', "Oil, crude", "CHINA", "1,234"])
    assert {f for f, _, _ in rows} == {"JAD12_2024_05.xlsx", "METS_JOHOR_202405.CSV"}


def test_decoded_extract_feeds_the_reshape(spark, tmp_path):
    out = {(r.hs, r.country): r.trade_values for r in trade.reshape(scan_workbooks(spark, _inbox(tmp_path))).collect()}
    assert out == {("05", "CHINA"): None, ("12", "JAPAN"): 77.0}
