"""Raw downloads landed as rows, then curated like any landed table."""

import datetime as dt
import os
import tempfile
import zipfile

from panelcast.plans import session
from panelcast.sources.tables import Tables
from panelcast.operators import ingest


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def make_workbook(path, sheets):
    """A minimal spreadsheet file with numeric serial dates (made up for the test)."""
    book = ['<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>']
    rels = ['<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
    with zipfile.ZipFile(path, "w") as z:
        for i, (name, rows) in enumerate(sheets, start=1):
            book.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" '
                        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>')
            cells = ['<row r="1"><c r="A1" t="inlineStr"><is><t>date</t></is></c></row>']
            for r, (serial, value) in enumerate(rows, start=2):
                cells.append(f'<row r="{r}"><c r="A{r}"><v>{serial}</v></c><c r="B{r}"><v>{value}</v></c></row>')
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f'<sheetData>{"".join(cells)}</sheetData></worksheet>')
        z.writestr("xl/workbook.xml", "".join(book) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "".join(rels) + "</Relationships>")


def test_landed_rows_are_dealt_by_their_size(spark, sf0001, monkeypatch):
    rows = Tables(spark, sf0001).quote_rows
    few = session.spread_by_key(rows, ["source_file"]).rdd.getNumPartitions()
    monkeypatch.setattr(session, "BYTES_PER_TASK", session.estimated_bytes(rows) // (3 * few))
    assert session.spread_by_key(rows, ["source_file"]).rdd.getNumPartitions() >= 3 * few
