"""Build small .xlsx workbooks with zipfile, for decoder tests (content made up for the tests)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def cell_xml(ref: str, value, strings: list[str]) -> str:
    """A cell: str -> shared string, ('inline', s), ('rich', [runs]), ('formula', f, v), ('error', e), number."""
    if value is None:
        return ""
    if isinstance(value, str):
        strings.append(value)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
    if isinstance(value, tuple):
        kind = value[0]
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[1])}</t></is></c>'
        if kind == "rich":
            runs = "".join(f"<r><t xml:space=\"preserve\">{escape(t)}</t></r>" for t in value[1])
            strings.append(runs)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        if kind == "formula":
            return f'<c r="{ref}"><f>{escape(value[1])}</f><v>{value[2]}</v></c>'
        if kind == "error":
            return f'<c r="{ref}" t="e"><v>{escape(value[1])}</v></c>'
        if kind == "empty":
            return f'<c r="{ref}"/>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def sheet_xml(rows: list[list], strings: list[str]) -> str:
    body = []
    for r, row in enumerate(rows, start=1):
        cells = "".join(cell_xml(f"{_col(c)}{r}", v, strings) for c, v in enumerate(row))
        body.append(f'<row r="{r}">{cells}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def workbook_bytes(rows: list[list], date1904: bool = False, notes_sheet_first_file: bool = False) -> bytes:
    """A workbook whose first sheet (in workbook order) holds ``rows``.

    With ``notes_sheet_first_file`` the data sheet is stored as sheet2.xml and a
    notes sheet as sheet1.xml, listed second.
    """
    strings: list[str] = []
    data = sheet_xml(rows, strings)
    sst_items = "".join(
        f"<si>{s}</si>" if s.startswith("<r>") else f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings
    )
    sst = f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN}" count="{len(strings)}" uniqueCount="{len(strings)}">{sst_items}</sst>'
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    if notes_sheet_first_file:
        sheets = (
            f'<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
        )
        parts = {"xl/worksheets/sheet1.xml": sheet_xml([[("inline", "note")]], []), "xl/worksheets/sheet2.xml": data}
    else:
        sheets = '<sheet name="Data" sheetId="1" r:id="rId1"/>'
        parts = {"xl/worksheets/sheet1.xml": data}
    workbook = f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" xmlns:r="{RELS}">{pr}<sheets>{sheets}</sheets></workbook>'
    rels = (
        f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId1" Type="{RELS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{RELS}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="rId9" Type="{RELS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("[Content_Types].xml", "<Types/>")
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr("xl/_rels/workbook.xml.rels", rels)
        archive.writestr("xl/sharedStrings.xml", sst)
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
