"""Decode the first sheet of an ``.xlsx`` workbook into rows of cell values.

A small helper run inside Spark tasks by ``read_staff_xlsx_files``. An
``.xlsx`` file is a zip of XML parts; only what a data sheet needs is read:
shared strings, inline strings, numbers and booleans. Skipped cells come back
as ``None``; numbers (date serials included) as floats; text keeps its spaces.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(si: ET.Element) -> str:
    """Text of a shared or inline string: a plain <t> or the runs' <t> parts."""
    return "".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id") if sheet is not None else None
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("rel:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                path = target if target.startswith("xl/") else f"xl/{target}"
                if path in names:
                    return path
    except (KeyError, ET.ParseError, AttributeError):
        pass
    return sorted(n for n in names if n.startswith("xl/worksheets/sheet"))[0]


def sheet_rows(content: bytes) -> list[list]:
    """Rows of the workbook's first sheet, each a list indexed by column."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))

    rows: dict[int, dict[int, object]] = {}
    next_row = 0
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        r_attr = row.get("r")
        r = int(r_attr) - 1 if r_attr else next_row
        next_row = r + 1
        cells: dict[int, object] = {}
        next_col = 0
        for c in row.findall("m:c", _NS):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _text_of(is_) if is_ is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = v.text == "1"
            else:
                value = float(v.text)
            cells[col] = value
        rows[r] = cells

    if not rows:
        return []
    width = max((max(c) + 1 for c in rows.values() if c), default=0)
    return [[rows.get(r, {}).get(c) for c in range(width)] for r in range(max(rows) + 1)]
