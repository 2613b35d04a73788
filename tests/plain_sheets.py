"""DOM-based reference parser for XLSX downloads, written independently of the library to cross-check its results."""

import datetime as dt
import io
import re
from xml.dom import minidom
from zipfile import ZipFile, is_zipfile

from tests.plain_model import WHITESPACE, date, number

REQUIRED_COLUMNS = [
    f"{currency} - {measure}"
    for currency in ("US Dollar", "EURO")
    for measure in ("End of Month", "Monthly Average")
]


def find_elements(node, tag: str) -> list:
    return node.getElementsByTagNameNS("*", tag)


def extract_text(node, tag: str) -> str:
    return "".join(
        child.data
        for element in find_elements(node, tag)
        for child in element.childNodes
    )


def read_first_sheet(package: ZipFile) -> dict[int, dict]:
    """Return the first sheet's non-blank text, number and date cells, keyed by row number and column index."""

    def read_elements(path: str, tag: str) -> list:
        return (
            find_elements(minidom.parse(package.open(f"xl/{path}")), tag)
            if f"xl/{path}" in package.namelist()
            else []
        )

    shared_strings = [
        extract_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    codes = {
        node.getAttribute("numFmtId"): node.getAttribute("formatCode")
        for node in read_elements("styles.xml", "numFmt")
    }
    codes = dict.fromkeys(["14", "15", "16", "17", "22"], "yy") | codes
    styles = [
        style
        for group in read_elements("styles.xml", "cellXfs")
        for style in find_elements(group, "xf")
    ]
    formats = [
        re.sub(r'".*?"|\[.*?]', "", codes.get(style.getAttribute("numFmtId"), ""))
        for style in styles
    ] or [""]
    is_1904 = any(
        node.getAttribute("date1904") in ("1", "true")
        for node in read_elements("workbook.xml", "workbookPr")
    )
    (sheet_rel_id,) = (
        value
        for name, value in read_elements("workbook.xml", "sheet")[0].attributes.items()
        if ":id" in name
    )
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }

    rows = {}
    for row in read_elements(targets_by_id[sheet_rel_id].removeprefix("/xl/"), "row"):
        cells = rows.setdefault(
            int(row.getAttribute("r") or max(rows, default=0) + 1), {}
        )
        col_idx = -1
        for cell in find_elements(row, "c"):
            letters = cell.getAttribute("r").rstrip("0123456789")[::-1]
            col_idx = (
                sum((ord(c) - 64) * 26**n for n, c in enumerate(letters)) - 1
                if letters
                else col_idx + 1
            )
            cell_type, value = cell.getAttribute("t") or "n", extract_text(
                cell, "v"
            ) or extract_text(cell, "t")
            if cell_type == "n" and value:
                day = dt.date(1899, 12, 30) + dt.timedelta(
                    min(float(value), 1e6) + 1462 * is_1904
                )
                is_date = re.search(
                    "(?i)[dy]", formats[int(cell.getAttribute("s") or 0)]
                )
                cells[col_idx] = day if is_date else float(value)
            elif cell_type != "e" and (
                text := (
                    shared_strings[int(value)] if cell_type == "s" else value
                ).strip(WHITESPACE)
            ):
                cells[col_idx] = text
    return rows


def parse_year_rows(body: bytes | None, spec: dict) -> list[tuple] | None:
    """Return all complete rows of a download, or None if it is not a workbook or lacks a required column."""
    if not is_zipfile(io.BytesIO(body or b"")):
        return None
    rows = read_first_sheet(ZipFile(io.BytesIO(body)))
    headers, col_indices = rows.get(2, {}), {}
    for col_idx, measure in rows.get(4, {}).items():
        if col_idx and (header_indices := [idx for idx in headers if idx <= col_idx]):
            col_indices.setdefault(
                f"{headers[max(header_indices)]} - {measure}", col_idx
            )
    if not col_indices.keys() >= set(REQUIRED_COLUMNS):
        return None

    def parse_cell(cell, expected_type: type, parser, format_key: str):
        return (
            parser(cell, spec[format_key])
            if isinstance(cell, str)
            else cell if isinstance(cell, expected_type) else None
        )

    return [
        (
            row_no - 2,
            f"{period:%d.%m.%Y}",
            *(
                parse_cell(cells[col_indices[n]], float, number, "decimal_style")
                for n in REQUIRED_COLUMNS
            ),
        )
        for row_no, cells in sorted(rows.items())
        if row_no >= 5 and all(col_indices[name] in cells for name in REQUIRED_COLUMNS)
        if (period := parse_cell(cells.get(0), dt.date, date, "date_format"))
    ]
