"""Minimal XLSX (ECMA-376) reader and writer for plain sheets with text, number and date cells."""

import datetime as dt
import io
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

# Cell types. Blank cells have no type.
TEXT, NUMBER, DATE = "text", "number", "date"

MAX_LINES = 1 << 20

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE = "application/vnd.openxmlformats-{}+xml"

# Dates are stored as days since the workbook's epoch, displayed in one of these built-in formats or a custom one.
_EPOCH_1900 = dt.date(1899, 12, 30)
_EPOCH_1904 = dt.date(1904, 1, 1)
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}

_ESCAPED_CHAR_PATTERN = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def write_workbook(
    stream: BinaryIO, sheets: Iterable[tuple[str, Iterable[bytes]]]
) -> None:
    """Write a workbook from (sheet name, rows) pairs, streaming each sheet's serialized `row` elements."""
    names = []
    with ZipFile(stream, "w", ZIP_DEFLATED) as package:
        for name, rows in sheets:
            names.append(name)
            with package.open(
                f"xl/worksheets/sheet{len(names)}.xml", "w", force_zip64=True
            ) as part:
                part.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
                part.writelines(rows)
                part.write(b"</sheetData></worksheet>")
        for path, content in _build_index_parts(names).items():
            with package.open(path, "w") as part:
                part.write(content.encode())


def read_sheet(
    content: bytes, sheet_index: int = 0
) -> Iterator[tuple[int, list[str | None], list[str | None]]]:
    """Yield each row's 1-based number, cell values as strings, and cell types. Dates are formatted as `yyyy-MM-dd`."""
    with ZipFile(io.BytesIO(content)) as package:
        if corrupt_part := package.testzip():
            raise BadZipFile(f"{corrupt_part} is damaged")
        workbook = _read_part(package, "xl/workbook.xml")
        rels = _read_part(package, "xl/_rels/workbook.xml.rels")
        sheet = workbook.findall("{*}sheets/{*}sheet")[sheet_index]
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        path = posixpath.join(
            "/xl", {rel.get("Id"): rel.get("Target") for rel in rels}[rel_id]
        )
        read_cell, line_no = _make_cell_reader(package, workbook), 0
        for _, row in ElementTree.iterparse(
            package.open(posixpath.normpath(path).lstrip("/"))
        ):
            if row.tag.endswith("}row"):
                cells, line_no = [], int(row.get("r", line_no + 1))
                for cell in row.iterfind(row.tag.removesuffix("row") + "c"):
                    cells += [(None, None)] * (
                        _parse_column_index(cell.get("r", "")) - len(cells)
                    ) + [read_cell(cell)]
                yield line_no, [text for text, _ in cells], [
                    cell_type for _, cell_type in cells
                ]
                row.clear()


def _read_part(package: ZipFile, path: str) -> ElementTree.Element:
    """Parse a package part as XML, returning an empty element if the part is missing."""
    return ElementTree.fromstring(
        package.read(path) if path in package.namelist() else "<absent/>"
    )


def _make_cell_reader(
    package: ZipFile, workbook: ElementTree.Element
) -> Callable[[ElementTree.Element], tuple]:
    shared_strings = [
        _extract_text(item) for item in _read_part(package, "xl/sharedStrings.xml")
    ]
    date_styles = _find_date_styles(_read_part(package, "xl/styles.xml"))
    properties = workbook.iterfind("{*}workbookPr")
    epoch = (
        _EPOCH_1904
        if any(item.get("date1904") in ("1", "true") for item in properties)
        else _EPOCH_1900
    )

    def read_cell(cell: ElementTree.Element) -> tuple[str | None, str | None]:
        namespace = cell.tag.removesuffix("c")
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{namespace}v")
        inline_string = cell.find(f"{namespace}is")
        if inline_string is not None:
            return _extract_text(inline_string), TEXT
        if not value or cell_type == "e":
            return None, None
        if cell_type == "d":
            return value.partition("T")[0], DATE
        if cell_type != "n":
            return shared_strings[int(value)] if cell_type == "s" else value, TEXT
        if cell.get("s", "0") not in date_styles:
            return value, NUMBER
        ordinal = epoch.toordinal() + float(value) // 1
        return (
            dt.date.fromordinal(int(ordinal)).isoformat()
            if 1 <= ordinal <= dt.date.max.toordinal()
            else "#"
        ), DATE

    return read_cell


def _build_index_parts(sheet_names: list[str]) -> dict[str, str]:
    """Build the content type, relationship and workbook parts that spreadsheet applications use to locate sheets."""

    def build_relationships(rel_type: str, targets: list[str]) -> str:
        template = f'<Relationship Id="r{{}}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{{}}"/>'
        rels = "".join(
            template.format(n, target) for n, target in enumerate(targets, 1)
        )
        return (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels}</Relationships>'
        )

    def build_override(path: str, part_type: str) -> str:
        content_type = _CONTENT_TYPE.format(f"officedocument.spreadsheetml.{part_type}")
        return f'<Override PartName="/xl/{path}" ContentType="{content_type}"/>'

    paths = [f"worksheets/sheet{n}.xml" for n, _ in enumerate(sheet_names, 1)]
    sheets = "".join(
        f'<sheet name={quoteattr(s)} sheetId="{n}" r:id="r{n}"/>'
        for n, s in enumerate(sheet_names, 1)
    )
    types = f'<Default Extension="rels" ContentType="{_CONTENT_TYPE.format("package.relationships")}"/>'
    types += build_override("workbook.xml", "sheet.main") + "".join(
        build_override(path, "worksheet") for path in paths
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{types}</Types>',
        "_rels/.rels": build_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", paths),
    }


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate and unescape the text runs of a string item, excluding phonetic hints."""
    text = "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    date_formats = set(map(str, _DATE_FORMAT_IDS))
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        if re.search(
            "[dy]|mmm",
            re.sub(
                r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode").lower()
            ),
        ):
            date_formats.add(custom_format.get("numFmtId"))
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if style.get("numFmtId") in date_formats
    }


def _parse_column_index(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1
