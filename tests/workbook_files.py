"""Build small .xlsx files for the tests."""

import io
import zipfile
from xml.sax.saxutils import escape

from firmrisk.schema import STATEMENT_FIELDS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """A cell's attributes and content as XML, such as 't="e"><v>#N/A</v>'."""


def _build_relationships_xml(targets: list[tuple[str, str]]) -> str:
    relationships = [
        f'<Relationship Id="r{i}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for i, (rel_type, path) in enumerate(targets)
    ]
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(relationships)}</Relationships>'


def build_workbook(rows: dict[int, list], shared: bool = True) -> bytes:
    """Build a workbook from rows keyed by row number. They go in the first tab, which is stored as sheet2.xml."""
    shared_strings = []

    def build_cell_xml(row_number: int, column_index: int, value) -> str:
        if isinstance(value, RawCell):
            body = value
        elif not isinstance(value, str):
            body = f"><v>{value}</v>"
        elif shared:
            runs = "".join(
                f"<r><t>{escape(run)}</t></r>" for run in (value[:1], value[1:])
            )
            shared_strings.append(f"<si>{runs}<rPh><t>x</t></rPh></si>")
            body = f't="s"><v>{len(shared_strings) - 1}</v>'
        else:
            body = f't="inlineStr"><is><t>{escape(value)}</t></is>'
        column_letters = ("", "A")[column_index // 26] + chr(
            ord("A") + column_index % 26
        )
        return f'<c r="{column_letters}{row_number}" {body}</c>'

    sheet_data = "".join(
        f'<row r="{row_number}">{"".join(build_cell_xml(row_number, i, value) for i, value in enumerate(row) if value is not None)}</row>'
        for row_number, row in rows.items()
    )
    tabs = (
        '<sheet name="b" sheetId="2" r:id="r1"/><sheet name="a" sheetId="1" r:id="r0"/>'
    )
    sheet_targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [*sheet_targets, ("sharedStrings", "sharedStrings.xml")]
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def build_statement_workbook(
    statements: list[dict], shared: bool = True, without: str | None = None
) -> bytes:
    """Build a workbook with statements starting at row 2 and their columns reversed, after three unrelated columns."""
    fields = [
        (name, header)
        for name, _, header in reversed(STATEMENT_FIELDS)
        if name != without
    ]
    rows = [["Note", None, "annee", *[header for _, header in fields]]]
    rows += [
        [None, None, None, *[statement.get(name) for name, _ in fields]]
        for statement in statements
    ]
    return build_workbook(dict(enumerate(rows, 1)), shared)
