"""Read cell values from the first sheet of an .xlsx file, ignoring styles and formulas."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Fallback part paths for packages that do not declare the corresponding relationships.
DEFAULT_PART_PATHS = {
    "officeDocument": "xl/workbook.xml",
    "sharedStrings": "xl/sharedStrings.xml",
}
MAX_ROW_NUMBER = 2**31 - 1

# A cell's raw text and whether the cell is numeric.
Cell = tuple[str, bool]


class UnreadableFile(ValueError):
    """Raised when the content is corrupt or is not an .xlsx file."""


def read_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield `(row_number, cells)` for each non-empty row, with cells keyed by column number.

    Empty and error cells are skipped. `UnreadableFile` may be raised at any point during iteration.
    """
    if not content:
        raise UnreadableFile("the file is empty")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            yield from _iter_rows(package)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives and XML raise too many exception types to list. The data is in memory, so no error is transient.
        raise UnreadableFile(
            f"not a readable .xlsx file ({type(error).__name__}: {error})"
        ) from error


def _iter_rows(package: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, Cell]]]:
    workbook_path = _read_relationships(package, "")["officeDocument"]
    workbook = ElementTree.fromstring(package.read(workbook_path))
    paths = _read_relationships(package, workbook_path)
    ns = workbook.tag.removesuffix("workbook")
    [first_sheet_rel_id] = [
        value
        for name, value in workbook.find(f"{ns}sheets/{ns}sheet").items()
        if name.endswith("}id")
    ]
    shared_strings = []
    if paths["sharedStrings"] in package.namelist():
        items = ElementTree.fromstring(package.read(paths["sharedStrings"])).findall(
            f"{ns}si"
        )
        shared_strings = [_join_text_runs(item, ns) for item in items]

    row_number = 0
    row_tag = f"{ns}row"
    column_numbers = _ColumnNumberCache()
    with package.open(paths[first_sheet_rel_id]) as sheet:
        for _, element in ElementTree.iterparse(sheet):
            if element.tag == row_tag:
                row_number = int(element.get("r", row_number + 1))
                if not 1 <= row_number <= MAX_ROW_NUMBER:
                    raise ValueError(f"row number {row_number}")
                if cells := _parse_cells(element, ns, shared_strings, column_numbers):
                    yield row_number, cells
                element.clear()


def _read_relationships(package: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    paths = dict(DEFAULT_PART_PATHS)
    if rels_path in package.namelist():
        for relationship in ElementTree.fromstring(package.read(rels_path)):
            path = posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/")
            paths[relationship.get("Id")] = paths[
                relationship.get("Type", "").rpartition("/")[2]
            ] = path
    return paths


class _ColumnNumberCache(dict):
    """Per-sheet cache mapping column letters to column numbers (A is 1, B is 2, AA is 27)."""

    def __missing__(self, letters: str) -> int:
        self[letters] = (
            26 * self[letters[:-1]] + ord(letters[-1]) - ord("A") + 1 if letters else 0
        )
        return self[letters]


def _parse_cells(
    row: Element, ns: str, shared_strings: list[str], column_numbers: _ColumnNumberCache
) -> dict[int, Cell]:
    cells, column, value_tag = {}, 0, f"{ns}v"
    for cell in row:
        cell_ref = cell.get("r")
        cell_type = cell.get("t", "n")
        column = (
            column_numbers[cell_ref.rstrip("0123456789")] if cell_ref else column + 1
        )
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(
                _join_text_runs(item, ns) for item in cell.findall(f"{ns}is")
            )
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "b" and text:
            text = "FALSE" if text == "0" else "TRUE"
        if text and cell_type != "e":
            cells[column] = text, cell_type == "n"
    return cells


def _join_text_runs(item: Element, ns: str) -> str:
    """Return the text of a string item, concatenating its rich text runs and skipping phonetic hints."""
    return "".join(
        [run.findtext(f"{ns}t") or "" for run in (item, *item.findall(f"{ns}r"))]
    )
