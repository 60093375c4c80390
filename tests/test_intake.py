import math

import pyarrow as pa
import pytest

from firmrisk.errors import InputError
from firmrisk.plans import audit, intake
from firmrisk.schema import AMOUNTS, LABELS, STATEMENT_COLUMNS, STATEMENT_HEADERS
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.workbook_files import RawCell, build_statement_workbook, build_workbook


@pytest.fixture
def uploads(tmp_path):
    upload_dir = tmp_path / "dépôt 100%+"
    (upload_dir / "agence 1").mkdir(parents=True)
    return upload_dir


def test_workbook_ingestion_round_trips_and_is_idempotent(
    spark, awkward_dir, uploads, store
):
    normalize_exprs = [
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in AMOUNTS
    ]
    normalize_exprs += [
        f"nullif({name}, '') AS {name}" for name in ("founded_on", *LABELS)
    ]
    panel = run_sql(
        awkward_dir,
        f"SELECT * EXCLUDE (row_id) REPLACE ({', '.join(normalize_exprs)}) FROM firm_years",
    )
    statements = panel.to_pylist()
    for file_index in range(3):
        content = build_statement_workbook(
            statements[500 * file_index : 500 * (file_index + 1)],
            shared=file_index != 1,
        )
        (
            uploads / "agence 1" / f"upload-{file_index + (1 << 40)}-états.xlsx"
        ).write_bytes(content)

    for _ in range(2):
        intake.ingest_workbooks(spark, str(uploads), store.folder)
    positions = range(len(statements))
    expected = panel.add_column(
        0, "sheet_row", pa.array([2 + i % 500 for i in positions], pa.int32())
    )
    expected = expected.add_column(
        0, "workbook_id", [[(1 << 40) + i // 500 for i in positions]]
    )
    assert_same_rows(store.read("statements"), expected)
    assert store.read("rejected_uploads").isEmpty()


CELL_PARSING_CASES = [
    ("firm_id", 9007199254740993, 9007199254740993),
    ("firm_id", "-12", -12),
    ("fiscal_year", RawCell("><v>2.015E3</v>"), 2015),
    ("fiscal_year", 2015.5, None),
    ("fiscal_year", 1 << 31, None),
    ("fiscal_year", "2015 ", None),
    ("revenue", RawCell("><f>A1*2</f><v>1.5E-7</v>"), 1.5e-7),
    ("revenue", "-0.25", -0.25),
    ("revenue", "1e3", None),
    ("revenue", "1,5", None),
    ("revenue", "NaN", None),
    ("revenue", RawCell('t="e"><v>#DIV/0!</v>'), None),
    ("founded_on", 36526.99, "2000-01-01"),
    ("founded_on", 2, "1900-01-01"),
    ("founded_on", 1e12, None),
    ("founded_on", "36526", "36526"),
    ("management_experience", RawCell("><v>7.50</v>"), "7.50"),
    ("sector", RawCell('t="str"><f>A1</f><v>Bois</v>'), "Bois"),
    ("sector", RawCell('t="e"><v>#N/A</v>'), None),
    ("sector", " R&D <é> ", " R&D <é> "),
    ("sector", "", None),
]


def test_cells_are_parsed_by_column_type(spark, uploads):
    (uploads / "a.xlsx").write_bytes(
        build_statement_workbook(
            [{"in_group": 1, name: cell} for name, cell, _ in CELL_PARSING_CASES]
        )
    )
    rows = intake.ingest_workbooks(spark, str(uploads)).orderBy("sheet_row").collect()
    assert [
        row[name] for row, (name, _, _) in zip(rows, CELL_PARSING_CASES, strict=True)
    ] == [value for _, _, value in CELL_PARSING_CASES]


def test_ingestion_preserves_row_numbers_and_skips_empty_rows(spark, uploads):
    rows = {
        1: list(STATEMENT_HEADERS),
        2: [],
        3: [RawCell('s="1">'), ""],
        7: [5],
        9: [None, 2020],
    }
    (uploads / "a.xlsx").write_bytes(build_workbook(rows))
    statements = intake.ingest_workbooks(spark, str(uploads))
    assert collect_sorted_rows(
        statements.select("sheet_row", "firm_id", "fiscal_year")
    ) == [(7, 5, None), (9, None, 2020)]


def test_invalid_files_are_quarantined_with_reason(spark, uploads, store):
    valid_workbook = build_statement_workbook(
        [{"firm_id": 1, "is_default": 1}, {"firm_id": 2}]
    )
    # The corrupt files are synthetic test data.
    files = [
        (valid_workbook, "loaded"),
        (valid_workbook, "loaded"),
        (build_statement_workbook([]), "loaded"),
        (b"", "unreadable"),
        (b"numtiers;Annee", "unreadable"),
        (valid_workbook[: len(valid_workbook) // 2], "unreadable"),
        (
            build_statement_workbook(
                [{"firm_id": 1}] * 3_000 + [{"firm_id": RawCell("><v>")}]
            ),
            "unreadable",
        ),
        (
            build_statement_workbook([{"firm_id": 1}], without="is_default"),
            "missing_column",
        ),
        (build_workbook({2: list(STATEMENT_HEADERS), 3: [1]}), "missing_column"),
    ]
    for workbook_id, (content, _) in enumerate(files):
        (uploads / f"upload-{workbook_id}-a b%2F+.xlsx").write_bytes(content)

    assert intake.ingest_workbooks(spark, str(uploads), store.folder).count() == 4
    log = store.read("upload_log").orderBy("workbook_id").collect()
    assert [row.status for row in log] == [status for _, status in files]
    assert [row.n_rows for row in log] == [2, 2, 0, 0, 0, 0, 0, 0, 0]
    assert log[0][1:] == (f"{uploads}/upload-0-a b%2F+.xlsx", "loaded", 2, 1)
    rejected = {
        row.workbook_id: row for row in store.read("rejected_uploads").collect()
    }
    assert sorted(rejected) == [3, 4, 5, 6, 7, 8] and all(
        row.reason for row in rejected.values()
    )
    assert (
        rejected[7].reason.endswith("defaut")
        and rejected[4].file_bytes == b"numtiers;Annee"
    )


def test_files_with_unusual_names_or_duplicate_ids_are_not_dropped(
    spark, uploads, store
):
    valid_workbook = build_statement_workbook([{"firm_id": 1}, {"firm_id": 2}])
    # The corrupt files are synthetic test data.
    contents = {
        "north/upload-1-a.xlsx": valid_workbook,
        "south/upload-1-b.xlsx": valid_workbook[:200],
        "_2024.xlsx": valid_workbook,
        "upload-2-c.xlsx": valid_workbook,
        f".old/_deep/upload-2-{'x' * 230}.xlsx": valid_workbook,
        ".empty": b"",
    }
    for name, content in contents.items():
        (uploads / name).parent.mkdir(parents=True, exist_ok=True)
        (uploads / name).write_bytes(content)

    statements = intake.ingest_workbooks(spark, str(uploads), store.folder)
    assert (
        statements.select("workbook_id", "sheet_row").distinct().count()
        == statements.count()
        == 8
    )
    log = {
        row.file_name.removeprefix(f"{uploads}/"): row
        for row in store.read("upload_log").collect()
    }
    expected = {
        name: 2 * (content == valid_workbook) for name, content in contents.items()
    }
    assert {name: row.n_rows for name, row in log.items()} == expected
    assert (
        log["north/upload-1-a.xlsx"].workbook_id,
        store.read("rejected_uploads").count(),
    ) == (1, 2)


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, uploads):
    assert intake.ingest_workbooks(spark, str(uploads)).isEmpty()
    with pytest.raises(InputError, match="no folder"):
        intake.ingest_workbooks(spark, str(uploads / "missing"))


def test_audit_covers_every_column_with_a_header(spark, uploads, store):
    def build_row(default_flag, *extra_cells):
        return [None, None, default_flag, *[None] * 22, *extra_cells]

    first_sheet = {
        1: [*STATEMENT_HEADERS, "stock", "a.`b", None, "stock", "Stock"],
        2: build_row(1, 0, 7, None, 5),
        3: build_row(0, "0.0", "x"),
        4: build_row(None, None, None, "under no header", "repeated header"),
        5: build_row(1, 2.5),
    }
    second_sheet = {
        1: [*STATEMENT_HEADERS, "stock"],
        2: build_row(0, 2.5),
        3: build_row(0, "2.50"),
    }
    rejected_sheet = {1: ["stock", "unseen"], 2: ["word", 1]}
    for workbook_id, rows in enumerate([first_sheet, second_sheet, rejected_sheet]):
        (uploads / f"upload-{workbook_id}-a.xlsx").write_bytes(build_workbook(rows))

    actual = {
        row.header: row[1:]
        for row in audit.workbook_column_audit(
            spark, str(uploads), store.folder
        ).collect()
    }
    assert set(actual) == {*STATEMENT_HEADERS, "stock", "Stock", "a.`b"}
    assert actual["stock"] == ("float", 2, 5, 0, 2, 2, pytest.approx(math.log(2) / 6))
    assert actual["Stock"] == ("float", 1, 5, 5, 0, 0, 0.0)
    assert actual["a.`b"] == ("text", 1, 5, 3, 0, 2, pytest.approx(math.log(4 / 3) / 6))
    assert actual["defaut"] == ("integer", 2, 5, 0, 3, 2, None)
    assert store.read("statements").columns[-3:] == ["Stock", "a.`b", "stock_2"]
    assert collect_sorted_rows(store.read("text_levels").dropna()) == [
        ("a.`b", "7", 1),
        ("a.`b", "x", 1),
    ]
    assert store.read("boxplot_stats").filter("header = 'stock'").first().q2 == 2.5


def test_loaded_rejected_and_skipped_counts_reconcile_with_input(
    spark, awkward_dir, store
):
    for _ in range(2):
        intake.load_panel(spark, awkward_dir, store.folder)
    lines = run_sql(awkward_dir, "FROM export_lines")["line_text"].to_pylist()
    n_skipped = sum(
        not line or line.split(",")[0] in ("numtiers", '"numtiers"') for line in lines
    )
    assert store.read("statements").count() + store.read(
        "rejected_lines"
    ).count() + n_skipped == len(lines)


def test_csv_ingestion_loads_valid_lines_and_rejects_malformed_lines(
    spark, tmp_path, store
):
    valid_line = ",".join(["7", "2020"] + [""] * (len(STATEMENT_COLUMNS) - 2))
    # The malformed lines are synthetic test data.
    lines = [
        ",".join(STATEMENT_HEADERS),
        valid_line,
        "",
        "Sous-total",
        valid_line.replace("2020", "20.5"),
        f'{valid_line}"',
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig"
    )
    statements = intake.load_export_folder(
        spark, str(tmp_path / "exports"), store.folder
    )
    assert collect_sorted_rows(
        statements.select("firm_id", "fiscal_year", "sector")
    ) == [(7, 2020, None)]
    reasons = [
        "1 field(s) instead of 25",
        "fiscal_year is no valid int",
        "unclosed or stray quote",
    ]
    assert collect_sorted_rows(store.read("rejected_lines").select("reason")) == list(
        zip(reasons)
    )
