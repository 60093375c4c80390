"""Small synthetic test tables with hot keys, many ties and edge-case values."""

import datetime
import math
import random
from pathlib import Path

from firmrisk.schema import (
    AMOUNTS,
    CATCH_ALL_FIRMS,
    CODED_LABELS,
    LABELS,
    RATIOS,
    STATEMENT_HEADERS,
)
from tests.support import write_table

HOT_FIRM = 1 << 40
EDGE_CASE_NUMBERS = [None, 0.0, 0.0, -0.0, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a ",
    "A",
    "é",
    "é",
    "～",
    "\U0001f600",
    'x,"y"\\',
    "0",
    "null",
    "note " * 6_000,
]
EDGE_CASE_DATES = [
    None,
    "",
    "1998",
    "17/04/1996",
    "2003-02-30",
    " 2001-01-01",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
]
EDGE_CASE_DATES += [
    "2025-12-31",
    "2030-06-30",
    "2001-1-1",
    "2000-02-29T10:00",
    "２001-01-01",
]
EXPERIENCE_VALUES = [
    "Plus de 10 ans",
    "plus de 10 ans",
    "3",
    " 12 ",
    "2.5",
    "2,5",
    "-1",
    "1e1",
    "4.",
    "7\n",
    "\t7",
    "٣",
    None,
]
LABEL_FIXES = [("a", "sector", "b"), ("b", "sector", "c"), ("A", "reputation", "A")]
LABEL_FIXES += [("", "support", "a"), ("c", "founded_on", "x")]


def _maybe_edge_case(
    rng: random.Random, value, edge_cases: list, probability: float = 0.04
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def generate_statement(rng: random.Random) -> dict:
    """Generate a statement. About a third belong to `HOT_FIRM`, mostly in one year and nearly all with zero equity."""
    is_hot = rng.random() < 1 / 3
    founded_on = datetime.date(1980, 1, 1) + datetime.timedelta(
        days=rng.randrange(12_000)
    )
    row = {
        "firm_id": (
            HOT_FIRM
            if is_hot
            else _maybe_edge_case(rng, rng.randrange(-5, 150), [None], 0.15)
        ),
        "fiscal_year": _maybe_edge_case(
            rng,
            2015 if is_hot and rng.random() < 0.8 else rng.randrange(2012, 2020),
            [None, 19, 2091],
        ),
        "is_default": _maybe_edge_case(rng, int(rng.random() < 0.2), [None, 2, -1]),
        "founded_on": _maybe_edge_case(
            rng, founded_on.isoformat(), EDGE_CASE_DATES, 0.08
        ),
        **{
            name: _maybe_edge_case(
                rng, float(rng.randrange(-300, 2_000)), EDGE_CASE_NUMBERS, 0.06
            )
            for name in AMOUNTS
        },
        **{
            name: _maybe_edge_case(rng, rng.choice("abcd"), EDGE_CASE_STRINGS)
            for name in LABELS
        },
        "management_experience": rng.choice(EXPERIENCE_VALUES),
        "is_listed": rng.choice([0, 1, None]),
        "in_group": rng.choice([0, 1, 1, -7]),
    }
    row["net_cash"] = _maybe_edge_case(rng, row["net_cash"], [0.0], 0.5)
    row["financial_debt"] = rng.choice([None, math.nan])
    row["revenue"] = _maybe_edge_case(rng, row["revenue"], [1e12, -1e9], 0.01)
    if is_hot or row["firm_id"] == 7:
        row["equity"] = _maybe_edge_case(
            rng, 0.0, [-5.0, 40.0, 77.0], 0.01 if is_hot else 0.0
        )
    return row


def generate_cohort_record(rng: random.Random) -> dict:
    """Generate a cohort record. About a third share one age, and a sixth are defaults with identical features."""
    record = {
        "firm_id": _maybe_edge_case(rng, rng.randrange(400), [None, HOT_FIRM], 0.2),
        "age": _maybe_edge_case(
            rng,
            rng.choice([11.0, float(rng.randrange(1, 30)), rng.uniform(0.1, 40)]),
            [*EDGE_CASE_NUMBERS, -6.0],
        ),
        "is_default": _maybe_edge_case(rng, int(rng.random() < 0.25), [None, 9]),
        **{
            name: _maybe_edge_case(rng, rng.randrange(3), [None], 0.005)
            for name in CODED_LABELS
        },
        **{
            name: _maybe_edge_case(rng, rng.gauss(0, 0.3), EDGE_CASE_NUMBERS, 0.01)
            for name in RATIOS
        },
    }
    record["sector"] = _maybe_edge_case(rng, record["sector"], [5, 6, 7, 8, -1], 0.01)
    if rng.random() < 1 / 6:
        record |= {
            "age": 11.0,
            "is_default": 1,
            **dict.fromkeys(CODED_LABELS, 1),
            **dict.fromkeys(RATIOS, 0.25),
        }
    return record


def _generate_score(rng: random.Random, row_ids: list[int]) -> dict:
    scorer = rng.choice(
        ["big", "big", "big", "Big", "coarse", "no defaults", "only defaults", "", None]
    )
    label = {"no defaults": 0, "only defaults": 1}.get(scorer, rng.randrange(2))
    score = (
        rng.choice([0.0, -0.0, 0.5, 1.0])
        if scorer == "coarse"
        else rng.random() ** (2 - label)
    )
    return {
        "row_id": _maybe_edge_case(
            rng, rng.choice(row_ids), [row_ids[0], row_ids[0], None, 1], 0.5
        ),
        "scorer": scorer,
        "score": _maybe_edge_case(rng, score, [*EDGE_CASE_NUMBERS, -1.0, 99.0]),
        "is_default": _maybe_edge_case(rng, label, [None, 9]),
    }


def _generate_export_line(rng: random.Random) -> str:
    """Generate a CSV export line, randomly substituting edge-case or malformed fields and lines."""
    edge_case_fields = [
        "",
        '""',
        "NaN",
        '"NaN"',
        "nan",
        '"12"',
        "-0",
        "+1",
        " 1",
        "1.",
        ".5",
        "1.50",
        "1e3",
        '"1,5"',
        "007",
    ]
    edge_case_fields += ["3000000000", "9" * 20, "9" * 400]
    edge_case_fields += [
        'a"b',
        '"a"b',
        '"a',
        '"a ""b"", c"',
        '""""',
        "\\",
        '"' + 'é"",' * 8_000 + '"',
    ]
    valid_fields = [
        "1",
        "2020",
        "0",
        "2001-02-03",
        *["-12.5"] * 7,
        *[" Texte é "] * 12,
        "0",
        "1",
    ]
    line = ",".join(
        _maybe_edge_case(rng, field, edge_case_fields) for field in valid_fields
    )
    edge_case_lines = [
        "",
        " ",
        ",".join(STATEMENT_HEADERS),
        '"numtiers",x"',
        "numtiers2",
    ]
    edge_case_lines += ["," * 24, line + ",", line + "\n", line[:40]]
    return _maybe_edge_case(rng, line, edge_case_lines, 0.1)


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(1)

    def generate_ids(count: int) -> list[int]:
        return rng.sample(range(-(1 << 50), 1 << 50), count)

    row_ids = generate_ids(1_500)
    statements = [{"row_id": row_id, **generate_statement(rng)} for row_id in row_ids]
    statements[-1]["firm_id"] = CATCH_ALL_FIRMS[0]
    write_table(folder, "firm_years", statements)
    write_table(
        folder,
        "label_fixes",
        [
            dict(zip(("found_text", "label_name", "fixed_text"), fix))
            for fix in LABEL_FIXES
        ],
    )
    write_table(
        folder,
        "cohort",
        [
            {"record_id": record_id, **generate_cohort_record(rng)}
            for record_id in generate_ids(1_200)
        ],
    )
    write_table(
        folder,
        "outside_scores",
        [
            {"score_id": score_id, **_generate_score(rng, row_ids)}
            for score_id in generate_ids(1_500)
        ],
    )
    lines = [
        {
            "line_id": line_id,
            "file_name": "a.csv",
            "line_text": _generate_export_line(rng),
        }
        for line_id in generate_ids(1_000)
    ]
    write_table(folder, "export_lines", lines)

    timestamps = [
        None,
        *map(
            datetime.datetime.fromisoformat,
            ["2023-10-01 00:30", "2025-01-31 23:59", "2025-02-01 00:00"],
        ),
    ]
    filings = [
        {
            "filing_id": filing_id,
            "filed_at": rng.choice(timestamps),
            **generate_statement(rng),
        }
        for filing_id in generate_ids(400)
    ]
    filings += rng.choices(filings, k=50) + filings[:1] * 200
    rng.shuffle(filings)
    write_table(folder, "filings", filings)
