"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from firmrisk.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row size group range serial position words tokens ids start length score verdict held_out node "
    "digest payload sha1 vector toxic fold item leads"
).split()
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words: int, seed: int, n_distinct: int = 2_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(n_distinct ** rng.random())}" for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, blank, special-character, very long and duplicate texts, and extreme, null and duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (
            4,
            "Ünï ÇÖDÉ e\u0301 \u0301x ΟΔΟΣ 漢字 🙂\xa0no break \x00 \x1c ▁ it's <|endoftext|> a<|startoftext|>b",
        ),
        (5, generate_text(30_000, seed=5)),
        (6, "x" * 3_000),
        (7, generate_text(40, seed=7)),
        (7, generate_text(40, seed=7)),
        (8, generate_text(40, seed=7).upper()),
        (9, "one"),
        (9, "one two"),
        (None, generate_text(25, seed=1)),
        (None, None),
        (-(1 << 62), "One"),
        (1 << 62, generate_text(25, seed=1)),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit(None).cast("string")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(TO_LOWER))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
