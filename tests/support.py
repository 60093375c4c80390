"""Helpers shared by the tests."""

import io
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from firmrisk.plans.cohort_sql import COMPLETE_RECORDS
from firmrisk.schema import TABLES
from firmrisk.sources import files

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_input_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
        ),
    )


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        build_input_table(table_name, rows), data_dir / f"{table_name}.parquet"
    )


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir` and any extra tables."""
    paths = {name: Path(data_dir, f"{name}.parquet") for name in TABLES}
    with duckdb.connect() as connection:
        input_tables = {
            name: pq.read_table(path) for name, path in paths.items() if path.exists()
        }
        for name, table in (input_tables | extra_tables).items():
            connection.from_arrow(table).create(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            pa.types.is_nested(actual_col.type) or actual_col.type == expected_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance / 100,
                err_msg=name,
            )
        else:
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not differences[:3], name


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect rows as tuples, sorted by `sort_cols` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def session_conf(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def load_complete_cohort(data_dir: str) -> pd.DataFrame:
    """Load the complete cohort records used by the models, including `split`, ordered by `record_id`."""
    return run_sql(
        data_dir, f"WITH {COMPLETE_RECORDS} FROM complete ORDER BY record_id"
    ).to_pandas()


def index_by_covariate(df: DataFrame, covariates) -> pd.DataFrame:
    table = df.toPandas().set_index("covariate")
    assert len(table) == len(covariates)
    return table.loc[list(covariates)]


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(table: str, after_commit: bool = False):
    """Simulate a job failure once a table's files are written, just before or just after the commit."""
    original_write_text = files.write_text

    def write_text_with_failure(spark, path, text):
        is_target_commit = f"/{table}/_commits/" in path
        if after_commit or not is_target_commit:
            original_write_text(spark, path, text)
        if is_target_commit:
            raise Stopped(table)

    with mock.patch.object(files, "write_text", write_text_with_failure):
        yield
