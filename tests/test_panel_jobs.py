"""Tests for panel jobs with random or approximate results, and for panel job output tables."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from firmrisk.errors import InputError
from firmrisk.plans import features, inspection, inspection_sql, ratios, ratios_sql
from firmrisk.schema import AMOUNTS, RATIOS
from tests.support import (
    assert_same_rows,
    build_input_table,
    collect_sorted_rows,
    run_sql,
    write_table,
)


def assert_near_quantile(values: np.ndarray, q: float, estimate: float) -> None:
    assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1


@pytest.mark.parametrize("folder", ["awkward_dir", "large_data_dir"])
def test_approx_profile_is_within_error_bounds(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    panel = run_sql(input_dir, "FROM firm_years").to_pandas()
    profile = inspection.approx_profile(spark, input_dir).collect()
    assert [row.column_name for row in profile] == list(AMOUNTS)
    for row in profile:
        values = panel[row.column_name][np.isfinite].to_numpy()
        if not len(values):
            assert row[1:] == (0, 0, None, None, None, None, None)
            continue
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05)
        for q, estimate in [(0.25, row.q1), (0.5, row.q2), (0.75, row.q3)]:
            assert_near_quantile(values, q, estimate)


@pytest.mark.parametrize("folder", ["awkward_dir", "large_data_dir"])
def test_approx_quantile_edges_are_within_error_bounds(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    values = run_sql(input_dir, ratios_sql.FINANCIAL_RATIOS).to_pandas()
    edges = collect_sorted_rows(ratios.approx_quantile_edges(spark, input_dir))
    assert [edge[:2] for edge in edges] == [
        (name, index) for name in sorted(RATIOS) for index in range(1, 5)
    ]
    for name, index, n_values, edge in edges:
        assert n_values == values[name].count()
        assert_near_quantile(values[name].dropna().to_numpy(), index / 5, edge)


def test_train_test_split_has_exact_size_and_is_evenly_distributed(spark, data_dir):
    is_test = (
        features.train_test_split(spark, data_dir).orderBy("row_id").toPandas().split
        == "test"
    )
    assert is_test.sum() == math.ceil(len(is_test) / 5)
    assert (is_test.rolling(1_000).mean().dropna() - 0.2).abs().max() < 2 / math.sqrt(
        1_000
    )


def test_firm_split_assigns_each_firm_to_one_split(spark, tables):
    split_df = features.firm_split(spark, tables).toPandas()
    assert set(split_df[split_df.firm_id.isna()].split) == {"train"}
    splits_by_firm = split_df.groupby("firm_id").split.agg(set)
    assert (
        (splits_by_firm == {"test"}).sum()
        == math.ceil(len(splits_by_firm) / 5)
        == (splits_by_firm != {"train"}).sum()
    )


def test_profile_writes_preview_and_requires_default_flag(
    spark, data_dir, store, tmp_path
):
    inspection.profile_panel(spark, data_dir, store.folder)
    assert_same_rows(
        store.read("preview"), run_sql(data_dir, inspection_sql.FIRST_ROWS)
    )
    unlabelled = build_input_table("firm_years", [{"row_id": 1}]).drop_columns(
        "is_default"
    )
    pq.write_table(unlabelled, tmp_path / "firm_years.parquet")
    with pytest.raises(
        InputError, match="firm_years lacks the required column.*is_default"
    ):
        inspection.profile_panel(spark, str(tmp_path))


def test_rerun_overwrites_prepared_panel_and_bin_edges(
    spark, data_dir, awkward_dir, store
):
    features.prepare_panel(spark, data_dir, store.folder)
    rerun_df = features.prepare_panel(spark, awkward_dir, store.folder)
    assert (
        store.read("prepared_panel").count()
        == rerun_df.count()
        == run_sql(awkward_dir, "FROM firm_years").num_rows
    )
    edges = store.read("bin_edges").withColumnRenamed("column_name", "ratio_name")
    assert_same_rows(edges, run_sql(awkward_dir, ratios_sql.QUANTILE_EDGES))


def test_model_table_and_dropped_row_counts_reconcile_with_input(
    spark, awkward_dir, store
):
    n_model_rows = features.model_table(spark, awkward_dir, store.folder).count()
    dropped_by_reason = dict(store.read("dropped_rows").collect())
    assert (
        len(dropped_by_reason) == 5
        and n_model_rows + sum(dropped_by_reason.values())
        == run_sql(awkward_dir, "FROM firm_years").num_rows
    )


def test_indicator_names_match_one_hot_vectors(spark, awkward_dir, store):
    rows = features.one_hot(spark, awkward_dir, store.folder).dropna().collect()
    names = dict(store.read("indicator_names").collect())
    assert all(names[row.indicators.index(1)] == row.indicator_name for row in rows)


def test_undeclared_columns_are_counted_and_selected(spark, tmp_path):
    table = build_input_table(
        "firm_years", [{"row_id": 1}, {"row_id": 2}]
    ).append_column("stock.net", [[0.0, None]])
    pq.write_table(table, tmp_path / "firm_years.parquet")
    assert collect_sorted_rows(inspection.table_shape(spark, str(tmp_path))) == [
        (2, 27)
    ]
    assert ("stock.net", 1, 1) in collect_sorted_rows(
        inspection.zero_counts(spark, str(tmp_path))
    )
    assert inspection.select_by_type(spark, str(tmp_path)).columns == [
        "row_id",
        *AMOUNTS,
        "stock.net",
    ]


def test_each_sector_gets_a_case_insensitively_unique_column_name(
    spark, tmp_path, store
):
    sectors = ["a", "A", "a_2", "", None, "b.`c` d", "a"]
    rows = [
        {"row_id": i, "sector": sector, "is_default": i}
        for i, sector in enumerate(sectors)
    ]
    write_table(tmp_path, "firm_years", rows)
    write_table(tmp_path, "label_fixes", [])
    assert collect_sorted_rows(
        features.encoded_panel(spark, str(tmp_path), store.folder), "place"
    ) == [
        ("sector_", "sector_", 1, 1, 6, 0),
        ("sector_A", "sector_A", 2, 1, 6, 1),
        ("sector_a", "sector_a_3", 3, 2, 5, 0),
        ("sector_a_2", "sector_a_2", 4, 1, 6, 0),
        ("sector_b.`c` d", "sector_b.`c` d", 5, 1, 6, 0),
    ]
    assert store.read("encoded_panel").columns[-7:-4] == [
        "asset_turnover_bin",
        "age",
        "sector_",
    ]
