"""Test that streaming and merge jobs match batch results regardless of batching, input order or interruptions."""

import shutil
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from firmrisk.plans import features_sql, merging, merging_sql
from firmrisk.plans.preparation_sql import FIXED_LABELS, MODEL_CTES, expand_template
from firmrisk.schema import BALANCE_AMOUNTS, CODED_LABELS, PANEL_COVARIATES, RATIO_TERMS
from firmrisk.streaming import filings, filings_sql, runner, uploads
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    build_input_table,
    collect_sorted_rows,
    run_sql,
    stopping_at,
)
from tests.workbook_files import build_statement_workbook


class IncrementalFilingsSource:
    """An input directory that receives filings incrementally as Parquet part files."""

    def __init__(self, source_dir: str, target_dir: Path):
        self.folder = str(target_dir)
        self._filings = pq.read_table(Path(source_dir, "filings.parquet"))
        (target_dir / "filings.parquet").mkdir(parents=True)
        for name in ("firm_years", "label_fixes"):
            shutil.copy(Path(source_dir, f"{name}.parquet"), target_dir)

    def deliver(self, *part_ids: int) -> None:
        """Write the given filings part files (numbered 0-3) to the input directory."""
        for part_id in part_ids:
            rows = self._filings.take(np.arange(part_id, self._filings.num_rows, 4))
            pq.write_table(
                rows, Path(self.folder, "filings.parquet", f"{part_id}.parquet")
            )


@pytest.fixture
def inbox(awkward_dir, tmp_path):
    return IncrementalFilingsSource(awkward_dir, tmp_path / "inbox")


def run_with_interruptions(job, spark, source, store, table_name: str):
    """Run a job on empty input, inject one failure before a commit and one after, then run it to completion."""
    assert job(spark, source.folder, store.folder).isEmpty()
    for part_id, after_commit in [(3, False), (0, True)]:
        source.deliver(part_id)
        with stopping_at(table_name, after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, source.folder, store.folder)
    source.deliver(2, 1)
    job(spark, source.folder, store.folder, files_per_batch=1)
    return job(spark, source.folder, store.folder)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (filings.stream_latest_filings, "latest_filings", filings_sql.LATEST_FILINGS),
        (filings.stream_quality_counts, "quality_counts", filings_sql.QUALITY_COUNTS),
        (
            filings.stream_woe_table,
            "level_counts",
            filings_sql.FILING_WEIGHTS_OF_EVIDENCE,
        ),
    ],
    ids=["latest", "quality", "evidence"],
)
def test_filing_streams_match_batch_results_after_restarts(
    spark, awkward_dir, inbox, store, job, table, sql
):
    assert_same_rows(
        run_with_interruptions(job, spark, inbox, store, table),
        run_sql(awkward_dir, sql),
    )
    if job is filings.stream_latest_filings:
        null_key_sql = "SELECT DISTINCT ON (filing_id) * FROM filings WHERE firm_id IS NULL OR fiscal_year IS NULL"
        assert_same_rows(
            store.read("unkeyed_filings"), run_sql(awkward_dir, null_key_sql)
        )


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, data_dir, store):
    filings.stream_quality_counts(spark, data_dir, store.folder)
    assert (
        runner.ROCKSDB
        in Path(store.folder, "_progress/quality_counts/offsets/0").read_text()
    )
    assert spark.conf.get(runner.STATE_PROVIDER, None) is None


def test_panel_model_scores_each_filing_exactly_once(spark, awkward_dir, inbox, store):
    scores_df = run_with_interruptions(
        filings.stream_risk_scores, spark, inbox, store, "risk_scores"
    )
    encoding_template = "(SELECT min(m.@) FROM model_rows AS m JOIN prepared AS p USING (row_id) WHERE p.@ = filed.@) AS @"
    bins = ", ".join(
        f"""CASE WHEN isfinite({denominator}) AND isfinite({numerator} / nullif({denominator}, 0))
        THEN (SELECT count(*) FROM inner_edges WHERE ratio_name = '{name}' AND edge <= {numerator} / {denominator})
        END AS {name}_bin"""
        for name, (numerator, denominator) in RATIO_TERMS.items()
    )
    sql = f"""
    WITH {MODEL_CTES}, filed AS (
        SELECT DISTINCT ON (filing_id) * REPLACE ({FIXED_LABELS}, {expand_template("nullif(@, 0) AS @", BALANCE_AMOUNTS)})
        FROM filings
    )
    SELECT filing_id, {expand_template(encoding_template, CODED_LABELS)}, {bins} FROM filed ORDER BY filing_id"""
    expected_features = run_sql(awkward_dir, sql).to_pandas()
    actual = scores_df.orderBy("filing_id").toPandas()
    model = brute_force.Cox(
        run_sql(awkward_dir, features_sql.MODEL_TABLE).to_pandas(), PANEL_COVARIATES
    )
    assert list(actual.filing_id) == list(expected_features.filing_id)
    assert 0 < actual.partial_hazard.count() < len(actual)
    assert_allclose(actual.partial_hazard, model.risk(expected_features), rtol=1e-8)


def test_incremental_merge_matches_full_merge_after_restart(
    spark, awkward_dir, inbox, store
):
    inbox.deliver(2)
    initial_count = merging.merge_filings(spark, inbox.folder, store.folder).count()
    inbox.deliver(0, 3)
    with stopping_at("panel"), pytest.raises(Stopped):
        merging.merge_filings(spark, inbox.folder, store.folder)
    assert store.read("panel").count() == initial_count
    merging.merge_filings(spark, inbox.folder, store.folder)
    inbox.deliver(1)
    for _ in range(2):
        merged_df = merging.merge_filings(spark, inbox.folder, store.folder)
        assert_same_rows(merged_df, run_sql(awkward_dir, merging_sql.MERGED_PANEL))
    assert len(store.table("panel").folders()) == 4


def test_uploads_are_ingested_exactly_once(spark, tmp_path, store):
    valid_workbook = build_statement_workbook(
        [{"firm_id": 1, "is_default": 1}, {"firm_id": 2, "is_default": 9}]
    )
    # The corrupt files are synthetic test data.
    contents = [
        valid_workbook,
        None,
        valid_workbook,
        b"",
        valid_workbook[:99],
        build_statement_workbook([{"firm_id": 1}], without="equity"),
    ]
    (tmp_path / "workbooks.parquet").mkdir()
    for start_id in (0, 3):
        rows = [
            {"workbook_id": i, "file_name": "a/é.xlsx", "file_bytes": contents[i]}
            for i in range(start_id, start_id + 3)
        ]
        pq.write_table(
            build_input_table("workbooks", rows),
            tmp_path / "workbooks.parquet" / f"{start_id}.parquet",
        )

    with stopping_at("upload_log"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        uploads.stream_workbook_intake(
            spark, str(tmp_path), store.folder, files_per_batch=1
        )
    log_df = uploads.stream_workbook_intake(
        spark, str(tmp_path), store.folder, files_per_batch=1
    )
    loaded = ("loaded", 2, 1)
    unreadable = ("unreadable", 0, 0)
    outcomes = [
        loaded,
        unreadable,
        loaded,
        unreadable,
        unreadable,
        ("missing_column", 0, 0),
    ]
    assert collect_sorted_rows(log_df) == [
        (workbook_id, "a/é.xlsx", *outcome)
        for workbook_id, outcome in enumerate(outcomes)
    ]
    assert collect_sorted_rows(
        store.read("statements").select("workbook_id", "firm_id")
    ) == [(0, 1), (0, 2), (2, 1), (2, 2)]
    assert store.read("rejected_uploads").count() == 4


def test_folder_watcher_ingests_new_files(spark, tmp_path, store):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for workbook_id in (1, 2):
        (upload_dir / f"upload-{workbook_id}-a.xlsx").write_bytes(
            build_statement_workbook([{"firm_id": 5}] * workbook_id)
        )
        log_df = uploads.watch_upload_folder(spark, str(upload_dir), store.folder)
    assert collect_sorted_rows(log_df.select("workbook_id", "n_rows")) == [
        (1, 1),
        (2, 2),
    ]


def test_folder_watcher_logs_hidden_empty_and_duplicate_id_files_once_after_restart(
    spark, tmp_path, store
):
    upload_dir = tmp_path / "uploads"
    valid_workbook = build_statement_workbook([{"firm_id": 5}])
    upload_dir.mkdir()
    (upload_dir / "upload-1-b.xlsx").write_bytes(valid_workbook)
    with stopping_at("upload_log"), pytest.raises(Stopped):
        uploads.watch_upload_folder(spark, str(upload_dir), store.folder)
    for name, content in [
        ("upload-1-a.xlsx", valid_workbook),
        ("_hidden.xlsx", valid_workbook),
        (".empty", b""),
    ]:
        (upload_dir / name).write_bytes(content)
    log_rows = (
        uploads.watch_upload_folder(
            spark, str(upload_dir), store.folder, files_per_batch=2
        )
        .sort("file_name")
        .collect()
    )
    assert [(row.n_rows, row.workbook_id == 1) for row in log_rows] == [
        (0, False),
        (1, False),
        (1, False),
        (1, True),
    ]
    assert (
        store.read("statements").select("workbook_id").distinct().count()
        == store.read("statements").count()
        == 3
    )


def test_single_firm_upsert_reads_only_affected_bucket(spark, awkward_dir, store):
    merging.merge_filings(spark, awkward_dir, store.folder)
    batch_df = spark.createDataFrame(
        build_input_table(
            "filings", [{"filing_id": 1, "firm_id": 77_777, "fiscal_year": 2024}]
        )
    )
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as parquet_spy:
        merging.upsert_filings(store.table("panel"), batch_df)
    buckets_read = {
        Path(path).name
        for call in parquet_spy.call_args_list
        for path in call.args[1:]
        if "/panel/" in path
    }
    assert (
        len(buckets_read)
        == 1
        < len({Path(path).parent.name for path in store.read("panel").inputFiles()})
    )
    assert store.read("panel").where("firm_id = 77777").first().origin == "inserted"
