import pytest

from firmrisk import cli
from tests.support import collect_sorted_rows, write_table


def test_every_job_prints_help(capsys):
    for name, job in cli.discover_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(tmp_path, store):
    write_table(tmp_path, "firm_years", [{"row_id": 1, "founded_on": "2000-06-30"}])
    assert (
        cli.main(
            [
                "firm_age",
                "--data-dir",
                str(tmp_path),
                "--output",
                store.folder,
                "--as-of",
                "2002-12-31",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        store.read("result").select("age_days", "rounded_age")
    ) == [(914, 3.0)]


def test_failed_job_exits_with_error_message(tmp_path, store, capsys):
    write_table(tmp_path, "cohort", [{"record_id": 1}])
    assert (
        cli.main(["cox_fit", "--data-dir", str(tmp_path), "--output", store.folder])
        == 1
    )
    assert "there are no events" in capsys.readouterr().err
