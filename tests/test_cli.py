import json
import shutil

import pytest

from tallyard.cli import batch_jobs, main
from tests.compare import read_output_tables

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


@pytest.mark.parametrize("job", [*batch_jobs(), "flag_invoices", "read_results"])
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        run(job, "--help")
    assert f"tallyard {job}" in capsys.readouterr().out


def test_result_is_printed_or_saved(capsys, worked_source, tmp_path):
    assert run("top_vendors", "--source", worked_source, "--limit", 1) == 0
    stdout = capsys.readouterr().out
    assert "Acme" in stdout and "Bolt" not in stdout
    run(
        "invoice_labels",
        "--source",
        worked_source,
        "--dollar-threshold",
        0.5,
        "--save-to",
        tmp_path,
    )
    assert read_output_tables(tmp_path)["invoice_labels"]["flag_invoice"].sum() == 3


def test_config_fields_are_passed_as_separate_options(messy_source, tmp_path):
    grid_args = [
        "--max-depths",
        1,
        2,
        "--min-splits",
        2,
        "--min-leaves",
        3,
        "--n-folds",
        2,
    ]
    run(
        "tune_decision_tree",
        "--source",
        messy_source,
        *grid_args,
        "--save-to",
        tmp_path,
    )
    assert read_output_tables(tmp_path)["tune_decision_tree"][
        ["max_depth", "min_leaf"]
    ].values.tolist() == [[1, 3], [2, 3]]


def test_streaming_job_processes_available_data_and_exits(
    capsys, worked_source, tmp_path
):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{worked_source}/purchases.parquet", tmp_path / "in")
    run(
        "track_vendor_spend",
        "--purchases",
        tmp_path / "in",
        "--folder",
        tmp_path / "job",
    )
    run("read_results", "--folder", tmp_path / "job")
    assert "140.00" in capsys.readouterr().out


def test_missing_model_exits_with_error_message(capsys, worked_source, tmp_path):
    assert (
        run("freight_evaluate", "--source", worked_source, "--model-dir", tmp_path) == 1
    )
    assert capsys.readouterr().err.startswith("tallyard: No saved model")
