"""Tests for CLI option parsing and job execution."""

import shutil
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from steadydose.catalog import discover_jobs
from steadydose.cli import build_parser, main
from steadydose.plans import scoring
from steadydose.plans.common import get_output_folder
from steadydose.sources.warehouse import Warehouse
from tests.support import assert_same_rows


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out
    assert "patient_matrix" in parser.format_help()


def test_options_are_parsed_by_type():
    parse = build_parser().parse_args
    args = parse(
        "search_adherence_model d --excluded id name --budget-seconds 1.5".split()
    )
    assert (args.excluded, args.budget_seconds) == (["id", "name"], 1.5)
    start_time = datetime.now()
    for command in ("patient_matrix d --as-of now", "patient_matrix d"):
        assert start_time <= parse(command.split()).as_of <= datetime.now()


def test_result_option_writes_parquet(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "behaviour_scores",
            small_dir,
            "--as-of",
            "2025-07-01 12:00",
            "--result",
            result_path,
        ]
    )
    expected_df = scoring.behaviour_scores(spark, small_dir, datetime(2025, 7, 1, 12))
    assert_same_rows(spark.read.parquet(result_path), expected_df)


def test_loaded_and_scored_tables_can_be_queried(spark, small_dir, tmp_path, capsys):
    main(["csv_to_patient_matrix", small_dir, "--destination", str(tmp_path)])
    statement = """
        SELECT :word FROM patient_matrix
        HAVING count(*) = (SELECT count(*) FROM patient_dtl) AND count(adherence_score) > 0"""
    parameters = '{"word": "agreed"}'
    main(
        [
            "adhoc_sql",
            str(tmp_path),
            "--statement",
            statement,
            "--parameters",
            parameters,
        ]
    )
    assert capsys.readouterr().out.count("agreed") == 2


def test_strict_times_fails_on_invalid_timestamps_before_scoring(
    spark, small_dir, tmp_path
):
    with pytest.raises(PySparkException, match="Unreadable event time"):
        main(
            [
                "csv_to_predictions",
                small_dir,
                "--destination",
                str(tmp_path),
                "--strict-times",
            ]
        )
    table_names = Warehouse(spark, str(tmp_path)).tables()
    assert "activity_log" in table_names and "patient_matrix" not in table_names


@pytest.mark.slow
def test_csv_to_predictions_runs_with_default_options(
    spark, small_dir, tmp_path, caplog
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("patient_csv", "activity_csv", "income_csv", "new_patients"):
        shutil.copy(f"{small_dir}/{name}.parquet", input_dir)
    main(["csv_to_predictions", str(input_dir), "--result", str(tmp_path / "chain")])
    main(["predict_all_scores", str(input_dir), "--result", str(tmp_path / "later")])

    warehouse = Warehouse(spark, get_output_folder(spark, str(input_dir)).path)
    assert warehouse.folder.path in caplog.text
    pipeline_df, rescored_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("chain", "later")
    )
    assert_same_rows(warehouse.read("new_patient_scores"), rescored_df)
    assert_same_rows(
        pipeline_df.drop("matrix_rows", "scored_rows"),
        rescored_df.select(*pipeline_df.columns[:-2]),
    )
    matrix_df = warehouse.read("patient_matrix")
    assert pipeline_df.first()[-2:] == (
        matrix_df.count(),
        matrix_df.dropna(subset="adherence_score").count(),
    )
