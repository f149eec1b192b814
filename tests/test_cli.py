"""Tests for the command-line interface."""

import pytest

from strikewise.cli import build_parser, discover_jobs, main


def test_every_job_is_listed_in_help_and_has_docstring():
    usage = build_parser().format_help()
    assert all(name in usage and job.__doc__ for name, job in discover_jobs().items())


def test_job_applies_rule_overrides_and_writes_result(spark, worked_data, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "traded_legs",
            worked_data,
            "--min-dte",
            "60",
            "--band",
            "0.5",
            "2",
            "--result",
            result_path,
        ]
    )
    legs_df = spark.read.parquet(result_path).select("dte", "moneyness").distinct()
    assert legs_df.collect() == [(60.0, "ATM")]


def test_job_prints_result_and_writes_to_out_dir(spark, worked_data, tmp_path, capsys):
    main(["recommend_from_stored_models", worked_data, "--out-dir", str(tmp_path)])
    assert "Buy ITM call options." in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "recommendations")).count() == 6


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["recommend_from_run", "data"])
    assert "--run-dir" in capsys.readouterr().err
