"""Test the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from martwright import cli
from martwright.plans.resumes.queries import resume_language_filter
from martwright.plans.resumes.search import LanguageRule
from tests.support import collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.jobs()) <= set(capsys.readouterr().out.split())


def test_job_publishes_to_database_and_writes_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--database",
        "from_cli",
        "--run-date",
        "2021-08-10",
        "--output",
        output_path,
    ]
    cli.main(["weekly_calendar", awkward_dir, *options])
    expected = [(date(2021, 8, 1),), (date(2021, 8, 8),)]
    assert (
        collect_sorted_rows(spark.table("from_cli.weekly_calendar"), "calend_dt")
        == expected
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "calend_dt") == expected


def test_rejects_option_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["resume_text", "anywhere", "--run-date", "2025-01-01"])
    assert "unrecognized arguments" in capsys.readouterr().err


def test_rule_fields_are_exposed_as_options(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--barred-codes",
        "1003",
        "7",
        "--latin-share",
        "0.1",
        "--output",
        output_path,
    ]
    cli.main(["resume_language_filter", awkward_dir, *options])
    expected_df = resume_language_filter(
        spark, awkward_dir, rule=LanguageRule([1003, 7], 0.1)
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        expected_df
    )


def test_rejects_out_of_range_limits_before_running_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["course_review_mart", "anywhere", "--cap", "0"])
    assert "out of range" in capsys.readouterr().err


def test_run_cleans_up_only_its_own_scratch_data(spark, awkward_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "from_another_job").mkdir()
    cli.main(["weekly_calendar", awkward_dir])
    assert not list(checkpoint_dir.glob("martwright_*"))
    assert not spark.catalog.listDatabases("martwright_*")
    assert (checkpoint_dir / "from_another_job").exists()
