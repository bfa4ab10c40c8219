"""Tests for the command-line interface."""

from datetime import datetime
from decimal import Decimal

import pytest

from tablewarden import cli
from tablewarden.streaming.feed import Pace


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        (["month_detail", "--month", "7"], "month", 7),
        (["costly_lines_sorted", "--above", "9.95"], "above", Decimal("9.95")),
        (
            ["stamp_inactive_staff", "--now", "2026-01-02 03:00"],
            "now",
            datetime(2026, 1, 2, 3),
        ),
        (["guest_name_search", "--languages", "it", "rm"], "languages", ["it", "rm"]),
        (["line_files_load", "--keep-existing"], "keep_existing", True),
        (
            ["filtered_dump", "--conditions", '{"staff": "true"}'],
            "conditions",
            {"staff": "true"},
        ),
        (
            ["stream_secret_audit", "--pace", '{"every": "1 minute"}'],
            "pace",
            Pace("1 minute"),
        ),
    ],
)
def test_options_are_parsed_to_job_parameter_types(arguments, name, value):
    assert (
        getattr(cli.build_parser().parse_args([*arguments, "--data", "in"]), name)
        == value
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_result_is_printed_or_saved_as_parquet(spark, sample_dir, tmp_path, capsys):
    command = ["top_guests", "--data", sample_dir, "--count", "2"]
    assert cli.main(command) == 0
    assert "country_name" in capsys.readouterr().out
    assert cli.main([*command, "--save", str(tmp_path / "top")]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 2


def test_invalid_input_returns_exit_code_one(sample_dir, tmp_path, capsys):
    assert (
        cli.main(["database_restore", "--data", sample_dir, "--out", str(tmp_path)])
        == 1
    )
    assert "isn't marked complete" in capsys.readouterr().err
