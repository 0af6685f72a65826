"""Test the command-line interface."""

import tomllib
from pathlib import Path

import pytest

from tests.builders import collect, publication, topic
from tollbook.cli import main
from tollbook.jobs import get_all_jobs
from tollbook.sinks.editions import read_published


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == sorted(get_all_jobs())


def test_run_publishes_result_and_output_tables(spark, odd_data, tmp_path):
    main(["run", "unpriced_collects", "--data", odd_data, "--output", str(tmp_path)])
    result_df, written_df = (
        read_published(spark, f"{tmp_path}/{subdir}") for subdir in ("result", "tables")
    )
    assert result_df.count() == written_df.count() > 0


def test_run_rejects_start_position_when_job_does_not_support_it():
    with pytest.raises(SystemExit, match="no start position"):
        main(
            ["run", "revenue_rollup", "--data", "in", "--output", "out", "--start", "0"]
        )
