"""Test the CLI end to end, including persistence of tables and load progress across processes."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

import tillroll
from tests.support import assert_matches_sql
from tillroll import cli
from tillroll.analytics.sql import DAILY_REVENUE


def test_resume_in_new_process_skips_already_loaded_files(tmp_path):
    def run_load():
        result = subprocess.run(
            [
                sys.executable,
                "-m",
                "tillroll",
                "load-events",
                "--mode",
                "resume",
                "events",
            ],
            cwd=tmp_path,
            env={**os.environ, "PYTHONPATH": str(Path(tillroll.__file__).parents[1])},
            capture_output=True,
            text=True,
            timeout=300,
        )
        assert result.returncode == 0, result.stderr
        return [
            line.split()[1]
            for line in result.stdout.splitlines()
            if line.startswith("file_name=")
        ]

    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "a.csv").write_text("header\n2024-10-01,view,1,2.50,3,\n")
    assert run_load() == ["status=loaded"]
    (tmp_path / "events" / "b.csv").write_text("header\n")
    assert run_load() == ["status=already_loaded", "status=loaded"]


def test_query_command_writes_result_to_parquet(spark, odd_snapshot, tmp_path):
    output_path = str(tmp_path / "revenue")
    assert (
        cli.run(
            spark,
            cli.parse_arguments(
                ["query", "daily_revenue", odd_snapshot, "--output", output_path]
            ),
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_path), DAILY_REVENUE, odd_snapshot)


def test_missing_table_prints_one_line_error_and_other_errors_propagate(
    spark, warehouse, capsys
):
    options = cli.parse_arguments(["--database", warehouse.database, "clean"])
    assert cli.run(spark, options) == cli.EXIT_FAILURE
    assert "`customers` cannot be found" in capsys.readouterr().err.splitlines()[-1]
    warehouse.write("customers", spark.range(1))
    with pytest.raises(AnalysisException, match="event_time"):
        cli.run(spark, options)
