"""Tests for the command-line interface."""

import json

import pytest

from tomegraph import cli
from tomegraph.sources.tables import read_table


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.parse_arguments([command, "--help"])
    assert f"tomegraph {command}" in capsys.readouterr().out


def test_passes_options_to_job_and_prints_report(spark, odd, tmp_path, capsys):
    options = [
        "--spell-class",
        "wizard",
        "--levels",
        "0",
        "9",
        "--save-rows",
        str(tmp_path / "rows"),
    ]
    cli.run(
        spark, cli.parse_arguments(["search-sql", odd.path("spell_docs"), *options])
    )
    assert json.loads(capsys.readouterr().out) == {"n_matches": 1}
    assert spark.read.parquet(str(tmp_path / "rows")).first().title == "FLY!"


def test_runs_query_by_name(spark, odd, capsys):
    cli.run(
        spark,
        cli.parse_arguments(
            ["query", "top_spells_by_casters", odd.folder, "--show", "1"]
        ),
    )
    assert "Fly" in capsys.readouterr().out


def test_stream_ingests_files_from_input_folder(spark, odd, tmp_path):
    read_table(spark, odd.folder, "edge_lines").write.parquet(str(tmp_path / "inbox"))
    input_path, edges_path, output_path = (
        str(tmp_path / name) for name in ("inbox", "edges", "rows")
    )
    cli.run(
        spark,
        cli.parse_arguments(
            ["stream-edges", input_path, edges_path, "--save-rows", output_path]
        ),
    )
    assert (
        spark.read.parquet(output_path)
        .filter("src = 'a' AND dst = 'b'")
        .first()
        .n_lines
        == 2
    )
