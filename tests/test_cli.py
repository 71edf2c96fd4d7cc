"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tillvine.cli import QUERIES, main
from tillvine.sources.archive import restore_files
from tillvine.sources.datasets import read_table


@pytest.fixture(scope="module")
def landing(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    restore_files(read_table(spark, small_dir, "landing_lines"), root)
    return root


def test_lists_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("query penalised_logistic_fit {data}", "wine_count"),
        ("query sweep_candidates {data}", "trial_no"),
        ("list-files {landing}", "entry_path"),
        (
            "load-sales {landing}/retail {work} --table-name cli_sales --format orc",
            "report",
        ),
        ("validate-sales {landing}/retail {work}", "reason"),
        ("store-months {data} {work}", "sale_month"),
        ("infer-wine-types {landing}/wine", "inferred_type"),
        ("load-new-files {landing}/retail {work}", "loaded_count"),
        ("merge-totals {landing}/retail {work}", "action"),
        ("backfill-month {landing}/retail {work}", "rebuilt"),
        ("ingest-wines {landing}/wine/red {landing}/wine/white", "label"),
        ("score {data} {work} --stage Staging", "prediction"),
        (
            "stream stream_production_models {data} {work}/table {work}/checkpoint",
            "run_id",
        ),
    ],
)
def test_command_writes_output(spark, small_dir, landing, tmp_path, command, column):
    args = command.format(
        data=small_dir, landing=landing, work=tmp_path / "work"
    ).split()
    main([*args, "--output", f"{tmp_path}/result"], spark)
    assert (
        spark.read.parquet(f"{tmp_path}/result").filter(f"{column} IS NOT NULL").count()
        > 0
    )


def test_score_uses_flow_production_model_before_and_after_rollback(
    spark, small_dir, tmp_path, capsys
):
    main(["model-flow", small_dir, f"{tmp_path}/flow", "--trials", "1"], spark)
    assert "production_auc" in capsys.readouterr().out
    args = ["--flow-dir", f"{tmp_path}/flow", "--output", f"{tmp_path}/result"]
    main(["score", small_dir, f"{tmp_path}/wines", *args], spark)
    assert spark.read.parquet(f"{tmp_path}/result").first().model_version == 2

    main(
        ["move-version", f"{tmp_path}/flow", "1", "Production", "--archive-others"],
        spark,
    )
    args[-1] = f"{tmp_path}/rolled back"
    main(["score", small_dir, f"{tmp_path}/wines", *args], spark)
    assert spark.read.parquet(f"{tmp_path}/rolled back").first().model_version == 1
