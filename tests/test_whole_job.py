"""Test the end-to-end pipeline and its stages through the Python API and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from shelfgap.cli import API_KEY_ENV_VAR, main
from tests.support.tables import (
    read_csv_output,
    read_json_output,
    key,
    page,
    save_table,
    table,
)


def first_column(output_dir: str) -> list[str]:
    return [record[0] for record in read_csv_output(output_dir)[1:]]


def test_cli_fails_if_no_listings_are_classified(spark, tmp_path, monkeypatch, capsys):
    (tmp_path / "listings.csv").write_text("title\npump\n")
    # The API key is a dummy value, and the invalid URL is rejected before any connection attempt.
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    path_args = [f"--listings={tmp_path}/listings.csv", f"--out={tmp_path}"]

    with pytest.raises(SystemExit, match="1"):
        main(["enrich", *path_args, "--service-url=no-address"])

    assert "classified no listing" in capsys.readouterr().err


def test_individual_stages_match_full_pipeline_outputs(spark, tmp_path, capsys):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "1.html").write_text(
        page("Насос, новый", "?"), encoding="utf-8"
    )
    (tmp_path / "catalog.csv").write_text(
        "group0,group1,group2,marka\npump,,,a\ngear,,,b\n"
    )
    save_table(
        tmp_path / "answers", "title_labels", [key("pump", title="Насос, новый")]
    )

    def run_command(name: str, **paths: str) -> dict:
        main(
            [name, *[f"--{option}={tmp_path / path}" for option, path in paths.items()]]
        )
        return json.loads(capsys.readouterr().out)

    full_report = run_command(
        "run", pages="pages", catalog="catalog.csv", answers="answers", out="whole"
    )
    staged_report = (
        run_command("extract", pages="pages", out="staged")
        | run_command(
            "enrich", listings="staged/listings", answers="answers", out="staged"
        )
        | run_command(
            "analyse", listings="staged/enriched", catalog="catalog.csv", out="staged"
        )
    )

    assert staged_report == full_report
    assert (full_report["n_listings"], full_report["coverage_percentage"]) == (2, 50)
    for name in ("listings", "enriched", "gaps"):
        outputs = [
            sorted(read_csv_output(tmp_path / run / name))
            for run in ("whole", "staged")
        ]
        assert outputs[0] == outputs[1]


def test_cli_supports_page_list_custom_markup_and_json_output(spark, tmp_path, capsys):
    (tmp_path / "_saved").write_text('<p lot="9"><b role="name">Pump</b></p>')
    (tmp_path / "list.txt").write_text(f"{tmp_path}/_saved\n{tmp_path}/absent\n")
    (tmp_path / "catalog.csv").write_text("group0,group1,group2\npump,,\ngear,,\n")
    save_table(tmp_path / "answers", "title_labels", [key("pump", title="Pump")])
    common_args = [
        f"--catalog={tmp_path}/catalog.csv",
        f"--out={tmp_path}/out",
        "--format=json",
    ]
    page_args = [
        f"--page-list={tmp_path}/list.txt",
        "--markup",
        "lot",
        "role",
        "name",
        "town",
        "cost",
    ]

    main(
        [
            "run",
            *page_args,
            f"--answers={tmp_path}/answers",
            *common_args,
            "--one-line-records",
        ]
    )
    main(["analyse", f"--listings={tmp_path}/out/enriched", *common_args])

    full_report, analysis_report = map(json.loads, capsys.readouterr().out.splitlines())
    assert (full_report["n_files_skipped"], full_report["coverage_percentage"]) == (
        1,
        50,
    )
    assert analysis_report.items() <= full_report.items()
    assert [row["ad_id"] for row in read_json_output(tmp_path / "out/listings")] == [
        "9"
    ]
    assert [row["group0"] for row in read_json_output(tmp_path / "out/enriched")] == [
        "pump"
    ]


def test_cli_reports_missing_input_path(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["extract", f"--pages={tmp_path / 'mistyped'}", f"--out={tmp_path}"])

    assert "mistyped" in capsys.readouterr().err


def test_cli_fails_fast_without_api_key(monkeypatch, capsys):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)

    with pytest.raises(SystemExit):
        main(
            [
                "enrich",
                "--listings=in",
                "--out=out",
                "--service-url=https://service.example",
            ]
        )

    assert API_KEY_ENV_VAR in capsys.readouterr().err
