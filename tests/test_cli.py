"""Test the command-line interface."""

import csv
from datetime import date
from pathlib import Path

import pytest

from tests.support import fail_on_call, read_stored_rows
from tierwatch import catalog
from tierwatch.cli import build_parser, main
from tierwatch.plans import inputs

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    help_text = build_parser().format_help()
    for name in catalog.jobs():
        assert name in help_text and f"`{name}`" in readme


def test_options_are_parsed_and_passed_to_job(worked_example_dir, output_dir, capsys):
    weights = '{"avg_sole_source": 0, "avg_geo_risk": 50}'
    options = [
        "--output-dir",
        output_dir,
        "--run-date",
        "2030-05-06",
        "--weights",
        weights,
    ]

    main(["score_suppliers", worked_example_dir, *options])

    assert "Dogwood" in capsys.readouterr().out
    last_row = read_stored_rows(output_dir, "risk_scores")[-1]
    assert (last_row["composite_score"], last_row["scored_on"]) == (
        55,
        date(2030, 5, 6),
    )


def test_result_can_be_saved_as_csv(worked_example_dir, tmp_path):
    options = ["--captions", "--result-dir", str(tmp_path), "--result-format", "csv"]
    main(["supplier_scorecard", worked_example_dir, *options])
    with min(tmp_path.glob("supplier_scorecard_result/*.csv")).open(
        encoding="utf-8"
    ) as file:
        first_row = next(csv.DictReader(file))
    assert (first_row["Supplier"], first_row["Total Spend"]) == ("Alder", "$6,000,000")


def test_multi_job_run_computes_scores_once(worked_example_dir, monkeypatch, capsys):
    fail_on_call(monkeypatch, inputs, "score", 2)
    main(["several", worked_example_dir, "average_risk_kpi", "riskiest_per_country"])
    stdout = capsys.readouterr().out
    assert "45.0" in stdout and "Dogwood" in stdout


def test_job_that_writes_tables_requires_output_dir(worked_example_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run_risk_refresh", worked_example_dir])
    assert "--output-dir" in capsys.readouterr().err
