"""Tests for the CLI and for jobs chained through their output directories."""

import inspect
import json
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, rows
from viewrec import cli
from viewrec.models import FactorModel, Warp
from viewrec.queries import preparation, training
from viewrec.queries.index import discover_reports
from viewrec.sources import Store
from viewrec.sources.store import IncompleteStoreError
from viewrec.streaming import landing, lists

REQUIRED_OPTIONS = {"week": "40", "weeks": "41", "query": "SELECT 1", "subscriber": "0"}


def parse_job_options(name, *options):
    args = cli.build_parser().parse_args(
        [name, "--sources", "in", "--output", "out", *options]
    )
    return cli.job_options(cli.JOBS[name], args)


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_accepts_options_and_preserves_defaults(name):
    signature = inspect.signature(cli.JOBS[name])
    required_args = [
        f"--{option}={value}"
        for option, value in REQUIRED_OPTIONS.items()
        if option in signature.parameters
    ]
    options = parse_job_options(name, *required_args)
    signature.bind("sources", "output", **options)
    assert all(
        options[name] == signature.parameters[name].default
        for name in options.keys() - REQUIRED_OPTIONS
    )


def test_hyperparameters_are_passed_to_learner():
    options = parse_job_options(
        "weekly", "--first-week", "35", "--components", "8", "--seed", "3"
    )
    cursor_defaults = {"week": None, "year": None, "logs_complete": False}
    assert (
        options
        == {"first_week": 35, "learner": Warp(components=8, seed=3)} | cursor_defaults
    )
    options = parse_job_options(
        "weekly", "--week", "53", "--year", "2023", "--logs-complete"
    )
    assert [options[name] for name in cursor_defaults] == [53, 2023, True]


def test_report_is_stored_by_name_and_listed_in_status(
    spark, awkward_dir, output, capsys
):
    for _ in range(2):
        cli.main(
            ["report", "watch_ratios", "--sources", awkward_dir, "--output", output]
        )
    capsys.readouterr()
    cli.main(["status", "--output", output])
    status = json.loads(capsys.readouterr().out)
    stored_report = spark.read.parquet(*status["tables"]["watch_ratios"])
    assert_same_rows(stored_report, preparation.watch_ratios(spark, awkward_dir))
    assert len(status["superseded"]) == 1


def test_job_fails_on_nonexistent_stored_path(spark, awkward_dir, output):
    with pytest.raises(IncompleteStoreError, match="no committed source table"):
        cli.main(
            [
                "publish-documents",
                "--sources",
                awkward_dir,
                "--stored",
                f"{output}-typo",
                "--output",
                output,
            ]
        )


def test_adds_new_subscribers_without_changing_existing_factors(
    spark, awkward, awkward_dir, output
):
    cli.main(["add-subscribers", "--sources", awkward_dir, "--output", output])
    before = FactorModel.from_sources(awkward).stacked()
    after = FactorModel.load(Store(spark, output)).stacked()
    new_subscribers = (
        training.fold_in_subscribers(spark, awkward_dir).select("subsr_id").distinct()
    )
    assert before.exceptAll(after).isEmpty()
    assert (
        [row[1:2] for row in rows(after.exceptAll(before))]
        == rows(new_subscribers)
        != []
    )


def test_landed_logs_produce_same_results_as_source_logs(
    spark, awkward, awkward_dir, tmp_path
):
    inbox_dir, landed_dir, source_output, landed_output = (
        str(tmp_path / name) for name in ("inbox", "landed", "direct", "indirect")
    )
    for log in landing.LOGS:
        awkward.read(log).write.parquet(f"{inbox_dir}/{log.name}")
    cli.main(["stream-landing", "--inbox", inbox_dir, "--output", landed_dir])
    job_args_by_table = {
        "ratings": ["prepare-week", "--week", "40"],
        "train": ["prepare-split"],
        "weeks": ["extract-week", "--logs-complete"],
        "report": ["validate"],
    }
    for table, job_args in job_args_by_table.items():
        cli.main([*job_args, "--sources", awkward_dir, "--output", source_output])
        cli.main(
            [
                *job_args,
                "--sources",
                awkward_dir,
                "--output",
                landed_output,
                "--landed",
                landed_dir,
            ]
        )
        assert_same_rows(
            Store(spark, landed_output).read(table),
            Store(spark, source_output).read(table),
        )


def test_trained_model_can_be_bundled_and_used_for_uptake_tracking(
    spark, awkward, awkward_dir, tmp_path, capsys
):
    model_dir, bundle_dir, inbox_dir, uptake_dir = (
        str(tmp_path / name) for name in ("model", "bundle", "inbox", "uptake")
    )
    cli.main(["train-logistic", "--sources", awkward_dir, "--output", model_dir])
    assert "factors" in capsys.readouterr().out
    cli.main(
        [
            "publish-bundle",
            "--sources",
            awkward_dir,
            "--stored",
            model_dir,
            "--week",
            "40",
            "--output",
            bundle_dir,
        ]
    )
    trained_factors = (
        Store(spark, model_dir)
        .read("program_factors")
        .select("program_id", "bias", "factors")
    )
    assert_same_rows(Store(spark, bundle_dir).read("program_factors"), trained_factors)
    awkward.watches.write.parquet(f"{inbox_dir}/vods_sumut")
    cli.main(
        [
            "stream-uptake",
            "--inbox",
            inbox_dir,
            "--bundle",
            bundle_dir,
            "--output",
            uptake_dir,
        ]
    )
    assert (
        lists.list_uptake_table(spark, uptake_dir)
        .read()
        .filter("recommended > 0")
        .count()
        > 0
    )


@pytest.mark.parametrize(
    ("page", "names"),
    [("jobs", [*cli.JOBS, *cli.STREAMS]), ("reports", list(discover_reports()))],
)
def test_every_job_and_report_is_documented(page, names):
    text = (Path(__file__).parents[1] / "docs" / f"{page}.md").read_text()
    assert [name for name in names if f"| `{name}` |" not in text] == []
