"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import assert_same, rows_of
from weighbridge import cli
from weighbridge.catalog import discover_queries


@pytest.fixture(autouse=True)
def shared_session(monkeypatch, spark):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_query_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in discover_queries():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--sources" in capsys.readouterr().out


def test_options_are_parsed_using_parameter_types():
    parse = cli.build_parser().parse_args
    backfill = parse(
        "account_backfill --target t --fiscal-year 2019 --account Loads --today 2020-02-29".split()
    )
    assert (backfill.fiscal_year, backfill.account, backfill.today) == (
        2019,
        "Loads",
        date(2020, 2, 29),
    )
    assert parse("calendar_table --target t --no-holidays".split()).holidays is False
    refresh = parse("model_refresh --target t --refreshed-at 2021-01-02T03:00".split())
    assert refresh.refreshed_at == datetime(2021, 1, 2, 3)
    archive = parse(
        "ledger_archive_night --target t --pin 2021-06-30 2021-10-31".split()
    )
    assert (archive.keep, archive.pin) == (
        None,
        [date(2021, 6, 30), date(2021, 10, 31)],
    )


@pytest.mark.parametrize(
    "command", ["ledger_nightly --sources s", "overview --table ledger=x", "nothing"]
)
def test_invalid_arguments_are_rejected_before_spark_starts(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())


def test_report_reads_published_job_output(spark, awkward, target, tmp_path, capsys):
    cli.main(
        [
            "ledger_nightly",
            "--sources",
            awkward,
            "--target",
            target,
            "--today",
            "2021-11-03",
            "--show",
            "1",
        ]
    )
    assert "entry_date" in capsys.readouterr().out

    report_args = [
        "yearly_history",
        "--table",
        f"ledger_entries=store:{target}#ledger",
        "--path",
        "Metro Loads",
    ]
    cli.main([*report_args, "--output", str(tmp_path / "history")])
    assert set(rows_of(spark.read.parquet(str(tmp_path / "history")), "account")) == {
        ("Metro Loads",)
    }


# Derby is bundled with Spark and runs as an embedded in-memory database, so no port is opened.
@pytest.mark.parametrize(
    "location", ["catalog:nightly", "jdbc:derby:memory:reports;create=true#nightly"]
)
def test_results_round_trip_through_catalog_and_jdbc_tables(
    spark, awkward, target, location
):
    cli.main(
        [
            "ledger_nightly",
            "--sources",
            awkward,
            "--target",
            target,
            "--output",
            location,
        ]
    )
    saved_df, published_df = (
        cli.run(
            spark,
            cli.build_parser().parse_args(
                ["data_span", "--table", f"ledger_entries={source}"]
            ),
        )
        for source in (location, f"store:{target}#ledger")
    )
    assert_same(saved_df, published_df)
