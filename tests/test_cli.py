"""Tests for the CLI, run against the shared test SparkSession."""

from __future__ import annotations

import shutil
import uuid

import pytest

from footfall import catalog, cli
from footfall.sources.jdbc import Database
from footfall.sources.tables import Tables


@pytest.fixture
def footfall(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    return lambda *args: cli.main(["--data", awkward_dir, *map(str, args)])


@pytest.fixture
def database(spark, awkward_dir):
    Database.for_trial(spark)
    spark.conf.set(
        "spark.footfall.jdbc.url", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    db = Database.configured(spark)
    db.append(Tables(spark, awkward_dir).tasks(), "task")
    yield db
    spark.conf.unset("spark.footfall.jdbc.url")


def test_list_prints_one_line_per_query(footfall, capsys):
    assert footfall("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.queries()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("daily-report", "out", "2024-1-5"),
        ("query", "page_depth", "--arguments", '{"x": 1}'),
    ],
)
def test_rejects_invalid_arguments(footfall, arguments):
    with pytest.raises(SystemExit, match="2"):
        footfall(*arguments)


def test_reports_missing_config_key(footfall, capsys):
    assert (
        footfall("report", 1) == 1
        and "spark.footfall.jdbc.url" in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    "commands",
    [
        ["daily-report {} 2024-01-18"],
        ["normalize {}", "daily-report {0}/daily 2024-01-18 --log {0}"],
        ["ingest {}"],
        ["merge-sessions {} 2024-02-26"],
        ["upsert-users {}"],
        ["products {}"],
        ["stream report {} --task-id 2"],
    ],
)
def test_jobs_write_to_output_path(footfall, tmp_path, commands):
    assert all(footfall(*command.format(tmp_path).split()) == 0 for command in commands)
    assert list(tmp_path.rglob("*.parquet"))


def test_erase_fails_until_reported_folders_are_deleted(footfall, tmp_path, capsys):
    assert (footfall("normalize", tmp_path), footfall("erase", tmp_path)) == (0, 1)
    for folder in capsys.readouterr().err.splitlines():
        if folder.startswith(str(tmp_path)):
            shutil.rmtree(folder)
    assert footfall("erase", tmp_path) == 0
