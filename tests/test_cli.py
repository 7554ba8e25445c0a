"""Test the CLI against a deployment configured through environment variables."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import builders
from tests.builders import NOON
from tests.comparison import to_sorted_tuples
from tests.faults import InjectedFailure, stopping_once
from weatherstream import commands
from weatherstream.cli import main, utc_moment
from weatherstream.errors import NoModel
from weatherstream.plans import archives, dashboard
from weatherstream.plans.readings import import_readings
from weatherstream.schemas import CALL_COLUMNS
from weatherstream.settings import Settings
from weatherstream.sources.dataset import Dataset
from weatherstream.streaming import live_panels
from weatherstream.streaming.consumer import Consumer

RUN_ARGS = ["--run-at", "2025-10-26T12:00"]
DAY_ARGS = ["--days", "2025-10-26"]


@pytest.fixture
def replay(spark, site, tmp_path, monkeypatch):
    """Write two synthetic cities and their recorded API calls; return the CLI replay arguments."""
    monkeypatch.setenv("WEATHERSTREAM_HOME", site.settings.home)
    Path(site.city_files).mkdir(parents=True)
    Path(site.city_files, "aland.csv").write_text(
        "header\nA,1,1,Aland,,,,,\nB,2,2,Aland,,,,,\n"
    )
    calls = [
        builders.call(
            n,
            NOON,
            builders.city("", n, n),
            200,
            builders.make_response_body(NOON, 10 * n),
        )
        for n in (1, 2)
    ]
    pq.write_table(
        builders.make_arrow_table(CALL_COLUMNS, calls), tmp_path / "calls.parquet"
    )
    return [*RUN_ARGS, "--replay", str(tmp_path / "calls.parquet")]


def test_settings_load_from_environment():
    # The password is a dummy value.
    env_vars = {
        "HOME": "s3a://lake/",
        "STRICT": "Yes",
        "JDBC_PASSWORD": "hush",
        "LANDING": "/raw",
    }
    settings = Settings.from_env(
        {f"WEATHERSTREAM_{name}": v for name, v in env_vars.items()}
    )
    assert settings.strict and settings.trigger_seconds == 10
    assert settings.path(settings.cities_table) == "s3a://lake/cities"
    assert settings.path(settings.landing) == "/raw"
    assert "hush" not in repr(settings)
    with pytest.raises(ValueError, match="WEATHERSTREAM_TRIGGER_SECONDS"):
        Settings.from_env({"WEATHERSTREAM_TRIGGER_SECONDS": "soon"})


def test_timestamps_with_offset_are_converted_to_utc():
    assert (
        utc_moment("2025-10-26T14:00+02:00") == utc_moment("2025-10-26 12:00") == NOON
    )


def test_reports_require_only_deployment_tables():
    for report in commands.REPORTS.values():
        parameters = inspect.signature(report).parameters.values()
        required = {p.name for p in parameters if p.default is p.empty}
        assert required <= {"readings", "cities", "messages"}


def test_individual_jobs_run_end_to_end(spark, site, replay, tmp_path):
    main(["load-cities"])
    main(["cycle", *replay])
    main(["publish", *RUN_ARGS])
    main(["consume", "--drain"])
    main(["dashboard", "--as-of", "2025-10-26T12:30"])
    assert to_sorted_tuples(dashboard.GAUGE.under(site.dashboard).read(spark)) == [
        (15,)
    ]
    assert to_sorted_tuples(dashboard.PIE.under(site.dashboard).read(spark)) == [
        ("Other", 4)
    ]

    main(["live", "hourly_chart", "--drain"])
    assert to_sorted_tuples(site.table(live_panels.HOURLY_CHART).read(spark)) == [
        (NOON, 4, 15, None)
    ]

    main(["report", "daily_summary", "--output", str(tmp_path / "report")])
    summary_df = spark.read.parquet(str(tmp_path / "report")).select(
        "city", "readings", "max_temp"
    )
    assert to_sorted_tuples(summary_df) == [("A", 1, 10), ("B", 1, 20)]


def test_maintenance_commands_backfill_and_archive_unpublished_run(
    spark, site, replay, tmp_path
):
    legacy_object = tmp_path / "bucket/landing/C/2025-10-26T12-00.json"
    legacy_object.parent.mkdir(parents=True)
    legacy_object.write_text(builders.make_envelope(builders.make_reading("C", NOON)))
    main(["import-bucket", str(tmp_path / "bucket")])
    main(["load-cities", "--refresh"])
    main(["fetch", *replay])
    for command in ("backfill", "compact", "archive"):
        main([command, *DAY_ARGS])
    archived_df = site.table(archives.CONSUMED_ARCHIVE).read(spark)
    assert to_sorted_tuples(archived_df.select("city")) == [("A",), ("B",), ("C",)]
    assert site.table(archives.OBJECT_ARCHIVE).read(spark).count() == 3


def test_chain_resumes_from_failed_stage(spark, site, replay, capsys):
    with stopping_once(Consumer, "append_to"), pytest.raises(InjectedFailure):
        main(["chain", *replay])
    main(["chain", *replay])
    assert "stages run: consume, dashboard" in capsys.readouterr().out
    assert site.readings.read(spark).count() == 2


def test_predict_requires_trained_model(spark, site, replay, data_root, tmp_path):
    as_of_args = ["--as-of", "2025-10-26T11:00"]
    output_path = str(tmp_path / "forecast")
    for command in ("train", "predict"):
        with pytest.raises(NoModel):
            main([command, "temperature", *as_of_args])
    import_readings(Dataset(spark, data_root / "sf0.001").readings(), site.readings)
    main(["train", "temperature", *as_of_args])
    main(["predict", "temperature", *as_of_args, "--output", output_path])
    assert (
        spark.read.parquet(output_path)
        .filter("predicted_temp <> temperature_2m")
        .count()
        > 0
    )


def test_query_runs_on_recorded_data(spark, data_root, capsys):
    main(["query", "conditions_last_day", str(data_root / "sf0.001")])
    assert "Partly Cloudy" in capsys.readouterr().out
