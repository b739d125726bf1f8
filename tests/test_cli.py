"""End-to-end CLI tests using real files on disk."""

from __future__ import annotations

import pytest

from airloom.cli import main
from tests import samples
from tests.samples import at, collect_column, make_snapshot, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inbox(tmp_path):
    """Provide a function that writes a file to a collector directory and returns the inbox root."""

    def write_file(name, content):
        path = tmp_path / "inbox" / "collector 1" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(samples.snapshot_file(0, content)["content"], encoding="utf-8")
        return str(tmp_path / "inbox")

    return write_file


def test_hourly_job_prints_report(data_root, lake, capsys):
    assert main(["run", "--data", str(data_root / "sf0.001"), "--lake", lake.root]) == 0
    report = capsys.readouterr().out
    assert "aqi_cat_label" in report
    assert f"{lake.store.table.read().count()}|" in report


def test_stages_can_run_individually(data_root, lake):
    for stage in ("land", "compute"):
        assert (
            main([stage, "--data", str(data_root / "sf0.001"), "--lake", lake.root])
            == 0
        )
    assert lake.store.table.read().isEmpty()
    assert main(["store", "--lake", lake.root]) == 0
    snapshot_keys_df = lake.snapshots.read().select("fetched_at_utc", "city").distinct()
    assert lake.store.table.read().count() == snapshot_keys_df.count() > 0


def test_compute_files_processes_or_rejects_every_snapshot_without_history(
    tmp_path, lake, inbox
):
    inbox("raw_1.json", make_snapshot(0, 40))
    inbox("raw_2 ü+%20.json", make_snapshot(1, 50))
    inbox("notes.txt", "no snapshot")
    inbox_dir = inbox("raw_3.json", "")
    path_args = ["--data", str(tmp_path), "--lake", lake.root, "--files", inbox_dir]
    assert main(["compute-files", *path_args]) == 0
    assert collect_column(lake.history.read(), "aqi_lag_1h", "timestamp") == [None, 40]
    assert collect_column(lake.rejected_files.read(), "file_name") == ["raw_3.json"]


def test_watch_processes_only_new_files(tmp_path, lake, inbox):
    for hour in range(2):
        inbox_dir = inbox(f"raw_{hour}.json", make_snapshot(hour, 40 + hour))
        assert (
            main(
                [
                    "watch",
                    "--data",
                    str(tmp_path),
                    "--lake",
                    lake.root,
                    "--inbox",
                    inbox_dir,
                ]
            )
            == 0
        )
    assert collect_column(lake.store.table.read(), "aqi_lag_1h", "timestamp") == [
        None,
        40,
    ]


def test_watch_quarantines_empty_file(tmp_path, lake, inbox):
    inbox_dir = inbox("raw_0.json", "")
    assert (
        main(
            [
                "watch",
                "--data",
                str(tmp_path),
                "--lake",
                lake.root,
                "--inbox",
                inbox_dir,
            ]
        )
        == 0
    )
    assert collect_column(lake.rejected_files.read(), "file_name") == ["raw_0.json"]


def test_trains_and_forecasts_from_restored_feature_store(spark, tmp_path, lake, inbox):
    lines = [f"{at(hour).isoformat()},Alder,{50 + hour % 5}" for hour in range(30)]
    inbox_dir = inbox(
        "feature_store_backup_1.csv", "\n".join(["timestamp,city,aqi", *lines])
    )
    path_args = ["--lake", lake.root, "--model", str(tmp_path / "model")]
    assert main(["forecast", *path_args]) == 1
    assert main(["restore", "--lake", lake.root, "--files", inbox_dir]) == 0
    assert main(["train", *path_args, "--cutoff", "2025-03-06"]) == 0
    assert main(["forecast", *path_args]) == 0
    assert collect_column(
        spark.read.parquet(f"{lake.root}/forecasts/*/dt=*"), "forecast_hour"
    ) == [at(30)]


def test_store_files_loads_daily_files_from_directory(tmp_path, lake, inbox):
    inbox_dir = inbox(
        "features_1.csv", f"timestamp,city,aqi_lag_1h\n{at(0).isoformat()},Ébra,7\n"
    )
    path_args = ["--data", str(tmp_path), "--lake", lake.root, "--files", inbox_dir]
    assert main(["store-files", *path_args]) == 0
    assert lake.store.table.read().select("city", "aqi_lag_1h").collect() == [
        ("Ébra", 7)
    ]


def test_query_writes_result_as_parquet(spark, tmp_path, awkward_dir):
    output_dir = str(tmp_path / "out")
    assert (
        main(["query", "recent_history", "--data", awkward_dir, "--out", output_dir])
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 5 * 48


def test_missing_input_prints_error_and_exits_nonzero(tmp_path, lake, capsys):
    assert (
        main(["replay", "--data", write_tables(tmp_path / "data"), "--lake", lake.root])
        == 1
    )
    assert "no snapshot to replay" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["run", "compute"])
def test_nonexistent_data_dir_is_not_treated_as_empty_history(
    tmp_path, lake, capsys, command
):
    assert main([command, "--data", str(tmp_path / "tabels"), "--lake", lake.root]) == 1
    assert "tabels" in capsys.readouterr().err


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[0].startswith("hourly_run") and all(
        line.endswith(".") for line in lines
    )
