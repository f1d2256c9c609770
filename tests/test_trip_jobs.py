"""Tests for the trip jobs, including their output files and restart behavior."""

import pytest

from tallyard.jobs import daily_trips, trip_quality
from tallyard.jobs.trip_store import TripStore
from tallyard.sinks.stored_table import StoredTable
from tests.builders import (
    TRIPS_SCHEMA,
    list_data_files,
    make_df,
    read_output_text,
    make_trip,
)
from tests.comparison import to_sorted_rows
from tests.running import run_command


def counts(daily_df) -> list[tuple]:
    return to_sorted_rows(daily_df.select("dt_month", "dt_day", "num_trips"))


def test_daily_job_writes_csv_and_prints_summary(spark, tmp_path, capsys):
    trip_measures = {
        "2021-01-31 08:00:00": (1.0, 0.5, 10.0, 2.0, 1.0),
        "2021-01-31 12:00:00": (2.0, -0.5, -5.0, -1.0, None),
        "2021-01-31 23:59:59": (3.0, 0.5, 30.0, 0.0, 2.0),
        "2021-02-01 00:00:00": (4.0, 0.0, 20.0, 3.0, float("nan")),
        "2020-12-31 23:59:59": (9.0, 0.5, 90.0, 9.0, 1.0),
        None: (9.0, 0.5, 90.0, 9.0, 1.0),
    }
    rows = [
        make_trip("2021-01", pickup)[:2] + values
        for pickup, values in trip_measures.items()
    ]
    make_df(spark, rows, TRIPS_SCHEMA).write.parquet(f"{tmp_path}/2021-01")
    args = ["trips", "--year", "2021", "--output", f"{tmp_path}/out"]
    assert run_command(*args, "--input", f"{tmp_path}/{{month}}") == 0

    assert read_output_text(
        tmp_path / "out" / daily_trips.DAILY_METRICS_FILE
    ).splitlines() == [
        "dt_year,dt_month,dt_day,num_trips,mean_trip_distance,max_mta_tax,q95_fare_amount,"
        "min_tip_amount,mean_passenger_count",
        "2021,2,1,1,4.0,0.0,20.0,3.0,",
        "2021,1,31,3,2.0,0.5,30.0,-1.0,2",
    ]
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[0] == "Read 6 rows; 4 of them fall on 2 days of 2021."
    assert stdout_lines[-21:-8] == [
        "Total rows processed: 4",
        "Days with data: 2",
        "Date range: 01/31/2021 to 02/01/2021",
        "Total trips: 4",
        "Average daily trips: 2",
        "Year: 2021, Month: 02, Day: 01",
        "  Trips: 1",
        "  Avg Distance: 4.00 miles",
        "  Max MTA Tax: $0.00",
        "  95th Percentile Fare: $20.00",
        "  Min Tip: $3.00",
        "  Avg Passengers: nan",
        "-" * 40,
    ]
    assert run_command(*args, "--input", f"{tmp_path}/absent") == 1


def test_restart_stages_only_incomplete_months(spark, tmp_path, caplog):
    rows = [
        make_trip("2021-01", "2021-01-05"),
        make_trip("2021-02", "2021-09-09"),
        make_trip("2021-07", "2021-01-05"),
    ]
    trips_df = make_df(spark, rows, TRIPS_SCHEMA)
    months = ["2021-01", "2021-02", "2021-03"]
    expected = [(1, 5, 1), (9, 9, 1)]
    staging_dir = tmp_path / daily_trips.STAGING_DIR
    daily_trips.stage_months(trips_df, ["2021-07"], staging_dir)
    assert counts(daily_trips.run_months(trips_df, months, 2021, tmp_path)) == expected
    assert "2021-03 is not available" in caplog.text

    complete_dir = staging_dir / "2021-01"
    incomplete_dir = staging_dir / "2021-02"
    files_before = {
        path: list_data_files(path) for path in (complete_dir, incomplete_dir)
    }
    (incomplete_dir / "_SUCCESS").unlink()
    assert counts(daily_trips.run_months(trips_df, months, 2021, tmp_path)) == expected
    assert list_data_files(complete_dir) == files_before[complete_dir]
    assert list_data_files(incomplete_dir).isdisjoint(files_before[incomplete_dir])


def test_validation_accepts_or_quarantines_every_row_unchanged(spark, tmp_path):
    invalid_rows = {
        make_trip("2021-01", None, -1.0): "no_pickup",
        make_trip("2021-01", "2022-01-05"): "wrong_year",
        make_trip("2021-01", "2021-02-05", None): "wrong_month",
        make_trip("2021-01", "2021-01-05", -1.0): "negative_measure",
        make_trip("2021-01", "2021-01-05", float("-inf")): "missing_measure",
    }
    valid_rows = [make_trip("2021-01", "2021-01-05", 0.0)] * 2
    trip_quality.validate_trips(
        make_df(spark, [*invalid_rows, *valid_rows], TRIPS_SCHEMA), 2021, tmp_path
    )
    assert (
        to_sorted_rows(spark.read.parquet(f"{tmp_path}/{trip_quality.ACCEPTED_TABLE}"))
        == valid_rows
    )
    quarantined = to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{trip_quality.QUARANTINE_TABLE}")
    )
    assert {row[:-1]: row[-1] for row in quarantined} == invalid_rows


class TestTripStore:
    ORIGINAL = [
        make_trip("2021-01", "2021-01-05"),
        make_trip("2021-01", "2021-01-06"),
        make_trip("2021-02", "2021-01-06"),
        make_trip("2021-02", "2021-02-01"),
        make_trip("2021-02", "2021-02-02"),
    ]
    REISSUED = [make_trip("2021-02", "2021-02-02")] * 2 + [
        make_trip("2021-03", "2021-03-03")
    ]
    AFTER = [(1, 5, 1, False), (1, 6, 1, True), (2, 2, 2, True), (3, 3, 1, True)]

    @pytest.fixture
    def store(self, spark, tmp_path):
        store = TripStore(spark, tmp_path, 2021)
        store.load(make_df(spark, self.ORIGINAL, TRIPS_SCHEMA))
        return store

    def days(self, store):
        return to_sorted_rows(
            store.metrics().select("dt_month", "dt_day", "num_trips", "refreshed")
        )

    def test_replace_months_is_idempotent_and_keeps_other_partitions(
        self, spark, store, tmp_path
    ):
        january_partition = tmp_path / "trips" / "file_month=2021-01"
        files_before = list_data_files(january_partition)
        for _ in range(2):
            store.replace_months(make_df(spark, self.REISSUED, TRIPS_SCHEMA))
            assert self.days(store) == self.AFTER
        assert files_before and list_data_files(january_partition) == files_before

    def test_retry_recovers_from_crash_after_partition_overwrite(
        self, spark, store, monkeypatch
    ):
        def failing_commit(*_, **__):
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(StoredTable, "commit", failing_commit)
            store.replace_months(make_df(spark, self.REISSUED, TRIPS_SCHEMA))
        store.replace_months(make_df(spark, self.REISSUED, TRIPS_SCHEMA))
        assert self.days(store) == self.AFTER
