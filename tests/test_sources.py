"""Test the readers for text logs, trip files and saved results."""

import gzip
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyard import filesystem
from tallyard.errors import MissingColumnError, MissingInputError
from tallyard.jobs.exports import ingest_log_store
from tallyard.plans.listing import corpus_inventory, listing_reconciliation
from tallyard.session import default_settings
from tallyard.sinks.files import sort_into_single_partition, write_csv
from tallyard.sources import logs, trips
from tallyard.sources.files import read_csv
from tests.builders import (
    TRIPS_SCHEMA,
    make_df,
    make_lines_df,
    log_path,
    read_output_text,
    make_trip,
    write_log_files,
)
from tests.comparison import to_sorted_rows


class TestTextLogs:
    def test_handles_line_endings_bom_and_whitespace(self, spark, tmp_path):
        app_dir = tmp_path / "a store" / "application_1_2"
        app_dir.mkdir(parents=True)
        (app_dir / "a+b %41.log").write_bytes(
            "\ufeffone\r\n\n \ttwo \r\ufeff日志\nlast".encode()
        )
        (app_dir / "empty.log").write_bytes(b"")
        (app_dir / "other.txt").write_text("not a log\n")
        expected_values = ["one", "", " \ttwo ", "\ufeff日志", "last"]
        assert to_sorted_rows(
            logs.read_log_tree(spark, f"file://{app_dir.parent}")
        ) == [
            ("/application_1_2/a+b %41.log", *line)
            for line in enumerate(expected_values, start=1)
        ]

    def test_line_positions_are_correct_across_file_splits(self, spark, tmp_path):
        files = {
            log_path(app): [str(n) for n in range(1, 1 + 9**app)]
            for app in (1, 2, 3, 4)
        }
        root = write_log_files(tmp_path, files)
        with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            assert spark.read.text(f"{root}/*/*.log").rdd.getNumPartitions() > 15
            lines = logs.read_log_tree(spark, root).collect()
        assert len(lines) == sum(map(len, files.values()))
        assert all(line.value == str(line.position) for line in lines)

    def test_small_files_use_few_partitions_and_skip_driver_listing(
        self, spark, tmp_path, monkeypatch
    ):
        root = write_log_files(
            tmp_path, {log_path(app): ["one", str(app)] for app in range(300)}
        )
        listed_dirs = []
        original_list_folders = filesystem.list_folders

        def list_folders_spy(*args):
            listed_dirs.extend(dirs := original_list_folders(*args))
            return dirs

        monkeypatch.setattr(filesystem, "list_folders", list_folders_spy)
        lines_df = logs.read_log_tree(spark, root)
        assert len(listed_dirs) == 1 and not lines_df.inputFiles()
        assert lines_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert set(to_sorted_rows(lines_df)) == {
            (log_path(app).removeprefix("/logs"), *line)
            for app in range(300)
            for line in ((1, "one"), (2, str(app)))
        }

    @pytest.mark.parametrize("numbered", [True, False])
    def test_whole_file_and_streamed_reads_return_same_rows(
        self, spark, tmp_path, monkeypatch, numbered
    ):
        app_dir = tmp_path / "a store" / "application_1_2"
        app_dir.mkdir(parents=True)
        # Synthetic data with invalid UTF-8 and unusual line endings.
        bom = "\ufeff".encode()
        text = b"caf\xe9\r\r\n\x0b\x0c\x1c\xc2\x85\n\nlast\r"
        contents = {
            "mark": bom,
            "marks": 2 * bom,
            "blank": bom + b"\n",
            "small": bom + text,
        }
        contents |= dict.fromkeys(["large", "a [1]{2}*+%41", "_large"], text * 10)
        for name, content in contents.items():
            (app_dir / f"{name}.log").write_bytes(content)
        results = []
        for threshold in (0, 100, 1_000):
            monkeypatch.setattr(logs, "SMALL_FILE_BYTES", threshold)
            lines_df = logs.read_text(
                spark, f"{app_dir.parent}/{logs.TREE_PATTERN}", numbered
            )
            results.append(to_sorted_rows(lines_df.withColumn("value", F.hex("value"))))
        assert len(results[0]) == 2 + 31 * 5
        assert results[0] == results[1] == results[2]

    def test_invalid_utf8_does_not_drop_lines(self, spark, tmp_path):
        # Synthetic corruption: invalid UTF-8 bytes at line boundaries.
        (tmp_path / "damaged.log").write_bytes(
            b"\xff first line \xe6\nINFO \xf0\x9f\n\xc3"
        )
        lines_df = logs.read_logs(spark, f"{tmp_path}/*.log")
        result_df = lines_df.select("line_no", F.col("value").contains("INFO"))
        assert to_sorted_rows(result_df) == [(1, False), (2, True), (3, False)]

    def test_preserves_invalid_bytes_in_small_and_large_files(self, spark, tmp_path):
        # Synthetic corruption: a Latin-1 character in a UTF-8 log.
        corrupt_line = b"caf\xe9 closed"
        (tmp_path / "small.log").write_bytes(corrupt_line + b"\n")
        (tmp_path / "large.log").write_bytes(
            corrupt_line + (b"\n" + b"x" * 1_023) * 9_000
        )
        first_lines_df = logs.read_logs(spark, f"{tmp_path}/*.log").filter(
            "line_no = 1"
        )
        assert (
            to_sorted_rows(first_lines_df.select(F.col("value").cast("binary")))
            == [(corrupt_line,)] * 2
        )

    def test_reads_underscore_prefixed_files(self, spark, tmp_path):
        app_dir = tmp_path / "a store" / "application_1_2"
        app_dir.mkdir(parents=True)
        for name in (
            "a.log",
            "_b.log",
            "_c [1]+%41.log",
            ".unfinished.log",
            "_notes.txt",
        ):
            (app_dir / name).write_text(f"{name}\nend\n")
        (app_dir / "_d.gz").write_bytes(gzip.compress(b"packed\n"))
        assert to_sorted_rows(logs.read_log_tree(spark, str(app_dir.parent))) == [
            (f"/application_1_2/{name}", *line)
            for name in ("_b.log", "_c [1]+%41.log", "a.log")
            for line in ((1, name), (2, "end"))
        ]
        assert to_sorted_rows(
            logs.read_logs(spark, f"{app_dir}/*.gz").select("value")
        ) == [("packed",)]

    def test_ingested_store_reconciles_with_file_listing(self, spark, tmp_path):
        files = {
            "/logs/application_1_2/_b.log": ["one"],
            log_path(1): [],
            log_path(2): ["two"],
        }
        root = write_log_files(tmp_path, files)
        tables_dir = str(tmp_path / "tables")
        # Synthetic corruption: invalid UTF-8 must not change the file size computed from the lines.
        (tmp_path / log_path(2).lstrip("/")).write_bytes(b"caf\xe9\n")
        ingest_log_store(spark, root, tables_dir)
        assert corpus_inventory(spark, tables_dir).first().num_files == 3
        statuses_df = listing_reconciliation(spark, tables_dir).select("status")
        assert to_sorted_rows(statuses_df) == [("complete",), ("complete",), ("empty",)]

    def test_reads_compressed_files(self, spark, tmp_path):
        (tmp_path / "old.log.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
        lines_df = logs.read_logs(spark, f"{tmp_path}/*.gz")
        assert to_sorted_rows(lines_df.drop("file_path")) == [(1, "one"), (2, "two")]

    def test_all_input_path_types_return_same_lines(self, spark, tmp_path):
        files = {log_path(): ["one", "two"]}
        root = write_log_files(tmp_path, files)
        make_lines_df(spark, files).write.parquet(str(tmp_path / "table"))
        log_file = tmp_path / log_path().lstrip("/")
        pattern = f"{root}/application_*/*.log"
        for input_path in (
            root,
            pattern,
            log_file,
            log_file.parent,
            tmp_path / "table",
        ):
            lines_df = logs.read_logs(spark, input_path).filter(
                F.col("file_path").endswith(log_path())
            )
            assert to_sorted_rows(lines_df.drop("file_path")) == [
                (1, "one"),
                (2, "two"),
            ], input_path

    @pytest.mark.parametrize(
        "pattern", ["nowhere/*.log", "logs/application_*/*.out", "nowhere"]
    )
    def test_missing_input_error_includes_pattern(self, spark, tmp_path, pattern):
        write_log_files(tmp_path, {log_path(): ["one"]})
        with pytest.raises(MissingInputError) as exc_info:
            logs.read_logs(spark, f"{tmp_path}/{pattern}")
        assert pattern in str(exc_info.value)

    def test_listing_has_sizes_and_relative_paths(self, spark, tmp_path):
        listing_df = logs.list_log_files(
            spark, write_log_files(tmp_path, {log_path(): ["one", "two"]})
        )
        assert to_sorted_rows(listing_df.drop("modified_at")) == [
            (log_path().removeprefix("/logs"), 8)
        ]

    def test_distributed_listing_includes_underscore_prefixed_files(
        self, spark, tmp_path, monkeypatch
    ):
        files = {
            "a.log": [],
            "_b.log": ["one"],
            "c.log.old": ["no log"],
            ".d.log": ["hidden"],
        }
        root = write_log_files(
            tmp_path,
            {f"/logs/application_1/{name}": lines for name, lines in files.items()},
        )
        for name in files:
            os.utime(f"{root}/application_1/{name}", (0, 86_400.25))
        monkeypatch.setattr(
            filesystem, "list_files", lambda *_, **__: pytest.fail("Not in tasks")
        )
        modified_at = datetime(1970, 1, 2, 0, 0, 0, 250_000)
        assert to_sorted_rows(logs.list_log_files(spark, root)) == [
            ("/application_1/_b.log", 4, modified_at),
            ("/application_1/a.log", 0, modified_at),
        ]
        assert to_sorted_rows(logs.read_log_tree(spark, root)) == [
            ("/application_1/_b.log", 1, "one")
        ]


class TestTripFiles:
    @pytest.fixture
    def folder(self, spark, tmp_path):
        """Write monthly trip files in two schema versions and return their directory.

        February has an integer passenger count, a newly added column and an unknown column.
        """
        df = make_df(spark, [make_trip("", "2021-01-31 23:59:59")], TRIPS_SCHEMA).drop(
            "file_month"
        )
        january_columns = {"store_and_fwd_flag": F.lit("Y")}
        df.withColumns(january_columns).write.parquet(f"{tmp_path}/t-2021-01.parquet")
        february_columns = {
            "passenger_count": F.lit(3),
            "Airport_fee": F.lit(1.25),
            "surprise": F.lit("x"),
        }
        df.withColumns(february_columns).write.parquet(f"{tmp_path}/t-2021-02.parquet")
        return tmp_path

    def test_merges_schema_versions_without_data_loss(self, spark, folder):
        merged_df = trips.read_mixed_trips(spark, f"{folder}/*.parquet")
        columns = [
            "file_month",
            "passenger_count",
            "store_and_fwd_flag",
            "airport_fee",
            "surprise",
        ]
        assert to_sorted_rows(merged_df.select(*columns, trips.PICKUP_COLUMN)) == [
            ("2021-01", 1.0, "Y", None, None, datetime(2021, 1, 31, 23, 59, 59)),
            ("2021-02", 3.0, None, 1.25, "x", datetime(2021, 1, 31, 23, 59, 59)),
        ]

    def test_reads_only_requested_months(self, spark, folder):
        path_template = f"{folder}/t-{{month}}.parquet"
        trips_df = trips.read_months(spark, path_template, ["2021-02", "2021-03"])
        assert all("2021-02" in file for file in trips_df.inputFiles())
        assert to_sorted_rows(trips_df.select("file_month")) == [("2021-02",)]
        with pytest.raises(MissingInputError, match="t-2021-03"):
            trips.read_months(spark, path_template, ["2021-03"])

    def test_errors_identify_missing_files_and_columns(self, spark, tmp_path):
        with pytest.raises(MissingInputError, match="absent"):
            trips.read_trips(spark, f"{tmp_path}/absent/*.parquet")
        df = make_df(spark, [make_trip("2021-01", None)], TRIPS_SCHEMA)
        df.drop("mta_tax").write.parquet(f"{tmp_path}/short")
        with pytest.raises(MissingColumnError, match="mta_tax"):
            trips.read_trips(spark, f"{tmp_path}/short")


class TestCsv:
    SCHEMA = "id string, note string, time timestamp"
    ROWS = [
        ("", " padded ", datetime(2024, 3, 1, 0, 0, 1)),
        ("0085", 'say "hi", back\\slash', datetime(2099, 12, 31, 23, 59, 59)),
    ]

    @pytest.fixture
    def saved(self, spark, tmp_path):
        return write_csv(
            sort_into_single_partition(make_df(spark, self.ROWS, self.SCHEMA), "id"),
            tmp_path,
            "x.csv",
        )

    def test_writes_standard_csv(self, saved):
        assert read_output_text(saved) == (
            "id,note,time\n"
            ", padded ,2024-03-01 00:00:01\n"
            '0085,"say ""hi"", back\\slash",2099-12-31 23:59:59\n'
        )

    def test_round_trip_preserves_rows(self, spark, saved):
        assert to_sorted_rows(read_csv(spark, saved, self.SCHEMA)) == self.ROWS

    def test_read_requires_success_marker(self, spark, tmp_path, saved):
        (tmp_path / "x.csv" / "_SUCCESS").unlink()
        with pytest.raises(MissingInputError, match="x.csv"):
            read_csv(spark, saved, self.SCHEMA)
