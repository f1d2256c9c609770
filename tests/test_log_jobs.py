"""End-to-end tests for the log jobs, from CLI to output files. Edge-case lines are synthetic."""

import csv
import io

import pytest

from tallyard.cli import main
from tallyard.jobs import exports, levels, usage
from tallyard.jobs.timeline_store import TimelineStore
from tallyard.session import default_settings
from tallyard.sinks.stored_table import StoredTable
from tallyard.streaming.timeline import AppTimeline
from tests.builders import (
    make_log_line,
    list_data_files,
    make_lines_df,
    log_path,
    read_output_text,
    write_log_files,
)
from tests.comparison import assert_same_result, to_sorted_rows
from tests.running import run_command

FILES = {
    log_path(7, 1): [
        "24/03/01 09:00:00 INFO demo.Master: started ",
        '24/03/01 09:00:05 WARN demo.Master: slow, "retrying" after ERROR',
        "\tat demo.Frame.call(Frame.java)",
        "",
    ],
    log_path(7, 2): [
        "24/03/01 09:01:40 ERROR demo.Worker: task lost",
        "  -Ddemo.mode=INFORMAL",
        "24/13/45 09:00:00 INFO demo.Worker: impossible date",
    ],
    log_path(8, 1): [
        "24/03/01 23:59:50 DEBUG demo.Master: before midnight",
        "24/03/02 00:00:00 info demo.Master: lower case",
    ],
    log_path(7, 1, cluster=2): ["24/03/05 12:00:00 INFO demo.Master: only line"],
    log_path(9, 1, cluster=2): ["no timestamp here"],
}


@pytest.fixture
def store(spark, tmp_path) -> str:
    return write_log_files(tmp_path, FILES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


class TestLevelJob:
    def test_writes_counts_sample_and_summary(self, store, output):
        assert run_command("levels", "--input", store, "--output", output) == 0
        counts = read_output_text(output / levels.COUNTS_FILE)
        assert counts == "log_level,count\nINFO,4\nDEBUG,1\nERROR,1\nWARN,1\n"
        assert read_output_text(output / levels.SUMMARY_FILE).splitlines() == [
            "Total log lines processed: 11",
            "Total lines with log levels: 7",
            "Unique log levels found: 4",
            "",
            "Log level distribution:",
            "  INFO  :          4 ( 57.14%)",
            "  DEBUG :          1 ( 14.29%)",
            "  ERROR :          1 ( 14.29%)",
            "  WARN  :          1 ( 14.29%)",
        ]
        header, *sample = csv.reader(
            io.StringIO(read_output_text(output / levels.SAMPLE_FILE))
        )
        assert header == ["log_entry", "log_level"]
        assert len(sample) == 7
        assert [FILES[log_path(7, 1)][1], "WARN"] in sample
        assert ["  -Ddemo.mode=INFORMAL", "INFO"] in sample

    def test_rerun_overwrites_only_job_outputs(self, spark, store, tmp_path, output):
        levels.run(spark, store, output)
        (output / "notes.txt").write_text("mine")
        levels.run(
            spark,
            write_log_files(tmp_path / "next", {log_path(): ["WARN"] * 12}),
            output,
        )
        counts = read_output_text(output / levels.COUNTS_FILE)
        assert counts == "log_level,count\nWARN,12\n"
        assert read_output_text(output / levels.SAMPLE_FILE).count("WARN,WARN") == 10
        assert (output / "notes.txt").read_text() == "mine"

    def test_raw_text_sample_is_independent_of_partitioning(self, spark, tmp_path):
        files = {
            log_path(app): [make_log_line(second, "a: b") for second in range(300)]
            for app in (1, 2)
        }
        store = write_log_files(tmp_path, files)
        samples = []
        for partition_bytes in ("1000", "1000000"):
            with default_settings(
                spark, {"spark.sql.files.maxPartitionBytes": partition_bytes}
            ):
                levels.run(spark, store, tmp_path / partition_bytes)
            samples.append(
                read_output_text(tmp_path / partition_bytes / levels.SAMPLE_FILE)
            )
        assert samples[0] == samples[1]
        assert len(samples[0].splitlines()) == 1 + 10

    def test_missing_input_fails(self, spark, tmp_path, output, capsys):
        assert (
            run_command("levels", "--input", tmp_path / "absent", "--output", output)
            == 1
        )
        assert "absent" in capsys.readouterr().err
        assert not output.exists()

    def test_write_error_fails_job(self, spark, store, output):
        output.write_text("a file, not a folder")
        with pytest.raises(Exception, match="output"):
            levels.run(spark, store, output)


class TestUsageJob:
    def test_writes_timeline_summary_statistics_and_charts(self, store, output):
        assert run_command("usage", "--input", store, "--output", output) == 0
        cluster_1 = "1700000000001"
        cluster_2 = "1700000000002"
        assert read_output_text(output / usage.TIMELINE_FILE).splitlines() == [
            "cluster_id,application_id,app_number,start_time,end_time",
            f"{cluster_1},application_{cluster_1}_0007,0007,2024-03-01 09:00:00,2024-03-01 09:01:40",
            f"{cluster_1},application_{cluster_1}_0008,0008,2024-03-01 23:59:50,2024-03-02 00:00:00",
            f"{cluster_2},application_{cluster_2}_0007,0007,2024-03-05 12:00:00,2024-03-05 12:00:00",
        ]
        assert read_output_text(output / usage.CLUSTER_SUMMARY_FILE).splitlines() == [
            "cluster_id,num_applications,cluster_first_app,cluster_last_app",
            f"{cluster_1},2,2024-03-01 09:00:00,2024-03-02 00:00:00",
            f"{cluster_2},1,2024-03-05 12:00:00,2024-03-05 12:00:00",
        ]
        assert read_output_text(output / usage.STATS_FILE).splitlines() == [
            "Total unique clusters: 2",
            "Total applications: 3",
            "Average applications per cluster: 1.50",
            "",
            "Most heavily used clusters:",
            f"  Cluster {cluster_1}: 2 applications",
            f"  Cluster {cluster_2}: 1 applications",
        ]
        assert read_output_text(output / usage.BAR_CHART_FILE).splitlines()[1:] == [
            f"{cluster_1},2",
            f"{cluster_2},1",
        ]
        assert (
            len(read_output_text(output / usage.HISTOGRAM_FILE).splitlines()) == 1 + 2
        )
        assert (
            len(read_output_text(output / usage.DENSITY_FILE).splitlines()) == 1 + 200
        )

    def test_resumes_without_source_logs(self, spark, store, tmp_path, output):
        usage.run(spark, store, output, charts=False)
        for log_file in tmp_path.rglob("*.log"):
            log_file.unlink()
        assert run_command("usage", "--resume", "--output", output) == 0
        assert (
            read_output_text(output / usage.HISTOGRAM_FILE)
            .splitlines()[1]
            .startswith("1700000000001,1,10.0,")
        )
        chart = list(
            csv.DictReader(
                io.StringIO(read_output_text(output / usage.BUSIEST_CHART_FILE))
            )
        )
        bins = [row for row in chart if row["series"] == "histogram"]
        assert [(row["n"], row["height"]) for row in bins] == [
            ("2", "1.0"),
            ("2", "1.0"),
        ]
        # Log10 durations 1 and 2 give a KDE bandwidth of 0.61557 and fall in two bins of width 0.5.
        density_curve = [row for row in chart if row["series"] == "density"]
        assert len(density_curve) == 200
        assert float(density_curve[0]["height"]) == pytest.approx(0.41065, abs=1e-5)

    def test_resume_reproduces_chart_and_rerun_overwrites_it(
        self, spark, store, output
    ):
        usage.run(spark, store, output)
        original_chart = usage.read_busiest_chart(spark, output).toArrow()
        usage.resume(spark, output)
        assert_same_result(usage.read_busiest_chart(spark, output), original_chart)
        usage.run(spark, f"{store}/*_0008/*.log", output)
        expected_bin = ("1700000000001", 1, "histogram", 1, 10.0, 10.0, 1.0)
        assert to_sorted_rows(usage.read_busiest_chart(spark, output)) == [expected_bin]

    def test_resume_reports_missing_file(self, spark, output, capsys):
        output.mkdir()
        header = "cluster_id,application_id,app_number,start_time,end_time\n"
        (output / usage.TIMELINE_FILE).write_text(header)
        assert run_command("usage", "--resume", "--output", output) == 1
        assert usage.CLUSTER_SUMMARY_FILE in capsys.readouterr().err


class TestExports:
    def test_matching_lines_are_prefixed_with_file_path(self, spark, output):
        exports.export_matching_lines(make_lines_df(spark, FILES), "ERROR", output)
        assert sorted(
            read_output_text(output / exports.MATCHING_LINES_FILE).splitlines()
        ) == [
            f"{log_path(7, 1)}:{FILES[log_path(7, 1)][1]}",
            f"{log_path(7, 2)}:{FILES[log_path(7, 2)][0]}",
        ]
        exports.export_matching_lines(
            make_lines_df(spark, FILES), "application", output
        )
        assert read_output_text(output / exports.MATCHING_LINES_FILE) == ""

    def test_malformed_lines_are_quarantined_without_duplicates(self, spark, output):
        lines_df = make_lines_df(spark, FILES)
        exports.audit_line_formats(lines_df.union(lines_df), output)
        assert to_sorted_rows(
            spark.read.parquet(str(output / exports.MALFORMED_LINES_TABLE))
        ) == [
            (log_path(7, 2), 3, "bad_time", FILES[log_path(7, 2)][2]),
            (log_path(8, 1), 2, "other_timed", FILES[log_path(8, 1)][1]),
        ]

    def test_incrementally_ingested_store_can_be_queried(
        self, spark, store, tmp_path, output
    ):
        data_dir = tmp_path / "data"
        logs_table_path = data_dir / "container_logs.parquet"
        for cluster in ("1", "2", "2"):
            part_args = [
                "--pattern",
                f"application_*{cluster}_*/*.log",
                "--part",
                cluster,
            ]
            assert (
                run_command(
                    "ingest", "--input", store, "--output", data_dir, *part_args
                )
                == 0
            )
        assert (
            run_command(
                "stream-logs",
                "timeline",
                "--input",
                logs_table_path,
                "--output",
                output,
            )
            == 0
        )
        assert AppTimeline(spark, output).read().count() == 3
        query_args = ["query", "listing_reconciliation"]
        assert run_command(*query_args, "--input", data_dir, "--output", output) == 0
        result_df = spark.read.parquet(
            str(output / "listing_reconciliation_result.parquet")
        )
        assert [row.status for row in result_df.collect()] == ["complete"] * len(FILES)
        assert (
            run_command(
                "query", "top_components", "--input", data_dir, "--set", "colour=red"
            )
            == 1
        )

    def test_sql_runs_over_text_logs(self, store, capsys):
        statement = "SELECT max(component) FROM logs WHERE day = DATE '2024-03-01'"
        assert run_command("sql", statement, "--input", store) == 0
        assert "demo.Worker" in capsys.readouterr().out


def test_list_and_self_test_commands_succeed(spark, capsys):
    assert main(["list"]) == 0
    assert "stage_skew" in capsys.readouterr().out
    assert run_command("self-test") == 0


class TestTimelineStore:
    @pytest.fixture
    def lines(self, spark):
        long_log = [make_log_line(second, "a: b") for second in range(100)]
        short_log = [make_log_line(5, "a: b"), "untimed"]
        return make_lines_df(spark, {log_path(1): long_log, log_path(2): short_log})

    def summary(self, timeline):
        return [
            (app_number, (end - start).seconds, *counts)
            for _, _, app_number, start, end, *counts in to_sorted_rows(timeline.read())
        ]

    def test_merge_handles_overlapping_replayed_and_empty_loads(
        self, spark, lines, tmp_path
    ):
        timeline = TimelineStore(spark, tmp_path)
        assert timeline.merge("late", lines.filter("line_no > 40"))
        assert timeline.merge("early", lines.filter("line_no <= 70"))
        assert timeline.merge("empty", lines.limit(0))
        files_before_replay = list_data_files(tmp_path)
        assert not timeline.merge("late", lines.filter("line_no > 40"))
        assert list_data_files(tmp_path) == files_before_replay
        assert self.summary(timeline) == [("0001", 99, 100, 2), ("0002", 0, 1, 1)]

    def test_load_id_is_reusable_after_empty_load(self, spark, lines, tmp_path):
        timeline = TimelineStore(spark, tmp_path)
        timeline.merge("monday", lines.filter("value = 'untimed'"))
        assert not any(tmp_path.iterdir())
        assert timeline.merge("monday", lines)
        assert self.summary(timeline) == [("0001", 99, 100, 1), ("0002", 0, 1, 1)]

    def test_interrupted_load_leaves_timeline_unchanged(
        self, spark, lines, tmp_path, monkeypatch
    ):
        timeline = TimelineStore(spark, tmp_path)
        original_commit = StoredTable.commit
        timeline.merge("first", lines.filter("line_no <= 10"))

        def fail_final_commit(table, version, rows, label=""):
            if label:
                raise OSError("power cut")
            original_commit(table, version, rows)

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(StoredTable, "commit", fail_final_commit)
            timeline.merge("second", lines)
        assert self.summary(timeline) == [("0001", 9, 10, 1), ("0002", 0, 1, 1)]
        assert timeline.merge("second", lines)
        assert self.summary(timeline) == [("0001", 99, 100, 2), ("0002", 0, 1, 2)]
