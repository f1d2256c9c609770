"""Stored tables, the shared folder and session helpers."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyard import filesystem, scratch
from tallyard.errors import SharedFolderError
from tallyard.session import default_settings, run_concurrently, build_s3_settings
from tallyard.sinks import stored_table
from tallyard.sinks.stored_table import StoredTable
from tests.builders import make_df
from tests.comparison import to_sorted_rows

SCHEMA = "name string, size long"


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(spark, tmp_path, SCHEMA, ["name"])
        assert table.read().collect() == []
        table.commit(
            0,
            make_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA),
            label="first/load",
        )
        return table

    def test_upserts_and_deletes(self, spark, table):
        stale_df = table.read().filter(F.col("name") != "a")
        table.commit(
            1, make_df(spark, [("b", None), ("d", 4)], SCHEMA), replaces=stale_df
        )
        assert to_sorted_rows(table.read()) == [("a", 1), ("b", None), ("d", 4)]
        assert to_sorted_rows(table.read(before=1)) == [("a", 1), ("b", 2), ("c", 3)]

    def test_labels_and_versions_persist_after_reopening(self, spark, tmp_path, table):
        reopened_table = StoredTable(spark, tmp_path, SCHEMA, ["name"])
        assert reopened_table.next_version() == 1
        assert reopened_table.has_label("first/load")
        assert not reopened_table.has_label("first")

    def test_ignores_batch_without_commit_marker(self, spark, tmp_path, table):
        table.commit(1, make_df(spark, [("a", 100)], SCHEMA))
        next((tmp_path / "_commits" / "1").glob("[!.]*")).unlink()
        assert ("a", 1) in to_sorted_rows(table.read())
        table.commit(table.next_version(), make_df(spark, [("b", 200)], SCHEMA))
        assert to_sorted_rows(table.read()) == [("a", 1), ("b", 200), ("c", 3)]

    @pytest.mark.parametrize("batches", [0, 1, 2, 255, 256, 257])
    def test_next_version_uses_few_filesystem_calls(
        self, spark, tmp_path, monkeypatch, batches
    ):
        for version in range(batches):
            (tmp_path / "_commits" / str(version)).mkdir(parents=True)
            (tmp_path / "_commits" / str(version) / "label").touch()
        probed_patterns = []
        original_any_match = filesystem.any_match

        def any_match_spy(session, pattern):
            probed_patterns.append(pattern)
            return original_any_match(session, pattern)

        monkeypatch.setattr(filesystem, "any_match", any_match_spy)
        assert StoredTable(spark, tmp_path, SCHEMA).next_version() == batches
        assert len(probed_patterns) <= 20
        assert all(pattern.split("/")[-2].isdigit() for pattern in probed_patterns)

    def test_batches_cannot_be_skipped(self, table):
        with pytest.raises(ValueError, match="expects batch 1"):
            table.commit(2, table.read())

    def test_compaction_preserves_upserts_and_deletes(self, spark, table, monkeypatch):
        monkeypatch.setattr(stored_table, "FAN_IN", 2)
        expected = dict(to_sorted_rows(table.read()))
        batches = ["ad", "db", "ba", "ec", "dx", "ae"]
        for version, (upsert_key, delete_key) in enumerate(batches, start=1):
            deletes_df = make_df(spark, [(delete_key, 0)], SCHEMA)
            table.commit(
                version,
                make_df(spark, [(upsert_key, version)], SCHEMA),
                replaces=deletes_df,
            )
            expected.pop(delete_key, None)
            expected[upsert_key] = version
            assert to_sorted_rows(table.read()) == sorted(expected.items())
        version_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
        assert version_dirs == {"version=3", "version=5", "version=6"}

    def test_compaction_preserves_appended_rows_exactly_once(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "FAN_IN", 2)
        table = StoredTable(spark, tmp_path, SCHEMA)
        for version in (0, 1, 1, 2):
            table.commit(version, make_df(spark, [("same", version)], SCHEMA))
        assert to_sorted_rows(table.read()) == [("same", 0), ("same", 1), ("same", 2)]


class TestSharedFolder:
    def session_without_folder(self, master):
        context = SimpleNamespace(master=master, folder=None)
        context.getCheckpointDir = lambda: context.folder
        context.setCheckpointDir = lambda path: setattr(context, "folder", path)
        return SimpleNamespace(conf={}, sparkContext=context)

    def test_uses_configured_checkpoint_dir(self, spark):
        first_dir, second_dir = (
            scratch.new_scratch_folder(spark, "x") for _ in range(2)
        )
        assert first_dir != second_dir
        assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        with pytest.raises(SharedFolderError):
            scratch.get_checkpoint_folder(self.session_without_folder(master))

    def test_local_session_falls_back_to_temp_dir(self, tmp_path, monkeypatch):
        monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
        session = self.session_without_folder("local[2]")
        assert scratch.get_checkpoint_folder(session) == scratch.get_checkpoint_folder(
            session
        )
        assert session.sparkContext.folder.startswith(str(tmp_path))


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "0")


def test_spark_submit_settings_override_defaults(monkeypatch):
    submit_args = (
        "--conf spark.sql.session.timeZone=CET --conf spark.sql.shuffle.partitions=3"
    )
    monkeypatch.setenv("PYSPARK_SUBMIT_ARGS", f"{submit_args} pyspark-shell")
    script = """
from tallyard.session import build_session
conf = build_session("local[1]", settings={"spark.sql.shuffle.partitions": "5"}).conf
for name in ("sql.session.timeZone", "sql.shuffle.partitions", "sql.codegen.cache.maxEntries"):
    print(conf.get(f"spark.{name}"))
print(conf.get("spark.ui.enabled"))
"""
    root = Path(scratch.__file__).parent.parent
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=root, text=True
    )
    assert stdout.split() == ["CET", "5", "2000", "false"]


def test_run_concurrently_completes_all_actions_and_propagates_errors(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_s3_settings_omit_unspecified_options():
    assert build_s3_settings() == {}
    assert build_s3_settings("https://store.example") == {
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
