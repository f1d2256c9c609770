"""Tests for the log store inventory job."""

import uuid

import pyarrow as pa
import pytest

from tallyard.jobs import inventory
from tallyard.session import default_settings
from tallyard.sources import store_listing
from tests.builders import get_physical_plan, read_output_text, write_log_files
from tests.comparison import to_sorted_rows
from tests.running import run_command

FILES = {
    "/logs/application_1/a.log": ["one", "日"],
    "/logs/application_1/_b.log": ["two"],
    "/logs/application_1/c +%41.log": [],
    "/logs/application_1/d.LOG": ["no log"],
    "/logs/application_1/.unfinished.log": ["hidden"],
    "/logs/application_1/deeper/e.log": ["not directly in the folder"],
    "/logs/application_2/_SUCCESS": [],
    "/logs/application_3/.keep": [],
    "/logs/application_4.log": ["no folder"],
    "/logs/archive/f.log": ["no application"],
}
FOLDERS = [
    ("application_1", 4, 3, 1, 12, 8),
    ("application_2", 1, 0, 0, 0, 0),
    ("application_3", 0, 0, 0, 0, 0),
]


@pytest.fixture
def store(tmp_path) -> str:
    return write_log_files(tmp_path / "a store", FILES)


@pytest.mark.parametrize("options", [[], ["--hadoop-client"]])
def test_writes_listing_folders_and_totals(spark, store, tmp_path, options):
    assert (
        run_command("inventory", "--input", store, "--output", tmp_path, *options) == 0
    )
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / inventory.LISTING_TABLE))
    ) == [
        ("/application_1/_b.log", 4),
        ("/application_1/a.log", 8),
        ("/application_1/c +%41.log", 0),
        ("/application_1/d.LOG", 7),
        ("/application_2/_SUCCESS", 0),
    ]
    assert (
        to_sorted_rows(
            spark.read.parquet(str(tmp_path / inventory.FOLDER_INVENTORY_TABLE))
        )
        == FOLDERS
    )
    assert read_output_text(tmp_path / inventory.TOTALS_FILE).splitlines()[1:] == [
        "3,3,1.0,0,4.0,12"
    ]


def test_rerun_on_empty_store_overwrites_results(spark, store, tmp_path):
    inventory.run(spark, store, tmp_path)
    assert inventory.run(spark, f"{store}/archive", tmp_path).collect() == []
    assert spark.read.parquet(str(tmp_path / inventory.LISTING_TABLE)).isEmpty()
    assert read_output_text(tmp_path / inventory.TOTALS_FILE).splitlines()[1:] == [
        "0,0,0.0,0,0.0,0"
    ]


@pytest.mark.parametrize("name", ["nowhere", "application_4.log"])
def test_missing_store_error_includes_path(spark, store, tmp_path, capsys, name):
    assert (
        run_command("inventory", "--input", f"{store}/{name}", "--output", tmp_path)
        == 1
    )
    assert f"No folder found at {store}/{name}" in capsys.readouterr().err


def test_distributed_listing_supports_viewfs_scheme(spark, tmp_path):
    write_log_files(tmp_path, FILES)
    mount_table = uuid.uuid4().hex
    with default_settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        root = f"viewfs://{mount_table}/data/logs"
        output = f"viewfs://{mount_table}/data/out"
        assert "MapInArrow" in get_physical_plan(
            store_listing.list_log_store(spark, root)
        )
        assert to_sorted_rows(inventory.run(spark, root, output)) == FOLDERS


def test_listing_falls_back_when_pyarrow_cannot_open_store(
    spark, store, tmp_path, monkeypatch
):
    def raise_unsupported_filesystem(*_):
        raise pa.ArrowInvalid("Unrecognized filesystem type")

    monkeypatch.setattr(store_listing, "arrow_store", raise_unsupported_filesystem)
    assert to_sorted_rows(inventory.run(spark, store, tmp_path)) == FOLDERS
