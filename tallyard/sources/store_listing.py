"""List all files in a log store in parallel on the executors.

Spark's built-in file index is unsuitable: it is held on the driver, and its readers skip empty
files and names that start with an underscore.
"""

import logging
import math
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyard import filesystem
from tallyard.errors import MissingInputError
from tallyard.scratch import checkpoint

FOLDER_PREFIX = "application_"
FOLDERS_PER_TASK = 1_000

_ENTRIES = pa.schema(
    {"folder": pa.string(), "name": pa.string(), "size_bytes": pa.int64()}
)
_DATED_ENTRIES = _ENTRIES.append(pa.field("modified_ms", pa.int64()))
_FILES = pa.schema(
    zip(filesystem.FileInfo._fields, (pa.string(), pa.int64(), pa.int64()))
)
_log = logging.getLogger(__name__)


class Folders(NamedTuple):
    """A DataFrame of ``folder`` values and a resolver to each one's PyArrow filesystem and path."""

    rows: DataFrame
    locate: Callable[[str], tuple[fs.FileSystem, str]]


def list_log_store(
    spark: SparkSession, root: str, hadoop_client: bool = False
) -> DataFrame:
    """List ``(folder, name, size_bytes)`` for files directly in ``root``'s application folders.

    Each folder also gets its own row, with a null name and size. No files are opened. Dotfiles,
    such as checksums and incomplete uploads, are excluded.

    Only folder names are collected on the driver; executors list their contents with PyArrow.
    Filesystems that PyArrow does not support fall back to the Hadoop client on the driver. Set
    ``hadoop_client`` to force this when only Hadoop has the credentials.
    """
    if not filesystem.exists(spark, root) or filesystem.is_file(spark, root):
        raise MissingInputError(f"No folder found at {root}")
    if hadoop_client:
        return _list_with_hadoop(spark, root)
    try:
        store, base = arrow_store(spark, root)
    except (pa.ArrowException, OSError) as error:
        _log.warning(
            "Listing %s on one machine, as PyArrow cannot open it: %s", root, error
        )
        return _list_with_hadoop(spark, root)
    return _list_in_tasks(spark, store, base)


def list_matching_files(
    spark: SparkSession, folders: str, names: str, prefix: str = ""
) -> DataFrame:
    """List files like :func:`filesystem.list_files`, on the executors if PyArrow has access."""
    if matched_folders := find_folders(spark, folders):
        return list_files(matched_folders, names, prefix)
    rows = [
        file._asdict() for file in filesystem.list_files(spark, folders, names, prefix)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _FILES))


def find_folders(spark: SparkSession, pattern: str) -> Folders | None:
    """Return the folder URIs matching a glob, or None if PyArrow cannot open their filesystem.

    A wildcard in the last path segment, as in ``logs/application_*``, is expanded on the executors.
    """
    parent_glob, _, name_glob = pattern.rstrip("/").rpartition("/")
    expand_on_executors = (
        bool(parent_glob)
        and "*" in name_glob
        and name_glob.count("{") == name_glob.count("}")
    )
    folder_uris, stores = (
        filesystem.list_folders(
            spark, f"{parent_glob}/" if expand_on_executors else pattern
        ),
        {},
    )
    if expand_on_executors:
        folder_uris = [filesystem.join(parent, "") for parent in folder_uris]

    def resolve_folder(folder: str) -> tuple[fs.FileSystem, str]:
        parent, _, name = folder.rpartition("/")
        store, base = stores[parent]
        return store, f"{base.rstrip('/')}/{name}"

    def list_subfolders(batches):
        for parent in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            store, path = resolve_folder(parent)
            entries = store.get_file_info(fs.FileSelector(path))
            names = (
                entry.base_name
                for entry in entries
                if entry.type == fs.FileType.Directory
            )
            yield from _folders_to_table([parent + name for name in names]).to_batches(
                FOLDERS_PER_TASK
            )

    try:
        for parent, folder in {
            folder.rpartition("/")[0]: folder for folder in folder_uris
        }.items():
            stores[parent] = arrow_store(spark, f"{parent}/")
            store, path = resolve_folder(folder)
            # This check also fails when only Hadoop has the credentials.
            if store.get_file_info(path).type != fs.FileType.Directory:
                raise NotADirectoryError(path)
    except (pa.ArrowException, OSError) as error:
        _log.warning(
            "Listing %s on one machine, as PyArrow cannot open it: %s", pattern, error
        )
        return None
    folders_df = spark.createDataFrame(_folders_to_table(folder_uris))
    if expand_on_executors:
        name = F.substring_index("folder", "/", -1)
        name_regex = filesystem.glob_to_regex(spark, name_glob)
        folders_df = checkpoint(
            folders_df.mapInArrow(list_subfolders, folders_df.schema).where(
                name.rlike(name_regex)
            )
        )
    return Folders(folders_df, resolve_folder)


def list_files(folders: Folders, names: str, prefix: str = "") -> DataFrame:
    """List files on the executors, returning the same rows as :func:`filesystem.list_files`."""
    name = F.col("name")
    name_regex = filesystem.glob_to_regex(folders.rows.sparkSession, names)
    return (
        _list_folders(*folders)
        .where(name.startswith(prefix) & name.rlike(name_regex))
        .select(
            F.concat_ws("/", "folder", name).alias("location"),
            "size_bytes",
            "modified_ms",
        )
    )


def arrow_store(spark: SparkSession, location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an existing location to a PyArrow filesystem and path, using session S3A settings."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    if path.toUri().getScheme() != "s3a":
        # Resolve ViewFs mount points to the underlying filesystem.
        path = path.getFileSystem(conf).resolvePath(path)
    uri = urlsplit(path.toUri().toASCIIString())
    if uri.scheme != "s3a":
        return fs.FileSystem.from_uri(uri.geturl())

    def get_s3a_setting(name: str) -> str | None:
        return conf.get(f"fs.s3a.bucket.{uri.netloc}.{name}") or conf.get(
            f"fs.s3a.{name}"
        )

    store = fs.S3FileSystem(
        access_key=get_s3a_setting("access.key"),
        secret_key=get_s3a_setting("secret.key"),
        session_token=get_s3a_setting("session.token"),
        region=get_s3a_setting("endpoint.region"),
        endpoint_override=get_s3a_setting("endpoint"),
    )
    return store, uri.netloc + unquote(uri.path)


def _list_in_tasks(spark: SparkSession, store: fs.FileSystem, base: str) -> DataFrame:
    folders = [
        entry.base_name
        for entry in store.get_file_info(fs.FileSelector(base))
        if entry.type == fs.FileType.Directory
        and entry.base_name.startswith(FOLDER_PREFIX)
    ]
    folders_df = spark.createDataFrame(_folders_to_table(folders))
    entries = _list_folders(
        folders_df, lambda name: (store, f"{base.rstrip('/')}/{name}")
    )
    return entries.select(*_ENTRIES.names)


def _folders_to_table(folders: list[str]) -> pa.Table:
    return pa.table({"folder": pa.array(folders, pa.string())})


def _list_folders(
    folders: DataFrame, resolve_folder: Callable[[str], tuple[fs.FileSystem, str]]
) -> DataFrame:
    def list_entries(batches):
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            store, path = resolve_folder(folder)
            entries = store.get_file_info(fs.FileSelector(path))
            files = [
                file for file in entries if file.is_file and file.base_name[0] != "."
            ]
            names = [None, *(file.base_name for file in files)]
            sizes = [None, *(file.size for file in files)]
            mtimes_ms = [
                None,
                *(file.mtime_ns and file.mtime_ns // 10**6 for file in files),
            ]
            columns = [[folder] * len(names), names, sizes, mtimes_ms]
            yield pa.record_batch(columns, schema=_DATED_ENTRIES)

    cores = folders.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(folders.count() / FOLDERS_PER_TASK))
    schema = from_arrow_schema(_DATED_ENTRIES)
    return folders.repartition(num_partitions, "folder").mapInArrow(
        list_entries, schema
    )


def _list_with_hadoop(spark: SparkSession, root: str) -> DataFrame:
    pattern = filesystem.join(root, f"{FOLDER_PREFIX}*")
    folders = {
        path: path.rpartition("/")[2]
        for path in filesystem.list_folders(spark, pattern)
    }
    rows = [{"folder": folder} for folder in folders.values()]
    for file in filesystem.list_files(spark, pattern, "*"):
        parent, _, name = file.location.rpartition("/")
        if parent in folders and name[0] != ".":
            rows.append(
                {"folder": folders[parent], "name": name, "size_bytes": file.size_bytes}
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows, _ENTRIES))
