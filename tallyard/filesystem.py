"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import NamedTuple

from pyspark.sql import SparkSession

_LISTING_THREADS = 16


class FileInfo(NamedTuple):
    """A file's URI (not percent-encoded), size and modification time in epoch milliseconds."""

    location: str
    size_bytes: int
    modified_ms: int


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def as_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified, percent-encoded URI."""
    filesystem, path = _resolve_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _resolve_fs_and_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file rather than a directory, glob or missing path."""
    filesystem, path = _resolve_fs_and_path(spark, location)
    return filesystem.isFile(path)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or directory."""
    filesystem, path = _resolve_fs_and_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return sorted glob matches. Intended for small listings, such as the months of a year."""
    filesystem, path = _resolve_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def glob_to_regex(spark: SparkSession, names: str) -> str:
    """Convert a glob pattern to an anchored regex that matches entire names."""
    return rf"(?s)^(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(names).pattern()})\z"


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob pattern."""
    filesystem, path = _resolve_fs_and_path(spark, pattern)
    matches = filesystem.globStatus(path) or []
    return [status.getPath().toString() for status in matches if status.isDirectory()]


def list_files(
    spark: SparkSession, folders: str, names: str, prefix: str = ""
) -> list[FileInfo]:
    """List files in the matching ``folders`` whose names match ``names`` and start with ``prefix``.

    Unlike Spark's readers, this includes empty files and files whose names start with an underscore.
    """
    filesystem, path = _resolve_fs_and_path(spark, folders)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
    name_filter = glob_filter(names)
    listing_filter = glob_filter(f"{prefix}*" if prefix else names)

    def list_matching_files(dir_status) -> list[FileInfo]:
        return [
            FileInfo(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in filesystem.listStatus(dir_status.getPath(), listing_filter)
            if status.isFile() and (not prefix or name_filter.accept(status.getPath()))
        ]

    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        return list(
            chain.from_iterable(
                pool.map(list_matching_files, filesystem.globStatus(path) or [])
            )
        )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, and its parent directory if needed."""
    filesystem, path = _resolve_fs_and_path(spark, location)
    filesystem.createNewFile(path)


def _resolve_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
