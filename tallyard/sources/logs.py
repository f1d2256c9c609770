"""Readers for container logs stored as raw text files or as a Parquet table of lines."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard import filesystem
from tallyard.errors import MissingInputError
from tallyard.operators.joins import lookup
from tallyard.scratch import checkpoint, new_scratch_folder
from tallyard.sinks.files import SUCCESS_MARKER, write_table
from tallyard.sources.files import open_files, read_parquet, require_locations
from tallyard.sources.small_files import read_small_files
from tallyard.sources.store_listing import find_folders, list_files, list_matching_files

LINES_SCHEMA = "file_path string, line_no long, value string"
LISTING_SCHEMA = "file_path string, size_bytes long, modified_at timestamp_ntz"

# YARN's log file layout, relative to the log store root.
TREE_PATTERN = "application_*/*.log"

SMALL_FILE_BYTES = 4 * 1024**2
_COMPRESSED = r"(?i)\.(br|bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)$"


def read_logs(spark: SparkSession, location: str, numbered: bool = True) -> DataFrame:
    """Read logs as ``(file_path, line_no, value)``, detecting the input format.

    ``location`` is a Parquet table of lines, a log store root, or a glob pattern for text files.
    With ``numbered=False``, text files are read without ``line_no``, which is cheaper.
    """
    location = str(location).rstrip("/")
    columns = ("file_path", "line_no", "value")
    if _contains_matching_files(spark, location, "application_*"):
        location = filesystem.join(location, TREE_PATTERN)
    elif location.endswith(".parquet") or _contains_matching_files(
        spark, location, "{*.parquet,*=*}"
    ):
        return read_parquet(spark, location, needs=columns).select(*columns)
    return read_text(spark, location, numbered).withColumnRenamed("position", "line_no")


def read_text(spark: SparkSession, pattern: str, numbered: bool = True) -> DataFrame:
    """Read matching text files as rows of ``file_path``, 1-based ``position`` and ``value``.

    Executors list the files and read small ones whole. Spark's text reader handles large files
    (split across tasks), compressed files, and filesystems that PyArrow cannot open. Each line's
    bytes are preserved even if they are not valid UTF-8. As with shell globs, dotfiles do not
    match.
    """

    def finalize_scan(scan_df: DataFrame) -> DataFrame:
        return _number_lines_by_split(scan_df) if numbered else scan_df.drop("split")

    parent, separator, name_glob = pattern.rpartition("/")
    if not (folders := find_folders(spark, parent + separator or ".")):
        return finalize_scan(_scan_pattern(spark, pattern))
    location = F.col("location")
    size = F.col("size_bytes")
    files = _exclude_hidden_files(list_files(folders, name_glob))
    files = checkpoint(files.filter((size > 0) & ~location.endswith("._COPYING_")))
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_small = (size <= min(SMALL_FILE_BYTES, split_bytes)) & ~location.rlike(
        _COMPRESSED
    )
    if files.filter(is_small).isEmpty():
        return finalize_scan(_scan_pattern(spark, pattern))
    lines = read_small_files(files.filter(is_small), folders)
    lines = lines if numbered else lines.drop("position")
    for scan_df in _scan_files(
        spark, [file.location for file in files.filter(~is_small).collect()]
    ):
        lines = lines.unionByName(finalize_scan(scan_df))
    return lines


def read_log_tree(
    spark: SparkSession, root: str, pattern: str = TREE_PATTERN
) -> DataFrame:
    """Read ``(file_path, position, value)`` from a log store, with paths relative to its root.

    LF, CR and CRLF are all line terminators. Empty lines are kept, and a leading byte-order mark
    is stripped. Paths stay the same when the store is moved to another disk or bucket.
    """
    lines = read_text(spark, filesystem.join(root, pattern))
    return lines.withColumn("file_path", _relative_to_root(F.col("file_path"), pattern))


def list_log_files(
    spark: SparkSession, root: str, pattern: str = TREE_PATTERN
) -> DataFrame:
    """List all files in a log store, including empty ones, with paths relative to ``root``."""
    files = _list_visible_files(
        spark, *_split_glob_pattern(spark, filesystem.join(root, pattern))
    )
    modified_at = F.timestamp_millis("modified_ms")
    return files.select(
        _relative_to_root(F.col("location"), pattern).alias("file_path"),
        "size_bytes",
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("modified_at"),
    )


def _number_lines_by_split(text: DataFrame) -> DataFrame:
    """Number lines within each input split, then offset them by cumulative split line counts.

    The scan is materialized between the two steps, because rescanning may split the files
    differently after executors are added or removed.
    """
    lines = text.withColumn("serial", F.monotonically_increasing_id())
    lines = write_table(
        lines, new_scratch_folder(text.sparkSession, "text-scan"), "lines"
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_path", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_path", "split", (running_count - F.col("last_serial")).alias("shift")
        )
    )
    return lookup(lines, offsets, ["file_path", "split"]).select(
        "file_path", (F.col("serial") + F.col("shift")).alias("position"), "value"
    )


def _relative_to_root(path: Column, pattern: str) -> Column:
    return F.concat(F.lit("/"), F.substring_index(path, "/", -len(pattern.split("/"))))


def _contains_matching_files(spark: SparkSession, folder: str, names: str) -> bool:
    """Check ``folder`` for a match. Skip ``.log`` patterns to avoid listing folders serially."""
    return not folder.endswith(".log") and filesystem.any_match(
        spark, f"{folder}/{names}"
    )


def _split_glob_pattern(spark: SparkSession, pattern: str) -> tuple[str, str]:
    folder_glob, separator, name_glob = pattern.rpartition("/")
    folder_glob = folder_glob + separator or "."
    if not filesystem.any_match(spark, folder_glob):
        raise MissingInputError(f"No input found at {pattern}")
    return folder_glob, name_glob


def _list_visible_files(
    spark: SparkSession, folders: str, names: str, prefix: str = ""
) -> DataFrame:
    return _exclude_hidden_files(list_matching_files(spark, folders, names, prefix))


def _exclude_hidden_files(files: DataFrame) -> DataFrame:
    name = F.substring_index("location", "/", -1)
    return files.filter(~name.startswith(".") & (name != SUCCESS_MARKER))


def _scan_pattern(spark: SparkSession, pattern: str) -> DataFrame:
    """Read matching files as ``file_path``, ``split`` (the split's byte offset) and ``value``."""
    folder_glob, name_glob = _split_glob_pattern(spark, pattern)
    lines = _with_file_path(
        open_files(spark, "text", folder_glob, pathGlobFilter=name_glob), _source_path()
    )
    underscore_files = _list_visible_files(spark, folder_glob, name_glob, prefix="_")
    if hidden_paths := [file.location for file in underscore_files.collect()]:
        lines = lines.union(_scan_under_aliases(spark, hidden_paths))
    if lines.isEmpty():
        require_locations(spark, pattern)
        if _contains_matching_files(spark, pattern, "*"):
            return _scan_pattern(spark, filesystem.join(pattern, "*"))
    return lines


def _scan_files(spark: SparkSession, files: list[str]) -> Iterator[DataFrame]:
    """Yield scans that together cover exactly ``files``, in the :func:`_scan_pattern` schema."""
    hidden_paths = {file for file in files if file.rpartition("/")[2].startswith("_")}
    if escaped_paths := [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", file)
        for file in files
        if file not in hidden_paths
    ]:
        yield _with_file_path(open_files(spark, "text", *escaped_paths), _source_path())
    if hidden_paths:
        yield _scan_under_aliases(spark, sorted(hidden_paths))


def _scan_under_aliases(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read files through Hadoop ViewFs aliases, since Spark skips underscore-prefixed names."""
    mount_table = f"logs-{uuid.uuid4().hex}"
    # Keep the file extension in the alias because it determines the compression codec.
    names = [
        f"{index}.{re.search(r'[a-z0-9]*$', file)[0]}"
        for index, file in enumerate(files)
    ]
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": filesystem.as_uri(
            spark, file
        )
        for name, file in zip(names, files)
    }
    aliases = [f"viewfs://{mount_table}/{name}" for name in names]
    index = F.substring_index("_metadata.file_name", ".", 1).cast("int")
    return _with_file_path(
        open_files(spark, "text", *aliases, **mount_options), F.lit(files)[index]
    )


def _with_file_path(text: DataFrame, path: Column) -> DataFrame:
    split = F.col("_metadata.file_block_start").alias("split")
    return text.select(path.alias("file_path"), split, "value")


def _source_path() -> Column:
    """Return the percent-decoded URI of each row's source file."""
    uri = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)
