"""Log store inventory and completeness checks based on file listings.

``listing`` has one ``(file_path, size_bytes)`` row for each time a file was listed. Files grow
over time, so the largest listed size is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    filter_application_rows,
    with_application_id,
    with_cluster_id,
)
from tallyard.functions.line_sets import (
    count_distinct_lines,
    line_word_index,
    sum_over_distinct_lines,
)
from tallyard.functions.numbers import zero_if_null, total
from tallyard.functions.paths import app_number, is_log_file
from tallyard.operators.ranking import top_n
from tallyard.operators.running import with_preceding
from tallyard.scratch import checkpoint

# Maximum number of digits guaranteed to fit in a long.
_LONG_DIGITS = 18
_APP_NUMBERS_PER_BLOCK = 100_000


def summarize_corpus(listing: DataFrame) -> DataFrame:
    """Return one row with application and log file counts (all and non-empty) and total bytes."""
    has_application_id = F.col("application_id") != ""
    return (
        with_application_id(_get_log_file_sizes(listing))
        .groupBy("application_id")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("listed_bytes") > 0).alias("nonempty"),
            F.sum("listed_bytes").alias("bytes"),
        )
        .agg(
            F.count_if(has_application_id).alias("num_applications"),
            total("files").alias("num_files"),
            F.count_if(has_application_id & (F.col("nonempty") > 0)).alias(
                "num_nonempty_applications"
            ),
            total("nonempty").alias("num_nonempty_files"),
            total("bytes").alias("total_bytes"),
        )
    )


def count_files_per_app(listing: DataFrame) -> DataFrame:
    """Count distinct log files (``num_files``) for each application that has any."""
    log_files = listing.filter(is_log_file()).select("file_path").distinct()
    return (
        filter_application_rows(log_files)
        .groupBy("application_id")
        .agg(F.count("*").alias("num_files"))
    )


def top_apps_by_files(listing: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top applications ranked by log file count, breaking ties by application ID."""
    return top_n(
        count_files_per_app(listing), limit, F.desc("num_files"), "application_id"
    )


def build_folder_inventory(entries: DataFrame) -> DataFrame:
    """Aggregate a store's ``(folder, name, size_bytes)`` rows into per-folder counts and log sizes.

    Rows with a null name represent the folder itself. Log metrics are zero for folders without
    log files.
    """
    log_size = F.when(is_log_file("name"), F.col("size_bytes"))
    return entries.groupBy("folder").agg(
        F.count("name").alias("num_files"),
        F.count(log_size).alias("num_log_files"),
        F.count_if(log_size == 0).alias("num_empty_logs"),
        total(log_size).alias("log_bytes"),
        zero_if_null(F.max(log_size)).alias("max_log_bytes"),
    )


def compute_inventory_totals(folders: DataFrame) -> DataFrame:
    """Summarize :func:`build_folder_inventory` in one row; all zeros if there are no folders."""
    return folders.agg(
        F.count("*").alias("num_folders"),
        total("num_log_files").alias("num_log_files"),
        zero_if_null(F.avg("num_log_files")).alias("mean_log_files"),
        zero_if_null(F.min("log_bytes")).alias("min_folder_bytes"),
        zero_if_null(F.avg("log_bytes")).alias("mean_folder_bytes"),
        zero_if_null(F.max("log_bytes")).alias("max_folder_bytes"),
    )


def app_number_gaps(listing: DataFrame) -> DataFrame:
    """Find ranges of application numbers for which a cluster has no files of any kind.

    A cluster numbers its applications consecutively, so a gap in the sequence indicates logs that
    were lost or never collected.
    """
    app_numbers = checkpoint(
        with_cluster_id(filter_application_rows(listing))
        .filter(F.length(app_number()) <= _LONG_DIGITS)
        .select("cluster_id", app_number().try_cast("long").alias("number"))
        .distinct()
    )
    number = F.col("number")
    previous = F.col("previous")
    block = F.floor(number / _APP_NUMBERS_PER_BLOCK)
    return (
        with_preceding(
            app_numbers,
            "previous",
            F.max,
            number,
            by=["cluster_id"],
            block=block,
            order=["number"],
        )
        .filter(number - previous > 1)
        .select(
            "cluster_id",
            (previous + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous - 1).alias("num_missing"),
        )
    )


def reconcile_listing(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each log file's listing with the lines delivered for it.

    ``line_bytes`` includes one newline byte per line. ``missing_lines`` counts the line numbers
    missing between 1 and the highest one seen. ``status`` is the first match among ``unlisted``,
    ``empty``, ``undelivered``, ``gaps``, ``size_unknown``, ``size_differs`` and ``complete``.
    """
    expected_line_count = F.greatest(F.max("highest"), F.lit(0))
    delivery_stats = (
        lines.filter(is_log_file())
        .withColumn("bytes", F.octet_length("value") + 1)
        .groupBy("file_path", line_word_index())
        .agg(
            count_distinct_lines().alias("lines"),
            count_distinct_lines(F.col("line_no") >= 1).alias("numbered_lines"),
            sum_over_distinct_lines("bytes").alias("bytes"),
            F.max("line_no").alias("highest"),
        )
        .groupBy("file_path")
        .agg(
            F.sum("lines").alias("num_lines"),
            F.sum("bytes").alias("line_bytes"),
            (expected_line_count - F.sum("numbered_lines")).alias("missing_lines"),
        )
    )
    listed_bytes = F.col("listed_bytes")
    has_no_lines = F.col("num_lines") == 0
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(has_no_lines & (listed_bytes == 0), "empty")
        .when(has_no_lines, "undelivered")
        .when(F.col("missing_lines") > 0, "gaps")
        .when(listed_bytes.isNull(), "size_unknown")
        .when(listed_bytes != F.col("line_bytes"), "size_differs")
        .otherwise("complete")
    )
    count_columns = ["num_lines", "line_bytes", "missing_lines"]
    return (
        _get_log_file_sizes(listing)
        .withColumn("listed", F.lit(True))
        .join(delivery_stats, "file_path", "full")
        .fillna(0, count_columns)
        .select("file_path", "listed_bytes", *count_columns, status.alias("status"))
    )


def _get_log_file_sizes(listing: DataFrame) -> DataFrame:
    log_files = listing.filter(is_log_file())
    return log_files.groupBy("file_path").agg(F.max("size_bytes").alias("listed_bytes"))
