"""CSV, text and Parquet writers.

Each result is a Spark output folder whose part files preserve row order when sorted by name. A
result is written to a named subfolder of the caller's folder. A rerun overwrites only that
subfolder.
"""

from pyspark.sql import DataFrame

from tallyard import filesystem
from tallyard.functions.columns import ColumnOrName

# Marker file that Spark creates in an output folder when the write completes.
SUCCESS_MARKER = "_SUCCESS"

# Spreadsheet-compatible CSV: header row, quotes escaped by doubling, no trimming, UTC timestamps.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def sort_into_single_partition(df: DataFrame, *sort_cols: ColumnOrName) -> DataFrame:
    """Coalesce to one partition and sort. Use for bounded results, such as a year of daily rows."""
    return df.coalesce(1).sortWithinPartitions(*sort_cols)


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as CSV and return the output path."""
    path = filesystem.join(folder, name)
    df.write.mode("overwrite").options(**CSV_DIALECT).csv(path)
    return path


def write_text(df: DataFrame, folder: str, name: str) -> str:
    """Write the ``text`` column as unquoted, untrimmed UTF-8 lines and return the output path."""
    path = filesystem.join(folder, name)
    df.select("text").write.mode("overwrite").text(path)
    return path


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
    path = filesystem.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
