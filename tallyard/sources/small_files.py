"""Read large numbers of small text files from a distributed file listing.

Spark's text reader keeps an entry for every file on the driver, and spends far longer opening
a small file than reading it.
"""

import math
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyard.functions.numbers import total
from tallyard.sources.store_listing import Folders

BYTES_PER_TASK = 128 * 1024**2
FILES_PER_TASK = 10_000

_MAX_BATCH_BYTES = 4 * 1024**2
_FILE_CONTENTS_SCHEMA = pa.schema(
    {"file_path": pa.string(), "lines": pa.list_(pa.binary())}
)


def read_small_files(files: DataFrame, folders: Folders) -> DataFrame:
    """Read ``files`` as ``(file_path, position, value)``. Each file is read whole by one task."""
    resolve_folder = folders.locate

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for location in (
            uri for batch in batches for uri in batch["location"].to_pylist()
        ):
            folder, _, name = location.rpartition("/")
            store, path = resolve_folder(folder)
            with store.open_input_file(f"{path}/{name}") as file:
                content = file.read().removeprefix(BOM_UTF8)
            rows.append({"file_path": location, "lines": content.splitlines()})
            if (batch_bytes := batch_bytes + len(content)) >= _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _FILE_CONTENTS_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _FILE_CONTENTS_SCHEMA)

    num_files, total_bytes = files.agg(F.count("*"), total("size_bytes")).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * max(
        1,
        math.ceil(
            max(num_files / FILES_PER_TASK, total_bytes / BYTES_PER_TASK) / cores
        ),
    )
    position = (F.col("pos") + 1).cast("long").alias("position")
    return (
        files.select("location")
        .repartition(num_partitions, "location")
        .mapInArrow(read_partition, from_arrow_schema(_FILE_CONTENTS_SCHEMA))
        .select("file_path", F.posexplode("lines"))
        .select("file_path", position, F.col("col").cast("string").alias("value"))
    )
