"""Column functions for extracting YARN IDs from container log paths.

A path looks like ``application_<cluster>_<app>/container_<cluster>_<app>_<attempt>_<number>.log``.
IDs are strings to preserve leading zeros. A missing ID is returned as ``''``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column

# YARN application and container ID formats, and the application master's container number.
APPLICATION_PATTERN = r"application_\d+_\d+"
CONTAINER_PATTERN = r"container_\d+_\d+_\d+_\d+"
MASTER_CONTAINER_NUMBER = "000001"


def application_id(path: ColumnOrName = "file_path") -> Column:
    """Extract the first application ID from the path."""
    return F.regexp_extract(path, APPLICATION_PATTERN, 0)


def container_id(path: ColumnOrName = "file_path") -> Column:
    """Extract the first container ID from the path."""
    return F.regexp_extract(path, CONTAINER_PATTERN, 0)


def cluster_id(yarn_id: ColumnOrName = "application_id") -> Column:
    """Extract the cluster ID from an application or container ID."""
    return _id_part(yarn_id, 2)


def app_number(yarn_id: ColumnOrName = "application_id") -> Column:
    """Extract the app number from an application or container ID. Not unique across clusters."""
    return _id_part(yarn_id, 3)


def attempt(container: ColumnOrName = "container_id") -> Column:
    """Extract the application attempt number from a container ID."""
    return _id_part(container, 4)


def container_role(container: ColumnOrName = "container_id") -> Column:
    """Classify a container as ``master`` or ``executor``; null if the ID is empty."""
    number = _id_part(container, 5)
    return F.when(number == MASTER_CONTAINER_NUMBER, "master").when(
        number != "", "executor"
    )


def container_application(container: ColumnOrName = "container_id") -> Column:
    """Derive the application ID from a container ID."""
    return F.concat_ws(
        "_", F.lit("application"), cluster_id(container), app_number(container)
    )


def cluster_start_time(cluster: ColumnOrName = "cluster_id") -> Column:
    """Parse a cluster ID as its start time in epoch milliseconds; null unless it has 13 digits."""
    cluster = as_column(cluster)
    return F.when(F.length(cluster) == 13, F.timestamp_millis(cluster.try_cast("long")))


def is_log_file(path: ColumnOrName = "file_path") -> Column:
    """Return whether the path ends in ``.log``, which excludes checksums and archives."""
    return as_column(path).endswith(".log")


def _id_part(yarn_id: ColumnOrName, position: int) -> Column:
    return F.substring_index(F.substring_index(yarn_id, "_", position), "_", -1)


def application_shard(application: ColumnOrName = "application_id") -> Column:
    """Hash applications into 4,096 shards, in blocks of 256 consecutive application numbers.

    Concurrent applications have nearby numbers, so a batch touches only a few shards.
    """
    block_index = F.floor(app_number(application).try_cast("long") / 256)
    return F.pmod(F.hash(cluster_id(application), block_index), 4_096)
