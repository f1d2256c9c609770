"""A crash-safe Parquet table that supports versioned batches of upserts and deletes."""

import hashlib
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard import filesystem
from tallyard.operators.joins import lookup

# Compaction fan-in. Readers rely on this value, so it is part of the table format.
FAN_IN = 16


class StoredTable:
    """A single-writer table that is merge-on-read with a ``key`` and append-only without one.

    Batches are versioned from 0. Each writes its changes to the folder ``version=<n>`` and becomes
    visible when its commit marker appears in ``_commits``; an interrupted batch is overwritten on
    retry. Reads return the latest row for each key.

    If ``compacted``, every 16th batch also compacts the previous 15, every 256th the previous 255,
    and so on. This keeps read and write amplification low as the table's history grows. Folders
    superseded by compaction are not deleted, but may be expired.

    ``shard`` maps a row's key to one of a few thousand integers. Files are sorted by shard, so
    reads can use Parquet statistics to skip irrelevant shards.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str] = (),
        compacted: bool = True,
        shard: Column | None = None,
    ):
        self._spark = spark
        self._location = str(location)
        self._columns = StructType.fromDDL(schema).names
        metadata_ddl = "_deleted boolean, _shard int, version long"
        self._changes_schema = StructType.fromDDL(f"{schema}, {metadata_ddl}")
        self._key = list(key)
        self._compacted = compacted
        self._shard = F.lit(0) if shard is None else shard

    def next_version(self) -> int:
        """Find the next version by exponential search, as commit markers are contiguous."""

        def is_uncommitted(version: int) -> bool:
            return not filesystem.any_match(self._spark, self._marker(version, "*"))

        upper_bound = 1
        while not is_uncommitted(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def has_label(self, label: str) -> bool:
        """Return whether a batch was committed with ``label``."""
        attempts = filesystem.glob(self._spark, self._attempt(label, "*"))
        markers = (
            self._marker(path.rpartition("/")[2], _hash_label(label))
            for path in attempts
        )
        return any(filesystem.exists(self._spark, marker) for marker in markers)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``matching`` contains values for the full key, or for the key columns that determine the
        shard. Only matching rows are returned, and no others are shuffled.
        """
        folders = self._folders(0, self.next_version() if before is None else before)
        changes_df = self._read_changes(folders)
        if folders and matching is not None:
            (shards,) = matching.agg(F.collect_set(self._shard)).first()
            pruned_df = changes_df.filter(F.col("_shard").isin(shards))
            keys_df = matching.distinct()
            changes_df = lookup(
                pruned_df, keys_df, keys_df.columns, "left_semi", few_match=True
            )
        if len(folders) > 1:
            changes_df = self._newest(changes_df)
        return changes_df.filter(~F.col("_deleted")).select(*self._columns)

    def commit(
        self,
        version: int,
        df: DataFrame,
        replaces: DataFrame | None = None,
        label: str = "",
    ) -> None:
        """Commit a batch: upsert ``df`` and delete keys in ``replaces`` that are absent from it.

        Keys in ``df`` must be unique. ``version`` must be either the next version or the latest
        one, which is then overwritten.
        """
        next_version = self.next_version()
        if version not in (next_version - 1, next_version):
            raise ValueError(
                f"{self._location} expects batch {next_version}, not {version}."
            )
        changes_df = df.select(*self._columns, F.lit(False).alias("_deleted"))
        if replaces is not None:
            changes_df = changes_df.join(replaces.select(*self._key), self._key, "full")
            changes_df = changes_df.fillna({"_deleted": True})
        changes_df = changes_df.withColumns(
            {"_shard": self._shard, "version": F.lit(version)}
        )
        changes_df = changes_df.to(self._changes_schema)
        if folders_to_compact := self._folders(self._first_batch_in(version), version):
            changes_df = self._newest(
                self._read_changes(folders_to_compact).union(changes_df)
            )
        sorted_df = changes_df.drop("version").sortWithinPartitions("_shard")
        sorted_df.write.mode("overwrite").parquet(self._folder(version))
        if version == next_version:
            if label:
                filesystem.touch(self._spark, self._attempt(label, version))
            filesystem.touch(self._spark, self._marker(version, _hash_label(label)))

    def _first_batch_in(self, version: int) -> int:
        span = 1
        while self._compacted and (version + 1) % (span * FAN_IN) == 0:
            span *= FAN_IN
        return version + 1 - span

    def _folders(self, start_version: int, end_version: int) -> list[str]:
        """Return the folders covering ``start_version`` up to, but excluding, ``end_version``."""
        folders = []
        while end_version > start_version:
            folders.append(self._folder(end_version - 1))
            end_version = self._first_batch_in(end_version - 1)
        return folders

    def _read_changes(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._changes_schema).limit(0)
        reader = self._spark.read.schema(self._changes_schema).option(
            "basePath", self._location
        )
        return reader.parquet(*folders)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        if not self._key:
            return changes_df
        values = F.struct(
            *(name for name in changes_df.columns if name not in self._key)
        )
        latest_df = changes_df.groupBy(*self._key).agg(
            F.max_by(values, "version").alias("newest")
        )
        return latest_df.select(*self._key, "newest.*")

    def _folder(self, version: int) -> str:
        return filesystem.join(self._location, f"version={version}")

    def _marker(self, version: int | str, digest: str) -> str:
        return filesystem.join(self._location, "_commits", str(version), digest)

    def _attempt(self, label: str, version: int | str) -> str:
        """Return the path that indexes a commit attempt by label, to avoid listing all markers."""
        return filesystem.join(
            self._location, "_labels", _hash_label(label), str(version)
        )


def _hash_label(label: str) -> str:
    """Hash a label into a string that is safe to use in a file name."""
    return hashlib.sha256(label.encode()).hexdigest()
