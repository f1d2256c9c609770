"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever lies there outlives the executor that computed it, so a lost executor costs only the
tasks that it was running.
"""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallyard import filesystem
from tallyard.errors import SharedFolderError
from tallyard.session import default_settings

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise SharedFolderError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tallyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A location in the shared folder that no other run uses."""
    return filesystem.join(get_checkpoint_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps reuse it without recomputation."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of DataFrames created in this context once they are computed.

    Shuffle files otherwise remain until garbage collection, so disk usage accumulates across a
    chain of checkpoints. Create DataFrames that are evaluated repeatedly outside this context.
    """
    return default_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})
