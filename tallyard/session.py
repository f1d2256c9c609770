"""Spark session creation and configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike the default INT96, this type has statistics, enabling predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Log files are small; the default of 4 MB would pack only a few dozen into each partition.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # With one user per application, all tasks can share the generated code once it is compiled.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tallyard",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, with the web UI disabled by default.

    ``settings`` override the ``spark-submit`` configuration, which in turn overrides
    :data:`DEFAULT_SETTINGS`. If ``master`` is omitted, the one passed to ``spark-submit`` applies.
    """
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    # The spark-submit configuration is only readable after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(settings.items())))
    submit_conf = SparkConf()
    defaults = {
        k: v for k, v in DEFAULT_SETTINGS.items() if not submit_conf.contains(k)
    }
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**defaults, **settings}).getOrCreate()


def build_s3_settings(
    endpoint: str | None = None, credentials_provider: str | None = None
) -> dict[str, str]:
    """Build session settings for ``s3a://`` paths. Omitted options keep their Hadoop defaults.

    A custom endpoint uses path-style access instead of virtual-hosted-style access.
    """
    settings = {}
    if endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = endpoint
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
    if credentials_provider:
        settings["spark.hadoop.fs.s3a.aws.credentials.provider"] = credentials_provider
    return settings


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not block each other.

    Waits for all actions to finish, then returns their results or raises the first failure in
    argument order.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]
