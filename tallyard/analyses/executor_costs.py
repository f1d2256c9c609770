"""Executor time and memory metrics for Python workers, caching, broadcasts and shuffles.

Messages are included with or without a timestamp, and duplicate lines are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    find_distinct_messages,
    filter_application_rows,
    is_message,
)
from tallyard.functions.columns import any_of
from tallyard.functions.messages import (
    BLOCK,
    BROADCAST_READ,
    BROADCAST_START,
    CACHE_HIT,
    CACHE_MISS,
    CAPACITY,
    SHUFFLE_BLOCKS,
    SHUFFLE_FETCH,
    SPILL,
    TASK_START,
    TIMING,
)
from tallyard.functions.numbers import safe_divide, total
from tallyard.operators.line_order import LineOrder
from tallyard.operators.quantiles import percentile, with_ranks

# Sentinel stage id for shuffle messages with no preceding task start in the same file.
UNKNOWN_STAGE = -1
_MILLISECONDS_PER_BLOCK = 65_536


def python_worker_timings(lines: DataFrame) -> DataFrame:
    """Compute the mean Python worker time per phase and the p95 total time for each application.

    ``startup_share`` is the fraction of total worker time spent in the boot and init phases.
    Reused workers report negative boot times, which are left unchanged.
    """
    phases = TIMING.fields
    counts = (
        filter_application_rows(find_distinct_messages(lines, {TIMING: phases}))
        .groupBy("application_id", "total")
        .agg(
            F.count("*").alias("count"),
            *(F.sum(name).alias(f"{name}_ms") for name in phases),
        )
    )
    return (
        with_ranks(counts, ["application_id"], "total", _MILLISECONDS_PER_BLOCK)
        .groupBy("application_id")
        .agg(
            F.sum("count").alias("num_timings"),
            *(
                (F.sum(f"{name}_ms") / F.sum("count")).alias(f"mean_{name}_ms")
                for name in phases
            ),
            percentile("total", 95).alias("p95_total_ms"),
            safe_divide(F.sum("boot_ms") + F.sum("init_ms"), F.sum("total_ms")).alias(
                "startup_share"
            ),
        )
    )


def memory_store_usage(lines: DataFrame) -> DataFrame:
    """Summarize storage memory capacity, bytes stored and minimum free memory per log file."""

    def sum_stored_bytes(prefix: str) -> Column:
        return total(F.when(F.col("name").startswith(prefix), F.col("size")))

    return (
        find_distinct_messages(
            lines, {CAPACITY: ["size"], BLOCK: ["name", "size", "free"]}
        )
        .groupBy("file_path")
        .agg(
            F.max(F.when(is_message(CAPACITY), F.col("size"))).alias("capacity_bytes"),
            F.count_if(is_message(BLOCK)).alias("num_blocks"),
            sum_stored_bytes("rdd_").alias("rdd_bytes"),
            sum_stored_bytes("broadcast_").alias("broadcast_bytes"),
            F.min("free").alias("min_free_bytes"),
        )
        .withColumn("min_free_share", F.try_divide("min_free_bytes", "capacity_bytes"))
    )


def cache_efficiency(lines: DataFrame) -> DataFrame:
    """Count cache hits and misses per application and cached RDD.

    A block's first miss is its initial computation. Later misses count as ``recomputes``, since
    the block was evicted or lost in between.
    """
    message_fields = {
        CACHE_HIT: ["rdd", "block", "found"],
        CACHE_MISS: ["rdd", "block"],
    }
    hits = F.col("local_hits") + F.col("remote_hits")
    return (
        filter_application_rows(find_distinct_messages(lines, message_fields))
        .groupBy("application_id", "rdd", "block")
        .agg(
            F.count_if(F.col("found") == "locally").alias("local_hits"),
            F.count_if(F.col("found") == "remotely").alias("remote_hits"),
            F.count_if(is_message(CACHE_MISS)).alias("misses"),
        )
        .groupBy("application_id", "rdd")
        .agg(
            F.count("*").alias("num_blocks"),
            *(
                F.sum(name).alias(name)
                for name in ("local_hits", "remote_hits", "misses")
            ),
            (F.sum("misses") - F.count_if(F.col("misses") > 0)).alias("recomputes"),
        )
        .withColumn("hit_ratio", hits / (hits + F.col("misses")))
    )


def broadcast_read_costs(lines: DataFrame) -> DataFrame:
    """Compute reader counts and read times per application and broadcast variable.

    ``num_unfinished`` counts the readers that started but never logged a completed read.
    """
    message_fields = {BROADCAST_START: ["variable"], BROADCAST_READ: ["variable", "ms"]}
    reader_stats = (
        find_distinct_messages(lines, message_fields)
        .groupBy("file_path", "variable")
        .agg(
            F.count("ms").alias("reads"),
            F.sum("ms").alias("sum_ms"),
            F.max("ms").alias("max_ms"),
        )
    )
    return (
        filter_application_rows(reader_stats)
        .groupBy("application_id", "variable")
        .agg(
            F.count("*").alias("num_readers"),
            F.count_if(F.col("reads") == 0).alias("num_unfinished"),
            F.sum("reads").alias("num_reads"),
            total("sum_ms").alias("total_ms"),
            F.max("max_ms").alias("max_ms"),
        )
    )


def shuffle_costs(lines: DataFrame) -> DataFrame:
    """Aggregate shuffle blocks, remote fetches and disk spills per application and stage.

    These messages have no stage id, so it is forward-filled from the last task start in the file.
    """
    messages = (TASK_START, SHUFFLE_BLOCKS, SHUFFLE_FETCH, SPILL)
    events = lines.filter(any_of(message.may_occur() for message in messages)).select(
        "file_path",
        "line_no",
        TASK_START.field("stage").alias("stage"),
        SHUFFLE_BLOCKS.field("blocks").alias("blocks"),
        SHUFFLE_BLOCKS.field("filled").alias("filled"),
        SHUFFLE_FETCH.field("fetches").alias("fetches"),
        SHUFFLE_FETCH.field("ms").alias("ms"),
        SPILL.field("size").alias("size"),
    )
    shuffle_events = (
        LineOrder(lines)
        .with_previous(events, ["stage"], among=F.col("stage").isNotNull())
        .filter(F.coalesce("blocks", "fetches", "size").isNotNull())
        .withColumn("stage", F.coalesce("previous_stage", F.lit(UNKNOWN_STAGE)))
    )
    return (
        filter_application_rows(shuffle_events)
        .groupBy("application_id", "stage")
        .agg(
            total("blocks").alias("num_blocks"),
            total("filled").alias("filled_blocks"),
            total("fetches").alias("remote_fetches"),
            total("ms").alias("fetch_ms"),
            F.count("size").alias("num_spills"),
            total("size").alias("spilled_bytes"),
        )
    )
