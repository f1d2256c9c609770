"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from tallyard.functions.numbers import zero_if_null, total
from tallyard.scratch import checkpoint

# Session config key for the lookup table broadcast threshold, in bytes.
BROADCAST_LIMIT_SETTING = "spark.tallyard.lookup.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

ROWS_PER_SALT = 500_000
# Maximum number of hot keys to salt. Any other key has under 1/100,000 of the rows and needs none.
SALTED_KEYS = 100_000
# Maximum Bloom filter size in 64-bit words, regardless of table size. The session config can
# override it with a size in bytes. The filter needs about one byte per key to be selective.
FILTER_WORDS = 2**21
FILTER_SIZE_SETTING = "spark.tallyard.lookup.filterBytes"
_WORDS_PER_PAGE = 64


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    few_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``table`` with one or a few rows per key.

    The table is materialized and its size estimated first. A small table is broadcast, so ``df``
    is not shuffled. Otherwise a first pass over ``df`` finds its hot keys, and both sides are
    shuffled with each hot key salted across many tasks.

    ``how`` must be one of :data:`JOIN_TYPES`, and the join key types must match. Set ``few_match``
    for selective joins, so :func:`bloom_semi_join` keeps most unmatched rows out of the shuffle.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"This lookup cannot be a {how} join.")
    table = checkpoint(table)
    (table_bytes,) = table.agg(total(_estimate_row_bytes(table))).first()
    broadcast_limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    if table_bytes <= int(broadcast_limit):
        return df.join(F.broadcast(table), list(on), how)
    if not few_match:
        return salted_join(df, table, on, how)
    joined_df = salted_join(bloom_semi_join(df, table, on), table, on, how)
    if how in ("left", "left_anti"):
        return joined_df.unionByName(
            bloom_anti_join(df, table, on), allowMissingColumns=True
        )
    return joined_df


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Run the salted sort-merge join behind :func:`lookup`, skipping the broadcast size check.

    Scans ``df`` twice. Use a low ``rows_per_salt`` when each row is expensive to process.
    """
    key_hash = F.xxhash64(*on).alias("_key_hash")
    hot_keys = checkpoint(
        df.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / (rows_per_salt or ROWS_PER_SALT)).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(SALTED_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side_df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.select(*side_df.columns, salt.alias("_salt"))

    # The row hash spreads rows within a partition. Identical rows are salted round-robin by
    # partition ID, with a new offset per cycle. Both inputs are stable across task retries.
    partition_id = F.spark_partition_id()
    salt_offset = F.hash(
        F.floor(partition_id / num_salts), *_hashable_columns(df)
    ).cast("long")
    salted_df = add_salt(df, F.pmod(salt_offset + partition_id, num_salts))
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_table.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def bloom_semi_join(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``table``, plus false positives, without shuffling ``df``."""
    return _join_bloom_filter(df, table, on, "left_semi")


def bloom_anti_join(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows that :func:`bloom_semi_join` filters out."""
    return _join_bloom_filter(df, table, on, "left_anti")


def _join_bloom_filter(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a size-bounded, broadcast Bloom filter of the table's keys.

    Each key sets three bits of one word. Words are packed into pages to limit broadcast overhead.
    """
    filter_bytes = int(
        df.sparkSession.conf.get(FILTER_SIZE_SETTING, str(8 * FILTER_WORDS))
    )
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = F.expr(f"pmod({key_hash}, {max(1, filter_bytes // 8)})")
    page = F.floor(word_index / _WORDS_PER_PAGE)
    slot = (word_index % _WORDS_PER_PAGE).cast("int")
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (40, 46, 52)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    slots = F.sequence(F.lit(0), F.lit(_WORDS_PER_PAGE - 1))
    bloom_filter = (
        table.groupBy(page.alias("_page"), slot.alias("slot"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .groupBy("_page")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("used"))
        .select(
            "_page",
            F.transform(slots, lambda i: zero_if_null(F.col("used")[i])).alias(
                "_words"
            ),
        )
    )
    might_contain = (page == F.col("_page")) & (
        bitmask.bitwiseAND(F.col("_words")[slot]) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in memory: a fixed slot per column plus variable-length values."""
    lengths = [
        zero_if_null(F.octet_length(F.col(field.name).cast("string")))
        for field in table.schema
        if not isinstance(field.dataType, (BooleanType, DatetimeType, NumericType))
    ]
    return sum(lengths, F.lit(8 * (len(table.columns) + 1)).cast("long"))


def _hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
