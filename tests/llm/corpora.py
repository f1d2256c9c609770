"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "cell component_id count digest draw fingerprint keep_id kept key licenses n_tokens node "
    "passages position predicted probability row sampled score spans token_ids topic words"
).split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words, varied enough to avoid accidental n-gram matches."""
    return [
        "".join(rng.choices("aeiouébcdlmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(random_words(rng, num_words))


def replace_words(rng: random.Random, text: str, positions) -> str:
    """Replace the words at ``positions`` with random words."""
    words = text.split()
    for position in positions:
        words[position] = random_text(rng, 1)
    return " ".join(words)


def make_docs_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``(doc_id, text)`` or longer tuples."""
    return make_df(spark, rows, DOCS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, plus a map with a dotted name."""
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "meta.data": F.create_map(F.lit("a"), F.lit(1))}
    )
