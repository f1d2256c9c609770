"""Sample a corpus to target weights using iterative proportional fitting in pure Spark SQL.

Token counts are aggregated per cell, a combination of source, language and topic. Raking rescales
the cell weights to match each dimension's marginal targets in turn until convergence (Deming and
Stephan, 1940). A cell's final weight is the sampling probability of each of its documents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import any_of, prevent_filter_pushdown
from tallyard.functions.numbers import total
from tallyard.llm.rows import row_key, text_or_empty
from tallyard.operators.joins import lookup
from tallyard.scratch import checkpoint, new_scratch_folder
from tallyard.sinks.files import write_table

# Source is raked last, so its targets take precedence when targets conflict.
DIMENSIONS = ("topic", "lang", "source")
UNKNOWN = "unknown"
GENERAL_TOPIC = "general"

# Keywords used to infer the topic when the corpus has no topic column.
TOPIC_KEYWORDS = {
    "business": (
        "company",
        "customer",
        "finance",
        "investment",
        "market",
        "price",
        "revenue",
    ),
    "computing": (
        "algorithm",
        "database",
        "function",
        "password",
        "server",
        "software",
        "token",
    ),
    "health": (
        "disease",
        "doctor",
        "health",
        "medical",
        "patient",
        "symptoms",
        "treatment",
    ),
    "law": ("contract", "copyright", "court", "law", "license", "licensed", "rights"),
    "science": (
        "experiment",
        "hypothesis",
        "molecule",
        "physics",
        "research",
        "theorem",
    ),
    "sport": ("championship", "coach", "football", "league", "player", "tournament"),
}

CELLS_PER_TASK = 200_000
_SWEEPS_PER_CHECK = 4
_WORD = r"[^\s\p{Punct}]+"


@dataclass(frozen=True)
class MixtureTarget:
    """Target token distribution for one dimension.

    ``weights`` are relative, and omitted values get zero weight. If unset, each value is weighted
    by its token count raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    """

    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.weights is not None and min(self.weights.values(), default=-1) < 0:
            raise ValueError("Give at least one weight, and none that is negative.")


@dataclass(frozen=True)
class MixtureConfig:
    """Per-dimension targets and the fraction of corpus tokens to sample (``token_share``).

    Topics are read from ``topic_column``. If unset, each text is assigned the topic with the most
    distinct ``keywords`` matches. Ties go to the topic name that sorts last.
    """

    source: MixtureTarget = MixtureTarget(exponent=0.5)
    lang: MixtureTarget = MixtureTarget(exponent=0.7)
    topic: MixtureTarget = MixtureTarget(exponent=0.9)
    token_share: float = 0.6
    topic_column: str | None = None
    keywords: Mapping[str, tuple[str, ...]] = field(default_factory=TOPIC_KEYWORDS.copy)
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 60


def compute_sampling_probabilities(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cell columns, ``n_tokens``, ``probability`` and ``sampled``.

    Text is tokenized on whitespace and punctuation. Sampling is without replacement: a value with
    too few tokens for its target is included in full, and the shortfall is redistributed. Raking
    stops after ``max_sweeps`` if targets conflict. A null source, language or topic becomes
    ``unknown``. Null and empty texts have zero tokens and are sampled at their cell's rate.
    Sampling uses a hash of the seed, id and text, so duplicate rows get the same result. Other
    columns are ignored.
    """
    sampling_df = _with_sampling_columns(docs, config)
    return sampling_df.select(
        "row.doc_id", "cell.*", "n_tokens", "probability", "sampled"
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows sampled by :func:`compute_sampling_probabilities`, with the input schema."""
    return _with_sampling_columns(docs, config).filter("sampled").select("row.*")


def _with_sampling_columns(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    row, words = F.col("row"), F.col("words")
    topic = (
        row[config.topic_column]
        if config.topic_column
        else _infer_topic(words, config.keywords)
    )
    dimension_cols = {"source": row["source"], "lang": row["lang"], "topic": topic}
    cell_cols = [
        F.coalesce(col.cast("string"), F.lit(UNKNOWN)).alias(name)
        for name, col in dimension_cols.items()
    ]
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), row_key()), 11) / 2**53
    )
    tokens = prevent_filter_pushdown(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)
    )
    rows = docs.select(
        F.struct("*").alias("row"), uniform_draw.alias("draw"), tokens.alias("words")
    ).select(
        "row",
        "draw",
        F.size(words).cast("long").alias("n_tokens"),
        F.struct(*cell_cols).alias("cell"),
    )
    cells = checkpoint(
        rows.groupBy("cell").agg(F.sum("n_tokens").cast("double").alias("tokens"))
    )
    weighted_rows = lookup(rows, _rake(cells, config), ["cell"])
    return weighted_rows.withColumn("sampled", F.col("draw") < F.col("probability"))


def _infer_topic(text_words: Column, keywords: Mapping[str, tuple[str, ...]]) -> Column:
    def select_best_topic(matched_keywords: Column) -> Column:
        topic_scores = [
            F.struct(
                F.size(F.array_intersect(matched_keywords, F.lit(list(words)))).alias(
                    "hits"
                ),
                F.lit(topic).alias("topic"),
            )
            for topic, words in keywords.items()
        ]
        return F.when(
            F.size(matched_keywords) > 0, F.array_max(F.array(*topic_scores))["topic"]
        )

    all_keywords = sorted({word for words in keywords.values() for word in words})
    matched_keywords = F.array_intersect(text_words, F.lit(all_keywords))
    # Bind the expensive intersection to a lambda argument so Spark evaluates it only once.
    return F.coalesce(
        F.transform(F.array(matched_keywords), select_best_topic)[0],
        F.lit(GENERAL_TOPIC),
    )


def _rake(cells: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each cell's sampling ``probability``: its fitted ``weight``, capped at 1."""
    num_cells, total_tokens = cells.agg(F.count("*"), total("tokens")).first()
    num_partitions = max(1, math.ceil(num_cells / CELLS_PER_TASK))
    cells = cells.select("*", "cell.*").coalesce(num_partitions)
    skewed_dimensions = [
        name
        for name in DIMENSIONS
        if num_partitions > 1 and _has_skewed_value(cells, name)
    ]
    cells = checkpoint(_with_targets(cells, config, config.token_share * total_tokens))
    probability = F.least("weight", F.lit(1.0))
    expected_tokens = F.sum(F.col("tokens") * probability)

    def with_marginal_totals(cells: DataFrame, dimension: str) -> DataFrame:
        """Add expected tokens per value as ``reached``, using partial aggregation if skewed."""
        if dimension not in skewed_dimensions:
            return cells.withColumn(
                "reached", expected_tokens.over(Window.partitionBy(dimension))
            )
        cells = checkpoint(cells.drop("reached"))
        marginals = cells.groupBy(dimension).agg(expected_tokens.alias("reached"))
        # A checkpoint would preserve the size estimate, and each subsequent join would square it.
        marginals = write_table(
            marginals, new_scratch_folder(cells.sparkSession, "raking"), dimension
        )
        return lookup(cells, marginals, [dimension])

    for _ in range(0, config.max_sweeps, _SWEEPS_PER_CHECK):
        cells = cells.coalesce(num_partitions)
        for dimension in DIMENSIONS * _SWEEPS_PER_CHECK:
            factor = F.coalesce(
                F.try_divide(f"{dimension}_target", "reached"), F.lit(1.0)
            )
            cells = with_marginal_totals(cells, dimension).withColumn(
                "weight", F.col("weight") * factor
            )
        cells = checkpoint(cells)
        residuals = cells.coalesce(num_partitions).withColumn("miss", F.lit(0.0))
        for dimension in DIMENSIONS:
            relative_error = F.abs(F.try_divide("reached", f"{dimension}_target") - 1)
            residuals = with_marginal_totals(residuals, dimension).withColumn(
                "miss", F.greatest("miss", relative_error)
            )
        if residuals.filter(F.col("miss") > config.tolerance).isEmpty():
            break
    return cells.select("cell", probability.alias("probability"))


def _has_skewed_value(cells: DataFrame, dimension: str) -> bool:
    return (
        not cells.groupBy(dimension)
        .count()
        .filter(F.col("count") > CELLS_PER_TASK)
        .isEmpty()
    )


def _with_targets(cells: DataFrame, config: MixtureConfig, budget: float) -> DataFrame:
    """Add each cell's marginal token targets and initial raking weight."""
    weights = {name: getattr(config, name).weights for name in DIMENSIONS}
    is_excluded = any_of(
        ~F.col(name).isin(
            [value for value, weight in dimension_weights.items() if weight > 0]
        )
        for name, dimension_weights in weights.items()
        if dimension_weights
    )
    capacities = cells.withColumn(
        "usable", F.when(is_excluded, 0.0).otherwise(F.col("tokens"))
    )
    for name in DIMENSIONS:
        cells = lookup(
            cells,
            _allocate_marginal_budget(capacities, name, getattr(config, name), budget),
            [name],
        )
    is_saturated = any_of(F.col(f"{name}_is_scarce") for name in DIMENSIONS)
    initial_weight = (
        F.when(is_excluded, 0.0)
        .when(is_saturated, math.inf)
        .otherwise(config.token_share)
    )
    return cells.withColumn("weight", initial_weight)


def _allocate_marginal_budget(
    cells: DataFrame, name: str, target: MixtureTarget, budget: float
) -> DataFrame:
    """Allocate the budget by weight, capping each value at its available tokens (water filling)."""
    marginals = checkpoint(cells.groupBy(name).agg(F.sum("usable").alias("stock")))
    if target.weights:
        weight_map = F.map_from_arrays(
            F.lit(list(target.weights)),
            F.lit([float(w) for w in target.weights.values()]),
        )
        weight = F.try_element_at(weight_map, F.col(name))
    else:
        weight = F.pow("stock", target.exponent)
    marginals = marginals.withColumn(
        "weight", F.when(F.col("stock") > 0, weight).otherwise(0.0)
    )
    allocation = _solve_water_filling_level(marginals, budget) * F.col("weight")
    return marginals.select(
        name,
        F.least("stock", allocation).alias(f"{name}_target"),
        ((allocation >= F.col("stock")) & (allocation > 0)).alias(f"{name}_is_scarce"),
    )


def _solve_water_filling_level(marginals: DataFrame, budget: float) -> float:
    """Return the tokens per unit ``weight`` that exhaust the budget or all available tokens.

    Each iteration caps saturated values at their available tokens (``stock``) and raises the level
    to redistribute the remaining budget (Michelot, 1986). This needs only aggregations, not a sort.
    """
    level, prev_num_saturated = 0.0, -1
    while True:
        is_saturated = F.col("stock") <= level * F.col("weight")
        num_saturated, saturated_tokens, unsaturated_weight = marginals.agg(
            F.count_if(is_saturated),
            total(F.when(is_saturated, F.col("stock"))),
            total(F.when(~is_saturated, F.col("weight"))),
        ).first()
        if num_saturated <= prev_num_saturated or not unsaturated_weight:
            return level
        level = max(level, (budget - saturated_tokens) / unsaturated_weight)
        prev_num_saturated = num_saturated
