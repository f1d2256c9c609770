"""A Markov model of log line transitions, for detecting anomalous containers.

A line's *state* is its log level and component. Consecutive timestamped lines in a file form a
transition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import filter_timestamped_lines
from tallyard.functions.lines import component, log_level
from tallyard.operators.joins import lookup
from tallyard.operators.line_order import BLOCK_KEY, LineOrder
from tallyard.operators.ranking import share_of_group
from tallyard.scratch import checkpoint
from tallyard.sinks.files import write_table

MODEL_NAME = "transition_probabilities.parquet"
_STATE_COLUMNS = ("log_level", "component")
_PREVIOUS_STATE_COLUMNS = ("previous_log_level", "previous_component")
_TRANSITION_COLUMNS = (*_PREVIOUS_STATE_COLUMNS, *_STATE_COLUMNS)


def count_transitions(lines: DataFrame) -> DataFrame:
    """Count transitions per file block and state pair. Duplicate lines are counted once."""
    states = filter_timestamped_lines(lines).select(
        "file_path",
        "line_no",
        log_level().alias("log_level"),
        component().alias("component"),
    )
    return (
        LineOrder(lines)
        .blocks_with_previous(states, _STATE_COLUMNS)
        .filter(F.col("previous_log_level").isNotNull())
        .groupBy(*BLOCK_KEY, *_TRANSITION_COLUMNS)
        .count()
        .select("file_path", *_TRANSITION_COLUMNS, "count")
    )


def train_and_score(lines: DataFrame, folder: str) -> DataFrame:
    """Estimate and save the transition probabilities, and score each file that has a transition.

    A transition's surprise is its negative log probability. A high ``mean_surprise`` indicates a
    file that is anomalous throughout, and a high ``max_surprise`` indicates a rare event.
    """
    counts = checkpoint(count_transitions(lines))
    model = (
        counts.groupBy(*_TRANSITION_COLUMNS)
        .agg(F.sum("count").alias("transitions"))
        .withColumn(
            "probability", share_of_group("transitions", _PREVIOUS_STATE_COLUMNS)
        )
    )
    surprise = F.log(1 / F.col("probability"))
    return (
        lookup(counts, write_table(model, folder, MODEL_NAME), _TRANSITION_COLUMNS)
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("num_transitions"),
            (F.sum(surprise * F.col("count")) / F.sum("count")).alias("mean_surprise"),
            F.max(surprise).alias("max_surprise"),
        )
    )
