"""Random sampling of lines that have a log level."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.lines import has_level, log_level
from tallyard.scratch import checkpoint

# Multiplied by the sample size to get the fraction of lines prefiltered as candidates.
SHORTLIST_SHARE = 5e-5


@dataclass(frozen=True)
class UniformSample:
    """A uniform random sample of ``size`` distinct lines that have a log level.

    Lines are ranked by a seeded hash of their path and ``identity`` column, and those with the
    lowest hashes are selected (bottom-k sampling). Duplicates share a hash, and a given seed
    produces the same sample regardless of row order or partitioning.
    """

    size: int = 10
    seed: int = 0
    identity: str = "line_no"

    def is_shortlisted(self) -> Column:
        """Return whether a line has a log level and a hash within the candidate threshold.

        In a large corpus, the whole sample is expected to come from these candidates.
        """
        candidate_fraction = min(1.0, self.size * SHORTLIST_SHARE)
        return (
            self._lot() <= min(int((candidate_fraction - 0.5) * 2**64), 2**63 - 1)
        ) & has_level()

    def draw(self, lines: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
        """Return the sampled lines as ``(file_path, line_no, log_entry, log_level)``.

        Only candidate lines are shuffled; pass ``candidates`` if they are already filtered. Too few
        candidates means few lines have a log level, so all of those lines are ranked as a fallback.
        """
        if candidates is None:
            candidates = lines.filter(self.is_shortlisted())
        sampled = checkpoint(self._lowest(candidates))
        if sampled.count() < self.size:
            sampled = self._lowest(lines.filter(has_level()))
        return _to_log_entries(sampled)

    def _lot(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "file_path", self.identity)

    def _lowest(self, lines: DataFrame) -> DataFrame:
        return (
            lines.distinct()
            .orderBy(self._lot(), "file_path", "line_no")
            .limit(self.size)
        )


def sample_fraction(
    lines: DataFrame, fraction: float = 0.001, seed: int = 0
) -> DataFrame:
    """Take a Bernoulli sample of rows with a log level, keeping each with probability ``fraction``.

    No shuffle is needed. Duplicate lines are sampled independently. The same seed on the same files
    produces the same rows.
    """
    return filter_lines_with_level(lines.sample(fraction=float(fraction), seed=seed))


def filter_lines_with_level(lines: DataFrame) -> DataFrame:
    """Return the rows with a log level as ``(file_path, line_no, log_entry, log_level)``."""
    return _to_log_entries(lines.filter(has_level()))


def _to_log_entries(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_path",
        "line_no",
        F.col("value").alias("log_entry"),
        log_level().alias("log_level"),
    )
