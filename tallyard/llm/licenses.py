"""Detect license notices with MinHash LSH over overlapping windows, using only Spark SQL.

Templates are grouped by length, and each group has a stride. Texts are split into windows two
strides long, so every notice fits entirely within one window. A window's MinHash bands retrieve
candidate templates, which are verified by exact containment: the fraction of the template's
shingles present in the window.

Shingles that occur in no template are dropped from windows. This preserves containment, can only
increase a window's similarity to each template, and avoids hashing and shuffling unrelated text.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import prevent_filter_pushdown
from tallyard.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyard.llm.rows import row_key, text_or_empty
from tallyard.operators.joins import lookup

# Limit the size of the template index because it is broadcast.
MAX_TEMPLATE_WORDS = 200_000


@dataclass(frozen=True)
class MatchConfig:
    """Shingling, containment and LSH settings for template matching.

    A template matches if a window contains at least the ``containment`` fraction of its
    ``shingle_words``-word shingles. A shorter template is a single shingle. The number of bands,
    each with ``band_rows`` rows, keeps the worst-case false negative rate within
    ``miss_probability``.
    """

    shingle_words: int = 5
    containment: float = 0.8
    band_rows: int = 1
    miss_probability: float = 1e-4

    def stride(self, num_shingles: int) -> int:
        """A power of two that leaves a notice of so many shingles room for inserted words."""
        return 2 ** math.ceil(math.log2(num_shingles / self.containment))

    def bands(self, template_shingles: int, window_shingles: int) -> int:
        """Return the band count for the worst case: a full window at the containment threshold."""
        overlap = math.ceil(self.containment * template_shingles)
        similarity = overlap / (window_shingles + template_shingles - overlap)
        band_miss_probability = max(
            1 - similarity**self.band_rows, self.miss_probability
        )
        return math.ceil(math.log(self.miss_probability, band_miss_probability))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, and ``matches`` with containment scores.

    Words are lowercased alphanumeric runs, so formatting and comment markers are ignored. Only
    the best-matching licenses in each family are reported, including ties. Null and empty texts
    have no matches. Rows with null ids and duplicate rows are preserved, and other columns are
    ignored.
    """
    template_index = _TemplateIndex(templates, matching)
    templates_df = template_index.table(docs.sparkSession)
    templates_df = templates_df.withColumn(
        "band", template_index.band_keys("wanted")
    ).drop("stride")
    windows = _build_candidate_windows(docs, template_index).withColumn(
        "band", template_index.band_keys("shingles")
    )
    containment = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")

    def is_best_in_family(match: Column) -> Column:
        def is_better_match(other: Column) -> Column:
            is_same_family = other["family"] == match["family"]
            return is_same_family & (other["containment"] > match["containment"])

        return ~F.exists("found", is_better_match)

    best_matches = F.transform(
        F.filter("found", is_best_in_family), lambda match: match.dropFields("family")
    )
    verified = (
        windows.join(F.broadcast(templates_df), "band")
        .withColumn("containment", containment)
        .filter(F.col("containment") >= matching.containment)
        .groupBy("key")
        .agg(F.collect_set(F.struct("license", "family", "containment")).alias("found"))
        .select("key", F.array_sort(best_matches).alias("matches"))
    )
    matches = F.coalesce("matches", F.array())
    return lookup(
        docs.select(row_key()), verified, ["key"], "left", few_match=True
    ).select(
        "key.doc_id", matches["license"].alias("licenses"), matches.alias("matches")
    )


class _TemplateIndex:
    """Shingled templates with the window strides and LSH band count needed to match them."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], matching: MatchConfig
    ) -> None:
        tokenized = [
            re.findall(r"[^\W_]+", template.text.lower()) for template in templates
        ]
        if (
            not tokenized
            or not all(tokenized)
            or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Every template needs words, and all at most {MAX_TEMPLATE_WORDS:,}."
            )
        width = matching.shingle_words
        self._templates = templates
        self._matching = matching
        self._shingles = [
            [
                words[start : start + width]
                for start in range(max(1, len(words) - width + 1))
            ]
            for words in tokenized
        ]
        self.widths = sorted({len(shingles[0]) for shingles in self._shingles})
        self._strides = [matching.stride(len(shingles)) for shingles in self._shingles]
        # At each position, a window has at most one shingle for each width its templates use.
        window_capacity = Counter()
        for stride, _ in set(
            zip(self._strides, (len(shingles[0]) for shingles in self._shingles))
        ):
            window_capacity[stride] += 2 * stride
        self._bands = max(
            matching.bands(len(set(map(tuple, shingles))), window_capacity[stride])
            for shingles, stride in zip(self._shingles, self._strides)
        )

    def words_at(self, position: int) -> list[str]:
        """Return the distinct words that occur at ``position`` in any template shingle."""
        return sorted(
            {shingle[position] for shingles in self._shingles for shingle in shingles}
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per template with its ``stride`` and distinct shingles (``wanted``)."""
        rows = [
            F.struct(
                F.lit(template.license).alias("license"),
                F.lit(template.family).alias("family"),
                F.lit(stride).alias("stride"),
                F.array_distinct(
                    F.split(F.lit(",".join(map(" ".join, shingles))), ",")
                ).alias("wanted"),
            )
            for template, shingles, stride in zip(
                self._templates, self._shingles, self._strides
            )
        ]
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))

    def band_keys(self, shingles_col: str) -> Column:
        """Explode a shingle column into one join key per MinHash band, namespaced by stride."""

        def band_key(band: Column) -> Column:
            def min_hash(row: int) -> Column:
                return F.array_min(
                    F.transform(shingles_col, lambda s: F.xxhash64(band, F.lit(row), s))
                )

            return F.xxhash64(
                "stride", band, *map(min_hash, range(self._matching.band_rows))
            )

        return F.explode(
            F.transform(F.sequence(F.lit(1), F.lit(self._bands)), band_key)
        )


def _build_candidate_windows(
    docs: DataFrame, template_index: _TemplateIndex
) -> DataFrame:
    """Return ``(key, stride, window, shingles)`` for windows that contain a template shingle."""
    words = F.col("words")
    min_width = template_index.widths[0]

    def is_candidate_start(position: Column) -> Column:
        condition = F.lit(True)
        for offset in range(min_width):
            condition &= F.get(words, position + offset).isin(
                template_index.words_at(offset)
            )
        return condition

    def shingles_at(position: Column) -> Column:
        texts = [
            F.array_join(F.slice(words, position + 1, n), " ")
            for n in template_index.widths
        ]
        return F.struct(position.alias("position"), F.array(*texts).alias("texts"))

    tokenized = F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+")
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), is_candidate_start)
    spark = docs.sparkSession
    template_shingles = template_index.table(spark).select(
        "stride", F.explode("wanted").alias("shingle")
    )
    window = F.floor(F.col("position") / F.col("stride"))
    # Windows are small but expensive to hash, so set the partition count to prevent AQE coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.select(row_key(), prevent_filter_pushdown(tokenized).alias("words"))
        .select("key", F.inline(F.transform(starts, shingles_at)))
        .select("key", "position", F.explode("texts").alias("shingle"))
        .join(F.broadcast(template_shingles.distinct()), "shingle")
        .select(
            "key",
            "stride",
            "shingle",
            F.explode(F.array(window - 1, window)).alias("window"),
        )
        .repartition(num_partitions, "key", "stride", "window")
        .groupBy("key", "stride", "window")
        .agg(F.collect_set("shingle").alias("shingles"))
    )
