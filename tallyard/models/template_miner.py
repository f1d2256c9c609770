"""Mine message templates from log lines by masking variable words.

Lines are first normalised to *shapes* by stripping the timestamp and masking numbers. Mining runs
on distinct shapes, so a message that makes up a third of the log has the same weight as any other.

A message's fixed words occur in all of its shapes, while each value of a variable occurs in only
some. A shape's words are therefore ordered by descending frequency, as in the frequent-word tree of
Zhang et al., "Syslog processing for switch failure diagnosis and prediction in datacenter
networks", 2017. Where many shapes share a prefix and then branch, the remaining words are variables
and become ``<*>``. Tree paths are represented as hashes, which avoids pairwise shape comparisons.

A very frequent value can be mistaken for a fixed word and produce its own template. A second pass
over the draft templates, where that value is rare, merges these back into the general template.

Units and lists have too few variants to branch, so number lists are collapsed to one item, and a
final pass merges templates that differ only in words that contain a number, follow a number or have
no letters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.lines import TIMESTAMP_PATTERN, after_timestamp, mask_numbers
from tallyard.operators.joins import lookup
from tallyard.operators.line_order import LineOrder
from tallyard.scratch import checkpoint
from tallyard.sinks.files import write_table

MODEL_NAME = "templates.parquet"
WILDCARD = "<*>"

_NUMBER_LIST = "#(?:[,;] ?#)++"


@dataclass(frozen=True)
class TemplateMiner:
    """Log template miner based on a frequent-word tree.

    A word is a variable if it takes at least ``min_variants`` values among shapes that share a tree
    prefix. At least ``min_fixed_share`` of a template's words stay fixed, which prevents different
    messages of the same length from being merged.
    """

    min_variants: int = 4
    min_fixed_share: float = 0.5

    def tag(self, lines: DataFrame, folder: str) -> DataFrame:
        """Learn and save the templates; return deduplicated lines with their template and its id.

        The only text shuffled is the distinct shapes; each line carries just its shape's digest.
        """
        value = F.col("value")
        shape = mask_numbers(
            F.when(value.rlike(TIMESTAMP_PATTERN), after_timestamp()).otherwise(value)
        )
        line_shapes = lines.withColumn("shape", shape)
        templates = write_table(
            self.learn(line_shapes.select("shape")), folder, MODEL_NAME
        )
        digest = F.unhex(F.md5("shape")).alias("digest")
        unique_lines = LineOrder(lines).each_once(
            line_shapes.select("file_path", "line_no", digest)
        )
        templates_by_digest = templates.select(digest, "template_id", "template")
        return lookup(unique_lines, templates_by_digest, ["digest"]).drop("digest")

    def learn(self, shapes: DataFrame) -> DataFrame:
        """Return one row per distinct ``shape``, with its ``template_id`` and ``template``."""
        collapsed_shape = F.regexp_replace("shape", _NUMBER_LIST, "#")
        templates = shapes.distinct().withColumn("template", collapsed_shape)
        for step in (self._generalize, self._generalize, self._merge_variants):
            drafts = checkpoint(templates.toDF("shape", "draft"))
            generalized = step(drafts.select("draft")).toDF("draft", "template")
            templates = lookup(drafts, generalized, ["draft"]).drop("draft")
        return templates.select(
            "shape", F.xxhash64("template").alias("template_id"), "template"
        )

    def _merge_variants(self, texts: DataFrame) -> DataFrame:
        """Group distinct texts by their fixed words and mask positions that vary within a group."""

        def keep_fixed_word(word: Column, position: Column) -> Column:
            is_unit = F.coalesce(
                F.get("words", position - 1).rlike(r"^#(\.#)?$"), F.lit(False)
            )
            return F.when(word.rlike(r"\p{L}") & ~word.contains("#") & ~is_unit, word)

        fixed_words = F.transform("words", keep_fixed_word)
        has_enough_fixed = (
            F.size(F.array_compact(fixed_words))
            >= F.size("words") * self.min_fixed_share
        )
        group_key = F.when(
            has_enough_fixed, F.array_join(fixed_words, " ", "\n")
        ).otherwise(F.col("text"))
        texts = texts.toDF("text").distinct().withColumn("words", F.split("text", " "))
        texts = checkpoint(texts.withColumn("family", F.md5(group_key)))
        merged_word = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(
            WILDCARD
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))[
            "word"
        ]
        merged = (
            texts.select("family", F.posexplode("words").alias("position", "word"))
            .groupBy("family", "position")
            .agg(merged_word.alias("word"))
            .groupBy("family")
            .agg(F.array_join(ordered_words, " ").alias("merged"))
        )
        return lookup(texts, merged, ["family"]).select("text", "merged")

    def _generalize(self, texts: DataFrame) -> DataFrame:
        """Map each distinct text to a template with variables masked and whitespace collapsed."""
        derived_columns = {
            "text_id": F.md5("text"),
            "words": F.regexp_extract_all("text", F.lit(r"\S+"), 0),
        }
        texts = checkpoint(texts.toDF("text").distinct().withColumns(derived_columns))
        steps = checkpoint(self._path_steps(texts))
        is_fork = (F.count_distinct("word") >= self.min_variants) | F.bool_or(
            F.isnull("word")
        )
        forks = (
            steps.filter(F.col("depth") >= F.col("length") * self.min_fixed_share)
            .groupBy("path", "position")
            .agg(is_fork.alias("is_fork"))
            .filter("is_fork")
        )
        fork_depths = (
            lookup(steps, forks, ["path", "position"], "left")
            .groupBy("text_id")
            .agg(
                F.min(F.when(F.col("is_fork"), F.col("depth"))).alias("first_fork"),
                F.sort_array(F.collect_list(F.struct("position", "depth"))).alias(
                    "steps"
                ),
            )
        )

        def mask_variable(word: Column, step: Column) -> Column:
            return F.when(step["depth"] >= F.col("first_fork"), WILDCARD).otherwise(
                word
            )

        template = F.concat_ws(" ", F.zip_with("words", "steps", mask_variable))
        return texts.join(fork_depths, "text_id", "left").select("text", template)

    def _path_steps(self, texts: DataFrame) -> DataFrame:
        """Return each word with its ``path`` and ``depth`` in the frequent-word tree.

        ``path`` hashes the more frequent words of the same text, and ``depth`` counts them.
        ``word`` hashes the word, its position and the text length, and is null if already masked.
        """
        positional_hash = F.xxhash64("length", "position", "word")
        words = (
            texts.withColumn("length", F.size("words"))
            .select(
                "text_id", "length", F.posexplode("words").alias("position", "word")
            )
            .withColumn("word", F.when(F.col("word") != WILDCARD, positional_hash))
        )
        shared_word_counts = words.groupBy("word").count().filter(F.col("count") > 1)
        prefix_window = (
            Window.partitionBy("text_id")
            .orderBy(F.desc_nulls_last("count"), F.isnull("word"), "position")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            lookup(words, shared_word_counts, ["word"], "left")
            .withColumn("path", F.bit_xor("word").over(prefix_window))
            .withColumn("depth", F.count("word").over(prefix_window))
        )
