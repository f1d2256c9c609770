"""Log level job: write level counts, sample entries and a text summary from one log scan."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analyses.levels import compute_level_distribution
from tallyard.analyses.reports import build_level_report
from tallyard.analyses.sampling import UniformSample
from tallyard.filesystem import join
from tallyard.functions.lines import log_level
from tallyard.scratch import checkpoint
from tallyard.session import run_concurrently
from tallyard.sinks.files import sort_into_single_partition, write_csv, write_text
from tallyard.sources.files import read_csv
from tallyard.sources.logs import read_logs

COUNTS_FILE = "level_counts.csv"
SAMPLE_FILE = "level_sample.csv"
SUMMARY_FILE = "level_summary.txt"


def run(
    spark: SparkSession,
    source: str,
    output_dir: str,
    sampler: UniformSample = UniformSample(),
) -> DataFrame:
    """Write the counts, sample and summary; return the saved counts with their percentages."""
    lines = read_logs(spark, source, numbered=False)
    if "line_no" not in lines.columns:
        # Real line numbers would require copying the text input. A generated ID distinguishes
        # duplicate lines but depends on partitioning, so use the line text as the sampling key.
        lines = lines.withColumn("line_no", F.monotonically_increasing_id())
        sampler = replace(sampler, identity="value")

    candidate_col = F.when(sampler.is_shortlisted(), F.struct(*lines.columns)).alias(
        "shortlisted"
    )
    partial_counts = checkpoint(
        lines.groupBy(log_level().alias("log_level"), candidate_col).count()
    )
    candidates = partial_counts.filter(F.col("shortlisted").isNotNull()).select(
        "shortlisted.*"
    )
    counts = partial_counts.groupBy("log_level").agg(F.sum("count").alias("count"))
    known_level_counts = counts.filter(F.col("log_level") != "")
    sorted_counts = sort_into_single_partition(
        known_level_counts, F.desc("count"), "log_level"
    )

    def write_sample() -> None:
        sample_df = sort_into_single_partition(
            sampler.draw(lines, candidates), "file_path", "log_entry"
        )
        write_csv(sample_df.select("log_entry", "log_level"), output_dir, SAMPLE_FILE)

    run_concurrently(
        spark,
        lambda: write_csv(sorted_counts, output_dir, COUNTS_FILE),
        lambda: write_text(build_level_report(counts), output_dir, SUMMARY_FILE),
        write_sample,
    )
    return compute_level_distribution(
        read_csv(spark, join(output_dir, COUNTS_FILE), "log_level string, count long")
    )
