"""Deduplicate and parse log lines from an at-least-once source, storing each exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analyses.parsing import with_application_id
from tallyard.filesystem import join
from tallyard.functions.line_sets import line_bit, line_bitmap, line_word_index
from tallyard.functions.lines import log_level, log_timestamp
from tallyard.functions.numbers import zero_if_null
from tallyard.operators.joins import lookup
from tallyard.operators.line_order import LineOrder
from tallyard.sinks.seen_lines import WORD_KEY, SeenLines
from tallyard.streaming.live_table import StreamingTable


class ParsedLines(StreamingTable):
    """Deduplicated log lines with their application ID, timestamp and log level.

    ``dropDuplicates`` without a watermark would keep a state entry for every line ever seen.
    Duplicates are detected with :class:`SeenLines` instead, and stored lines are never reread.
    """

    schema = (
        "file_path string, line_no long, application_id string,"
        " timestamp timestamp, log_level string, value string"
    )
    compacted = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = SeenLines(spark, join(folder, "seen_lines"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bitmaps = batch.groupBy("file_path", line_word_index()).agg(
            line_bitmap().alias("mask")
        )
        seen_bitmaps = self._seen.record(batch_id, bitmaps).filter(F.col("seen") != 0)
        new_lines = (
            lookup(batch.select("*", line_word_index()), seen_bitmaps, WORD_KEY, "left")
            .filter(zero_if_null("seen").bitwiseAND(line_bit()) == 0)
            .select(*batch.columns)
        )
        lines = with_application_id(LineOrder(batch).each_once(new_lines))
        parsed_columns = {"timestamp": log_timestamp(), "log_level": log_level()}
        self.table.commit(batch_id, lines.withColumns(parsed_columns))
