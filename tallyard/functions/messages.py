"""Templates for parsing the Spark and YARN log messages used by the analyses.

A template can match anywhere in a line; fields are extracted from the leftmost match. If a Spark
or YARN release changes a message's wording, update its template here.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column
from tallyard.functions.numbers import SIZE_UNITS, size_in_bytes
from tallyard.functions.paths import CONTAINER_PATTERN


class FieldType(NamedTuple):
    """A field's regex pattern and value converter. Empty strings are converted to null."""

    pattern: str
    convert: Callable[[Column], Column]


def _parse_number(text: Column) -> Column:
    return text.try_cast("long")


def _parse_text(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _parse_numbers(text: Column) -> Column:
    return F.regexp_extract_all(_parse_text(text), F.lit(r"\d+"), 0).cast("array<long>")


COUNT = FieldType(r"\d{1,9}+", _parse_number)
SIGNED = FieldType(r"-?\d{1,9}+", _parse_number)
BYTE_COUNT = FieldType(r"\d{1,15}+", _parse_number)
SIZE = FieldType(rf"\d++(?:\.\d++)? (?:{'|'.join(SIZE_UNITS)})", size_in_bytes)
CAPITALS = FieldType(r"[A-Z_]++", _parse_text)
TOKEN = FieldType(r"[^ ]+", _parse_text)

# Fields not listed here default to COUNT.
FIELD_TYPES = {
    "offset": BYTE_COUNT,
    "length": BYTE_COUNT,
    "status": SIGNED,
    "total": SIGNED,
    "boot": SIGNED,
    "init": SIGNED,
    "finish": SIGNED,
    "size": SIZE,
    "free": SIZE,
    "outcome": CAPITALS,
    "locality": CAPITALS,
    "input_path": TOKEN,
    "name": TOKEN,
    "form": TOKEN,
    "host": FieldType(r"[A-Za-z0-9.-]++", _parse_text),
    "container_id": FieldType(CONTAINER_PATTERN, _parse_text),
    "found": FieldType("(?:locally|remotely)", _parse_text),
    "throwable": FieldType("(?:Error|Exception)", _parse_text),
    "parents": FieldType(r"\[(?:\d{1,9}+(?:, \d{1,9}+)*+)?\]", _parse_numbers),
}


def field_type(name: str) -> FieldType:
    """Return the type of the named field. Field types are shared across all messages."""
    return FIELD_TYPES.get(name, COUNT)


class Message:
    """A log message type, defined by a template with ``{field}`` placeholders."""

    def __init__(self, name: str, template: str):
        parts = re.split(r"\{(\w+)\}", template)
        self.name = name
        self.fields = parts[1::2]
        self._wording = parts[0::2]

    def may_occur(self, line: ColumnOrName = "value") -> Column:
        """Return a cheap substring prefilter with no false negatives."""
        return as_column(line).contains(max(self._wording, key=len))

    def occurs(self, line: ColumnOrName = "value") -> Column:
        """Return whether the line matches this message's template."""
        return self.may_occur(line) & as_column(line).rlike(
            self._capturing(self.fields[0])
        )

    def field_text(self, name: str, line: ColumnOrName = "value") -> Column:
        """Extract a field's raw text; null or empty if the line does not match."""
        return F.when(
            self.may_occur(line), F.regexp_extract(line, self._capturing(name), 1)
        )

    def field(self, name: str, line: ColumnOrName = "value") -> Column:
        """Extract a field's typed value; null if the line does not match."""
        return field_type(name).convert(self.field_text(name, line))

    def _capturing(self, name: str) -> str:
        """Build the regex for the full message, with a capture group around the named field."""
        patterns = [field_type(field).pattern for field in self.fields]
        patterns[self.fields.index(name)] = f"({field_type(name).pattern})"
        *prefixes, suffix = map(re.escape, self._wording)
        if not suffix and field_type(self.fields[-1]).convert is _parse_number:
            suffix = r"(?!\d)"
        return (
            "".join(prefix + pattern for prefix, pattern in zip(prefixes, patterns))
            + suffix
        )


_TASK = "task {task_index}.{task_try} in stage {stage}.{stage_try}"

# Application master messages.
REQUEST = Message(
    "request",
    "Will request {executors} executor containers,"
    " each with {cores} cores and {memory_mb} MB memory",
)
CONTAINER_REQUEST = Message(
    "container_ask",
    "Container request (host: {host}, capability: <memory:{memory_mb}, vCores:{cores}>)",
)
LAUNCH = Message("launch", "Launching container {container_id} for on host {host}")
EXIT = Message(
    "exit",
    "Completed container {container_id} on host: {host} (state: COMPLETE, exit status: {status})",
)
FINAL_STATUS = Message("final_status", "Final app status: {outcome},")
STAGE_SUBMIT = Message(
    "stage_submit", "Submitting stage {stage} with parents {parents}"
)
PLACEMENT = Message(
    "placement", "Starting " + _TASK + " (TID {tid}, {host}, {locality},"
)

# Executor messages.
TASK_START = Message("task_start", "Executor: Running " + _TASK + " (TID {tid})")
TASK_FINISH = Message("task_finish", "Executor: Finished " + _TASK + " (TID {tid})")
TASK_FAILURE = Message(
    "task_failure", "Executor: Exception in " + _TASK + " (TID {tid})"
)
SPLIT = Message("split", "Input split: {input_path}:{offset}+{length}")
TIMING = Message(
    "timing", "Times: total = {total}, boot = {boot}, init = {init}, finish = {finish}"
)
CAPACITY = Message("capacity", "MemoryStore started with capacity {size}")
BLOCK = Message(
    "block",
    "Block {name} stored as {form} in memory (estimated size {size}, free {free})",
)
CACHE_HIT = Message("cache_hit", "Found block rdd_{rdd}_{block} {found}")
CACHE_MISS = Message("cache_miss", "rdd_{rdd}_{block} not found, computing it")
BROADCAST_START = Message(
    "broadcast_start", "Started reading broadcast variable {variable}"
)
BROADCAST_READ = Message(
    "broadcast_read", "Reading broadcast variable {variable} took {ms} ms"
)
SHUFFLE_BLOCKS = Message(
    "shuffle_blocks", "Getting {filled} non-empty blocks out of {blocks} blocks"
)
SHUFFLE_FETCH = Message("shuffle_fetch", "Started {fetches} remote fetches in {ms} ms")
SPILL = Message("spill", "spilling in-memory map of {size} to disk")
OUT_OF_MEMORY = Message("out_of_memory", "OutOfMemory{throwable}")
