"""Format conversations for training from a declarative chat template, using only Spark SQL.

The template's ``next_roles`` defines a finite-state machine whose state is the previous role.
Turns are sorted within blocks, and only the state and a turn count carry over between blocks, so
arbitrarily long conversations are distributed across tasks.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import any_of
from tallyard.llm.rows import text_or_empty
from tallyard.operators.joins import lookup

BLOCK_TURNS = 4_096


class RoleFormat(NamedTuple):
    """A role's opening and closing markers, with loss flags for its text and closing marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the conversation format and the valid role transitions.

    A role missing from ``roles`` uses the three ``other_marks`` to delimit its name and text.
    Within text, the escape character and all markers are replaced with ``<escape><number>;``.
    """

    begin: str
    roles: Mapping[str, RoleFormat]
    other_marks: tuple[str, str, str]
    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    last_roles: tuple[str, ...]
    escape: str = "&"

    def __post_init__(self) -> None:
        markers = self.marks
        openings = [role.opening for role in self.roles.values()] + [
            self.other_marks[0]
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("Every role needs an opening mark of its own.")
        if len(self.escape) != 1 or self.escape in "0123456789;" + "".join(markers):
            raise ValueError(
                "The escape must be one character that no mark or escape code has."
            )
        if any(marker[:1] in "0123456789;" for marker in markers):
            raise ValueError(
                "A mark cannot be empty or start like the rest of an escape code."
            )
        if any(_markers_overlap(left, right) for left in markers for right in markers):
            raise ValueError("Marks that overlap cannot be read back.")

    @property
    def marks(self) -> list[str]:
        """All distinct markers used by the template."""
        markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        return list(
            dict.fromkeys([*filter(None, [self.begin]), *markers, *self.other_marks])
        )

    def escaped(self, text: Column) -> Column:
        """Replace markers and the escape character in ``text`` with escape sequences."""
        for literal, escape_seq in self._codes():
            text = F.replace(text, F.lit(literal), F.lit(escape_seq))
        return text

    def unescaped(self, text: Column) -> Column:
        """Restore the original text. Inverse of :meth:`escaped`."""
        for literal, escape_seq in reversed(self._codes()):
            text = F.replace(text, F.lit(escape_seq), F.lit(literal))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (raw, f"{self.escape}{i};")
            for i, raw in enumerate([self.escape, *self.marks])
        ]


def _markers_overlap(left: str, right: str) -> bool:
    is_substring = left != right and right in left
    return is_substring or any(right.startswith(left[i:]) for i in range(1, len(left)))


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": RoleFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    other_marks=("[ROLE]", "[TURN]", "[/TURN]"),
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
)


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Build each turn's ``segments`` from ``conv_id``, ``turn``, ``role`` and ``text``.

    A segment is a struct of ``text`` and a ``loss`` flag. ``position`` is the zero-based turn
    index, ``in_order`` flags a valid role transition, and ``may_end`` flags an accepting state.
    No turns are dropped. Null texts and roles are treated as empty, null turn numbers sort first,
    and null IDs form a single conversation. Rows with the same turn number, including duplicates,
    are ordered by role and then text. Other columns are ignored.
    """
    block = F.struct(
        "conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("number")
    ).alias("block")
    role = F.coalesce("role", F.lit("")).alias("role")
    keyed_df = turns_df.select(block, "turn", role, text_or_empty().alias("text"))

    conv_window = Window.partitionBy("block.conv_id").orderBy("block.number")
    block_state_df = (
        keyed_df.groupBy("block")
        .agg(
            F.max(F.struct("turn", "role"))["role"].alias("exit"),
            F.count("*").alias("turns"),
        )
        .select(
            "block",
            F.lag("exit").over(conv_window).alias("entry"),
            (F.sum("turns").over(conv_window) - F.col("turns")).alias("earlier"),
        )
        .filter(F.col("earlier") > 0)
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    position = F.coalesce("earlier", F.lit(0)) + F.row_number().over(block_window) - 1
    state = F.coalesce(F.lag("role").over(block_window), "entry")
    return (
        lookup(keyed_df, block_state_df, ["block"], "left", few_match=True)
        .withColumns({"position": position, "state": state})
        .select(
            "block.conv_id",
            "position",
            "turn",
            "role",
            _is_valid_transition(template, F.col("state"), F.col("role")).alias(
                "in_order"
            ),
            F.col("role").isin(*template.last_roles).alias("may_end"),
            _build_segments(template).alias("segments"),
        )
    )


def assemble_conversations(formatted_df: DataFrame) -> DataFrame:
    """Aggregate :func:`format_turns` output by conversation. Each must fit in a single value.

    Returns the ``segments``, their concatenated ``text``, ``first_fault`` (the position of the
    first invalid transition, if any) and ``valid`` (all transitions and the final role are valid).
    """
    segments = F.flatten(
        F.array_sort(F.collect_list(F.struct("position", "segments")))["segments"]
    )
    return (
        formatted_df.groupBy("conv_id")
        .agg(
            segments.alias("segments"),
            F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_fault"),
            (F.bool_and("in_order") & F.max_by("may_end", "position")).alias("valid"),
        )
        .withColumn("text", F.array_join("segments.text", ""))
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array of ``role`` and unescaped ``text`` structs."""
    fallback_opening, separator, fallback_closing = template.other_marks
    closings = [role.closing for role in template.roles.values()] + [fallback_closing]

    def parse(turn: Column) -> Column:
        def strip_prefix(opening: str) -> Column:
            return F.substr(turn, F.lit(len(opening) + 1))

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), template.unescaped(text).alias("text"))

        parts = F.split(strip_prefix(fallback_opening), re.escape(separator))
        cases = [
            F.when(
                turn.startswith(fmt.opening),
                build_turn(F.lit(name), strip_prefix(fmt.opening)),
            )
            for name, fmt in template.roles.items()
        ]
        return F.coalesce(
            *cases, build_turn(template.unescaped(F.get(parts, 0)), F.get(parts, 1))
        )

    body = F.substr(text, F.lit(len(template.begin) + 1))
    return F.transform(
        F.array_remove(F.split(body, "|".join(map(re.escape, closings))), ""), parse
    )


def extract_trainable_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Concatenate the segments with ``loss`` set, in order, and unescape the result."""
    trainable_texts = F.filter(segments, lambda segment: segment["loss"])["text"]
    return template.unescaped(F.array_join(trainable_texts, ""))


def _is_valid_transition(template: ChatTemplate, state: Column, role: Column) -> Column:
    """Check whether ``role`` may follow ``state``, which is null before the first turn."""
    rules = (
        (state == prev) & role.isin(*allowed)
        for prev, allowed in template.next_roles.items()
    )
    return F.when(state.isNull(), role.isin(*template.first_roles)).otherwise(
        any_of(rules)
    )


def _build_segments(template: ChatTemplate) -> Column:
    begin = F.when(F.col("position") == 0, template.begin).otherwise("")

    def render(opening: Column, fmt: RoleFormat) -> Column:
        parts = (
            (F.concat(begin, opening), False),
            (template.escaped(F.col("text")), fmt.loss),
            (F.lit(fmt.closing), fmt.closing_loss),
        )
        return F.array(
            *(F.struct(t.alias("text"), F.lit(loss).alias("loss")) for t, loss in parts)
        )

    opening, separator, closing = template.other_marks
    fallback_header = F.concat(
        F.lit(opening), template.escaped(F.col("role")), F.lit(separator)
    )
    cases = [
        F.when(F.col("role") == name, render(F.lit(fmt.opening), fmt))
        for name, fmt in template.roles.items()
    ]
    return F.coalesce(*cases, render(fallback_header, RoleFormat(opening, closing)))
