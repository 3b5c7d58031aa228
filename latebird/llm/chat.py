"""Chat formatting from a declarative template, using only DataFrame operations.

The template defines a finite-state machine whose state is the previous turn's role. Each turn advances the state,
is validated against the allowed transitions, and emits three segments: the opening delimiter, the escaped text and
the closing delimiter, each with a loss mask flag that says whether to train on it.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_BLOCK = 1024

_ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A role's turn delimiters, loss mask settings and allowed transitions."""

    opening: str
    closing: str
    may_precede: tuple[str, ...] = ()
    may_start: bool = False
    may_end: bool = False
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class Template:
    """Chat template that defines how conversations are serialized.

    Every delimiter starts with one of the ``controls``. Text is escaped by doubling backslashes and inserting a
    backslash after the first character of each control string. The name of an unknown role is written between the
    first two of the three ``unknown`` delimiters.
    """

    roles: Mapping[str, Role]
    controls: tuple[str, ...]
    unknown: tuple[str, str, str]

    def __post_init__(self):
        openings = [role.opening for role in self.roles.values()] + [self.unknown[0]]
        delimiters = [
            *openings,
            *(role.closing for role in self.roles.values()),
            *self.unknown,
        ]
        if not all(delimiter.startswith(self.controls) for delimiter in delimiters):
            raise ValueError("Every mark must begin with a control string")
        if any(
            opening.startswith(other) for opening, other in permutations(openings, 2)
        ):
            raise ValueError("No opening mark may begin with another")
        suffixes = [
            control[start:]
            for control in self.controls
            for start in range(1, len(control))
        ]
        has_overlap = any(
            suffix.startswith(other) or other.startswith(suffix)
            for suffix in suffixes
            for other in self.controls
        )
        if has_overlap or any(
            len(control) < 2 or _ESCAPE in control for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash, and must not overlap"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings so that no control string remains in the text."""
        text = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + _ESCAPE + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs, one per turn."""
        begin, separator, _ = map(re.escape, self.unknown)
        opening_pattern = "|".join(
            re.escape(role.opening) for role in self.roles.values()
        )
        turn_pattern = f"(?s)(?:({opening_pattern})|{begin}(.*?){separator})(.*?)(?:{'|'.join(map(re.escape, self.controls))})"
        role_by_opening = _literal_map(
            {role.opening: F.lit(name) for name, role in self.roles.items()}
        )
        groups = (
            F.regexp_extract_all(formatted, F.lit(turn_pattern), n).alias(f"group{n}")
            for n in (1, 2, 3)
        )
        return F.transform(
            F.arrays_zip(*groups),
            lambda match: F.struct(
                F.coalesce(
                    F.try_element_at(role_by_opening, match["group1"]),
                    self.unescape(match["group2"]),
                ).alias("role"),
                self.unescape(match["group3"]).alias("text"),
            ),
        )


INSTRUCT = Template(
    roles={
        "system": Role("[SYS]", "[/SYS]", may_precede=("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", may_precede=("assistant",), may_start=True),
        "assistant": Role(
            "<s>", "</s>", may_precede=("user",), may_end=True, learn_text=True
        ),
    },
    controls=(
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "<s>",
        "</s>",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
    unknown=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def _literal_map(entries: Mapping[str, Column]) -> Column:
    return F.create_map(
        *chain.from_iterable((F.lit(key), value) for key, value in entries.items())
    )


def _with_previous_role(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Add ``state``: the previous turn's role, or null. The conversation-wide window reads only one row per block."""
    blocked_df = turns.withColumn(
        "block",
        F.expr(f"struct(order.no_number, order.number DIV {turns_per_block} AS n)"),
    )
    last_roles = blocked_df.groupBy("conversation", "block").agg(
        F.max("order")["role"].alias("role")
    )
    prev_block_role = F.lag("role").over(
        Window.partitionBy("conversation").orderBy("block")
    )
    prev_role_in_block = F.lag("order.role").over(
        Window.partitionBy("conversation", "block").orderBy("order", "text")
    )
    joined_df = blocked_df.join(
        last_roles.withColumn("role", prev_block_role), ["conversation", "block"]
    )
    return joined_df.withColumn("state", F.coalesce(prev_role_in_block, "role"))


def format_turns(
    turns: DataFrame,
    template: Template = INSTRUCT,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Format each ``(conv_id, turn, role, text)`` row as ``conv_id, turn, role, in_order, segments``.

    ``segments`` is an array of ``(text, loss)`` structs. ``in_order`` is true if the template allows the transition
    from the previous role; out-of-order turns are still formatted. Turns are ordered by number, nulls last, then by
    role and escaped text, and duplicate rows count as separate turns. A null role or text is treated as empty, and
    rows with a null ``conv_id`` form one conversation. Conversations of any length are processed in blocks.
    """
    normalized_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.expr(
            "struct(turn IS NULL AS no_number, bigint(turn) AS number, coalesce(role, '') AS role)"
        ).alias("order"),
        template.escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    role = F.col("order.role")
    prev_role = F.col("state")

    def get_role_attr(role_name: Column, attribute: str, default: Column) -> Column:
        values = {
            key: getattr(entry, attribute) for key, entry in template.roles.items()
        }
        literals = {
            key: F.lit(list(value) if isinstance(value, tuple) else value)
            for key, value in values.items()
        }
        return F.coalesce(F.try_element_at(_literal_map(literals), role_name), default)

    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    false_lit, (begin, separator, end) = F.lit(False), map(F.lit, template.unknown)
    is_valid_transition = F.array_contains(
        get_role_attr(prev_role, "may_precede", F.array().cast("array<string>")), role
    )
    segments = F.array(
        make_segment(
            get_role_attr(
                role, "opening", F.concat(begin, template.escape(role), separator)
            ),
            false_lit,
        ),
        make_segment(F.col("text"), get_role_attr(role, "learn_text", false_lit)),
        make_segment(
            get_role_attr(role, "closing", end),
            get_role_attr(role, "learn_closing", false_lit),
        ),
    )
    return _with_previous_role(normalized_df, turns_per_block).select(
        "conversation.conv_id",
        F.col("order.number").alias("turn"),
        role,
        F.when(prev_role.isNull(), get_role_attr(role, "may_start", false_lit))
        .otherwise(is_valid_transition)
        .alias("in_order"),
        segments.alias("segments"),
    )


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Aggregate :func:`format_turns` to one row per conversation: ``conv_id, text, segments, in_order, is_finished``.

    ``text`` concatenates all segments. ``in_order`` is true if every turn is in order, and ``is_finished`` if the last
    role may end a conversation. Each conversation is collected into a single row, so it must fit the 2 GB row limit.
    """
    turn_struct = F.struct(F.isnull("turn"), "turn", "role", "segments")
    final_roles = [name for name, role in template.roles.items() if role.may_end]
    return (
        format_turns(turns, template)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.bool_and("in_order").alias("in_order"),
        )
        .withColumn("segments", F.flatten("turns.segments"))
        .select(
            "conv_id",
            F.array_join("segments.text", "").alias("text"),
            "segments",
            "in_order",
            F.element_at("turns", -1)["role"].isin(final_roles).alias("is_finished"),
        )
    )
