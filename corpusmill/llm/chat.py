"""Format conversations as training text with a loss mask, using only Spark SQL.

A template defines the turn delimiters, the roles to train on, and a finite-state machine that
validates role order. Conversations are formatted in parts with a bounded number of turns. Each part
yields a map from start state to end state, and composing these maps validates the whole
conversation. This handles skew: even a conversation with a third of all turns spans many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from corpusmill.functions.expressions import lookup


def _default_role_transitions() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.

    The loss covers the texts of ``trained_roles``, and their ``turn_end`` if ``train_on_turn_end``.
    ``transitions`` maps a state and role to the next state. Its first key is the initial state, and
    unlisted transitions are invalid. A complete conversation ends in one of ``final_states``.

    Turn delimiters, ``reserved`` strings and the ``escape`` character inside a text are replaced
    with numbered escape sequences, so a text can never open or close a turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_role_transitions
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        escape_chars = set(f"{self.escape}0123456789;")
        special_tokens = self.turn_start, self.turn_end, self.role_end, *self.reserved
        if len(self.escape) != 1 or any(
            not token or self.escape in token or {token[0], token[-1]} & escape_chars
            for token in special_tokens
        ):
            raise ValueError(
                "Control strings must not be empty or resemble an escape code"
            )
        targets = {
            state for edges in self.transitions.values() for state in edges.values()
        }
        if unknown := (targets | set(self.final_states)) - set(self.transitions):
            raise ValueError(
                f"States without an entry in transitions: {sorted(unknown)}"
            )

    def _codes(self, in_role: bool) -> list[tuple[Column, Column]]:
        special_tokens = [self.escape, self.turn_start, self.turn_end, *self.reserved]
        if in_role:
            special_tokens.append(self.role_end)
        return [
            (lit(token), lit(f"{self.escape}{n};"))
            for n, token in enumerate(special_tokens)
        ]

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        for token, escape_code in self._codes(in_role):
            text = replace(text, token, escape_code)
        return text

    def unescaped(self, text: Column, in_role: bool = False) -> Column:
        for token, escape_code in reversed(self._codes(in_role)):
            text = replace(text, escape_code, token)
        return text

    def next_state(self, state: Column, role: Column) -> Column:
        """Apply one state transition. Null is the error state and has no outgoing transitions."""
        rules = self.transitions.items()
        return coalesce(
            *(when(state == name, lookup(edges, role)) for name, edges in rules)
        )

    def segments(self, turn: Column) -> Column:
        """Render a turn as an array of segments, each with its ``text`` and ``loss`` flag."""
        role = self.escaped(turn["role"], in_role=True)
        is_trained_role = turn["role"].isin(*self.trained_roles)
        turn_segments = (
            (concat(lit(self.turn_start), role, lit(self.role_end)), lit(False)),
            (self.escaped(turn["text"]), is_trained_role),
            (lit(self.turn_end), is_trained_role & lit(self.train_on_turn_end)),
            (lit(self.separator), lit(False)),
        )
        return array(
            [
                struct(text.alias("text"), loss.alias("loss"))
                for text, loss in turn_segments
            ]
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into each turn's original ``role`` and ``text``."""

        def parse_turn(body: Column) -> Column:
            role = substring_index(body, self.role_end, 1)
            suffix_len = len(self.turn_end) + len(self.separator)
            prefix_len = length(role) + len(self.role_end)
            text = substring(
                body, prefix_len + 1, length(body) - prefix_len - suffix_len
            )
            role = self.unescaped(role, in_role=True)
            return struct(role.alias("role"), self.unescaped(text).alias("text"))

        pattern = "".join(f"\\x{{{ord(character):x}}}" for character in self.turn_start)
        return transform(
            F.filter(split(formatted, pattern), lambda _, i: i > 0), parse_turn
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per conversation and range of ``turns_per_part`` turn numbers, with ``conv_id``,
    ``part`` (zero-based), ``n_parts``, ``segments``, and the conversation-level flags ``valid``
    (role order) and ``complete``. Invalid conversations are still formatted.

    Rows are sorted by ``turn`` (nulls last), then by role and text; duplicates are kept. A null role
    or text becomes an empty string. Rows with a null ``conv_id`` form one conversation. Empty input
    produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    turn_bucket = call_function("div", col("turn"), lit(turns_per_part))
    by_part = turns.groupBy(
        struct("conv_id", turn_bucket.alias("stretch")).alias("key")
    )
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))

    def build_state_map(roles: Column) -> Column:
        states = lit(list(template.transitions))
        end_states = transform(
            states, lambda state: aggregate(roles, state, template.next_state)
        )
        return map_from_arrays(states, end_states)

    # Maps are not sortable, so store each part's state map as an array of entries.
    state_maps = by_part.agg(
        map_entries(build_state_map(_collect_sorted("turn", role)["role"])).alias(
            "moves"
        )
    )
    parts = _collect_sorted("key.stretch", "key", "moves").alias("parts")
    conversations = state_maps.groupBy("key.conv_id").agg(parts)
    end_state = aggregate(
        "parts.moves",
        lit(next(iter(template.transitions))),
        lambda state, entries: try_element_at(map_from_entries(entries), state),
    )
    with_end_state = conversations.select(
        end_state.alias("end"), size("parts").alias("n_parts"), "parts.key"
    )
    part_metadata = with_end_state.select(
        "end", "n_parts", posexplode("key").alias("part", "key")
    )
    segments = flatten(
        transform(_collect_sorted("turn", role, text), template.segments)
    )
    return (
        by_part.agg(segments.alias("segments"))
        .join(part_metadata, "key")
        .select(
            "key.conv_id",
            "part",
            "n_parts",
            "segments",
            col("end").isNotNull().alias("valid"),
            coalesce(col("end").isin(*template.final_states), lit(False)).alias(
                "complete"
            ),
        )
    )


def merge_conversation_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation. Only multi-part conversations are shuffled."""
    columns = "conv_id", "valid", "complete"
    segments = flatten(_collect_sorted("part", "segments")["segments"]).alias(
        "segments"
    )
    merged = parts.filter("n_parts > 1").groupBy(*columns).agg(segments)
    return parts.filter("n_parts = 1").select(*columns, "segments").unionByName(merged)


def formatted_text(segments: Column) -> Column:
    return array_join(segments["text"], "")


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Concatenate the unescaped text of the segments included in the loss, with no separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments["text"], lambda text: template.unescaped(text)), ""
    )


def _collect_sorted(sort_col: str, *fields: Column | str) -> Column:
    """Collect structs of ``fields``, sorted by ``sort_col`` (nulls last) and then by value."""
    return sort_array(collect_list(struct(col(sort_col).isNull(), sort_col, *fields)))
