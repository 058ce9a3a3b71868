r"""Format conversations as tokenized training sequences.

A sequence is a concatenation of segments: one reserved id followed by the tokens of an independently encoded text.
As a result, no token crosses a turn boundary, no text can produce a reserved id, and the loss mask can be derived
from the segment lengths.

Control strings inside texts are also escaped to keep the formatted string unambiguous: a backslash is inserted
after the first character (``</s>`` becomes ``<\/s>``), and text that already looks escaped gets an extra one.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import (
    Ragged,
    build_list_array,
    lengths_to_offsets,
    apply_in_chunks,
    build_struct_array,
)
from staywise.llm.bpe import Vocabulary
from staywise.llm.staging import broadcast_if_small
from staywise.llm.words import sanitize_utf8
from staywise.operators.ordering import add_running_totals

TURN_OVERHEAD_BYTES = 64

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that open and close each role's turns, with reserved ids following the last vocabulary id.

    For a role not in ``markers``, the name is written after ``role_name`` and the text is wrapped in ``other_markers``.
    """

    vocabulary: Vocabulary
    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    role_name: str = "[ROLE]"
    other_markers: tuple[str, str] = ("[SAYS]", "[/SAYS]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = [
            opener for opener, _ in (*self.markers.values(), self.other_markers)
        ] + [self.begin, self.role_name]
        closers = {closer for _, closer in (*self.markers.values(), self.other_markers)}
        if len(set(openers) - closers) < len(openers):
            raise ValueError("Every opening control string must have one meaning.")
        escaped = self._escaped_strings
        lead_chars = {string[:1] for string in escaped} | {"\\"}
        overlapping = any(
            string != prefix and string.startswith(prefix)
            for string in escaped
            for prefix in escaped
        )
        if overlapping or any(
            len(string) < 2 or string[0] == "\\" or lead_chars & set(string[1:])
            for string in escaped
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash, and must not overlap."
            )

    @property
    def control_strings(self) -> list[str]:
        """The template's control strings, ordered by id."""
        marker_strings = [
            string
            for pair in (*self.markers.values(), self.other_markers)
            for string in pair
        ]
        return list(dict.fromkeys([self.begin, *marker_strings, self.role_name]))

    def reserved_id(self, control_string: str) -> int:
        """Return the token id reserved for a control string."""
        return len(self.vocabulary) + self.control_strings.index(control_string)

    def escape(self, text: Column) -> Column:
        """Escape all control strings and special tokens in ``text``. Reversible with ``unescape``."""
        return F.regexp_replace(text, f"({self._lead_pattern(r'\\*+')})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped by ``escape``."""
        return F.regexp_replace(text, rf"({self._lead_pattern(r'\\++')})\\", "$1")

    @property
    def _escaped_strings(self) -> list[str]:
        return [*self.control_strings, *map(bytes.decode, self.vocabulary.special)]

    def _lead_pattern(self, backslash_pattern: str) -> str:
        split_strings = (
            (re.escape(string[0]), re.escape(string[1:]))
            for string in self._escaped_strings
        )
        return "|".join(
            f"{lead}(?={backslash_pattern}{rest})" for lead, rest in split_strings
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    loss_on_closer: bool = False,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one sequence per conversation.

    Returns ``conv_id``, ``part``, the ``formatted`` string, ``input_ids``, ``loss_mask`` and ``in_parts``. The mask
    covers the text of the trained roles, plus the closing token if ``loss_on_closer`` is set. A conversation larger
    than ``part_bytes`` is flagged ``in_parts`` and split at turn boundaries into rows with increasing ``part``
    numbers, so nothing is truncated and no task has to hold the entire conversation.

    Turns are sorted by ``turn``, role and text, with nulls last. Null text is treated as empty, a null role has no
    name, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form a single conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.make_valid_utf8("role").alias("role"),
        sanitize_utf8("text").alias("text"),
    )
    sortable_turn = F.struct(
        F.isnull("turn").alias("no_turn"),
        "turn",
        F.isnull("role").alias("no_role"),
        "role",
        "text",
    )
    # Wrap the id in a struct to make the join key null-safe.
    rows = rows.select(F.struct("conv_id").alias("key"), sortable_turn.alias("turn"))
    rows = rows.withColumn(
        "size",
        F.octet_length(F.concat_ws("", "turn.role", "turn.text")) + TURN_OVERHEAD_BYTES,
    )
    sizes = rows.groupBy("key").agg(F.sum("size").alias("size"))
    oversized_keys = broadcast_if_small(
        sizes.where(F.col("size") > part_bytes).select("key")
    )

    # Build split and unsplit conversations separately so that a filter on ``in_parts`` prunes the other branch.
    unsplit_turns = rows.join(oversized_keys, "key", "anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    unsplit_sequences = _build_sequences(
        unsplit_turns, template, loss_on_closer
    ).withColumn("in_parts", F.lit(False))
    if oversized_keys.isEmpty():
        return unsplit_sequences
    with_totals = add_running_totals(
        rows.join(oversized_keys, "key", "semi"), ["key"], ["turn"], ["size"]
    )
    split_turns = with_totals.withColumn(
        "part", F.expr(f"(running_size - size) div {part_bytes}")
    )
    return unsplit_sequences.union(
        _build_sequences(split_turns, template, loss_on_closer).withColumn(
            "in_parts", F.lit(True)
        )
    )


def decode_conversations(sequences: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``turns`` (role and text) and the combined ``loss_text``, using only ``input_ids`` and ``loss_mask``."""
    return_type = "array<struct<id: int, text: string, loss_text: string>>"
    decoded = apply_in_chunks(
        lambda rows: _decode_segments(rows, template.vocabulary),
        return_type,
        F.struct("input_ids", "loss_mask"),
    )
    segments = F.col("turns")

    def parse_turn(segment: Column, index: Column) -> Column:
        previous = F.get(segments, index - 1)
        role = F.when(
            previous.id == template.reserved_id(template.role_name),
            template.unescape(previous.text),
        )
        for name, (opener, _) in template.markers.items():
            role = role.when(segment.id == template.reserved_id(opener), name)
        opener_ids = [
            template.reserved_id(opener)
            for opener, _ in (*template.markers.values(), template.other_markers)
        ]
        turn = F.struct(
            role.alias("role"), template.unescape(segment.text).alias("text")
        )
        return F.when(segment.id.isin(opener_ids), turn)

    loss_text = F.array_join(
        F.transform(segments, lambda segment: template.unescape(segment.loss_text)), ""
    )
    output_columns = {
        "turns": F.array_compact(F.transform(segments, parse_turn)),
        "loss_text": loss_text,
    }
    return sequences.withColumn("turns", decoded).withColumns(output_columns)


def _build_sequences(
    rows: DataFrame, template: ChatTemplate, loss_on_closer: bool
) -> DataFrame:
    """Aggregate turns into one tokenized sequence per ``key`` and ``part``."""
    grouped = rows.groupBy("key", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    bos_prefix = F.slice(
        F.array(_build_segment(template, template.begin)),
        1,
        (F.col("part") == 0).cast("int"),
    )
    segments = F.concat(
        bos_prefix,
        F.flatten(
            F.transform("turns", lambda turn: _build_turn_segments(turn, template))
        ),
    )
    parts = grouped.select("key.conv_id", "part", segments.alias("segments"))
    control_strings = F.lit(template.control_strings)
    first_id = len(template.vocabulary)
    rendered = F.transform(
        "segments",
        lambda segment: F.concat(control_strings[segment.id - first_id], segment.text),
    )
    return_type = "input_ids array<int>, loss_mask array<boolean>"
    tokens = apply_in_chunks(
        lambda rows: _encode_segments(rows, template.vocabulary, loss_on_closer),
        return_type,
        "segments",
    )
    assembled = parts.select(
        "conv_id",
        "part",
        F.array_join(rendered, "").alias("formatted"),
        tokens.alias("tokens"),
    )
    return assembled.select("conv_id", "part", "formatted", "tokens.*")


def _build_segment(
    template: ChatTemplate,
    control: str,
    text: Column | str = "",
    is_trained: Column | bool = False,
) -> Column:
    token_id = F.lit(template.reserved_id(control))
    return F.struct(
        token_id.alias("id"),
        F.lit(text).alias("text"),
        F.lit(is_trained).alias("trained"),
    )


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    is_trained = F.coalesce(turn.role.isin(list(template.trained_roles)), F.lit(False))

    def wrap_text(opener: str, closer: str) -> Column:
        return F.array(
            _build_segment(template, opener, template.escape(turn.text), is_trained),
            _build_segment(template, closer),
        )

    segments = F.when(turn.role.isNull(), wrap_text(*template.other_markers))
    for role, markers in template.markers.items():
        segments = segments.when(turn.role == role, wrap_text(*markers))
    role_segment = _build_segment(
        template, template.role_name, template.escape(turn.role)
    )
    return segments.otherwise(
        F.concat(F.array(role_segment), wrap_text(*template.other_markers))
    )


def _encode_segments(
    rows: pa.ListArray, vocabulary: Vocabulary, loss_on_closer: bool
) -> pa.StructArray:
    reserved_ids, texts, is_trained = rows.flatten().flatten()
    encoded = vocabulary.encode(Ragged.of(texts), match_special=False)
    ids = np.insert(encoded.values, encoded.offsets[:-1], reserved_ids.to_numpy())
    starts = lengths_to_offsets(encoded.lengths + 1)

    trained_indices = np.flatnonzero(is_trained.to_numpy(zero_copy_only=False))
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[starts[trained_indices] + 1] += 1
    mask_deltas[starts[trained_indices + 1] + loss_on_closer] -= 1
    mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0
    offsets = starts[lengths_to_offsets(rows.value_lengths().to_numpy())]
    return build_struct_array(
        input_ids=Ragged(ids, offsets).to_lists(),
        loss_mask=Ragged(mask, offsets).to_lists(),
    )


def _decode_segments(rows: pa.StructArray, vocabulary: Vocabulary) -> pa.ListArray:
    ids, mask = map(Ragged.of, rows.flatten())
    starts = np.flatnonzero(ids.values >= len(vocabulary))
    segments = Ragged(ids.values, np.append(starts, len(ids.values)))
    texts = vocabulary.decode(segments)
    loss_texts = vocabulary.decode(segments.where(mask.values))
    decoded = build_struct_array(
        id=ids.values[starts], text=texts, loss_text=loss_texts
    )
    return build_list_array(decoded, np.searchsorted(starts, ids.offsets))
