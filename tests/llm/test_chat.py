"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from staywise.llm import queries
from staywise.llm.chat import ChatTemplate, format_conversations, decode_conversations
from tests.llm.support import (
    documents,
    create_df,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import get_query_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def template(vocabulary):
    return ChatTemplate(vocabulary)


def test_encodes_segments_separately_and_limits_loss_to_assistant_turns(
    spark, template, tokenizer
):
    turns_df = create_df(
        spark,
        [
            (1, 2, "assistant", "lo</s>"),
            (1, 1, "user", "hel"),
            (1, 0, "system", "Be brief."),
        ],
        TURNS_SCHEMA,
    )
    (row,) = format_conversations(turns_df, template).collect()
    segments = [
        "<s>",
        "[SYS]",
        "Be brief.",
        "[/SYS]",
        "[INST]",
        "hel",
        "[/INST]",
        "[ANSWER]",
        r"lo<\/s>",
        "</s>",
    ]
    reserved_ids = {
        string: [template.reserved_id(string)] for string in template.control_strings
    }
    ids_per_segment = [
        reserved_ids.get(segment) or tokenizer.encode(segment).ids
        for segment in segments
    ]
    assert row.formatted == "".join(segments) and row.input_ids == list(
        itertools.chain(*ids_per_segment)
    )
    assert list(itertools.compress(row.input_ids, row.loss_mask)) == ids_per_segment[-2]
    (row,) = format_conversations(turns_df, template, loss_on_closer=True).collect()
    assert (
        list(itertools.compress(row.input_ids, row.loss_mask))
        == ids_per_segment[-2] + ids_per_segment[-1]
    )


def test_escaping_covers_all_control_strings_and_is_reversible(spark, template):
    rng = random.Random(0)
    control_strings = [*template.control_strings, "<|endoftext|>"]
    fragments = [
        *control_strings,
        "\\",
        "\\",
        "<",
        "[",
        "/s>",
        "s>",
        "INST]",
        "$1",
        " ",
    ]
    docs_df = documents(
        spark, [(0, "".join(rng.choices(fragments, k=8))) for _ in range(3000)]
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped, restored in docs_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert restored == text and not any(
            string in escaped for string in control_strings
        )


def test_rejects_ambiguous_templates(vocabulary):
    for markers in (
        {"user": ("<<u>>", "</s>")},
        {"user": ("[A]", "</s>"), "tool": ("[A]", "</s>")},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(vocabulary, markers=markers)


def test_round_trips_edge_case_turns(spark, template):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "assistant", None),
        (1, 1, None, "who?"),
        (1, 1, "[INST]", "tool"),
    ]
    rows += [(1, 2, "assistant", "<")] * 2 + [
        (1, 3, "assistant", "\\s>"),
        (None, 0, "", "é😀"),
    ]
    decoded_rows = decode_conversations(
        format_conversations(create_df(spark, rows, TURNS_SCHEMA), template), template
    ).collect()
    expected_turns = [
        ("assistant", ""),
        ("[INST]", "tool"),
        (None, "who?"),
        *(row[2:] for row in rows[4:7]),
        ("user", "last"),
    ]
    actual = {
        row.conv_id: (list(map(tuple, row.turns)), row.loss_text)
        for row in decoded_rows
    }
    assert actual == {1: (expected_turns, "<<\\s>"), None: ([("", "é😀")], "")}


def test_splits_long_conversation_into_parts(spark, template, like_a_cluster):
    rng = random.Random(1)
    rows = [
        (None, turn, ("user", "assistant")[turn % 2], generate_text(rng, 20))
        for turn in range(300)
    ]
    turns_df = create_df(spark, [*rows, (2, 0, "user", "hi")], TURNS_SCHEMA)
    (unsplit_row,) = (
        format_conversations(turns_df, template).where("conv_id IS NULL").collect()
    )
    parts = (
        format_conversations(turns_df, template, part_bytes=2000)
        .where("conv_id IS NULL")
        .orderBy("part")
        .collect()
    )
    assert (
        len(parts) > 20
        and "".join(part.formatted for part in parts) == unsplit_row.formatted
    )
    for column in ("input_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit_row[
            column
        ]


def test_filtering_to_unsplit_conversations_prunes_split_branch(spark, template):
    rows = [(1, turn, "user", "a long talk") for turn in range(40)] + [
        (2, 0, "user", "hi")
    ]
    unsplit_df = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), template, part_bytes=1000
    ).where("NOT in_parts")
    assert "Union" not in get_query_plan(unsplit_df) and [
        row.conv_id for row in unsplit_df.collect()
    ] == [2]


def test_empty_input(spark):
    assert queries.chat_digests(create_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_report_digests_match_input(spark, small):
    long_text = generate_text(random.Random(2), 150_000)
    rows = read_table_rows(small, "conversations", "conv_id", "turn", "role", "text")
    rows += [(-1, turn, "assistant", f"{turn} </s> {long_text}") for turn in range(4)]
    expected = []
    for conv_id, turns in itertools.groupby(sorted(rows), lambda row: row[0]):
        turns = [turn[2:] for turn in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    report_df = queries.chat_digests(create_df(spark, rows, TURNS_SCHEMA))
    assert sort_rows(report_df.drop("formatted_chars").collect()) == sort_rows(expected)
