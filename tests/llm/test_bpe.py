import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywise.llm import bpe, queries
from staywise.llm.arrays import Ragged
from staywise.llm.pretokenize import word_offsets
from tests.llm.support import (
    documents,
    create_df,
    sort_rows,
    generate_text,
    read_table_rows,
)

EDGE_CASE_CHARS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u200b'stmdA1²é中😀.-_\0\u0301"
]
EDGE_CASE_CHARS += ["re", "ve", "ll", "<|endoftext|>", "<|"]
TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map(
    "".join
) | st.text(st.characters(exclude_categories=["C"]))


@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(TEXT_STRATEGY, max_size=6))
def test_token_ids_match_reference_tokenizer(vocabulary, tokenizer, texts):
    token_ids = vocabulary.encode(Ragged.of(pa.array(texts, pa.string())))
    assert token_ids.to_lists().to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(token_ids).to_pylist() == texts


def test_pretokenization_matches_reference_across_unicode_planes(tokenizer):
    for plane in (0, 1, 2, 3, 14):
        code_points = (
            code_point
            for code_point in range(plane << 16, plane + 1 << 16)
            if not 0xD800 <= code_point < 0xE000
        )
        text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
        text_bytes = Ragged.of(pa.array([text]))
        lengths = Ragged(text_bytes.values, word_offsets(text_bytes)).lengths
        assert lengths.tolist() == [
            len(word) for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def test_round_trips_edge_cases_and_long_words(spark, vocabulary, tokenizer):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a" * 63,
        "a" * 64,
        "a" * 65,
        " " * 500,
        "=" * 1001,
        "é" * 99,
        generate_text(rng, 500_000),
    ]
    texts += [
        "same",
        "same",
        generate_text(rng, 10_000).replace(" ", "").replace(".", ""),
    ]
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    for doc_id, token_ids, decoded in encoded_df.withColumn(
        "decoded", bpe.decode("ids", vocabulary)
    ).collect():
        assert (
            token_ids
            == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert decoded == (texts[doc_id] or "")


def test_special_tokens_can_be_encoded_as_plain_text(spark, vocabulary):
    docs_df = documents(spark, [(1, "<|endoftext|>")])
    special_ids, plain_ids = docs_df.select(
        bpe.encode("text", vocabulary), bpe.encode("text", vocabulary, False)
    ).first()
    assert special_ids == [50256] and 50256 not in plain_ids


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    rows = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(30)]
        for _ in range(200)
    ]
    ids_df = create_df(
        spark, [(row,) for row in [*rows, None, [], [None, -1, 64]]], "ids array<int>"
    )
    for token_ids, text in ids_df.select(
        "ids", bpe.decode("ids", vocabulary)
    ).collect():
        non_negative_ids = [
            token_id
            for token_id in token_ids or []
            if token_id is not None and token_id >= 0
        ]
        assert text == tokenizer.decode(non_negative_ids, skip_special_tokens=False)


def test_empty_input(spark, vocabulary):
    assert (
        documents(spark, [])
        .select(bpe.decode(bpe.encode("text", vocabulary), vocabulary))
        .collect()
        == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_report_matches_reference_tokenizer(spark, small, tokenizer):
    expected = []
    for doc_id, text in read_table_rows(small, "documents", "doc_id", "text"):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sort_rows(queries.token_round_trip(spark, small).collect()) == sort_rows(
        expected
    )
