import random
from collections import Counter

import pytest

import corpus_pipeline
from staywise.llm.secret_scan import scan
from staywise.llm.staging import checkpoint_and_free_shuffles
from staywise.sources.tables import read_table
from tests.llm.support import create_df, sort_rows, generate_text, read_table_rows
from tests.llm.test_near_duplicates import brute_force

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_transforms_previous_stage_output(spark, small, tokenizer):
    docs = read_table(spark, small, "documents")
    outputs = []
    for stage in STAGES.values():
        assert docs.dtypes == read_table(spark, small, "documents").dtypes
        docs = checkpoint_and_free_shuffles(stage(spark, docs, small))
        outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = outputs

    retained_ids = {row.doc_id for row in filtered}
    labels = read_table_rows(small, "labels", "doc_id", "quality")
    assert all((doc_id in retained_ids) == bool(quality) for doc_id, quality in labels)
    assert {row.doc_id for row in deduplicated} == {
        row[0] for row in brute_force([row[:2] for row in filtered]) if row[3]
    }
    assert {row.doc_id for row in set(deduplicated) - set(redacted)} == {
        row.doc_id for row in deduplicated if scan(row.text)
    }
    assert all(not scan(row.text) and row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2, 3}
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.05)
    expected = sort_rows((row.doc_id, tokenizer.encode(row.text).ids) for row in mixed)
    assert sort_rows((row.doc_id, row.token_ids) for row in encoded) == expected
    assert sort_rows(corpus_pipeline.run(spark, small).collect()) == sort_rows(encoded)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality", [None, -1, -2, -3, -3, -4, -5]),
        ("near_duplicates", [None, -1, -2, -3, -5]),
        ("secrets", [None, -1, -2, -3, -3, -4, -5]),
        ("mix", [None, -3, -3, -4, -5]),
        ("bpe", [None, -1, -2, -3, -3, -4, -5]),
    ],
)
def test_edge_case_rows_and_empty_input(spark, small, name, ids):
    long_text = generate_text(random.Random(0), 100_000)
    rows = [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, "said twice"),
        (-3, "said twice"),
        (-4, long_text),
        (-5, long_text),
    ]
    docs = create_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    result = STAGES[name](spark, docs, small)
    assert Counter(row.doc_id for row in result.collect()) == Counter(ids)
    assert name == "bpe" or result.dtypes == docs.dtypes
    assert (
        STAGES[name](spark, create_df(spark, [], DOCUMENTS_SCHEMA), small).collect()
        == []
    )
