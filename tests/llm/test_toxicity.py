"""These tests use synthetic toxic words that begin with "grolx"."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staywise.llm import queries
from staywise.llm.sentences import word_features
from staywise.llm.toxicity import ToxicityModel, fit_toxicity
from staywise.sources.tables import read_table
from tests.llm.support import documents, create_df, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def scored(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    return [score for _, score in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        toxic_word = f"grolx{generate_text(rng, 1)}" if doc_id % 6 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randint(5, 200))} {toxic_word} {generate_text(rng, 30)}",
            )
        )
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (300, 0),
    ]
    return fit_toxicity(
        documents(spark, [*rows, rows[0], (300, None), (None, "x")]),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_sentence_scores_combine_by_noisy_or(spark):
    fixed_model = ToxicityModel(
        word_features(pa.array(["bad"]))[1][:1], np.array([3.0]), -3.0, -5.0
    )
    (result,) = scored(spark, fixed_model, ["Bad, bad. Fine 1.5 here!\nSo BAD"])
    leak_probability = 1 / (1 + math.exp(5))
    clean_sentence_score = 1 / (1 + math.exp(3))
    assert result.score == pytest.approx(
        1 - (1 - leak_probability) * 0.5 * (1 - clean_sentence_score) * 0.5
    )
    assert list(map(tuple, result.offending)) == [(0, 8, 0.5), (25, 31, 0.5)]


def test_locates_single_toxic_sentence_at_end_of_long_text(spark, model):
    clean_text = generate_text(random.Random(1), 400_000)
    toxic_sentence = "Wü “Grolxunseen” ba"
    text = f"{clean_text}. {toxic_sentence}! de fi."
    toxic_result, clean_result = scored(spark, model, [text, clean_text])
    assert toxic_result.score > 0.7 and clean_result.score < 0.3
    assert [text[span.start : span.end] for span in toxic_result.offending] == [
        toxic_sentence
    ]


def test_score_equals_leak_probability_for_texts_without_words(spark, model):
    results = scored(spark, model, [None, "", " ?! ", ""])
    assert (
        len({result.score for result in results}) == 1 and 0 <= results[0].score < 0.05
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_learns_no_features_without_both_classes(spark, labels):
    fitted_model = fit_toxicity(
        documents(spark, [(1, "ba de. ba")]), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert (
        len(fitted_model.features) == 0
        and 0 <= scored(spark, fitted_model, ["ba"])[0].score <= 1
    )


def test_empty_input(spark):
    assert (
        scored(
            spark,
            fit_toxicity(
                documents(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
            ),
            [],
        )
        == []
    )


def test_predicts_held_out_documents_without_label_leakage(spark, medium, tmp_path):
    labels = read_table(spark, medium, "labels")
    report = queries.toxicity_scores(spark, medium)
    is_correct = (F.col("predicted") == F.col("toxic")).cast("int")
    assert (
        report.where("held_out")
        .join(labels, "doc_id")
        .select(F.avg(is_correct))
        .first()[0]
        >= 0.92
    )

    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("toxic"))
        .otherwise(F.col("toxic"))
        .alias("toxic")
    )
    labels.join(report, "doc_id").select("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, medium, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        report.collect()
    )
