import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.llm.quality import (
    fit_log_ratios,
    add_gumbel_ranks,
    log_likelihood_ratio,
    resample_by_importance,
)
from staywise.sources.tables import read_table
from tests.llm.support import documents, create_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_log_likelihood_ratio_matches_smoothed_models(spark):
    docs = documents(spark, [(1, "a b"), (2, "c"), (3, "a")])
    n_buckets = 1 << 12
    log_ratios = fit_log_ratios(docs, "text", F.col("doc_id") == 1, n_buckets)

    def expected_log_ratio(target_count, raw_count):
        raw_probability = (raw_count + 1) / (5 + n_buckets)
        return math.log(
            (target_count + n_buckets * raw_probability)
            / (3 + n_buckets)
            / raw_probability
        )

    scores = dict(
        docs.select("doc_id", log_likelihood_ratio("text", log_ratios)).collect()
    )
    assert tuple(scores[1]) == pytest.approx(
        (3, expected_log_ratio(1, 2) + 2 * expected_log_ratio(1, 1))
    )
    assert tuple(scores[2]) == pytest.approx((1, expected_log_ratio(0, 1)))


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    df = spark.range(40_000).withColumn("log_weight", F.log(1 + 3 * (F.col("id") % 2)))
    first_sample, second_sample = (
        add_gumbel_ranks(df.repartition(n_partitions), "id", "log_weight").where(
            "rank <= 1000"
        )
        for n_partitions in (2, 5)
    )
    sampled_ids = sorted(row.id for row in first_sample.collect())
    assert len(sampled_ids) == 1000 and np.mean(
        np.array(sampled_ids) % 2
    ) == pytest.approx(0.8, abs=0.04)
    assert sampled_ids == sorted(row.id for row in second_sample.collect())


def test_resampling_agrees_with_held_out_labels(spark, medium):
    labels = read_table(spark, medium, "labels")
    result = resample_by_importance(
        read_table(spark, medium, "documents"), labels.where("doc_id % 3 > 0")
    )
    held_out = result.join(labels.where("doc_id % 3 = 0"), "doc_id")
    keep_rate_by_label = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.1


def test_edge_case_rows(spark):
    rng = random.Random(0)
    high_quality = [(doc_id, generate_text(rng, 300)) for doc_id in range(60)]
    low_quality = [
        (doc_id, generate_text(rng, 300).replace(" ", "### "))
        for doc_id in range(60, 90)
    ]
    edge_cases = [
        (90, None),
        (91, ""),
        (None, generate_text(rng, 50)),
        high_quality[0],
        (92, " ".join(text for _, text in high_quality * 3)),
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(20, 75)] + [
        (None, 1),
        (1, None),
        (20, 1),
        (999, 0),
    ]
    result = resample_by_importance(
        documents(spark, high_quality + low_quality + edge_cases),
        create_df(spark, labels, LABELS_SCHEMA),
    ).collect()
    assert sorted(row.rank for row in result) == list(range(1, 95))
    assert {row.doc_id for row in result if not row.kept} == set(range(60, 90))
    assert [
        (row.n_ngrams, row.log_weight) for row in result if row.doc_id in (90, 91)
    ] == [(0, 0.0)] * 2


def test_empty_labels_keep_all_documents_unless_sample_size_is_set(spark):
    docs = documents(spark, [(doc_id, "the same") for doc_id in range(9)])
    labels = create_df(spark, [], LABELS_SCHEMA)
    assert resample_by_importance(docs, labels).where("kept").count() == 9
    assert resample_by_importance(docs, labels, keep=4).where("kept").count() == 4


def test_empty_input(spark):
    assert (
        resample_by_importance(
            documents(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
