"""Toxicity classification with multiple-instance learning: train on document labels and score sentences.

A sentence's toxicity probability is a logistic function of its words, prefixes and suffixes. A document is toxic
if any of its sentences is (noisy-OR), with a small leak term for causes that no sentence explains. Fitting this to
document labels lets the model identify toxic sentences without sentence-level labels, and one toxic sentence is
not diluted by any number of clean ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.matrices import sigmoid
from staywise.llm.arrays import (
    Ragged,
    distinct,
    build_list_array,
    pieces,
    apply_in_chunks,
    build_struct_array,
)
from staywise.llm.sentences import Sentences, word_features
from staywise.llm.staging import sample_labels, checkpoint_and_free_shuffles
from staywise.llm.words import sanitize_utf8

# Feature selection thresholds: the count in toxic documents, and the odds ratio relative to all words.
MIN_TOXIC_USES = 2
MIN_ODDS_RATIO = 4.0

FIT_STEPS = 600
LEARNING_RATE = 0.3
INITIAL_LOG_ODDS = -6.0

# The cap on the bias is annealed to this during training, so that even a million clean sentences add little to a score.
MAX_BIAS = -16.0

_SCORE_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A noisy-OR model with per-feature ``weights``, a sentence ``bias`` and a document ``leak``, all in log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def score(self, text: Column | str, sentence_threshold: float = 0.3) -> Column:
        """Return a struct of the document ``score``, from 0 to 1, and its ``offending`` sentences.

        Offending sentences score at least ``sentence_threshold``. Each has ``start`` and ``end`` code point offsets,
        from its first word to its last. Null or empty text gets the leak probability. Rows are scored independently
        without a shuffle, so duplicate rows, extra columns and empty DataFrames need no special handling.
        """
        return apply_in_chunks(
            lambda texts: self._score(texts, sentence_threshold),
            _SCORE_SCHEMA,
            sanitize_utf8(text),
        )

    def _score(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        sentences = Sentences.of(texts)
        sentence_ids, feature_ids = sentences.holding(self.features)
        log_odds = self.bias + np.bincount(
            sentence_ids, self.weights[feature_ids], len(sentences.rows)
        )
        hazards = _softplus(self.leak) + np.bincount(
            sentences.rows, _softplus(log_odds), len(texts)
        )
        probabilities = sigmoid(log_odds)
        offending_ids = np.flatnonzero(probabilities >= sentence_threshold)
        start, end = sentences.code_point_spans(offending_ids)
        offsets = np.searchsorted(
            sentences.rows[offending_ids], np.arange(len(texts) + 1)
        )
        offending = build_list_array(
            build_struct_array(
                start=start, end=end, score=probabilities[offending_ids]
            ),
            offsets,
        )
        return build_struct_array(score=-np.expm1(-hazards), offending=offending)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = 50_000,
    max_features: int = 20_000,
    max_entries: int = 2_000_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a sentence-level toxicity model on a sample of at most ``max_documents`` labelled documents.

    Spark counts all features in the sample and selects up to ``max_features`` that are most associated with toxic
    documents, capped at ``max_entries`` total occurrences. Only those occurrences are collected to the driver for
    training, which uses non-negative weights and an L1 ``penalty``.

    Rows with a null id or label are ignored, and null text is treated as empty. Duplicate ids are resolved by taking
    the lexicographically greatest text. Unless both classes are present the model has no features, and with no labels
    it scores all texts near 0. Other columns are ignored.
    """
    sample = sample_labels(labels, id_column, label_column, max_documents)
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_utf8(text_column).alias("text"),
    )
    labelled = (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    labelled = checkpoint_and_free_shuffles(labelled)

    candidates = _find_toxic_features(labelled).where(F.col("uses") <= max_entries)
    top_features = (
        candidates.orderBy(F.desc("evidence"), "feature").limit(max_features).toArrow()
    )
    top_features = top_features.filter(
        np.cumsum(top_features["uses"].to_numpy()) <= max_entries
    )
    features = top_features["feature"].to_numpy()

    schema = "sentences long, holders array<long>, features array<long>"
    featurized = labelled.withColumn(
        "bag",
        apply_in_chunks(
            lambda texts: _build_feature_bags(texts, features), schema, "text"
        ),
    )
    bags = featurized.select("doc_id", "label", "bag.*").toArrow().sort_by("doc_id")
    *weights, bias, leak = _fit_noisy_or(
        bags, penalty * _relative_penalties(top_features["evidence"].to_numpy())
    )
    nonzero_ids = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero_ids], np.array(weights)[nonzero_ids], bias, leak
    )


def _find_toxic_features(labelled: DataFrame) -> DataFrame:
    """Return ``feature``, ``uses`` and ``evidence`` (a log-likelihood ratio) for features associated with toxicity."""
    counts_schema = "toxic long, clean long, uses long"
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean", "uses")]
    word_counts = checkpoint_and_free_shuffles(
        labelled.mapInArrow(_count_words, f"word string, {counts_schema}")
        .groupBy("word")
        .agg(*sums)
    )
    total_toxic, total_clean, _ = (
        total or 0 for total in word_counts.agg(*sums).first()
    )
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)

    features = (
        word_counts.mapInArrow(_count_features, f"feature long, {counts_schema}")
        .groupBy("feature")
        .agg(*sums)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    is_candidate = (toxic >= MIN_TOXIC_USES) & (
        toxic * float(total_clean) > MIN_ODDS_RATIO * clean * total_toxic
    )
    toxic_rate = toxic / (toxic + clean)
    evidence = toxic * F.log(toxic_rate / base_rate) + F.coalesce(
        clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    return features.where(is_candidate).select(
        "feature", "uses", evidence.alias("evidence")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies and its total occurrence count."""
    for chunk in pieces(batches, "text"):
        sentences = Sentences.of(chunk["text"])
        words, vocab_size = sentences.words, len(sentences.spellings)
        rows, word_ids = np.divmod(
            distinct(sentences.rows[words.rows] * vocab_size + words.values),
            max(vocab_size, 1),
        )
        is_toxic = chunk["label"].to_numpy(zero_copy_only=False)[rows]
        occurrences = {
            "toxic": word_ids[is_toxic],
            "clean": word_ids[~is_toxic],
            "uses": words.values,
        }
        counts = {
            name: np.bincount(ids, minlength=vocab_size)
            for name, ids in occurrences.items()
        }
        yield pa.record_batch({"word": sentences.spellings, **counts})


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_ids, feature_hashes = word_features(batch["word"])
        yield batch.drop_columns("word").take(word_ids).add_column(
            0, "feature", pa.array(feature_hashes)
        )


def _build_feature_bags(texts: pa.Array, features: np.ndarray) -> pa.StructArray:
    """Return each text's sentence count and its (sentence index, feature index) pairs."""
    sentences = Sentences.of(texts)
    sentence_ids, feature_ids = sentences.holding(features)
    doc_starts = np.searchsorted(sentences.rows, np.arange(len(texts) + 1))
    offsets = np.searchsorted(sentence_ids, doc_starts)
    local_ids = Ragged(
        sentence_ids - doc_starts[sentences.rows[sentence_ids]], offsets
    ).to_lists()
    return build_struct_array(
        sentences=np.diff(doc_starts),
        holders=local_ids,
        features=Ragged(feature_ids, offsets).to_lists(),
    )


def _relative_penalties(evidence: np.ndarray) -> np.ndarray:
    """Return adaptive lasso penalty factors, which are larger for features with weaker evidence."""
    return 1 / np.sqrt(np.maximum(evidence, 1))


def _fit_noisy_or(bags: pa.Table, penalties: np.ndarray) -> np.ndarray:
    """Minimise document-level log loss with projected Adam. Returns the weights, followed by the bias and the leak."""
    is_toxic = bags["label"].to_numpy()
    local_ids = Ragged.of(bags["holders"])
    feature_ids = Ragged.of(bags["features"]).values
    sentence_keys, sentence_ids = np.unique(
        local_ids.rows << 32 | local_ids.values, return_inverse=True
    )
    doc_rows = sentence_keys >> 32
    num_featureless = bags["sentences"].to_numpy() - np.bincount(
        doc_rows, minlength=len(bags)
    )

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        log_odds = bias + np.bincount(
            sentence_ids, weights[feature_ids], len(sentence_keys)
        )
        hazard = (
            _softplus(leak)
            + num_featureless * _softplus(bias)
            + np.bincount(doc_rows, _softplus(log_odds), len(bags))
        )
        grad_hazard = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        grad_log_odds = grad_hazard[doc_rows] * sigmoid(log_odds)
        grad_bias = grad_log_odds.sum() + grad_hazard @ num_featureless * sigmoid(bias)
        grad_weights = (
            np.bincount(feature_ids, grad_log_odds[sentence_ids], len(weights))
            + penalties
        )
        return np.concatenate(
            [grad_weights, [grad_bias, grad_hazard.sum() * sigmoid(leak)]]
        )

    params = np.concatenate([np.zeros(len(penalties)), [INITIAL_LOG_ODDS] * 2])
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, FIT_STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        params -= (
            LEARNING_RATE
            * (1 - step / FIT_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        params[:-2] = np.maximum(params[:-2], 0)
        params[-2] = min(
            params[-2],
            np.interp(step, [0, FIT_STEPS / 3], [INITIAL_LOG_ODDS, MAX_BIAS]),
        )
    return params


def _softplus(log_odds: np.ndarray | float) -> np.ndarray:
    """Return ``-log(1 - p)``, where ``p`` is the probability with these log-odds."""
    return np.logaddexp(0, log_odds)
