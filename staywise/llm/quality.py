"""Select high-quality documents by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams: one on positively labelled documents, one on
the whole raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log weights and taking the top k samples k documents without replacement, in proportion to weight.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.hashing import mix, random_int_below, random_fraction
from staywise.llm.arrays import Ragged, pieces, apply_in_chunks, build_struct_array
from staywise.llm.staging import sample_labels, checkpoint_and_free_shuffles
from staywise.llm.words import hash_words, classify_characters, sanitize_utf8
from staywise.operators.ordering import add_row_numbers
from staywise.settings import SEED

# Log weights of longer documents are normalized to this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 256

# One in this many positive documents is held out of the target model to measure scores on unseen positives.
HOLDOUT_MODULUS = 4


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    num_buckets: int = 1 << 14,
    max_labelled: int = 200_000,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``keep`` documents that resemble the positive examples in ``labels``.

    Returns one row per id: ``doc_id``, ``n_ngrams``, ``log_weight``, the sampling ``rank`` and ``kept``. The raw
    model is fitted on all documents; the target model uses a sample of at most ``max_labelled`` labelled ones.
    ``keep`` defaults to the estimated number of high-quality documents: those above the weight threshold that best
    separates held-out positives from negatives, or all documents if either class is missing.

    Null or empty text gets the neutral log weight 0. Null labels are ignored. Rows that share an id, including
    null, are scored as one document, and ties are broken by the smaller id. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_utf8(text_column).alias("text"),
    )
    label_sample = sample_labels(labels, id_column, label_column, max_labelled)
    is_target = F.col("label") & (
        random_int_below(HOLDOUT_MODULUS, "doc_id", "held out", seed) > 0
    )
    labelled_texts = texts.join(F.broadcast(label_sample), "doc_id", "left")
    log_ratios = fit_log_ratios(labelled_texts, "text", is_target, num_buckets)

    scores_by_doc = texts.select(
        "doc_id", log_likelihood_ratio("text", log_ratios).alias("score")
    ).groupBy("doc_id")
    n_ngrams = F.sum("score.n_ngrams")
    log_ratio = F.sum("score.log_ratio")
    log_weight = (
        log_ratio * PASSAGE_NGRAMS / F.greatest(n_ngrams, F.lit(PASSAGE_NGRAMS))
    )
    weights = checkpoint_and_free_shuffles(
        scores_by_doc.agg(n_ngrams.alias("n_ngrams"), log_weight.alias("log_weight"))
    )
    if keep is None:
        threshold = _find_log_weight_threshold(
            weights.join(F.broadcast(label_sample.where(~is_target)), "doc_id")
        )
        keep = weights.where(F.col("log_weight") >= threshold).count()
    return add_gumbel_ranks(weights, "doc_id", "log_weight", seed).withColumn(
        "kept", F.col("rank") <= keep
    )


def fit_log_ratios(
    docs: DataFrame, text: Column | str, is_target: Column, num_buckets: int
) -> np.ndarray:
    """Return each n-gram bucket's log probability ratio of the target documents to the whole corpus."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for chunk in pieces(batches, "text"):
            ngrams, row_indices = _hash_ngrams(chunk["text"], num_buckets)
            raw_counts += np.bincount(ngrams, minlength=num_buckets)
            target_counts += np.bincount(
                ngrams[chunk["target"].to_numpy(zero_copy_only=False)[row_indices]],
                minlength=num_buckets,
            )
        yield pa.record_batch(
            {
                "bucket": np.arange(num_buckets),
                "raw": raw_counts,
                "target": target_counts,
            }
        ).filter(raw_counts > 0)

    labelled_texts = docs.select(
        sanitize_utf8(text).alias("text"),
        F.coalesce(is_target, F.lit(False)).alias("target"),
    )
    bucket_counts = (
        labelled_texts.mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    bucket_ids, *sums = (
        column.to_numpy() for column in bucket_counts.toArrow().columns
    )
    raw_counts, target_counts = (
        np.bincount(bucket_ids, counts, num_buckets) for counts in sums
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    # Smooth the target model towards the raw model so that buckets with little evidence stay neutral.
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_probs / raw_probs)


def log_likelihood_ratio(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Return a struct of the text's n-gram count, ``n_ngrams``, and their summed ``log_ratio``."""

    def score_texts(texts: pa.Array) -> pa.Array:
        ngrams, row_indices = _hash_ngrams(texts, len(log_ratios))
        sums = np.bincount(row_indices, log_ratios[ngrams], len(texts)).astype(
            np.float64
        )
        return build_struct_array(
            n_ngrams=np.bincount(row_indices, minlength=len(texts)), log_ratio=sums
        )

    return apply_in_chunks(
        score_texts, "n_ngrams long, log_ratio double", sanitize_utf8(text)
    )


def add_gumbel_ranks(
    rows: DataFrame, key_column: str, log_weight_column: str, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``rank`` such that the top k rows form a weighted sample without replacement.

    The noise is derived from ``key_column`` and the seed, so it is deterministic across retries and reruns.
    """
    uniform = F.greatest(random_fraction(key_column, "gumbel", seed), F.lit(2.0**-54))
    perturbed = F.col(log_weight_column) - F.log(-F.log(uniform))
    return add_row_numbers(rows, [perturbed.desc(), key_column], "rank")


def _hash_ngrams(column: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram of word and punctuation tokens.

    All bigrams of two identical tokens map to bucket 0, so repetition is detected even for unseen words.
    """
    texts = Ragged.of(column)
    tokens = hash_words(texts, classify_characters(texts.values))
    row_indices = tokens.rows
    bigram_starts = np.flatnonzero(row_indices[1:] == row_indices[:-1])
    left = tokens.values[bigram_starts]
    right = tokens.values[bigram_starts + 1]
    bigrams = mix(left * 0x9E3779B97F4A7C15 + right) * (left != right)
    ngrams = (np.concatenate([tokens.values, bigrams]) >> 32) * num_buckets >> 32
    return ngrams.view(np.int64), np.concatenate(
        [row_indices, row_indices[bigram_starts]]
    )


def _find_log_weight_threshold(held_out: DataFrame) -> float:
    """Return the log weight threshold that minimizes held-out misclassifications, midway between adjacent bins."""
    # A log weight is at most PASSAGE_NGRAMS times the log of the corpus size, which bounds the number of bins.
    bins = held_out.groupBy(F.round("log_weight")).agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    )
    weights, positive_counts, negative_counts = (
        np.array(sorted(bins.collect()), np.float64).reshape(-1, 3).T
    )
    if not (positive_counts.any() and negative_counts.any()):
        return -math.inf
    gains = np.cumsum(negative_counts - HOLDOUT_MODULUS * positive_counts)[:-1]
    if gains.max(initial=0) <= 0:
        return -math.inf
    return float(weights[gains.argmax()] + weights[gains.argmax() + 1]) / 2
