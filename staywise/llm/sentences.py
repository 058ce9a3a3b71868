"""Split a batch of texts into sentences, represented as bags of word and subword features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staywise.llm.arrays import Ragged, distinct, lengths_to_offsets
from staywise.llm.words import (
    LETTER,
    SPACE,
    Spans,
    hash_spans,
    classify_characters,
    find_spans,
)

# Prefix and suffix features let a stem be recognised in unseen inflections and compounds.
PREFIX_BYTES = range(3, 13)
SUFFIX_BYTES = range(5, 9)


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences: ``words`` indexes the lowercase ``spellings``, and ``rows`` gives each source row."""

    texts: Ragged
    spans: Spans
    spellings: pa.StringArray
    words: Ragged
    rows: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Sentences":
        """Split valid UTF-8 into sentences at newlines and at ``.``, ``?`` or ``!`` followed by whitespace."""
        texts = Ragged.of(column)
        data = texts.values
        char_classes = classify_characters(texts.values)
        is_letter = char_classes == LETTER
        spans = find_spans(is_letter, texts.offsets)
        words = (
            Ragged(data[is_letter], lengths_to_offsets(spans.lengths))
            .to_binary()
            .dictionary_encode()
        )

        is_terminator = (data == ord(".")) | (data == ord("?")) | (data == ord("!"))
        ends = np.flatnonzero(
            is_terminator & (np.roll(char_classes, -1) == SPACE) | (data == ord("\n"))
        )
        offsets = distinct(
            np.concatenate([np.searchsorted(spans.starts, ends), spans.offsets])
        )
        vocabulary = pc.utf8_lower(words.dictionary.cast(pa.string()))
        rows = texts.row_at(spans.starts[offsets[:-1]])
        return cls(
            texts, spans, vocabulary, Ragged(words.indices.to_numpy(), offsets), rows
        )

    def holding(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, feature index) pairs for occurrences of ``features``, sorted by sentence."""
        word_ids, feature_hashes = word_features(self.spellings)
        feature_ids = (
            pc.index_in(feature_hashes, pa.array(features)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(feature_ids >= 0)
        matched = matched[np.argsort(word_ids[matched])]
        by_word = Ragged(
            feature_ids[matched],
            np.searchsorted(word_ids[matched], np.arange(len(self.spellings) + 1)),
        )
        token_positions = np.flatnonzero((by_word.lengths > 0)[self.words.values])
        token_features = by_word.take(self.words.values[token_positions])
        pairs = distinct(
            self.words.row_at(token_positions)[token_features.rows] << 32
            | token_features.values
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def code_point_spans(
        self, sentence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's start and end code point offsets in its text, from first word to last."""
        first = self.words.offsets[sentence_ids]
        last = self.words.offsets[sentence_ids + 1] - 1
        ends = self.spans.starts[last] + self.spans.lengths[last]
        byte_offsets = np.stack(
            [
                self.texts.offsets[self.rows[sentence_ids]],
                self.spans.starts[first],
                ends,
            ]
        )
        continuations = np.flatnonzero(self.texts.values & 0xC0 == 0x80)
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return start - text_start, end - text_start


def word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, 64-bit hash) pairs for each word and each of its prefixes and suffixes."""
    words = Ragged.of(vocabulary)
    lengths = words.lengths
    word_ids = [np.arange(len(words))]
    hashes = [hash_spans(words.values, words.offsets[:-1], lengths)]
    for tag, sizes in enumerate((PREFIX_BYTES, SUFFIX_BYTES), 1):
        for size in sizes:
            eligible_ids = np.flatnonzero(lengths >= size)
            starts = (
                words.offsets[eligible_ids]
                if sizes is PREFIX_BYTES
                else words.offsets[eligible_ids + 1] - size
            )
            word_ids.append(eligible_ids)
            hashes.append(hash_spans(words.values, starts, size) + (tag << 32))
    return np.concatenate(word_ids), np.concatenate(hashes).view(np.int64)
