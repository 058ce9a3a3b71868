"""Byte-level BPE encoding and decoding with a contiguous rank array.

A short word is stored as a row of tokens and a parallel row of merge ranks, one per adjacent pair. Each step merges
the lowest-ranked pair and recomputes the two neighbouring ranks. Since a step shortens a row by exactly one token,
the distinct words of a batch are merged together in one matrix, whose width shrinks from the longest word down.
"""

import heapq
import json
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from staywise.llm.arrays import Ragged, lengths_to_offsets, apply_in_chunks, spread
from staywise.llm.pretokenize import word_offsets
from staywise.llm.words import sanitize_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap to find the same merges.
SHORT_WORD_BYTES = 64

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A byte-level BPE vocabulary: the bytes of each token id, and the merge pairs in rank order."""

    tokens: Ragged
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    special: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer JSON file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

        The file is only needed on the driver. Unsupported settings that would change token ids raise ``ValueError``.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "Only plain byte-level BPE is supported: no normaliser, prefix space, dropout or affixes."
            )
        vocab, merges, alphabet = (
            config["model"]["vocab"],
            config["model"]["merges"],
            _byte_alphabet(),
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        to_latin = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
        id_to_bytes = {token_id: token for token, token_id in special_tokens.items()}
        regular_tokens = {
            token_id: token
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        id_to_bytes |= {
            token_id: token.translate(to_latin).encode("latin-1")
            for token_id, token in regular_tokens.items()
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        return cls(
            Ragged(
                np.frombuffer(b"".join(tokens), np.uint8),
                lengths_to_offsets(np.array([len(token) for token in tokens])),
            ),
            np.array([vocab[symbol] for symbol in alphabet], np.int32),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            special_tokens,
        )

    def __len__(self) -> int:
        return len(self.tokens)

    def encode(self, texts: Ragged, match_special: bool = True) -> Ragged:
        """Encode valid UTF-8 texts as token ids. Merges are computed once per distinct word."""
        special_tokens = self.special if match_special else {}
        boundaries = word_offsets(texts, special_tokens)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        distinct_words = Ragged.of(words.dictionary)
        tokens, counts = self._merge(distinct_words)
        for token, token_id in special_tokens.items():
            if (word_index := words.dictionary.index(token).as_py()) >= 0:
                tokens[distinct_words.offsets[word_index]], counts[word_index] = (
                    token_id,
                    1,
                )
        word_indices = words.indices.to_numpy()
        ids = tokens[spread(distinct_words.offsets[word_indices], counts[word_indices])]
        return Ragged(
            ids,
            lengths_to_offsets(counts[word_indices])[
                np.searchsorted(boundaries, texts.offsets)
            ],
        )

    def decode(self, ids: Ragged) -> pa.StringArray:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self)))
        token_bytes = Ragged.of(self.tokens.to_binary().take(ids.values))
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets]).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    def _merge(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges. Returns token ids, stored from each word's start offset, and the token count per word."""
        ids = self.byte_ids[words.values]
        lengths = words.lengths
        counts = words.lengths
        initial_ranks = self._ranks(ids, np.roll(ids, -1))
        initial_ranks[words.offsets[1:] - 1] = _NO_MERGE

        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=0))
        active_words, (tokens, ranks) = np.empty(0, np.int64), np.empty(
            (2, 0, max_width), np.int32
        )
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            byte_positions = words.offsets[new_words, None] + columns
            active_words = np.concatenate([active_words, new_words])
            tokens = np.vstack([tokens, ids[byte_positions]])
            ranks = np.vstack([ranks, initial_ranks[byte_positions]])

            merge_cols = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_cols)), merge_cols]
            done = min_ranks == _NO_MERGE
            (
                ids[words.offsets[active_words[done], None] + columns],
                counts[active_words[done]],
            ) = (tokens[done], width)

            keep_mask = ~done[:, None] & (columns != merge_cols[:, None] + 1)
            active_words = active_words[~done]
            merge_cols = merge_cols[~done]
            min_ranks = min_ranks[~done]
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            merged = np.arange(len(merge_cols)) * (width - 1) + merge_cols
            tokens[merged], ranks[merged] = self.merged_ids[min_ranks], _NO_MERGE
            stale_positions = np.concatenate(
                [merged[merge_cols > 0] - 1, merged[merge_cols < width - 2]]
            )
            ranks[stale_positions] = self._ranks(
                tokens[stale_positions], tokens[stale_positions + 1]
            )
            tokens = tokens.reshape(len(merge_cols), width - 1)
            ranks = ranks.reshape(len(merge_cols), width - 1)

        for word_index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            start, end = words.offsets[word_index : word_index + 2]
            merged = self._merge_long(
                ids[start:end].tolist(), initial_ranks[start:end].tolist()
            )
            ids[start : start + len(merged)], counts[word_index] = merged, len(merged)
        return ids, counts

    def _merge_long(self, tokens: list[int], ranks: list[int]) -> list[int]:
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = int(self.merged_ids[rank]), -1
            ranks[pos] = ranks[removed_pos] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self.pairs.get_loc(pair) if pair in self.pairs else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, ranks[left] << 32 | left)
        return [token for token in tokens if token >= 0]


def encode(
    text: Column | str, vocabulary: Vocabulary, match_special: bool = True
) -> Column:
    """Encode text as an ``array<int>`` of token ids, without adding tokens, truncating or padding.

    Special tokens in the text map to their ids unless ``match_special`` is false. Null or empty text yields an
    empty array. Rows are encoded independently, without a shuffle, so duplicate rows, extra columns and empty
    tables need no special handling.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(Ragged.of(texts), match_special).to_lists()

    return apply_in_chunks(encode_batch, "array<int>", sanitize_utf8(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    A null or empty array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """

    def decode_batch(rows: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        return vocabulary.decode(
            Ragged(rows.flatten().fill_null(-1).to_numpy(), offsets)
        )

    return apply_in_chunks(decode_batch, "string", ids)


def _byte_alphabet() -> list[str]:
    """Return the vocabulary's byte-to-character mapping: visible bytes map to themselves, others to U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token.get(flag)
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
