"""Batch text tokenizers that split on either whitespace or non-alphanumeric characters."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps each letter, digit and mark in the Basic Multilingual Plane to lowercase, and word separators to zero.
CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(1 << 16))
    ],
    np.uint16,
)

# Kana and ideographs are written without spaces, so each character counts as a token.
CJK_CODE_POINTS = range(0x3040, 0xA000)

# An odd multiplier (2^64 divided by the golden ratio) and its inverse modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty tokens with their row indices."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.not_equal(pc.binary_length(tokens), 0)
    return (
        tokens.filter(is_non_empty),
        token_lists.value_parent_indices().filter(is_non_empty).to_numpy(),
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, as tokenized by `split_on_whitespace`."""
    return np.bincount(split_on_whitespace(texts)[1], minlength=len(texts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that makes sort order and individual bits pseudorandom."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 32)) * np.uint64(HASH_BASE)
    return (bits ^ (bits >> 29)).view(np.int64)


class RollingHash:
    """Rabin-Karp rolling hash that hashes any slice of an integer sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values.astype(np.uint64)
            * np.full(len(values), HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(values), INVERSE_HASH_BASE, np.uint64).cumprod()

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[stops] - self._sums[starts]) * self._shifts[starts])

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length, in order."""
        return self.between(
            slice(max(0, len(self._sums) - length)), slice(length, None)
        )


class TokenizedBatch:
    """Lowercased, punctuation-free tokens for a batch of texts, stored as parallel arrays.

    Token `i` belongs to text `rows[i]`, spans code points `starts[i]:ends[i]`, and has the hash `hashes[i]`.
    Text `r` contains tokens `offsets[r]:offsets[r + 1]`. `letters` is a rolling hash over the concatenated
    characters of all tokens, in which token `i` starts at `first_letters[i]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        strings = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        folded = CASE_FOLD_TABLE.take(code_points, mode="clip")
        in_token = folded != 0
        is_joinable = in_token & (
            (folded < CJK_CODE_POINTS.start) | (folded >= CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(in_token[1:] & is_boundary)
        ends = np.flatnonzero(in_token[:-1] & is_boundary)
        text_starts = np.cumsum([0, *(len(string) + 1 for string in strings)])

        self.offsets = np.searchsorted(starts, text_starts)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(strings)), self.counts)
        self.lengths = ends - starts
        self.starts = starts - text_starts[self.rows]
        self.ends = self.starts + self.lengths
        self.letters = RollingHash(folded[in_token])
        self.first_letters = np.cumsum(self.lengths) - self.lengths
        self.hashes = self.letters.between(
            self.first_letters, self.first_letters + self.lengths
        )

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token index and hash of every n-gram of `length` tokens. N-grams never span texts."""
        hashes = RollingHash(self.hashes).windows(length)
        start_indices = np.flatnonzero(
            self.rows[: len(hashes)] == self.rows[length - 1 :]
        )
        return start_indices, hashes[start_indices]

    def lists(self, token_indices: np.ndarray, values: np.ndarray) -> pa.ListArray:
        """Group per-token `values` into one list per text. `token_indices` must be in ascending order."""
        return pa.ListArray.from_arrays(
            np.searchsorted(token_indices, self.offsets).astype(np.int32), values
        )
