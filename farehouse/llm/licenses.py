"""Detect licence texts and notices, even if they were rewrapped, commented out or slightly reworded.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects character n-gram hashes as fingerprints, so that any two texts
with a long enough common substring share one. An inverted index of template fingerprints gives candidate templates and
their positions in a document. A banded local alignment of the words around each position then scores the match.
"""

from __future__ import annotations

import tomllib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.batches import look_up, map_texts
from farehouse.llm.words import TokenizedBatch

# A common substring of GRAM + WINDOW - 1 letters (about three words) guarantees a shared fingerprint.
GRAM, WINDOW = 11, 6

# Minimum fraction of a template's fingerprints needed to align a candidate, and of its words needed to report a match.
MIN_FINGERPRINT_SHARE = 0.2
MIN_COVERAGE = 0.7

# Maximum number of words an alignment may deviate from the diagonals of its fingerprint hits.
ALIGNMENT_BAND = 12
MATCH, MISMATCH, GAP = 2, -1, -1

# Limits the size of the index, which is sent to every task.
MAX_TEMPLATE_CHARACTERS = 1 << 24


@dataclass(frozen=True)
class Template:
    """One wording of a `license`. Matches must contain the `required` words that distinguish it from similar ones."""

    license: str
    text: str
    required: str = ""


class Match(NamedTuple):
    license: str
    start: int
    end: int
    coverage: float
    matched_words: int


def standard_templates() -> list[Template]:
    """Load the texts and standard notices of common licences, labelled with their SPDX identifiers."""
    catalog = tomllib.loads(
        resources.files(__package__)
        .joinpath("license_templates.toml")
        .read_text(encoding="utf-8")
    )
    return [
        Template(variant["id"], text.format(**variant), variant.get("required", ""))
        for family in catalog["family"]
        for variant in family["variants"]
        for text in family["texts"]
    ]


def find_licenses(
    docs: DataFrame, templates: Sequence[Template], min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Return each row's `doc_id` and `licenses`, an array of (`license`, `start`, `end`, `coverage`, `matched_words`).

    Coverage is the fraction of template words matched by the alignment, ignoring case and punctuation. Spans are
    zero-based, end-exclusive code point offsets, sorted by start. When matches overlap, the one with the highest count
    of matched minus missing words is kept, with ties broken by licence name. Null or empty texts have no matches, and
    ids are passed through unchanged. Long texts are not truncated, duplicate rows each get a result, other columns are
    ignored, and empty input produces no rows.
    """
    schema = "array<struct<license: string, start: long, end: long, coverage: double, matched_words: long>>"
    return docs.select(
        "doc_id",
        map_texts(
            TemplateIndex(templates, min_coverage).scan, docs["text"], schema
        ).alias("licenses"),
    )


def winnow(hashes: np.ndarray, window_size: int = WINDOW) -> np.ndarray:
    """Return the indices of the hashes that are the minimum of at least one sliding window."""
    num_windows = max(0, len(hashes) - window_size + 1)
    window_mins = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        np.minimum(window_mins, hashes[shift : shift + num_windows], out=window_mins)
    is_selected = np.zeros(len(hashes), bool)
    for shift in range(window_size):
        is_selected[shift : shift + num_windows] |= (
            hashes[shift : shift + num_windows] == window_mins
        )
    return np.flatnonzero(is_selected)


def banded_alignment(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> list[tuple[int, int]]:
    """Return the matching index pairs (i, j) of the best local alignment (Smith and Waterman, 1981).

    The alignment is restricted to the band `low` <= j - i <= `high`.
    """
    width = high - low + 1
    positions = np.arange(len(template))[:, None] + np.arange(low, high + 1)
    is_match = (
        (positions >= 0)
        & (positions < len(text))
        & (text.take(positions, mode="clip") == template[:, None])
    )
    match_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = np.arange(width) * GAP
    # Row i + 1 holds the best scores of alignments ending at template word i, indexed by diagonal.
    scores = np.zeros((len(template) + 1, width + 1), int)
    for prev_row, row, match_row in zip(
        scores[:-1], scores[1:], match_scores, strict=True
    ):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0
        )
        row[:-1] = (
            np.maximum.accumulate(candidate_scores - gap_penalties) + gap_penalties
        )

    pairs = []
    i, diagonal = divmod(int(scores.argmax()), width + 1)
    while (score := scores[i, diagonal]) > 0:
        if score == scores[i - 1, diagonal] + match_scores[i - 1, diagonal]:
            i -= 1
            if is_match[i, diagonal]:
                pairs.append((i, i + low + diagonal))
        elif score == scores[i - 1, diagonal + 1] + GAP:
            i, diagonal = i - 1, diagonal + 1
        else:
            diagonal -= 1
    return pairs[::-1]


class _TemplateEntry(NamedTuple):
    license: str
    words: np.ndarray
    required: set[int]
    fingerprints: int


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float = MIN_COVERAGE
    ) -> None:
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"Scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time."
            )
        self._min_coverage = min_coverage
        self._entries: list[_TemplateEntry] = []
        postings = defaultdict(list)
        for template_idx, template in enumerate(templates):
            words = TokenizedBatch(pa.array([template.text]))
            letter_offsets, hashes = _fingerprints(words)
            if not len(hashes):
                raise ValueError(
                    f"A template needs {GRAM + WINDOW - 1} letters or digits: {template.text!r}"
                )
            for position, fingerprint in zip(
                _word_index_at(words, letter_offsets).tolist(),
                hashes.tolist(),
                strict=True,
            ):
                postings[fingerprint].append((template_idx, position))
            required_hashes = set(
                TokenizedBatch(pa.array([template.required])).hashes.tolist()
            )
            self._entries.append(
                _TemplateEntry(
                    template.license, words.hashes, required_hashes, len(set(hashes))
                )
            )
        self._fingerprints = np.array(list(postings), np.int64)
        self._postings = list(postings.values())

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        words = TokenizedBatch(texts)
        letter_offsets, hashes = _fingerprints(words)
        hit_indices, fingerprint_ids = look_up(hashes, self._fingerprints)
        hits_by_candidate = defaultdict(list)
        for word_idx, fingerprint_id in zip(
            _word_index_at(words, letter_offsets[hit_indices]).tolist(),
            fingerprint_ids.tolist(),
            strict=True,
        ):
            row = int(words.rows[word_idx])
            for template_idx, position in self._postings[fingerprint_id]:
                hits_by_candidate[row, template_idx].append(
                    (word_idx - int(words.offsets[row]) - position, fingerprint_id)
                )

        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        for (row, template_idx), hits in hits_by_candidate.items():
            entry = self._entries[template_idx]
            doc_slice = slice(*words.offsets[row : row + 2])
            for positions in self._alignments(entry, words.hashes[doc_slice], hits):
                start = int(words.starts[doc_slice][positions[0]])
                end = int(words.ends[doc_slice][positions[-1]])
                matches[row].append(
                    Match(
                        entry.license,
                        start,
                        end,
                        len(positions) / len(entry.words),
                        len(positions),
                    )
                )
        return [_drop_overlapping_matches(doc_matches) for doc_matches in matches]

    def _alignments(
        self, entry: _TemplateEntry, text: np.ndarray, hits: list[tuple[int, int]]
    ) -> Iterator[list[int]]:
        """Yield the matched word positions of each qualifying alignment.

        `hits` holds (diagonal, fingerprint) pairs. Only bands with enough distinct fingerprints are aligned.
        """
        for low, high, num_fingerprints in _find_diagonal_bands(
            hits, max(ALIGNMENT_BAND, len(entry.words) // 2)
        ):
            if num_fingerprints < MIN_FINGERPRINT_SHARE * entry.fingerprints:
                continue
            offset = max(0, low - ALIGNMENT_BAND)
            region = text[
                offset : max(0, high + ALIGNMENT_BAND + len(entry.words))
            ].copy()
            while entry.required.issubset(region.tolist()):
                pairs = banded_alignment(
                    entry.words,
                    region,
                    low - ALIGNMENT_BAND - offset,
                    high + ALIGNMENT_BAND - offset,
                )
                if not pairs or len(pairs) < self._min_coverage * len(entry.words):
                    break
                positions = [j for _, j in pairs]
                if entry.required.issubset(region[positions].tolist()):
                    yield [offset + position for position in positions]
                # Mask the matched words and retry, since a short notice may occur several times in one band.
                region[positions] = 0


def _fingerprints(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting letter offset and hash of each fingerprint, excluding n-grams that span two texts."""
    ngram_hashes = words.letters.windows(GRAM)
    text_starts = np.append(words.first_letters, 0)[words.offsets[1:-1]]
    boundary_indices = (text_starts[:, None] - np.arange(1, GRAM)).ravel()
    sentinel = np.iinfo(np.int64).min
    ngram_hashes[
        boundary_indices[
            (boundary_indices >= 0) & (boundary_indices < len(ngram_hashes))
        ]
    ] = sentinel
    letter_offsets = winnow(ngram_hashes)
    letter_offsets = letter_offsets[ngram_hashes[letter_offsets] != sentinel]
    return letter_offsets, ngram_hashes[letter_offsets]


def _word_index_at(words: TokenizedBatch, letter_offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first_letters, letter_offsets, "right") - 1


def _find_diagonal_bands(
    hits: list[tuple[int, int]], max_width: int
) -> Iterator[tuple[int, int, int]]:
    """Cluster hits by diagonal and return (min diagonal, max diagonal, distinct fingerprint count) for each cluster."""
    clusters: list[list[tuple[int, int]]] = []
    for diagonal, fingerprint in sorted(hits):
        if (
            not clusters
            or diagonal - clusters[-1][-1][0] > ALIGNMENT_BAND
            or diagonal - clusters[-1][0][0] > max_width
        ):
            clusters.append([])
        clusters[-1].append((diagonal, fingerprint))
    return (
        (
            cluster[0][0],
            cluster[-1][0],
            len({fingerprint for _, fingerprint in cluster}),
        )
        for cluster in clusters
    )


def _drop_overlapping_matches(matches: list[Match]) -> list[Match]:
    is_covered = np.zeros(max((match.end for match in matches), default=0), bool)
    selected_matches = []
    for match in sorted(
        matches,
        key=lambda match: (match.matched_words * (1 / match.coverage - 2), match),
    ):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            selected_matches.append(match)
    return sorted(selected_matches, key=lambda match: match.start)
