"""Lexicon and regex voters (weak labeling functions) for text toxicity, and the term hashing they use."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.batches import look_up
from farehouse.llm.words import TokenizedBatch

CLEAN, TOXIC = 0, 1

# Abusive words, by category and language.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin fool loser losers clown jerk dimwit halfwit freak creep",
    "contempt": "stupid dumb pathetic worthless useless disgusting brainless idiotic moronic repulsive vile",
    "dehumanising": "scum scumbag trash garbage filth vermin subhuman lowlife degenerate",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bastard bitch dickhead wanker prick",
    "german": "arschloch dummkopf trottel vollidiot mistkerl abschaum scheiße wichser drecksau",
    "french": "connard connasse salaud abruti crétin imbécile ordure merde enfoiré",
    "spanish": "idiota imbécil estúpido estúpida gilipollas cabrón pendejo mierda escoria",
}

# Regular expressions for abusive phrases, in RE2 syntax.
PHRASES = {
    "attack": r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:idiot|moron|loser|fool|stupid|disgrace)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|screw you|piss off|nobody likes you)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|stab|strangle) you|(?:kill|hang) yourself|hope you die)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]+t|b[*#@!1]+tch|a[*$]{2}hole)",
}

# All regex voters (abusive phrases and style markers), as name -> (label, pattern).
PATTERNS = {
    **{name: (TOXIC, pattern) for name, pattern in PHRASES.items()},
    "shouting": (TOXIC, r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!"),
    "courtesy": (
        CLEAN,
        r"(?i)\b(?:thank you|kind regards|best wishes|vielen dank|merci beaucoup|muchas gracias)\b",
    ),
    "citation": (CLEAN, r"\bet al\.|\bdoi:|\bISBN\b"),
}

# Voters based on a text's total lexicon and phrase hits and its word count, as name -> (label, predicate).
COUNT_RULES = {
    "no_abuse": (CLEAN, lambda hit_count, word_count: hit_count == 0),
    "stray_abuse": (
        CLEAN,
        lambda hit_count, word_count: (hit_count > 0) & (hit_count * 250 < word_count),
    ),
    "repeated_abuse": (TOXIC, lambda hit_count, word_count: hit_count >= 2),
    "dense_abuse": (TOXIC, lambda hit_count, word_count: hit_count * 100 > word_count),
}

STEM_LENGTHS = (4, 5, 6)

# Flag bit that is set in stem hashes and cleared in whole-word hashes.
STEM_BIT = 1


def terms(tokens: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems (fixed-length prefixes), and the word index of each hash."""
    hashes = [tokens.hashes & ~STEM_BIT]
    word_indices = [np.arange(len(tokens.hashes))]
    for length in STEM_LENGTHS:
        word_indices.append(np.flatnonzero(tokens.lengths >= length))
        starts = tokens.first_letters[word_indices[-1]]
        hashes.append(tokens.letters.between(starts, starts + length) | STEM_BIT)
    return np.concatenate(hashes), np.concatenate(word_indices)


def is_stem(hashes: np.ndarray) -> np.ndarray:
    return hashes & STEM_BIT != 0


class VoterEnsemble:
    """The built-in voters, plus one voter per extra lexicon of abusive term hashes (see `terms`)."""

    def __init__(self, extra_lexicons: Mapping[str, np.ndarray]) -> None:
        builtin_terms = {
            name: terms(TokenizedBatch(pa.array([words])))[0]
            for name, words in LEXICONS.items()
        }
        lexicons = {
            name: hashes[~is_stem(hashes)] for name, hashes in builtin_terms.items()
        } | dict(extra_lexicons)
        self.abusive_terms = np.unique(np.concatenate(list(lexicons.values())))
        self._lexicon_bits = sum(
            np.isin(self.abusive_terms, hashes) << bit
            for bit, hashes in enumerate(lexicons.values())
        )
        self.names = [*lexicons, *PATTERNS, *COUNT_RULES]
        self.votes_for = np.array(
            [TOXIC] * len(lexicons)
            + [label for label, _ in (PATTERNS | COUNT_RULES).values()]
        )

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return an int64 bitmask per text, where bit `i` is set if voter `i` fires."""
        tokens = TokenizedBatch(texts)
        hashes, word_indices = terms(tokens)
        hits, term_indices = look_up(hashes, self.abusive_terms)
        vote_masks = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            vote_masks,
            tokens.rows[word_indices[hits]],
            self._lexicon_bits[term_indices],
        )

        hit_counts = np.bincount(
            tokens.rows[np.unique(word_indices[hits])], minlength=len(texts)
        )
        for name, (_, pattern) in PATTERNS.items():
            matches = np.asarray(pc.match_substring_regex(texts, pattern))
            vote_masks[matches] |= 1 << self.names.index(name)
            if name in PHRASES:
                hit_counts += matches
        for name, (_, predicate) in COUNT_RULES.items():
            vote_masks[predicate(hit_counts, tokens.counts)] |= 1 << self.names.index(
                name
            )
        return vote_masks

    def fired(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a boolean matrix with one column per voter."""
        return vote_masks[:, None] >> np.arange(len(self.names)) & 1 == 1
