"""Toxicity feature extraction from lexicon matches, weighted by term, edit distance and surrounding context."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waferlens.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)
from waferlens.llm.fuzzy import FuzzyLexicon

# English, German, French and Spanish cue words that mark an insult as directed at someone, or as only reported or negated.
SECOND_PERSON_WORDS = (
    "you your yourself u du dich dein deine tu toi vous tú eres usted".split()
)
MENTION_CUE_WORDS = (
    "said says wrote called calling word term slur insult quote not never "
    "sagte schrieb nannte wort begriff kein keine dit écrit traité mot terme dijo escribió llamó palabra término"
).split()

_MARKERS = _CLAUSE_ENDS, _OPENS, _CLOSES = "\x01\x02\x03"
_QUOTE_PATTERN = "[\"'‘’‚“”„«»‹›]"
_OPENING_QUOTE_PATTERN = rf"(?:^|[\s(\[:]){_QUOTE_PATTERN}+([\pL\pN¡¿$@*])|«\s"
_CLOSING_QUOTE_PATTERN = rf"{_QUOTE_PATTERN}+(?:$|[^\pL\pN])"
_MASK_CHARS = "*$@"
_CLAUSE_END_PATTERN = r"[,;.!?…–—]+"
_SEPARATOR_PATTERN = rf"[^\pL\pM\pN\s{_MASK_CHARS}{_MARKERS}]+"

_WEIGHT_PER_EDIT = 0.75
_CUE_WINDOW = 3
_QUOTE_WINDOW = 40
_PEAK_WINDOW = 100


def tokens(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase words plus quote and clause markers, keeping inner mask characters as in ``st*pid``."""
    marked = pc.replace_substring_regex(pc.utf8_lower(texts), f"[{_MARKERS}]", " ")
    marked = pc.replace_substring_regex(
        marked, _OPENING_QUOTE_PATTERN, rf" {_OPENS} \1"
    )
    marked = pc.replace_substring_regex(marked, _CLOSING_QUOTE_PATTERN, f" {_CLOSES} ")
    marked = pc.replace_substring_regex(
        marked, _CLAUSE_END_PATTERN, f" {_CLAUSE_ENDS} "
    )
    words, offsets = split_words(
        pc.replace_substring_regex(marked, _SEPARATOR_PATTERN, " ")
    )
    return pc.ascii_trim(words, _MASK_CHARS), offsets


def distinct_words(texts: pa.Array) -> TokenizedTexts:
    """Return the deduplicated ``tokens`` of each text, excluding markers and empty tokens."""
    words, offsets = tokens(texts)
    words = words.dictionary_encode()
    token_ids = words.indices.to_numpy()
    is_word = ~_is_in(words.dictionary, ["", *_MARKERS])[token_ids]
    pairs = pc.unique(
        pa.array((offsets_to_segment_ids(offsets) << 32 | token_ids)[is_word])
    ).to_numpy()
    return words.dictionary.take(pairs & 0xFFFFFFFF), lengths_to_offsets(
        np.bincount(pairs >> 32, minlength=len(texts))
    )


class ToxicityFeatureExtractor:
    """Extracts the input features of the toxicity model from texts."""

    def __init__(self, term_weights: Mapping[str, float], allowlist: Collection[str]):
        self._terms = dict(term_weights)
        self._innocent_words = allowlist

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        """The fuzzy matcher, built lazily so that a worker can reuse its automaton across tasks."""
        return FuzzyLexicon(self._terms)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, containing a bias term of 1 and six log1p-scaled features.

        The features are the total weight of direct matches (neither quoted nor mentioned), the peak of that weight
        in a sliding window, the text length, and the total weights of addressed, mentioned and quoted matches.
        A cue word only applies within its clause. If two cues precede a match, the nearer one takes precedence.
        """
        words, offsets = tokens(texts)
        words = words.dictionary_encode()
        token_ids = words.indices.to_numpy()
        weights = np.fromiter(map(self._weight, words.dictionary.to_pylist()), float)
        matches = np.flatnonzero((weights > 0)[token_ids])
        text_ids = np.searchsorted(offsets, matches, "right") - 1
        starts = offsets[text_ids]
        stops = offsets[text_ids + 1]

        def distances_to(targets: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """Return the distances from each match to the previous and next target token in the same text."""
            positions = np.concatenate(
                [
                    [-1],
                    np.flatnonzero(_is_in(words.dictionary, targets)[token_ids]),
                    offsets[-1:],
                ]
            )
            prev_pos = positions[np.searchsorted(positions, matches) - 1]
            next_pos = positions[np.searchsorted(positions, matches, "right")]
            return np.where(prev_pos >= starts, matches - prev_pos, np.inf), np.where(
                next_pos < stops, next_pos - matches, np.inf
            )

        (since_open, to_open), (since_close, to_close) = distances_to(
            [_OPENS]
        ), distances_to([_CLOSES])
        is_quoted = (
            (since_open < since_close)
            & (to_close < to_open)
            & (since_open + to_close <= _QUOTE_WINDOW)
        )
        since_clause, to_clause = distances_to([_CLAUSE_ENDS, _CLOSES])
        lookbehind = np.minimum(since_clause, _CUE_WINDOW)
        lookahead = np.minimum(to_clause, _CUE_WINDOW)
        (since_mention, _), (since_address, to_address) = distances_to(
            MENTION_CUE_WORDS
        ), distances_to(SECOND_PERSON_WORDS)
        is_mentioned = (
            ~is_quoted & (since_mention <= lookbehind) & (since_mention < since_address)
        )
        is_direct = ~is_quoted & ~is_mentioned
        is_addressed = is_direct & (
            (since_address <= lookbehind) | (to_address <= lookahead)
        )
        match_weights = weights[token_ids[matches]]

        prefix_sums = np.concatenate([[0], np.cumsum(match_weights * is_direct)])
        window_sums = (
            prefix_sums[
                np.searchsorted(matches, np.minimum(matches + _PEAK_WINDOW, stops))
            ]
            - prefix_sums[:-1]
        )
        peak = np.zeros(len(texts))
        np.maximum.at(peak, text_ids, window_sums.round(6))
        masks = is_direct, is_addressed, is_mentioned, is_quoted
        direct_total, *context_totals = (
            np.bincount(text_ids, match_weights * mask, len(texts)) for mask in masks
        )
        raw_features = [
            direct_total,
            peak,
            np.diff(offsets) / _PEAK_WINDOW,
            *context_totals,
        ]
        return np.column_stack([np.ones(len(texts)), *np.log1p(raw_features)])

    def _weight(self, word: str) -> float:
        match = self._lexicon.nearest(word)
        if match is None or word in self._innocent_words:
            return 0.0
        edit_distance, term = match
        return self._terms[term] * _WEIGHT_PER_EDIT**edit_distance


def _is_in(words: pa.Array, targets: list[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(targets, words.type)).to_numpy(zero_copy_only=False)
