"""A hash index of the word n-grams (windows) in test items, used to scan batches of texts for overlap.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Words are dictionary-encoded
using the items' vocabulary, so windows with an out-of-vocabulary word are skipped before hashing. Hash matches are
only candidates; each is verified by comparing the words.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waferlens.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    make_struct_array,
)

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_IS_IN_WORD = bytes(code not in _SEPARATORS for code in range(256))
_LOWER_CASE = bytes(range(256)).lower()
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _TokenizedTexts(NamedTuple):
    """The flattened tokens of a batch, the token offsets of each text, and each token's byte range within its text."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WindowSet:
    """An index of all ``width``-word windows in the items' texts. A shorter, non-empty item forms a single window."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, width: int):
        tokens = _split(texts)
        encoded = tokens.values.dictionary_encode()
        item_indices = offsets_to_segment_ids(tokens.offsets)
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()

        window_lengths = np.minimum(np.diff(tokens.offsets), width)[item_indices]
        max_lengths = tokens.offsets[item_indices + 1] - np.arange(len(item_indices))
        self._used_lengths = set(np.unique(window_lengths).tolist())
        window_hashes = np.zeros(len(item_indices), np.uint64)
        for length, starts, hashes in _iter_window_hashes(
            self._words, max_lengths, self._used_lengths
        ):
            matches_length = window_lengths[starts] == length
            window_hashes[starts[matches_length]] = hashes[matches_length]

        # Sort by hash to group identical windows, then deduplicate them into one entry with a list of items.
        starts = np.flatnonzero(max_lengths >= window_lengths)
        starts = starts[np.argsort(window_hashes[starts], kind="stable")]
        lengths = window_lengths[starts]
        is_new = np.ones(len(starts), bool)
        min_lengths = np.minimum(lengths[1:], lengths[:-1])
        is_new[1:] = (lengths[1:] != lengths[:-1]) | ~_windows_equal(
            self._words, starts[1:], self._words, starts[:-1], min_lengths
        )
        self._hashes = window_hashes[starts[is_new]]
        self._starts = starts[is_new].astype(np.int32)
        self._lengths = lengths[is_new].astype(np.min_scalar_type(width))
        self._items = item_indices[starts].astype(np.int32)
        self._item_offsets = np.append(np.flatnonzero(is_new), len(starts)).astype(
            np.int32
        )

        bucket_bits = (2 * len(self._hashes) + 1).bit_length()
        self._shift = np.uint64(64 - bucket_bits)
        self._buckets = lengths_to_offsets(
            np.bincount(self._bucket(self._hashes), minlength=1 << bucket_bits)
        ).astype(np.int32)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words``, the ``spans`` covered by matching windows, and the matched ``items``."""
        tokens = _split(texts)
        text_indices = offsets_to_segment_ids(tokens.offsets)
        starts, entries = self._occurrences(tokens, text_indices)
        return make_struct_array(
            n_words=np.diff(tokens.offsets),
            spans=_merge_spans(
                tokens, text_indices, starts, starts + self._lengths[entries]
            ),
            items=self._items_by_text(text_indices[starts], entries, len(texts)),
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def _occurrences(
        self, tokens: _TokenizedTexts, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash table entry of each verified match."""
        token_ids = (
            pc.index_in(tokens.values, self._vocabulary).fill_null(-1).to_numpy()
        )
        positions = np.arange(len(token_ids))
        stops = np.where(token_ids < 0, positions, tokens.offsets[1:][text_indices])
        max_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions

        matches = [np.zeros((2, 0), np.int64)]
        for length, starts, hashes in _iter_window_hashes(
            token_ids, max_lengths, self._used_lengths
        ):
            bucket = self._bucket(hashes)
            entries, probe_indices = expand_ranges(
                self._buckets[bucket], self._buckets[bucket + 1]
            )
            is_candidate = (self._hashes[entries] == hashes[probe_indices]) & (
                self._lengths[entries] == length
            )
            starts = starts[probe_indices[is_candidate]]
            entries = entries[is_candidate]
            is_match = _windows_equal(
                token_ids,
                starts,
                self._words,
                self._starts[entries],
                np.full(len(starts), length),
            )
            matches.append(np.stack([starts, entries])[:, is_match])
        return tuple(np.hstack(matches))

    def _items_by_text(
        self, match_text_indices: np.ndarray, entries: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Return the distinct item IDs matched by each text.

        Texts are processed one at a time, since a window shared by many items would multiply a whole batch's matches.
        """
        unique_pairs = np.unique(match_text_indices << 32 | entries)
        matched_texts, group_starts = np.unique(unique_pairs >> 32, return_index=True)
        item_lists = [np.zeros(0, np.int32)]
        counts = np.zeros(n_texts, np.int64)
        for text_index, (start, stop) in zip(
            matched_texts, pairwise([*group_starts, len(unique_pairs)])
        ):
            text_entries = unique_pairs[start:stop] & 0xFFFFFFFF
            item_lists.append(
                np.unique(
                    self._items[
                        expand_ranges(
                            self._item_offsets[text_entries],
                            self._item_offsets[text_entries + 1],
                        )[0]
                    ]
                )
            )
            counts[text_index] = len(item_lists[-1])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), self._item_ids.take(np.concatenate(item_lists))
        )


def _split(texts: pa.Array) -> _TokenizedTexts:
    data, text_offsets = get_bytes_and_offsets(texts)
    # Insert a separator before each text and after the last, so that every word has a boundary on both sides.
    padded = np.insert(data, text_offsets, ord(" ")).tobytes()
    text_offsets = text_offsets + np.arange(len(text_offsets))
    is_in_word = np.frombuffer(padded.translate(_IS_IN_WORD), bool)
    starts, ends = np.flatnonzero(is_in_word[1:] != is_in_word[:-1]).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(padded.translate(_LOWER_CASE, _SEPARATORS)),
    ]
    offsets = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(offsets))
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return _TokenizedTexts(values, offsets, starts - base_offsets, ends - base_offsets)


def _iter_window_hashes(
    token_ids: np.ndarray, max_lengths: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the start positions and hashes of all windows of that length.

    ``max_lengths`` holds the length of the longest window that may start at each token.
    """
    starts = np.flatnonzero(max_lengths >= min(lengths, default=1))
    hashes = np.zeros(len(starts), np.uint64)
    for previous_length, length in pairwise([0, *sorted(lengths)]):
        fits = max_lengths[starts] >= length
        starts, hashes = starts[fits], hashes[fits]
        for offset in range(previous_length, length):
            hashes = (
                hashes + (token_ids[starts + offset] + 1).astype(np.uint64)
            ) * _MULTIPLIER
        yield length, starts, hashes


def _windows_equal(
    left_ids: np.ndarray,
    left_starts: np.ndarray,
    right_ids: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of windows, given by its start positions and length, has identical tokens."""
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(lengths.max(initial=0)):
        clamped_offsets = np.minimum(offset, lengths - 1)
        is_equal &= (
            left_ids[left_starts + clamped_offsets]
            == right_ids[right_starts + clamped_offsets]
        )
    return is_equal


def _merge_spans(
    tokens: _TokenizedTexts,
    text_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> pa.ListArray:
    """Merge overlapping or adjacent token ranges within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_stops[:-1]) | (
        text_indices[starts[1:]] != text_indices[starts[:-1]]
    )
    span_starts = starts[is_boundary[:-1]]
    span_stops = max_stops[is_boundary[1:]]
    base_offsets = tokens.offsets[text_indices[span_starts]]
    spans = make_struct_array(
        first_word=span_starts - base_offsets,
        stop_word=span_stops - base_offsets,
        start=tokens.starts[span_starts],
        end=tokens.ends[span_stops - 1],
    )
    return pa.ListArray.from_arrays(np.searchsorted(span_starts, tokens.offsets), spans)
