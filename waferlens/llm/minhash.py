"""Batched one-permutation MinHash with optimal densification (Li et al., 2012; Shrivastava, 2017).

A text's shingle set holds its distinct word n-grams of length ``size``, after ASCII lowercasing. A text with fewer
words has its full word sequence as its only shingle, and a text with no words has no shingles.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from waferlens.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    make_struct_array,
    split_lowered_words,
)

FINGERPRINT_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>"


@lru_cache(maxsize=2)
def shingle_set(text: bytes, size: int) -> frozenset[tuple[bytes, ...]]:
    """Return the unhashed shingles for exact comparison.

    Cached because the centre of a star graph of candidate pairs is requested many times in a row.
    """
    words = text.lower().split()
    return frozenset(zip(*(words[start:] for start in range(min(size, len(words))))))


def compute_shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, deduplicated 64-bit shingle hashes, and the per-text offsets."""
    words, word_offsets = split_lowered_words(texts)
    words = words.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad after each text to complete a short text's shingle and keep shingles from crossing text boundaries.
    n_words = np.diff(word_offsets)
    padded = np.zeros(len(words) + size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + size * offsets_to_segment_ids(word_offsets)] = (
        word_hashes[words.indices.to_numpy()]
    )
    window_hashes = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        window_hashes = _splitmix64_finalize(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    offsets = lengths_to_offsets(np.maximum(n_words - size + 1, n_words > 0))
    text_ids = offsets_to_segment_ids(offsets)
    hashes = window_hashes[
        np.arange(offsets[-1]) + (word_offsets - offsets)[text_ids] + size * text_ids
    ]
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_distinct = _differs_from_previous(hashes) | _differs_from_previous(text_ids)
    return hashes[is_distinct], lengths_to_offsets(
        np.bincount(text_ids[is_distinct], minlength=len(texts))
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return MinHash signatures: each set's minimum hash in each of ``bins`` equal-width ranges.

    An empty bin copies the first non-empty bin in its own random probe sequence. All sets share these sequences, so
    two sets collide in any bin with probability equal to their Jaccard similarity. An empty set's signature is all zeros.
    """
    bin_indices = offsets_to_segment_ids(offsets) * bins + (
        (hashes >> 32) * bins >> 32
    ).astype(np.int64)
    is_bin_min = _differs_from_previous(bin_indices)
    signatures = np.zeros((len(offsets) - 1) * bins, np.uint64)
    is_filled = np.zeros((len(offsets) - 1) * bins, bool)
    signatures[bin_indices[is_bin_min]], is_filled[bin_indices] = (
        hashes[is_bin_min],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, bins))
    for attempt in count(1):
        if not len(empty_bins):
            return signatures.reshape(-1, bins)
        probes = (
            _splitmix64_finalize(
                np.arange(attempt * bins, (attempt + 1) * bins, dtype=np.uint64)
            )
            % bins
        )
        source_bins = (
            empty_bins + (probes.astype(np.int64) - np.arange(bins))[empty_bins % bins]
        )
        is_source_filled = is_filled[source_bins]
        signatures[empty_bins[is_source_filled]] = signatures[
            source_bins[is_source_filled]
        ]
        empty_bins = empty_bins[~is_source_filled]


def fingerprints(
    texts: pa.Array, size: int, bands: int, band_rows: int
) -> pa.StructArray:
    """Return each text's shingle count, a 128-bit digest of its shingle set, and one LSH bucket per signature band."""
    hashes, offsets = compute_shingle_hashes(texts, size)
    banded_signatures = compute_signatures(hashes, offsets, bands * band_rows).reshape(
        len(texts), band_rows, bands
    )
    buckets = np.arange(bands, dtype=np.uint64)
    for row in range(band_rows):
        buckets = _splitmix64_finalize(buckets + banded_signatures[:, row])
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    return make_struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        buckets=pa.ListArray.from_arrays(
            bands * np.arange(len(texts) + 1), buckets.view(np.int64).ravel()
        ),
    )


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
