"""Next-bit predictors based on corpus-level context counts and on earlier matches in the same text.

A text is encoded as its UTF-8 bytes plus an end marker. Each byte is packed with its history into a 64-bit *n-gram*;
parameters named ``situations`` are arrays of these. From the most significant bit, an n-gram holds the five preceding
bytes (most recent first), a 16-bit hash of up to three earlier bytes of the same word, and the byte itself.

Every predictor's context is a subset of these bits, so one set of n-gram counts serves all predictors. A *pair* is a
context and its successor byte. Sorting makes pairs with the same context contiguous, and their counts give the odds
of each bit conditioned on the preceding bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from waferlens.llm.batches import get_bytes_and_offsets, chunks, expand_ranges

# Log-odds are quantized to int8 with this step size, so the values for a byte's eight bits pack into one uint64.
LOG_ODDS_QUANTIZATION_STEP = 1 / 12
# The log-odds, in quantization steps, that a match prediction assigns to each bit of the predicted byte.
MATCH_LOG_ODDS_STEPS = 18
NUM_GATES = 6

# This byte never occurs in UTF-8.
_END_MARKER = 0xFF
_PSEUDO_COUNT = 0.1
_CONFIDENT_CONTEXT_COUNT = 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EXACT_CONTEXT_BYTES = 5
# Fixed-order contexts store a tag below this value in the hash field, so they can share a table with word contexts.
_MIN_HASH = 8
_PAIR_MASKS = np.array(
    [
        (1 << 64) - (1 << (64 - 8 * count)) | 0xFF
        for count in range(_EXACT_CONTEXT_BYTES + 1)
    ],
    np.uint64,
)
_WORD_MASKS = np.append(_PAIR_MASKS[:-1], ~np.uint64(0))
_WORD_POSITION_BUCKETS = np.array([0, 0, 1, 1, 1, 2], np.uint8)
# The number of leading bits that two bytes share, indexed by their XOR.
_COMMON_PREFIX_BITS = np.array([8 - xor.bit_length() for xor in range(256)])
# Long arrays are processed in slices that fit in the CPU cache.
_SLICE_SIZE = 1 << 16
# Batch size for comparing pairs with the successors of their contexts. Each context has at most 256 successors.
_PAIRS_PER_COMPARISON = 1 << 12
_INDEX_LEVELS = 3
_SEEN_BITS = 18


@dataclass(frozen=True)
class ContextPredictor:
    """Predicts from corpus counts, given the last ``order`` bytes or, if None, up to eight bytes of the current word."""

    order: int | None

    def __post_init__(self):
        if self.order not in (None, *range(_EXACT_CONTEXT_BYTES + 1)):
            raise ValueError(
                f"The order must be None or from 0 to {_EXACT_CONTEXT_BYTES}"
            )

    def pairs(self, situations: np.ndarray) -> np.ndarray:
        """Extract this predictor's (context, byte) pair from each n-gram."""
        if self.order is None:
            return situations & _WORD_MASKS.take(_position_in_word(situations))
        return situations & _PAIR_MASKS[self.order] | np.uint64((self.order + 1) << 8)


@dataclass(frozen=True)
class MatchPredictor:
    """Predicts the byte that followed the previous occurrence of the last ``order`` bytes (1 or 2) in the same text."""

    order: int

    def __post_init__(self):
        if self.order not in (1, 2):
            raise ValueError("The order must be 1 or 2")

    def wrong_bits(self, situations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each n-gram's mask of mispredicted bits, or 256 if there is no match. ``offsets`` delimits the texts."""
        contexts = (situations >> np.uint64(64 - 8 * self.order)).astype(np.uint16)
        sort_order = np.argsort(contexts, kind="stable")
        keys = np.repeat(np.arange(len(offsets) - 1) << 24, np.diff(offsets))
        keys |= contexts.astype(np.int32) << 8 | situations.astype(np.uint8)
        keys = keys.take(sort_order)
        # Adjacent keys with the same text and context differ only in the mispredicted bits.
        wrong_bits = np.full(len(situations), 256, np.uint16)
        wrong_bits[sort_order[1:]] = np.minimum(keys[1:] ^ keys[:-1], 256).astype(
            np.uint16
        )
        return wrong_bits


def _match_bit_votes(wrong_bits: int) -> list[int]:
    """Return per-bit log-odds: positive before the first mispredicted bit, negative at that bit, and zero after it."""
    return (
        [MATCH_LOG_ODDS_STEPS] * (8 - wrong_bits.bit_length())
        + [-MATCH_LOG_ODDS_STEPS]
        + [0] * 7
    )[:8]


# Packed log-odds of the observed bits, indexed by the result of ``MatchPredictor.wrong_bits``.
MATCH_BIT_VOTES = (
    np.array([*map(_match_bit_votes, range(256)), [0] * 8], np.int8)
    .view(np.uint64)
    .ravel()
)


class HashIndex:
    """Multi-level hash index over distinct keys, which may miss a few. Collisions push rarer keys to the next level."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._keys = keys
        self._levels = []
        is_unindexed = np.ones(len(keys), bool)
        for level in range(_INDEX_LEVELS):
            self._levels.append(
                table := np.zeros(
                    1 << (int(is_unindexed.sum()) + 1).bit_length(), np.int32
                )
            )
            for min_count in (1, 3, 16, 128):
                for chunk in iter_slices(len(keys)):
                    indices = (
                        np.flatnonzero(
                            is_unindexed[chunk] & (counts[chunk] >= min_count)
                        )
                        + chunk.start
                    )
                    table[self._slots(keys[indices], level)] = indices
            for chunk in iter_slices(len(keys)):
                is_unindexed[chunk] &= (
                    keys.take(self._guess(keys[chunk], level)) != keys[chunk]
                )

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each query key and the positions of the misses, whose indices point to other keys."""
        indices = self._guess(query_keys, 0)
        misses = np.flatnonzero(self._keys.take(indices) != query_keys)
        for level in range(1, _INDEX_LEVELS):
            remaining_keys = query_keys.take(misses)
            indices[misses] = candidates = self._guess(remaining_keys, level)
            misses = misses.compress(self._keys.take(candidates) != remaining_keys)
        return indices, misses

    def _guess(self, keys: np.ndarray, level: int) -> np.ndarray:
        return self._levels[level].take(self._slots(keys, level)).astype(np.int64)

    def _slots(self, keys: np.ndarray, level: int) -> np.ndarray:
        # Vary the hash by level so that keys that collide on one level are separated on the next.
        return hash_keys(
            keys ^ keys >> (29 + level) if level else keys,
            len(self._levels[level]).bit_length() - 1,
        )


class SuccessorTable:
    """Successor byte counts for distinct contexts. Each has a range of ``followers``, packed as ``count * 256 + byte``."""

    def __init__(
        self, contexts: np.ndarray, offsets: np.ndarray, followers: np.ndarray
    ):
        sort_order = np.argsort(contexts)
        # Append a sentinel greater than every context to keep binary search results in bounds.
        self._contexts = np.append(contexts[sort_order], ~np.uint64(0))
        self._starts = offsets[sort_order].astype(np.min_scalar_type(len(followers)))
        self._sizes = np.diff(offsets)[sort_order].astype(np.uint16)
        self._bytes = followers.astype(np.uint8)
        self._counts = (followers >> 8).astype(
            np.min_scalar_type(followers.max(initial=0) >> 8)
        )

    def knows_context(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether each pair's context is in the table. Fastest when the pairs are sorted."""
        return self._find_contexts(pairs)[1]

    def predict(
        self, pairs: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's per-bit log-odds and context count, excluding ``left_out`` occurrences of the pair itself.

        A bit has zero log-odds if its prefix was never observed in that context. Fastest when the pairs are sorted.
        """
        context_indices, is_known = self._find_contexts(pairs)
        known_indices = np.flatnonzero(is_known)
        log_odds = np.zeros(len(pairs), np.uint64)
        totals = np.zeros(len(pairs), np.int64)
        for batch in (
            known_indices[chunk]
            for chunk in iter_slices(len(known_indices), _PAIRS_PER_COMPARISON)
        ):
            log_odds[batch], totals[batch] = self._against_followers(
                pairs[batch], context_indices[batch], left_out
            )
        return log_odds, totals

    def _find_contexts(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_indices = self._contexts.searchsorted(pairs >> 8)
        return context_indices, self._contexts.take(context_indices) == pairs >> 8

    def _against_followers(
        self, pairs: np.ndarray, contexts: np.ndarray, left_out: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count each successor as positive for the leading bits it shares with a pair's byte, and negative for the next."""
        starts = self._starts.take(contexts).astype(np.int64)
        successor_indices, pair_ids = expand_ranges(
            starts, starts + self._sizes.take(contexts)
        )
        prefix_lengths = _COMMON_PREFIX_BITS.take(
            self._bytes.take(successor_indices) ^ pairs.astype(np.uint8).take(pair_ids)
        )
        prefix_counts = np.bincount(
            prefix_lengths * len(pairs) + pair_ids,
            self._counts.take(successor_indices),
            9 * len(pairs),
        )
        prefix_counts = prefix_counts.reshape(9, -1)
        log_odds = np.empty((len(pairs), 8), np.int8)
        positive_counts = prefix_counts[8] - left_out
        for bit in reversed(range(8)):
            log_odds[:, bit] = _quantize_log_odds(positive_counts, prefix_counts[bit])
            positive_counts += prefix_counts[bit]
        return log_odds.view(np.uint64).ravel(), positive_counts


class PairCounts(SuccessorTable):
    """Successor table built from pairs and their counts. The counts of duplicate pairs are summed."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        pairs, counts = sum_by_key(pairs, counts)
        offsets = run_offsets(pairs >> 8)
        super().__init__(
            pairs[offsets[:-1]] >> 8, offsets, counts << 8 | pairs.astype(np.uint8)
        )

    @property
    def pairs(self) -> np.ndarray:
        """The sorted, distinct pairs."""
        return (self._contexts[:-1] << 8).repeat(self._sizes) | self._bytes


class BroadcastCounts(PairCounts):
    """Pair counts shared by all tasks, with precomputed predictions for the more frequent half of the pairs."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        super().__init__(pairs, counts)
        count_order = np.argsort(
            np.minimum(self._counts, np.uint16(0xFFFF)).astype(np.uint16), kind="stable"
        )
        frequent_indices = np.sort(count_order[len(count_order) // 2 :])
        pairs = self.pairs[frequent_indices]
        self._index = HashIndex(pairs, self._counts[frequent_indices])
        self._log_odds = np.empty(len(pairs), np.uint64)
        self._is_familiar = np.empty(len(pairs), bool)
        for chunk in iter_slices(len(pairs)):
            self._log_odds[chunk], totals = self.predict(pairs[chunk])
            self._is_familiar[chunk] = totals >= _CONFIDENT_CONTEXT_COUNT

    def predict_with(
        self, rare: SuccessorTable, pairs: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds from ``predict`` and whether each context's count meets the confidence threshold.

        ``rare`` supplies the contexts that are not in this table.
        """
        if left_out or not len(self._log_odds):
            return self._work_out(rare, pairs, left_out)
        indices, misses = self._index.find(pairs)
        log_odds = self._log_odds.take(indices)
        is_confident = self._is_familiar.take(indices)
        if len(misses):
            log_odds[misses], is_confident[misses] = self._work_out(
                rare, pairs[misses], left_out
            )
        return log_odds, is_confident

    def _work_out(
        self, rare: SuccessorTable, pairs: np.ndarray, left_out: int
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs, inverse = np.unique(pairs, return_inverse=True)
        log_odds, totals = rare.predict(pairs, left_out)
        misses = np.flatnonzero(totals == 0)
        log_odds[misses], totals[misses] = self.predict(pairs[misses], left_out)
        return log_odds.take(inverse), (totals >= _CONFIDENT_CONTEXT_COUNT).take(
            inverse
        )


class Predictions:
    """Each predictor's ``log_odds`` and the ``gate`` for every n-gram. ``log_odds`` ends with an extra row of zeros.

    The gate encodes the byte's position in its word and whether the last predictor's context count meets the
    confidence threshold.
    """

    def __init__(
        self,
        situations: np.ndarray,
        predictors: Sequence[ContextPredictor],
        frequent: BroadcastCounts,
        rare: SuccessorTable,
        left_out: int = 0,
    ):
        # Rows are accessed randomly, so align them to CPU cache lines.
        buffer = np.zeros((len(situations) + 1) * len(predictors) + 8, np.uint64)
        align_offset = -buffer.ctypes.data % 64 // 8
        self.log_odds = buffer[align_offset : align_offset - 8].reshape(
            -1, len(predictors)
        )
        self.gate = np.empty(len(situations), np.uint8)
        for chunk in iter_slices(len(situations)):
            for i, predictor in enumerate(predictors):
                pairs = predictor.pairs(situations[chunk])
                self.log_odds[chunk, i], is_confident = frequent.predict_with(
                    rare, pairs, left_out
                )
            self.gate[chunk] = (
                2 * _WORD_POSITION_BUCKETS.take(_position_in_word(situations[chunk]))
                + is_confident
            )


def encode_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram of every byte and end marker, and the per-text offsets. Requires at least one text."""
    data, offsets = get_bytes_and_offsets(texts)
    # Pad each text with eight leading zero bytes as its initial history.
    separators = np.tile(np.array([_END_MARKER] + [0] * 8, np.uint8), len(offsets))
    padded = np.insert(data, np.repeat(offsets, 9), separators)[1:-8]
    is_padding = np.zeros(len(padded), bool)
    is_padding[(offsets[:-1] + 9 * np.arange(len(texts)))[:, None] + np.arange(8)] = (
        True
    )

    is_word_byte = padded > ord(" ")
    in_long_word = np.logical_and.reduce(
        [is_word_byte[8 - lag : -lag] for lag in range(1, _EXACT_CONTEXT_BYTES + 2)]
    )
    word_bytes = (padded * is_word_byte).astype(np.uint16)
    prefix_hashes = word_bytes[2:-6] + 41 * (
        word_bytes[1:-7] + 41 * word_bytes[:-8] * is_word_byte[1:-7]
    )
    prefix_hashes = np.maximum(prefix_hashes, _MIN_HASH) * in_long_word

    ngrams = np.ndarray(len(prefix_hashes), "<u8", padded, strides=1) & (
        _PAIR_MASKS[-1] - 0xFF
    )
    ngrams |= prefix_hashes.astype(np.uint32) << 8 | padded[8:]
    return ngrams[~is_padding[8:]], offsets + np.arange(len(offsets))


def grouped_situations(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each chunk of texts, yield its slice of the full n-gram array and the results of ``encode_ngrams``."""
    start = 0
    for chunk in chunks(texts, 2 * _SLICE_SIZE):
        ngrams, offsets = encode_ngrams(texts[chunk])
        yield slice(start, start + len(ngrams)), ngrams, offsets
        start += len(ngrams)


def count_situations(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams of the texts and their counts."""
    ngrams = np.empty(len(get_bytes_and_offsets(texts)[0]) + len(texts), np.uint64)
    for chunk, chunk_ngrams, _ in grouped_situations(texts):
        ngrams[chunk] = chunk_ngrams
    ngrams.sort()
    offsets = run_offsets(ngrams)
    return ngrams[offsets[:-1]], np.diff(offsets)


def iter_context_histories(text_batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    """Yield sorted arrays of n-grams with the target byte zeroed. Every context in the texts appears at least once."""
    # Cache the most recent history per hash slot. Histories are never odd, so 1 marks an empty slot.
    seen = np.ones(1 << _SEEN_BITS, np.uint64)
    for _, ngrams, _ in chain.from_iterable(map(grouped_situations, text_batches)):
        ngrams &= ~np.uint64(0xFF)
        unseen = np.sort(
            ngrams.compress(seen.take(hash_keys(ngrams, _SEEN_BITS)) != ngrams)
        )
        unseen = unseen.take(run_offsets(unseen)[:-1])
        seen[hash_keys(unseen, _SEEN_BITS)] = unseen
        yield unseen


def deduplicate_ngrams(situations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the approximately deduplicated n-grams and the index of each input n-gram in that array.

    Both come from a single sort on a key made of the three most recent bytes, the n-gram's hash and its position.
    N-grams with colliding hashes interleave, which is harmless apart from leaving a few duplicates.
    """
    position_bits = len(situations).bit_length()
    keys = np.arange(len(situations), dtype=np.uint64)
    for chunk in iter_slices(len(keys)):
        hashes = hash_keys(situations[chunk], 40 - position_bits).view(np.uint64)
        keys[chunk] |= situations[chunk] >> 40 << 40 | hashes << position_bits
    keys.sort()
    deduped_chunks = []
    inverse = np.empty(len(keys), np.uint32)
    num_rows = 0
    for chunk in iter_slices(len(keys)):
        positions = keys[chunk].view(np.int64) & (1 << position_bits) - 1
        sorted_ngrams = situations.take(positions)
        offsets = run_offsets(sorted_ngrams)
        deduped_chunks.append(sorted_ngrams.take(offsets[:-1]))
        inverse[positions] = np.arange(
            num_rows, num_rows + len(deduped_chunks[-1]), dtype=np.uint32
        ).repeat(np.diff(offsets))
        num_rows += len(deduped_chunks[-1])
    return np.concatenate(deduped_chunks), inverse


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct keys and their summed counts. Fastest when the input is a few sorted runs."""
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(counts[sort_order], starts)


def hash_keys(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Return a ``num_bits``-bit multiplicative hash of each key."""
    return (keys * _MULTIPLIER >> np.uint64(64 - num_bits)).view(np.int64)


def iter_slices(length: int, step: int = _SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of at most ``step`` elements that cover an array of the given length."""
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def _quantize_log_odds(
    positive_counts: np.ndarray, negative_counts: np.ndarray
) -> np.ndarray:
    """Compute the smoothed log-odds of the counts and quantize them to int8."""
    ratio = (positive_counts + _PSEUDO_COUNT) / (negative_counts + _PSEUDO_COUNT)
    return (
        np.rint(np.log(ratio) / LOG_ODDS_QUANTIZATION_STEP)
        .clip(-127, 127)
        .astype(np.int8)
    )


def _position_in_word(situations: np.ndarray) -> np.ndarray:
    """Count how many of the five preceding bytes follow the last space or control character."""
    is_word_byte = (np.ascontiguousarray(situations).view(np.uint8) > ord(" ")).reshape(
        -1, 8
    )
    count = np.zeros(len(situations), np.uint8)
    for byte_index in range(8 - _EXACT_CONTEXT_BYTES, 8):
        count = (count + 1) * is_word_byte[:, byte_index]
    return count
