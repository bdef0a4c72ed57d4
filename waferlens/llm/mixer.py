"""Online logistic mixing of bit predictions (Mahoney, 2005), vectorized over a batch of texts.

The mixer computes a weighted sum of the predictors' log-odds. For each byte, a gate selects one of several weight sets
based on the byte's position in its word and whether the word prefix occurs in the corpus. An adaptive probability map
(APM) then refines the mixed log-odds. The weights and APM are reset for each text and updated by a gradient step after
every block of bytes, regardless of text length. Each prediction therefore depends only on the corpus counts and the
preceding content of the same text.

A lane is the sequence of bytes that share a text and a gate. Lanes are trained independently, so the n-th blocks of all
lanes can be processed in one batched matrix multiplication.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from waferlens.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from waferlens.llm.bit_predictors import (
    NUM_GATES,
    LOG_ODDS_QUANTIZATION_STEP,
    MATCH_BIT_VOTES,
    Predictions,
    MatchPredictor,
    grouped_situations,
    deduplicate_ngrams,
)

_BLOCK_BYTES = 64
_WEIGHT_RATE = np.float32(0.0015)
_MAP_RATE = np.float32(0.0005)
# The APM adds a piecewise linear correction with these knots to the mixed log-odds. It is an odd function, so the
# probabilities of both bit values still sum to 1. It is computed as a weighted sum of one clipped ramp per knot.
_MAP_KNOTS = (1, 2, 4)
_SUREST_LOG_ODDS = 16
_LANES_AT_ONCE = 128


@dataclass(frozen=True)
class ContextMixer:
    """Combines corpus-based predictions for each context with match predictors, which need no corpus.

    The initial ``weights`` are indexed by gate, nibble and predictor, with the match predictors (``recalls``) last.
    """

    predict: Callable[[np.ndarray], Predictions]
    recalls: Sequence[MatchPredictor]
    weights: np.ndarray

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the size in bits of each text under arithmetic coding. Requires at least one text.

        Texts are processed in lockstep, so batching texts of similar length avoids steps with only one active lane.
        """
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        contexts = np.empty(offsets[-1], np.uint64)
        # One extra position, where every predictor gives even odds, is used to pad the last block of each lane.
        wrong_bits = np.full(
            (len(self.recalls), offsets[-1] + 1), len(MATCH_BIT_VOTES) - 1, np.uint16
        )
        for positions, group_contexts, starts in grouped_situations(texts):
            contexts[positions] = group_contexts
            for errors, predictor in zip(wrong_bits, self.recalls):
                errors[positions] = predictor.wrong_bits(group_contexts, starts)
        contexts, context_ids = deduplicate_ngrams(contexts)
        predictions = self.predict(contexts)
        lanes = _LaneLayout(predictions.gate[context_ids], offsets)
        context_ids = np.append(context_ids, np.uint32(len(contexts)))

        weights = self.weights[lanes.gate]
        bits = np.zeros(len(lanes.gate))
        corrections = np.zeros((len(weights), len(_MAP_KNOTS)), np.float32)
        for positions, steps in lanes.schedule():
            corpus_log_odds = predictions.log_odds.take(
                context_ids.take(positions), axis=0
            )
            inputs = self._inputs(
                corpus_log_odds,
                [MATCH_BIT_VOTES.take(errors.take(positions)) for errors in wrong_bits],
            )
            for blocks, lane_slice in steps:
                bits[lane_slice] += _learn_from(
                    inputs[blocks].astype(np.float32),
                    weights[lane_slice],
                    corrections[lane_slice],
                )
        # Subtract the padding, which costs exactly one bit per padded bit.
        return np.bincount(lanes.text, bits - 8 * (-lanes.length % _BLOCK_BYTES))

    def _inputs(
        self, corpus_log_odds: np.ndarray, match_log_odds: list[np.ndarray]
    ) -> np.ndarray:
        """Return the log-odds of the observed bits, indexed by block, nibble, predictor and bit."""
        inputs = np.empty(
            (len(corpus_log_odds), 2, self.weights.shape[-1], _BLOCK_BYTES), np.uint32
        )
        for predictor_index, log_odds in enumerate(
            [*np.moveaxis(corpus_log_odds, 2, 0), *match_log_odds]
        ):
            inputs[:, :, predictor_index] = (
                log_odds[..., None].view(np.uint32).swapaxes(1, 2)
            )
        return inputs.view(np.int8)


class _LaneLayout:
    """Lanes sorted by descending length, with their blocks stored in step-major order."""

    def __init__(self, gate: np.ndarray, offsets: np.ndarray):
        positions_by_gate = [
            np.flatnonzero(gate == gate_id).astype(np.uint32)
            for gate_id in range(NUM_GATES)
        ]
        lengths = np.diff(
            [
                positions.searchsorted(offsets.astype(np.uint32))
                for positions in positions_by_gate
            ]
        ).ravel()
        lane_ids = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        self.gate, self.text = np.divmod(lane_ids, len(offsets) - 1)
        self.length = lengths[lane_ids]
        blocks = -(-self.length // _BLOCK_BYTES)
        step_offsets = lengths_to_offsets(
            np.searchsorted(-blocks, -np.arange(blocks[0]))
        )

        step = offsets_to_segment_ids(step_offsets)
        self._lane = np.arange(len(step)) - step_offsets[step]
        windows = sliding_window_view(
            np.concatenate([*positions_by_gate, np.zeros(_BLOCK_BYTES, np.uint32)]),
            _BLOCK_BYTES,
        )
        self._places = windows[
            lengths_to_offsets(lengths)[lane_ids[self._lane]] + step * _BLOCK_BYTES
        ]
        last_blocks = step_offsets[blocks - 1] + np.arange(len(lane_ids))
        is_valid = np.arange(_BLOCK_BYTES) <= (self.length[:, None] - 1) % _BLOCK_BYTES
        self._places[last_blocks] = np.where(
            is_valid, self._places[last_blocks], len(gate)
        )

    def schedule(self) -> Iterator[tuple[np.ndarray, list[tuple[slice, slice]]]]:
        """Yield the byte positions of each batch of blocks, with its ordered steps as (block slice, lane slice) pairs."""
        boundaries = [
            *np.flatnonzero(self._lane % _LANES_AT_ONCE == 0).tolist(),
            len(self._lane),
        ]
        first = 0
        while first < len(boundaries) - 1:
            batch_start = boundaries[first]
            last = bisect_right(boundaries, batch_start + _LANES_AT_ONCE) - 1
            steps = [
                (
                    slice(start - batch_start, stop - batch_start),
                    slice(self._lane[start], self._lane[stop - 1] + 1),
                )
                for start, stop in pairwise(boundaries[first : last + 1])
            ]
            yield self._places[batch_start : boundaries[last]].astype(np.int64), steps
            first = last


def _learn_from(
    blocks: np.ndarray, weights: np.ndarray, corrections: np.ndarray
) -> np.ndarray:
    """Return the cost in bits of one block per lane, and update ``weights`` and ``corrections`` in place."""
    mixed = (
        (weights[:, :, None] * np.float32(LOG_ODDS_QUANTIZATION_STEP)) @ blocks
    ).reshape(len(blocks), -1)
    ramps = np.empty((len(_MAP_KNOTS), *mixed.shape), np.float32)
    for ramp, knot in zip(ramps, _MAP_KNOTS):
        mixed.clip(-knot, knot, out=ramp)
    ramps = ramps.swapaxes(0, 1)
    neg_log_odds = (-corrections[:, None] @ ramps)[:, 0]
    neg_log_odds -= mixed
    odds_against = np.exp(
        neg_log_odds.clip(-_SUREST_LOG_ODDS, _SUREST_LOG_ODDS, out=neg_log_odds),
        out=neg_log_odds,
    )
    inverse_prob = np.add(odds_against, 1, out=mixed)

    error = np.divide(odds_against, inverse_prob, out=odds_against)
    weights += (
        _WEIGHT_RATE
        * np.float32(LOG_ODDS_QUANTIZATION_STEP)
        * (blocks @ error.reshape(len(blocks), 2, -1, 1))[..., 0]
    )
    corrections += _MAP_RATE * (ramps @ error[..., None])[..., 0]
    # Take one logarithm per four bits; multiplying more terms could overflow.
    return np.log2(inverse_prob.reshape(len(blocks), 4, -1).prod(axis=1)).sum(axis=1)
