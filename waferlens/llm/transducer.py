"""A minimal acyclic finite-state transducer from words to id lists (Mihov and Maurel, 2001), stored as an arc table.

Each arc emits the common output prefix of all words that pass through it. Emitting outputs this early lets words with
the same suffix share states, so both prefixes and suffixes are stored once. The table needs no deserialisation and can
be memory-mapped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from waferlens.llm.batches import get_bytes_and_offsets, lengths_to_offsets

_END_OF_WORD = 256
_NUM_LABELS = 257
# An arc's key is state * _NUM_LABELS + label. Keys are sorted ascending, and the last state is the start state.
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
)


def compile_arcs(lexicon: Mapping[bytes, Sequence[int]]) -> pa.RecordBatch:
    """Build the arc table of the minimal transducer that accepts exactly the lexicon's words and emits their ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for next_byte, group in groupby(
            entries, lambda entry: entry[0][depth : depth + 1]
        ):
            child_entries = list(group)
            output_prefix = commonprefix([ids for _, ids in child_entries])
            target = (
                build_state(child_entries, depth + 1, len(output_prefix))
                if next_byte
                else 0
            )
            arcs.append(
                (
                    next_byte[0] if next_byte else _END_OF_WORD,
                    target,
                    output_prefix[n_emitted:],
                )
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0)
    return pa.record_batch(
        [
            [
                state * _NUM_LABELS + label
                for arcs, state in states.items()
                for label, _, _ in arcs
            ],
            [target for arcs in states for _, target, _ in arcs],
            [output for arcs in states for _, _, output in arcs],
        ],
        _ARC_SCHEMA,
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def transduce(arcs: pa.RecordBatch, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask of the accepted words and their id lists. Vectorised across words, one byte per step."""
    keys = arcs["key"].to_numpy()
    targets = arcs["target"].to_numpy()
    data, offsets = get_bytes_and_offsets(words)
    labels = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
    path_lengths = np.diff(offsets) + 1
    label_offsets = lengths_to_offsets(path_lengths)

    matched_arcs = np.full(len(labels), -1, np.int32)
    if len(keys):
        positions = label_offsets[:-1]
        states = np.full(len(words), keys[-1] // _NUM_LABELS)
        while len(positions):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arc_indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            has_arc = keys[arc_indices] == lookup_keys
            matched_arcs[positions[has_arc]] = arc_indices[has_arc]
            is_active = has_arc & (labels[positions] != _END_OF_WORD)
            positions = positions[is_active] + 1
            states = targets[arc_indices[is_active]]

    accepted = matched_arcs[label_offsets[1:] - 1] >= 0
    outputs = arcs["output"].take(matched_arcs[np.repeat(accepted, path_lengths)])
    return accepted, concat_lists(outputs, lengths_to_offsets(path_lengths[accepted]))
