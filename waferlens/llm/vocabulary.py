"""Pre-tokenization, encoding and decoding based on a byte-level BPE file from the tokenizers library."""

from __future__ import annotations

import heapq
import json
import re
import string
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Byte-level BPE maps these bytes to the same code points, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODEPOINT_TO_UNPRINTABLE_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)
_ALPHABET = [*_PRINTABLE_BYTES, *_CODEPOINT_TO_UNPRINTABLE_BYTE]
_UNPRINTABLE_BYTE_TO_CODEPOINT = {
    byte: code for code, byte in _CODEPOINT_TO_UNPRINTABLE_BYTE.items()
}
# Fast path: most runs are Latin-1 letters with optional trailing punctuation, which all Unicode versions treat alike.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_PUNCTUATION = ".,;:!?#*$%&"
_PLAIN_RUN_PATTERN = re.compile(f"([{_PLAIN_LETTERS}]+)([{_PLAIN_PUNCTUATION}]*)")
# No byte maps to a space, so a leading space distinguishes an added token from an ordinary word.
_ADDED_TOKEN_MARKER = " "
_MAX_BATCHED_WORD_LENGTH = 64
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """A parsed tokenizer file. Raises ``ValueError`` if the file uses unsupported options."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (self._ids[left], self._ids[right]): (rank, self._ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }

        # The merge rules as arrays sorted by pair. A trailing sentinel for unmatched pairs ranks after all real rules.
        rules = sorted(
            (left << 32 | right, *rule) for (left, right), rule in self._merges.items()
        )
        self._pairs, self._ranks, self._results = np.array(
            [*rules, (2**62, len(model["merges"]), 0)]
        ).T.copy()
        self._letter_ids = np.zeros(
            (2, max(_CODEPOINT_TO_UNPRINTABLE_BYTE) + 1), np.int64
        )
        for code in _ALPHABET:
            self._letter_ids[:, code] = (
                self._ids[chr(code)],
                self._ids[chr(code) + self._word_end],
            )

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added_ids = {
            _ADDED_TOKEN_MARKER + content: token_id
            for content, token_id in added_tokens.items()
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Reuse the library's normaliser and pre-tokenizer so that its Unicode tables apply. It performs no merges.
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        probe = _PLAIN_LETTERS + _PLAIN_PUNCTUATION
        self._allows_shortcut = self._split_by_library(probe) == _split_plain(
            probe
        ) and not any(set(content) <= set(probe) for content in added_tokens)
        self.drops_white_space = self.words(" a \t\n\v\f\rb ") == ["a", "b"]

        id_to_token = {
            token_id: token for token, token_id in (self._ids | added_tokens).items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        self._decodes_bytes = spec["decoder"] is not None
        self._spellings = pa.array(
            map(_token_to_bytes, tokens) if self._decodes_bytes else tokens
        )

    def words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize text into words, each of which is BPE-encoded independently."""
        return (self._allows_shortcut and _split_plain(text)) or self._split_by_library(
            text
        )

    def merge_all(self, words: Sequence[str]) -> list[list[int]]:
        """Vectorised ``merge``. Words with the same number of remaining symbols are processed as one matrix."""
        ids_by_index, by_length = {}, defaultdict(list)
        for index, word in enumerate(words):
            if len(word) > _MAX_BATCHED_WORD_LENGTH or word in self._added_ids:
                ids_by_index[index] = self.merge(word)
            else:
                by_length[len(word)].append(index)

        max_length = max(by_length, default=0)
        indices = np.empty(0, np.int64)
        symbols = np.empty((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            encoded = "".join(words[index] for index in by_length[length]).encode(
                "utf-32-le"
            )
            is_last = (np.arange(length) == length - 1).astype(int)
            symbols = np.vstack(
                [
                    symbols,
                    self._letter_ids[
                        is_last, np.frombuffer(encoded, "<u4").reshape(-1, length)
                    ],
                ]
            )
            indices = np.append(indices, np.array(by_length[length], np.int64))
            has_merge, merged = self._merge_once(symbols)
            ids_by_index.update(
                zip(indices[~has_merge].tolist(), symbols[~has_merge].tolist())
            )
            indices, symbols = indices[has_merge], merged
        return [ids_by_index[index] for index in range(len(words))]

    def merge(self, word: str) -> list[int]:
        """Encode one word from ``words`` as token ids by repeatedly merging the lowest-ranked pair, leftmost first.

        A heap of pairs over a linked list of symbols keeps the running time near linear for words of any length.
        """
        if word in self._added_ids:
            return [self._added_ids[word]]
        ids, get_rule = self._ids, self._merges.get
        symbols = [ids[char] for char in (*word[:-1], word[-1] + self._word_end)]
        heap = [
            (rule, left)
            for left, pair in enumerate(zip(symbols, symbols[1:]))
            if (rule := get_rule(pair))
        ]
        heapq.heapify(heap)
        # A sentinel that never merges sits after the last symbol and, as index -1, before the first.
        symbols.append(None)
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        while heap:
            rule, left = heapq.heappop(heap)
            right = next_index[left]
            if get_rule((symbols[left], symbols[right])) is not rule:
                continue
            symbols[left], symbols[right] = rule[1], None
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            if new_rule := get_rule((symbols[prev_index[left]], rule[1])):
                heapq.heappush(heap, (new_rule, prev_index[left]))
            if new_rule := get_rule((rule[1], symbols[successor])):
                heapq.heappush(heap, (new_rule, left))
        return [symbol for symbol in symbols if symbol is not None]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text, keeping special tokens. Without a decoder, join tokens with spaces."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids.flatten()))
        if not self._decodes_bytes:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )

    def _split_by_library(self, text: str) -> list[str]:
        words = []
        for position, part in enumerate(self._added_pattern.split(text)):
            if position % 2:
                words.append(_ADDED_TOKEN_MARKER + part)
            elif part:
                words += [word for word, _ in self._split(self._normalise(part))]
        return words

    def _merge_once(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable rows, and those rows with their leftmost lowest-ranked pair merged."""
        if symbols.shape[1] == 1:
            return np.zeros(len(symbols), bool), symbols[:0, :0]
        pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
        rule_indices = np.searchsorted(self._pairs, pairs)
        rule_indices[self._pairs[rule_indices] != pairs] = -1
        left = self._ranks[rule_indices].argmin(axis=1)
        best_rule = rule_indices[np.arange(len(rule_indices)), left]
        merged = np.where(
            np.arange(pairs.shape[1]) < left[:, None], symbols[:, :-1], symbols[:, 1:]
        )
        merged[np.arange(len(rule_indices)), left] = self._results[best_rule]
        return best_rule >= 0, merged[best_rule >= 0]


def _split_plain(text: str) -> list[str] | None:
    """Split text matching ``_PLAIN_RUN_PATTERN`` as a lowercasing tokenizer would. Return None for other text."""
    if not (match := _PLAIN_RUN_PATTERN.fullmatch(text)):
        return None
    letters, punctuation = match[1].lower(), match[2]
    word = (
        letters
        if letters.isascii()
        else letters.encode()
        .decode("latin-1")
        .translate(_UNPRINTABLE_BYTE_TO_CODEPOINT)
    )
    return [word, punctuation] if punctuation else [word]


def _token_to_bytes(token: str) -> bytes:
    decoded = token.translate(_CODEPOINT_TO_UNPRINTABLE_BYTE)
    return (
        decoded.encode("latin-1")
        if max(decoded, default="") <= "\xff"
        else token.encode()
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    errors = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    errors += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in spec["added_tokens"])
    ]
    symbols = (
        chr(code) + suffix
        for code in _ALPHABET
        for suffix in ("", model.get("end_of_word_suffix") or "")
    )
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in steps
        or not all(symbol in model["vocab"] for symbol in symbols)
    ):
        errors.append("a model other than byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        errors.append(f"the decoder {spec['decoder']['type']}")
    if errors:
        raise ValueError(
            f"The tokenizer file uses what is not supported: {', '.join(errors)}"
        )
