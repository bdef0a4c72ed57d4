"""Fuzzy lexicon matching using a Levenshtein automaton intersected with a trie.

A position in the product automaton pairs a trie node with the number of edits needed to reach it. Sets of positions
form the states of a DFA, which is built lazily during lookups. Once transitions are cached, a word costs one lookup per
character regardless of lexicon size, and most words reach the dead state after a few characters.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count, pairwise

_MAX_STATES = 100_000
_MAX_EDITS = 2


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance (insertions, deletions, substitutions and adjacent transpositions)."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else _MAX_EDITS


class _TrieNode:
    """A trie node, holding the term that ends here and the maximum edit budget of any term in its subtree.

    ``positions`` has one entry per edit count. States share these entries to limit the automaton's memory use.
    """

    __slots__ = ("budget", "children", "positions", "previous_letter", "term")

    def __init__(self, number: int, previous_letter: str) -> None:
        self.budget = 0
        self.previous_letter = previous_letter
        self.children: dict[str, _TrieNode] = {}
        self.positions = [(number, edits, self) for edits in range(_MAX_EDITS + 1)]
        self.term: str | None = None


# (node number, edit count, node). The node number serves as the sort key.
_Position = tuple[int, int, _TrieNode]


class _AutomatonState:
    """A DFA state: the minimum edit count per reachable node, cached transitions, and the match if a word ends here.

    ``swaps`` holds pending transpositions: positions whose last character was just consumed, and which become
    reachable if the preceding character comes next.
    """

    __slots__ = ("match", "moves", "positions", "swaps")

    def __init__(self, positions: tuple[_Position, ...], swaps: tuple[_Position, ...]):
        self.positions, self.swaps = positions, swaps
        self.moves: dict[str, _AutomatonState] = {}
        matches = [
            (edits, node.term)
            for _, edits, node in positions
            if node.term and edits <= allowed_edits(node.term)
        ]
        self.match = min(matches, default=None)


class FuzzyLexicon:
    """A lexicon that finds the nearest term within that term's ``allowed_edits``."""

    def __init__(self, terms: Iterable[str]):
        node_ids = count()
        self._root = _TrieNode(next(node_ids), "")
        self._alphabet: set[str] = set()
        for term in terms:
            path = [self._root]
            for prev_char, char in pairwise(["", *term]):
                path.append(
                    path[-1].children.setdefault(
                        char, _TrieNode(next(node_ids), prev_char)
                    )
                )
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
            path[-1].term = term
            self._alphabet.update(term)
        self._states: dict[tuple, _AutomatonState] = {}
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(edit distance, term)`` for the nearest term, or None. Ties are broken lexicographically."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.positions:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states.clear()
        self._start = self._closure([(self._root, 0)])

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        # Characters outside the alphabet are equivalent, so they share one transition.
        char = char if char in self._alphabet else ""
        if char not in state.moves:
            reached = [
                (node, edits)
                for _, edits, node in state.swaps
                if node.previous_letter == char
            ]
            swaps = []
            for _, edits, node in state.positions:
                if char in node.children:
                    reached.append((node.children[char], edits))
                if edits < node.budget:
                    reached += [
                        (target, edits + 1)
                        for target in (node, *node.children.values())
                    ]
                    grandchildren = [
                        child.children[char]
                        for child in node.children.values()
                        if char in child.children
                    ]
                    swaps += [
                        target.positions[edits + 1]
                        for target in grandchildren
                        if edits < target.budget
                    ]
            state.moves[char] = self._closure(reached, swaps)
        return state.moves[char]

    def _closure(
        self, reached: list[tuple[_TrieNode, int]], swaps: Iterable[_Position] = ()
    ) -> _AutomatonState:
        """Return the state for the epsilon closure: these nodes plus those reachable by deleting term characters."""
        min_edits: dict[_TrieNode, int] = {}
        while reached:
            node, edits = reached.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                reached += [
                    (child, edits + 1)
                    for child in node.children.values()
                    if edits < child.budget
                ]
        key = tuple(
            sorted(node.positions[edits] for node, edits in min_edits.items())
        ), tuple(sorted(swaps))
        if key not in self._states:
            self._states[key] = _AutomatonState(*key)
        return self._states[key]
