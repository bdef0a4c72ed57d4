"""Licence statement detection using conditional compression.

The spans of text around licence keywords are the candidate blocks. Each block is compressed with each template as the
dictionary, and the templates that save the most bytes are aligned with it word by word. Compression only shortlists
candidates; the alignment confirms a match, since a single word can reverse a licence's meaning.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waferlens.llm.batches import map_texts
from waferlens.llm.compression import CompressedSizeEstimator
from waferlens.llm.license_templates import TEMPLATES

FINDING = "license string, start int, end int, saved_bytes int, similarity double, differences array<string>"

# Every template must contain one of these keywords.
_CUE = re.compile(r"(?i)licen[cs]|copyright|rights\W+reserved|public\W+domain|cc0")
_TERM = re.compile(r"\d+(?:\.\d+)+\+?|[^\W_]+")
# A match is rejected if it differs from the template in a number, in the licence name, or in one of the terms below.
# A licence name is a run of capitalised words ending in "License", a CC abbreviation, or a full SPDX tag.
_NAME = re.compile(r"SPDX.*|CC [A-Z-]+|(?:\b[A-Z\d][\w-]*(?:\.\d)*\s)+Licen[cs]e\b")
_DECISIVE_TERMS = frozenset("not no never without later nc sa nd cc0".split())
# An identifier followed by a suffix, such as MIT in MIT-0, refers to a different licence.
_GOES_ON = re.compile(r"-[^\W_]")
_NEGATION = re.compile(r"(?i)\b(?:not|never|no longer) \Z")
_NEGATION_REACH = 16
_WINNERS = 10


class LicenseMatch(NamedTuple):
    """A confirmed licence statement. ``start`` and ``end`` are zero-based character offsets; ``end`` is exclusive."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` array with a ``FINDING`` struct per licence statement in the full ``text``, ordered by offset.

    Matching ignores case, punctuation and layout. ``differences`` lists each change as ``expected -> found``. A
    statement must match at least ``min_similarity`` of the words, match the full licence name and version, and not
    follow a negation. If several templates match the same words, the one with the most matching words is chosen, with
    ties broken by name.

    Null or empty text produces no matches. Rows are processed independently without a shuffle, so duplicates are
    preserved and empty input produces empty output. An existing ``licenses`` column is overwritten; all other columns
    pass through.
    """
    template_pairs = sorted(
        (name, statement)
        for name, statements in templates.items()
        for statement in statements
    )
    if not template_pairs or not all(
        _CUE.search(statement) for _, statement in template_pairs
    ):
        raise ValueError(f"There must be templates, and each must match {_CUE.pattern}")
    matches = map_texts(
        docs.sparkSession,
        lambda: _LicenseScanner(template_pairs, min_similarity),
        f"array<struct<{FINDING}>>",
    )
    return docs.withColumn("licenses", matches)


class _Alignment(NamedTuple):
    """The span of terms a template covers within a block, and its match statistics."""

    first: int
    stop: int
    agreeing: int
    differing: int
    differences: list[str]


class _LicenseTemplate:
    def __init__(self, name: str, statement: str):
        self.name = name
        self.terms = _TERM.findall(statement.lower())
        name_offsets = {
            offset
            for match in _NAME.finditer(statement)
            for offset in range(*match.span())
        }
        self._is_in_name = [
            term.start() in name_offsets for term in _TERM.finditer(statement)
        ]
        self.name_terms = {
            term
            for term, in_name in zip(self.terms, self._is_in_name)
            if in_name or term[0].isdigit()
        }
        normalized = _join_and_pad(self.terms).encode()
        self.size_given = CompressedSizeEstimator(normalized)
        self.own_saving = max(
            1, CompressedSizeEstimator()(normalized) - self.size_given(normalized)
        )

    def align(self, terms: Sequence[str]) -> _Alignment | None:
        """Align the template around the longest common run of terms. Return None if a decisive term differs."""
        anchor = SequenceMatcher(
            None, self.terms, terms, autojunk=False
        ).find_longest_match()
        slack = 1 + len(self.terms) // 5
        window_start = max(0, anchor.b - anchor.a - slack)
        window = terms[window_start : anchor.b - anchor.a + len(self.terms) + slack]
        opcodes = SequenceMatcher(
            None, self.terms, window, autojunk=False
        ).get_opcodes()
        equal_spans = [
            (start, stop) for tag, _, _, start, stop in opcodes if tag == "equal"
        ]
        if not equal_spans:
            return None

        first = equal_spans[0][0]
        stop = equal_spans[-1][1]
        changes = []
        for _, template_start, template_stop, start, end in (
            opcode for opcode in opcodes if opcode[0] != "equal"
        ):
            expected, found = (
                self.terms[template_start:template_stop],
                window[max(start, first) : min(end, stop)],
            )
            overlaps_name = any(
                self._is_in_name[
                    template_start : max(template_stop, template_start + bool(found))
                ]
            )
            if overlaps_name or any(
                term in _DECISIVE_TERMS or term[0].isdigit()
                for term in (*expected, *found)
            ):
                return None
            changes.append((expected, found))
        return _Alignment(
            first=window_start + first,
            stop=window_start + stop,
            agreeing=sum(end - start for start, end in equal_spans),
            differing=sum(
                max(len(expected), len(found)) for expected, found in changes
            ),
            differences=[
                f"{' '.join(old)} -> {' '.join(new)}".strip()
                for old, new in changes
                if old or new
            ],
        )


class _LicenseScanner:
    """A per-task scanner holding the templates and their compressors."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self._templates = [
            _LicenseTemplate(name, statement) for name, statement in templates
        ]
        self._size_alone = CompressedSizeEstimator()
        self._min_similarity = min_similarity
        # Twice the longest template length leaves room for indentation, comment markers and inserted words.
        self._reach = 2 * max(len(statement) for _, statement in templates)

    def __call__(self, texts: pa.Array) -> pa.Array:
        keyword_mask = pc.match_substring_regex(texts, _CUE.pattern).to_pylist()
        matches = [
            list(self._scan(text.as_py())) if has_keyword else []
            for text, has_keyword in zip(texts, keyword_mask)
        ]
        field_types = [
            pa.string(),
            pa.int32(),
            pa.int32(),
            pa.int32(),
            pa.float64(),
            pa.list_(pa.string()),
        ]
        return pa.array(
            matches, pa.list_(pa.struct(zip(LicenseMatch._fields, field_types)))
        )

    def _scan(self, text: str) -> Iterator[LicenseMatch]:
        """Scan the text in overlapping blocks of bounded length, each around the next keyword."""
        last_match_end = position = 0
        while keyword := _CUE.search(text, position):
            position = keyword.start() + self._reach
            terms = list(
                _TERM.finditer(
                    text,
                    max(last_match_end, keyword.start() - self._reach),
                    position + self._reach,
                )
            )
            # A statement that starts in the overlap may be truncated here, so defer it to the next block.
            for match in sorted(self._in_block(terms), key=lambda match: match.start):
                if match.start < position:
                    last_match_end = match.end
                    is_negated = _NEGATION.search(
                        text, max(0, match.start - _NEGATION_REACH), match.start
                    )
                    if not is_negated and not _GOES_ON.match(text, match.end):
                        yield match
            position = max(position, last_match_end)

    def _in_block(self, block: list[re.Match]) -> Iterator[LicenseMatch]:
        """Yield the best match in the block, then repeat on the spans before and after it."""
        pending_spans = [block]
        while pending_spans:
            term_matches = pending_spans.pop()
            if best := self._best([match[0].lower() for match in term_matches]):
                template, saved_bytes, alignment = best
                similarity = alignment.agreeing / (
                    alignment.agreeing + alignment.differing
                )
                start = term_matches[alignment.first].start()
                end = term_matches[alignment.stop - 1].end()
                yield LicenseMatch(
                    template.name,
                    start,
                    end,
                    saved_bytes,
                    similarity,
                    alignment.differences,
                )
                pending_spans += [
                    term_matches[: alignment.first],
                    term_matches[alignment.stop :],
                ]

    def _best(
        self, terms: list[str]
    ) -> tuple[_LicenseTemplate, int, _Alignment] | None:
        if not _CUE.search(_join_and_pad(terms)):
            return None
        normalized = _join_and_pad(terms).encode()
        baseline_size = self._size_alone(normalized)
        savings = [
            (template, baseline_size - template.size_given(normalized))
            for template in self._templates
        ]
        # Filter by name terms first: template families that differ only in name or version would fill the shortlist.
        term_set = set(terms)
        savings = [
            (template, saved_bytes)
            for template, saved_bytes in savings
            if template.name_terms <= term_set
        ]
        # Long templates save a few bytes on any text, so also rank by fraction of maximum saving to include short ones.
        top_by_bytes = heapq.nlargest(_WINNERS, savings, lambda entry: entry[1])
        top_by_ratio = heapq.nlargest(
            _WINNERS, savings, lambda entry: entry[1] / entry[0].own_saving
        )
        confirmed = [
            (template, saved_bytes, alignment)
            for template, saved_bytes in dict(top_by_bytes + top_by_ratio).items()
            if (alignment := template.align(terms))
            and alignment.agreeing
            >= self._min_similarity * (alignment.agreeing + alignment.differing)
        ]
        return min(
            confirmed,
            key=lambda entry: (entry[2].differing - entry[2].agreeing, entry[0].name),
            default=None,
        )


def _join_and_pad(terms: Sequence[str]) -> str:
    return f" {' '.join(terms)} "
