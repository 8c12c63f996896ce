"""Detect license notices in documents using patience alignment against templates."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.documents import select_id_and_text
from shelfcast.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from shelfcast.llm.patience import align
from shelfcast.llm.workers import (
    Batches,
    split_batches_by_size,
    map_batches,
    column_to_list,
)

MIN_COVERAGE = 0.8

_WORD = re.compile(r"[^\W_]+")
_BATCH_BYTES = 4 << 20
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)})


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, sorted distinct ``licenses`` and the matching ``notices`` for each input row.

    Text is tokenized into case-insensitive alphanumeric words, so line wrapping, comment markers and
    punctuation are ignored. Each notice has a ``license``, a ``coverage`` (the fraction of template words
    aligned), and ``start`` and ``end`` offsets in code points. Aligned words must cover at least
    ``min_coverage`` of both the template and the matched text span. Overlapping notices are resolved by
    most aligned words, then highest coverage, then license name.

    Texts are never truncated, and every occurrence of a notice is reported. Null and empty texts have no
    notices. Null ids and duplicate rows are preserved, and extra columns are ignored. No shuffle is
    required.
    """
    matchers = [_TemplateMatcher(template, min_coverage) for template in templates]
    scanned = map_batches(
        select_id_and_text(documents),
        partial(_scan_batches, matchers=matchers),
        from_arrow_schema(_SCAN_SCHEMA),
    )
    return scanned.select(
        "doc_id",
        sort_array(array_distinct("notices.license")).alias("licenses"),
        "notices",
    )


class _Match(NamedTuple):
    aligned: int
    coverage: float
    license: str
    words: range


class _TemplateMatcher:
    """Match a single template against a text, using shared word bigrams as alignment seeds.

    Aligning only a window around each seed keeps the template's words unique in the text, even if the
    document is long or repeats the notice.
    """

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self._license = template.license
        self._min_coverage = min_coverage
        self._words = _words(template.text)
        if len(self._words) < 2:
            raise ValueError(
                f"The template for {template.license} needs at least two words"
            )
        self._required = set(_words(template.required))
        self._counts = Counter(self._words)
        self._slack = int(len(self._words) * (1 / min_coverage - 1))
        self._seeds: dict[tuple[str, str], list[int]] = {}
        for offset, bigram in enumerate(pairwise(self._words)):
            self._seeds.setdefault(bigram, []).append(offset)

    def could_match(self, vocabulary: set[str]) -> bool:
        """Return whether ``vocabulary`` has the required words and could reach the minimum coverage."""
        if not self._required <= vocabulary:
            return False
        return (
            sum(n for word, n in self._counts.items() if word in vocabulary)
            / len(self._words)
            >= self._min_coverage
        )

    def matches(self, words: list[str]) -> Iterator[_Match]:
        """Yield matches, trying the candidate start positions with the most seed hits first."""
        start_votes = Counter(
            i - offset
            for i, bigram in enumerate(pairwise(words))
            for offset in self._seeds.get(bigram, ())
        )
        matched_positions = set()
        for start, _ in start_votes.most_common():
            if start + len(self._words) // 2 not in matched_positions and (
                match := self._match_at(words, start)
            ):
                matched_positions.update(match.words)
                yield match

    def _match_at(self, words: list[str], start: int) -> _Match | None:
        window_start = max(start - self._slack, 0)
        window = words[window_start : start + len(self._words) + self._slack]
        if not self.could_match(set(window)) or not (
            pairs := align(window, self._words)
        ):
            return None
        span = range(window_start + pairs[0][0], window_start + pairs[-1][0] + 1)
        meets_coverage = (
            len(pairs) / max(len(self._words), len(span)) >= self._min_coverage
        )
        if meets_coverage and self._required <= {window[i] for i, _ in pairs}:
            return _Match(
                len(pairs), len(pairs) / len(self._words), self._license, span
            )
        return None


def _lower_preserving_length(text: str) -> str:
    # Dotted capital I is the only letter that gets longer when lowercased, which would shift the offsets.
    return text.replace("İ", "i").lower()


def _words(text: str) -> list[str]:
    return _WORD.findall(_lower_preserving_length(text))


def _find_notices(text: str, matchers: Sequence[_TemplateMatcher]) -> list[tuple]:
    words = _words(text)
    vocabulary = set(words)
    matches = [
        match
        for matcher in matchers
        if matcher.could_match(vocabulary)
        for match in matcher.matches(words)
    ]
    if not matches:
        return []
    spans = [word.span() for word in _WORD.finditer(_lower_preserving_length(text))]
    notices, matched_positions = [], set()
    for match in sorted(
        matches,
        key=lambda match: (
            -match.aligned,
            -match.coverage,
            match.license,
            match.words[0],
        ),
    ):
        if matched_positions.isdisjoint(match.words):
            matched_positions.update(match.words)
            notices.append(
                (
                    match.license,
                    match.coverage,
                    spans[match.words[0]][0],
                    spans[match.words[-1]][1],
                )
            )
    return sorted(notices, key=lambda notice: notice[2])


def _scan_batches(batches: Batches, matchers: Sequence[_TemplateMatcher]) -> Batches:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        notices = [
            _find_notices(text, matchers) for text in column_to_list(batch["text"])
        ]
        yield pa.record_batch(
            [batch["doc_id"], pa.array(notices, pa.list_(_NOTICE_TYPE))],
            schema=_SCAN_SCHEMA,
        )
