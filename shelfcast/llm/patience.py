"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur exactly once in both sequences are anchors, and their longest increasing subsequence is
    kept. Each gap between anchors is aligned the same way, since frequent words are often unique within a gap.
    Equal words adjacent to a matched pair are matched greedily.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        while (
            text_range
            and template_range
            and text_range.start > 0
            and text[text_range[0]] == template[template_range[0]]
        ):
            pairs.append((text_range[0], template_range[0]))
            text_range = text_range[1:]
            template_range = template_range[1:]
        while (
            text_range
            and template_range
            and text_range.stop < len(text)
            and text[text_range[-1]] == template[template_range[-1]]
        ):
            pairs.append((text_range[-1], template_range[-1]))
            text_range = text_range[:-1]
            template_range = template_range[:-1]
        text_positions, template_positions = _unique_words(
            text, text_range
        ), _unique_words(template, template_range)
        anchors = longest_increasing_subsequence(
            [
                (text_positions[word], template_positions[word])
                for word in text_positions
                if word in template_positions
            ]
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            )
            gaps += filter(all, new_gaps)
    return sorted(pairs)


def _unique_words(words: Sequence[str], indices: range) -> dict[str, int]:
    """Map each word that occurs exactly once within ``indices`` to its index, preserving order."""
    positions = {}
    for index in indices:
        positions[words[index]] = None if words[index] in positions else index
    return {word: index for word, index in positions.items() if index is not None}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile_index - 1] if pile_index else None
        pile_tops[pile_index : pile_index + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
