"""Character shingles of lines inside a task: MinHash band keys, and exact Jaccard similarity."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LineSimilarity:
    """When two lines are alike, and the banding that finds them.

    With the defaults, two lines share a band 99.1% of the time at a similarity of 0.8, 99.96% at 0.85,
    and under once in a hundred at 0.3. A line shorter than a shingle is one shingle.
    """

    shingle_chars: int = 5
    min_jaccard: float = 0.8
    bands: int = 20
    rows_per_band: int = 7

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """A row of 64-bit keys per line, one for each band of its signature."""
        hashes, firsts = self._shingle_hashes(lines)
        signature = np.empty((self.rows_per_band * self.bands, len(lines)), np.uint32)
        # Multiplying by an odd number permutes the hashes, and can be done in place.
        multipliers = (
            np.random.PCG64(0).random_raw(len(signature)).astype(np.uint32) | 1
        )
        for multiplier, minima in zip(multipliers, signature, strict=True):
            hashes *= multiplier
            np.minimum.reduceat(hashes, firsts, out=minima)
        keys = np.arange(self.bands, dtype=np.uint64)[:, None] << 32
        for minima in signature.reshape(self.rows_per_band, self.bands, -1):
            keys = (keys ^ minima) * _GOLDEN_RATIO_64
            keys ^= keys >> 32
        return keys.T.view(np.int64)

    def alike(self, shared, both_sizes):
        """Whether two sets reach the threshold, given their ``shared`` and their summed sizes, or arrays of such."""
        return shared / (both_sizes - shared) >= self.min_jaccard

    def alike_in_pairs(
        self, firsts: Sequence[str], seconds: Sequence[str]
    ) -> np.ndarray:
        """For each pair of lines, whether they are alike. One sort puts all shared shingles side by side."""
        n_pairs = len(firsts)
        codes, bound, n_shingles = self._shingle_codes(
            [*firsts, *seconds], room=2 * n_pairs
        )
        line_marks = np.add.outer([0, 1], np.arange(n_pairs) * 2 * bound).ravel()
        marked = np.sort(2 * codes + np.repeat(line_marks, n_shingles))
        in_pair = marked[np.append(True, marked[1:] != marked[:-1])] >> 1
        edges = np.arange(n_pairs + 1) * bound
        shared = np.diff(
            np.searchsorted(in_pair[1:][in_pair[1:] == in_pair[:-1]], edges)
        )
        return self.alike(shared, np.diff(np.searchsorted(in_pair, edges)))

    def bit_sets(self, lines: Sequence[str]) -> Iterator[int]:
        """Each line's shingles as the bits of an integer, which makes intersecting many of them cheap."""
        codes, _, n_shingles = self._shingle_codes(lines)
        numbers, n_distinct = _factorize(codes)
        for first, end in pairwise(accumulate(n_shingles.tolist(), initial=0)):
            bits = np.zeros(n_distinct, bool)
            bits[numbers[first:end]] = True
            yield int.from_bytes(np.packbits(bits).tobytes())

    def _characters(
        self, lines: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The code points of all lines end to end, those at which a shingle starts, and each line's shingles."""
        padded = [line.ljust(self.shingle_chars, "\n") for line in lines]
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        starts_shingle = np.ones(len(characters), bool)
        starts_shingle[lengths.cumsum()[:, None] - np.arange(1, self.shingle_chars)] = (
            False
        )
        return characters, starts_shingle, lengths - (self.shingle_chars - 1)

    def _shingle_hashes(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all shingles, line after line, and where each line's begin."""
        characters, starts_shingle, n_shingles = self._characters(lines)
        hashes = np.full(len(characters), _GOLDEN_RATIO_32)
        for skip in range(self.shingle_chars):
            hashes[: len(hashes) - skip] ^= characters[skip:]
            hashes *= _GOLDEN_RATIO_32
            hashes ^= hashes >> 15
        return hashes[starts_shingle], n_shingles.cumsum() - n_shingles

    def _shingle_codes(
        self, lines: Sequence[str], room: int = 1
    ) -> tuple[np.ndarray, int, np.ndarray]:
        """Numbers that are equal just for equal shingles, a bound on them, and how many each line has.

        A shingle's characters are its digits. The numbers are made dense whenever ``room`` times the bound
        would no longer fit in 63 bits.
        """
        characters, starts_shingle, n_shingles = self._characters(lines)
        base = int(characters.max()) + 1
        codes, bound = characters.astype(np.int64), base
        for skip in range(1, self.shingle_chars):
            if bound * base * room >= 1 << 63:
                codes, bound = _factorize(codes)
            codes *= base
            codes[:-skip] += characters[skip:]
            bound *= base
        return codes[starts_shingle], bound, n_shingles


def _factorize(codes: np.ndarray) -> tuple[np.ndarray, int]:
    distinct, numbers = np.unique(codes, return_inverse=True)
    return numbers, len(distinct)
