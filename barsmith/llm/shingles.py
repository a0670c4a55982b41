"""Word shingles of texts as hashed sets, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
"""Words in a shingle."""
BLOCK_WORDS = 200_000
BLOCK_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64) | np.uint64(1)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Hashes every run of five words; words are split at ASCII white space and A-Z
    count as a-z."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._up) < size:
            self._up = _powers(_ODD, size)
            self._down = _powers(pow(_ODD, -1, 1 << 64), size)

    def _hash(self, segments: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes of word lists, and the number each list has."""
        counts = np.array([len(s) for s in segments])
        data = np.frombuffer(b" ".join(b" ".join(s) for s in segments) + b" ", np.uint8)
        self._grow(len(data) + 1)
        ends = np.flatnonzero(data == 32)
        starts = np.r_[0, ends[:-1] + 1]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self._up[: len(data)], out=sums[1:])
        size = np.minimum(counts, WORDS)
        made = counts - size + 1
        first = np.repeat(np.cumsum(counts) - counts, made)
        at = first + np.arange(len(first)) - np.repeat(np.cumsum(made) - made, made)
        begin, end = starts[at], ends[at + np.repeat(size, made) - 1]
        found = (sums[end] - sums[begin]) * self._down[begin]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32)), made

    def sets(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text the sorted distinct hashes of its shingles.

        A text of fewer than five words has one shingle, one without words none.
        """
        segments: list[list[bytes]] = []
        owners: list[int] = []
        waiting = 0
        done = 0
        parts: list[np.ndarray] = []
        for i, text in enumerate(texts):
            words = text.encode("utf-8", "surrogatepass").lower().split()
            # Blocks of a long text share four words, so no shingle is lost between them.
            for start in range(0, max(1, len(words) - WORDS + 1), BLOCK_WORDS):
                own = words[start : start + BLOCK_WORDS + WORDS - 1]
                if own:
                    segments.append(own)
                    owners.append(i)
            waiting += len(text)
            if waiting >= BLOCK_BYTES or i == len(texts) - 1:
                parts = [np.zeros(0, np.uint64)] * (i + 1 - done)
                if segments:
                    found, made = self._hash(segments)
                    cuts = np.split(found, np.cumsum(made)[:-1])
                    for owner, cut in zip(owners, cuts, strict=True):
                        held = parts[owner - done]
                        parts[owner - done] = np.r_[held, cut] if len(held) else cut
                yield from map(np.unique, parts)
                segments, owners, waiting, done = [], [], 0, i + 1
