"""64-bit hashes of all runs of a given number of words in a text."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly; different codes stay different."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def joined_words(text: str | None, fold_case: bool) -> bytes:
    """Words (runs without ASCII white space) joined by one space; fold_case lower-cases A-Z alone."""
    raw = (text or "").encode("utf-8", "replace")
    return b" ".join((raw.lower() if fold_case else raw).split())


class RunHasher:
    """Hashes runs of words; keeps its tables of powers, so a task should use one for all its texts."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    def __call__(self, words: bytes, width: int) -> np.ndarray:
        """Hash of the run from each word on, for words joined by single spaces; empty if there are too few."""
        codes = np.frombuffer(words, np.uint8)
        spaces = np.flatnonzero(codes == 32)
        if not len(codes) or len(spaces) + 1 < width:
            return np.zeros(0, np.uint64)
        if len(codes) >= len(self.powers):
            self.powers, self.inverses = self._powers(BASE, 2 * len(codes)), self._powers(INVERSE, 2 * len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * self.powers[:len(codes)], out=sums[1:])
        starts = np.concatenate(([0], spaces + 1))
        ends = np.concatenate((spaces, [len(codes)]))
        starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])
