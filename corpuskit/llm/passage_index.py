"""The FM-index of one block of texts: finds where given phrases occur in it.

Texts and phrases are sequences of word numbers above 0; 0 separates texts.  The index holds
the Burrows-Wheeler transform of the block in a wavelet matrix, which answers "how often is
word c among the first i?" in one step per bit, and keeps every ``SAMPLE``-th suffix
position.  All phrases are searched together, backwards, a word at a time.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix positions in order; a suffix ends at the next 0, and equal ones keep their places."""
    n = len(text)
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps), text.astype(np.int64) + gaps.sum())
    step = 1
    while True:
        key = rank * (rank.max() + 2 if n else 1)
        key[:-step or None] += rank[step:] + 1 if step < n else 0
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[True], np.diff(key[order]) > 0]) if n else np.zeros(0, bool)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        step *= 2
        if new.all() or step >= n:
            return order


class PassageIndex:
    """``text`` must end with 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        last = text[order - 1]
        self.bits = max(1, int(text.max()).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.bits))])
        # A text's first word is always sampled, so no walk leaves its text.
        kept = (order % SAMPLE == 0) | (last == 0)
        self.sampled, self.position, self.last = kept, np.where(kept, order, -1), last
        self.levels = []
        for b in range(self.bits - 1, -1, -1):
            one = (last >> b) & 1
            self.levels.append((np.concatenate([[0], np.cumsum(one)]), len(one) - int(one.sum())))
            last = np.concatenate([last[one == 0], last[one == 1]])

    def before(self, word: np.ndarray, i: np.ndarray) -> np.ndarray:
        """The suffix that ``word`` followed by suffix ``i`` would be."""
        start = np.zeros_like(i)
        for b, (ones, zeros) in zip(range(self.bits - 1, -1, -1), self.levels):
            up = (word >> b) & 1 == 1
            i = np.where(up, zeros + ones[i], i - ones[i])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return self.smaller[word] + i - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, text position)`` of every occurrence.

        A row of ``phrases`` is one phrase, filled with 0 on the left; a word that the block
        can't hold may have any number.
        """
        which = np.flatnonzero((phrases < 1 << self.bits).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last))
        for k in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[which, k]
            go = word > 0
            low = np.where(go, self.before(word, low), low)
            high = np.where(go, self.before(word, high), high)
            met = high > low
            which, low, high = which[met], low[met], high[met]
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        steps = np.zeros(len(at), np.int64)
        while len(away := np.flatnonzero(~self.sampled[at])):
            at[away] = self.before(self.last[at[away]], at[away])
            steps[away] += 1
        return np.repeat(which, counts), self.position[at] + steps
