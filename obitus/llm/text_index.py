"""A text index that patterns can be searched in from the middle outwards."""

from __future__ import annotations

import numpy as np

LEFT, RIGHT = 0, 1


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (letters from 0), in sorted order."""
    bits = int(text.max() + 1).bit_length()
    width = 62 // bits
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(width, np.int64)])
    key = np.zeros(len(text), np.int64)
    for k in range(width):
        key = key << bits | padded[k : k + len(text)]
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        if rank[order[-1]] == len(text) - 1:
            return order
        after = np.zeros(len(text), np.int64)
        after[:-width] = rank[width:] + 1
        key, width = rank * (len(text) + 1) + after, width * 2


class TwoWayIndex:
    """A bidirectional FM-index of letters numbered from 0.

    A pattern's places are a range of the sorted suffixes of the text, and a
    range of equal size among those of the text read backwards.  ``extend``
    moves both when a letter joins either end of the pattern.  The text must
    begin and end with the letter 0, and no pattern may go on beyond a 0.
    """

    def __init__(self, text: np.ndarray, letters: int):
        self.size, self.letters = len(text), letters
        self.order, self.smaller = [], []
        for read in (text, text[::-1]):
            order = suffix_order(read)
            # Row i, column c: letters smaller than c before the first i suffixes.
            smaller = np.zeros((len(text) + 1, letters + 1), np.int32)
            np.cumsum(read[order - 1][:, None] < np.arange(letters + 1), axis=0, out=smaller[1:])
            self.order.append(order)
            self.smaller.append(smaller)

    def extend(self, side: int, here: np.ndarray, there: np.ndarray, size: np.ndarray, letter: np.ndarray):
        """Ranges of patterns after ``letter`` joins their end on ``side``.

        ``here`` is a range's start in the order that grows on that side,
        ``there`` its start in the other one.
        """
        smaller = self.smaller[side]
        low, same = smaller[here, letter], smaller[here, letter + 1]
        below = smaller[here + size, letter] - low
        found = smaller[here + size, letter + 1] - same - below
        return smaller[-1, letter] + same - low, there + below, found

    def branches(self, side: int, here: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter found beside the patterns on ``side``: number of the
        pattern, letter, and start and size of the longer pattern's range."""
        smaller = self.smaller[side]
        before = np.diff(smaller[here], axis=1)
        found = np.diff(smaller[here + size], axis=1) - before
        pattern, letter = np.nonzero(found)
        return pattern, letter, smaller[-1, letter] + before[pattern, letter], found[pattern, letter]
