"""Texts as arrays of code points, for work on many characters at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters worked on at a time; a longer text is taken alone.
CHUNK_CHARS = 1 << 20


def chunks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of several whole texts, each followed by a zero, and the
    bounds of the texts in that array (one more than there are texts)."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end] or "") < CHUNK_CHARS):
            size += len(texts[end] or "") + 1
            end += 1
        part = [t or "" for t in texts[start:end]]
        joined = "\0".join([*part, ""]).encode("utf-32-le", "surrogatepass")
        yield np.frombuffer(joined, "<u4"), np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])])
        start = end
