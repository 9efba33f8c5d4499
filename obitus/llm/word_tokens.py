"""Token ids of texts, worked out once per different word."""

from __future__ import annotations

from collections.abc import Callable

#: Characters of words whose ids are held (a word takes about 200 bytes of memory);
#: those not met for longest are forgotten first.
HELD_CHARS = 1 << 23


class WordTokens:
    """Token ids of texts whose words can be encoded one by one.

    ``encode`` turns a list of words into the bytes of their ids.  Most words of a
    corpus repeat, so looking them up costs much less than encoding whole texts.
    ``known`` fills up to half the room and then becomes ``earlier``, from which
    words that are met again come back.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], held_chars: int | None = None):
        self.encode, self.known, self.earlier, self.chars = encode, {}, {}, 0
        self.held_chars = held_chars or HELD_CHARS

    def of(self, texts: list[list[str]]) -> list[bytes]:
        """For each text, given as its words, the ids of all of them."""
        if 2 * self.chars > self.held_chars:
            self.known, self.earlier, self.chars = {}, self.known, 0
        missing = set().union(*texts) - self.known.keys()
        self.chars += sum(map(len, missing))
        self.known.update((word, self.earlier[word]) for word in missing & self.earlier.keys())
        if new := list(missing - self.earlier.keys()):
            self.known.update(zip(new, self.encode(new), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]

    def of_each(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        self.of([words])
        return [*map(self.known.__getitem__, words)]
