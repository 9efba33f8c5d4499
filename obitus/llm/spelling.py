"""Spelling variants among the words of a corpus."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obitus.llm.buckets import block_pairs, whole_groups
from obitus.llm.stages import stored
from obitus.llm.text_index import LEFT, RIGHT, TwoWayIndex

#: Runs of Latin letters; the range holds the two signs × and ÷ as well.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
#: Characters of a text searched at a time, and words counted before they are handed on.
PART_CHARS, HELD_WORDS = 1 << 20, 1 << 19
#: Words dealt to a shard, and letters of an index.
SHARD_WORDS, INDEX_LETTERS = 1 << 12, 1 << 18


def _parts(text: str) -> Iterator[list[str]]:
    """The words of a text, in parts that end between words."""
    at = 0
    while at < len(text):
        end = min(at + PART_CHARS, len(text))
        if cut := WORD.match(text, end):
            end = cut.end()
        yield WORD.findall(text, at, end)
        at = end


def word_counts(docs: DataFrame, shortest: int = 6, text_col: str = "text") -> DataFrame:
    """Occurrences ``n`` of each ``word`` of at least ``shortest`` letters.

    Words are runs of the letters A to Z and À to ÿ; only A to Z are lower-cased.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            long = {word: n for word, n in counts.items() if len(word) >= shortest}
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array([w.translate(LOWER) for w in long], pa.string()), "n": pa.array(long.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                for words in _parts(text.as_py()):
                    counts.update(words)
                    if len(counts) > HELD_WORDS:
                        yield handed_on()
        yield handed_on()

    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter("text IS NOT NULL")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _search(index: TwoWayIndex, words: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of the index that differ from ``words`` by one replaced or added
    letter in the half on ``side``.

    ``words`` holds one word of equal length per row, with a 0 at both ends.
    Returns the row and the place of the found word's last 0 read towards
    ``side``, in the order that grows there.
    """
    half = words.shape[1] // 2
    inner, outer = range(half - 1, -1, -1), range(half, words.shape[1])
    exact, rest = (inner, outer) if side == RIGHT else (outer, inner)
    here = there = np.zeros(len(words), np.int64)
    size = np.full(len(words), index.size)
    for k in exact:
        here, there, size = index.extend(1 - side, here, there, size, words[:, k])
    row = np.flatnonzero(size)
    here, size = there[row], size[row]  # from here on, patterns grow the other way
    changed = [np.zeros(0, np.int64)] * 3  # row, start, size
    for k in rest:
        letter = words[row, k]
        pattern, new, at, count = index.branches(side, here, size)
        other = (new != 0) & (new != letter[pattern])
        if side == RIGHT:
            added = other
        else:  # an added letter counts where it differs from the one to its right, as on the other side
            added = (new != 0) & (new != words[row[pattern], k + 1]) & (k != half - 1)
        found = [row[pattern], at, count]
        changed = [np.concatenate([a, b[added]]) for a, b in zip(changed, found, strict=True)]
        on, _, left = index.extend(side, changed[1], changed[1], changed[2], words[changed[0], k])
        changed = [x[left > 0] for x in (changed[0], on, left)]
        if 0 < k < words.shape[1] - 1:
            changed = [np.concatenate([a, b[other]]) for a, b in zip(changed, found, strict=True)]
        here, _, size = index.extend(side, here, here, size, letter)
        row, here, size = (x[size > 0] for x in (row, here, size))
    return changed[0], changed[1]


def one_letter_apart(words: list[str], asking: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of numbers of different ``words``: for each number in ``asking``,
    the words that differ by one replaced or added letter in the half on the same
    row's ``side``."""
    pairs = [np.zeros((2, 0), np.int64)]
    lengths = np.array([len(word) for word in words])
    ends = np.cumsum(lengths + 1)
    first = 0
    while first < len(words):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + INDEX_LETTERS)))
        text = np.frombuffer("\0".join(["", *words[first:last], ""]).encode("utf-32-le"), "<u4")
        alphabet, coded = np.unique(text, return_inverse=True)
        index = TwoWayIndex(coded, len(alphabet) + 1)  # the last letter is in no word
        number = np.cumsum(coded == 0) - 1 + first
        for length in np.unique(lengths[asking]):
            for towards in (LEFT, RIGHT):
                rows = asking[(lengths[asking] == length) & (side == towards)]
                if not len(rows):
                    continue
                letters = np.frombuffer("".join([f"\0{words[k]}\0" for k in rows]).encode("utf-32-le"), "<u4")
                at = np.minimum(np.searchsorted(alphabet, letters), len(alphabet) - 1)
                query = np.where(alphabet[at] == letters, at, len(alphabet)).reshape(len(rows), -1)
                row, place = _search(index, query, towards)
                start = index.order[towards][place]
                found = number[start] if towards == LEFT else number[len(text) - 1 - start] - 1
                pairs.append(np.stack([rows[row], found]))
        first = last
    asked, found = np.concatenate(pairs, axis=1)
    return asked, found


def _key(side: int, size: Column, asks: bool, shards: int) -> Column:
    """The shard of a word's half that stays as it is when the half on ``side``
    changes; ``size`` is the length of the shorter word of a pair."""
    half = F.floor(size / 2).cast("int")
    same = F.left("word", half) if side == RIGHT else F.right("word", size - half)
    bucket = F.pmod(F.xxhash64(F.lit(side), size, same), F.lit(shards))
    return F.struct(F.lit(side).alias("side"), F.lit(asks).alias("asks"), bucket.alias("bucket"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one added, removed or replaced letter.

    ``words`` has different values of ``word`` and their number ``n``.  Returns
    ``word``, ``near`` and ``near_n`` (the number of ``near``), each pair in both
    directions.

    If one letter differs, either half of the shorter word is the same in both.
    So words are dealt to shards by their halves, and each shard searches its own
    index: for one half as it is, then across the other with one error.  Large
    shards are cut into blocks that meet in pairs.
    """
    shards = math.ceil(words.count() / SHARD_WORDS) or 1
    size = F.char_length("word")
    keys = [_key(side, size - shorter, shorter == 0, shards) for side in (LEFT, RIGHT) for shorter in (0, 1)]
    dealt = words.select(F.lit(0).alias("part"), F.xxhash64("word").alias("id"), "word", "n", F.explode(F.array(*keys)).alias("key"))
    groups = block_pairs(dealt.select("part", "id", "word", "n", "key.*"), 8 * SHARD_WORDS)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches):
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                group = table.slice(start, end - start).combine_chunks()
                coded = group["word"].chunk(0).dictionary_encode()
                at, texts = coded.indices.to_numpy(), coded.dictionary.to_pylist()
                n, block = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                n[at], block[at] = group["n"].to_numpy(), group["block"].to_numpy()
                asks = group["asks"].to_numpy(zero_copy_only=False)
                a, b = one_letter_apart(texts, at[asks], group["side"].to_numpy()[asks])
                if group["low"][0] != group["high"][0]:
                    a, b = a[block[a] != block[b]], b[block[a] != block[b]]
                lengths = np.array([len(text) for text in texts])
                longer = lengths[b] > lengths[a]  # only the shorter word of a pair finds the other
                a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(a)), coded.dictionary.take(pa.array(b)), pa.array(n[b])], ["word", "near", "near_n"])

    return groups.mapInArrow(search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """From each ``word``, follow ``form`` to the last one, its ``root``.

    Each turn doubles the steps taken.  Forms are much more frequent than their
    variants, so chains are short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = stored(longer, "roots")
        if longer.filter("moved").isEmpty():
            return roots
        roots = longer.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """Group the words of whole texts by their usual spelling.

    Words have at least ``shortest`` letters and ``least`` occurrences (see
    ``word_counts``).  Two are near if they differ by one added, removed or
    replaced letter.  A word's form is its most frequent near word (of equal ones
    the first in code-point order), if that occurs at least ``ratio`` times as
    often.  Returns one row per word: ``word``, ``form`` or null, ``root`` (the
    last of its forms' forms, or the word itself), ``n``, ``n_near`` (near words)
    and ``form_n`` or null.  Null texts have no words; repeated rows count each
    time; other columns are ignored.
    """
    words = stored(word_counts(docs, shortest, text_col).filter(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    found = stored(found, "near-words")
    return found.join(_roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
