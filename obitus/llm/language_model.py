"""Texts scored by a hashed maximum-entropy language model.

A word is found by yes-or-no decisions: first those that lead to its class,
then those that lead to the word within it.  Each decision has weights for the
last word, the last two words and the word before the last.  Weights are
hashed into tables, one for every few million training words, and a place in a
text belongs to the table of its last word.  So there are more weights the
more there is to learn, and each table is fitted and used where its words are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obitus.llm.stages import stored

#: Word classes, and features: last word, last two words, the word before the last.
CLASSES, FEATURES = 32, 3
#: Training words that share a table of weights, and bits of a cell's number in it.
TABLE_WORDS, CELL_BITS = 1 << 22, 21
#: Places worked on at a time when weights are fitted or used.
PLACES = 1 << 10
#: Most frequent words, which have decisions of their own.  Every task gets their
#: counts.  The others of a class share one outcome and are told apart by counts.
#: With the classes, they are numbered in 16 bits.
FREQUENT = (1 << 16) - CLASSES
#: Bytes of text worked on at a time: little, so that the arrays, many times as
#: large, stay in the processor's cache.
CHUNK_BYTES = 1 << 17
#: Chunks whose words are counted or sent together, and rows of places used together.
CHUNKS, ROWS = 16, 16
BASE, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(3)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=4)
def _power_table(base: np.uint64, bits: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, base)]).cumprod(dtype=np.uint64)


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """The first ``size`` powers."""
    return _power_table(base, (size - 1).bit_length())[:size]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """64-bit hashes and classes of the words of several whole texts, with an
    end after each text, and the bounds of the texts.  A-Z count as lower case.

    The class follows from a word's last two bytes, so that it needs no lookup
    and words with one ending share it."""
    ends, start = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1), 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK_BYTES)))
        parts = [(text or b"").lower() + b" " for text in texts[start:stop].cast(pa.binary()).to_pylist()]
        start = stop
        data = np.frombuffer(b" " + b"".join(parts), np.uint8)
        space = SPACES[data]
        first, last = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), dtype=np.uint64)])
        words = _mix((sums[last] - sums[first]) * _powers(INVERSE, len(data))[first])
        ending = np.where(last - first > 1, data[last - 2], 0)
        kinds = 1 + (data[last - 1].astype(np.int64) * 7 + ending) % (CLASSES - 1)
        cuts = np.searchsorted(first, 1 + np.cumsum([len(p) for p in parts]))
        yield np.insert(words, cuts, END), np.insert(kinds, cuts, 0), np.concatenate([[0], cuts + np.arange(1, len(cuts) + 1)])


def _more_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``tokens`` of several chunks at a time."""
    chunks = tokens(texts)
    while some := list(islice(chunks, CHUNKS)):
        words, kinds, bounds = zip(*some)
        before = np.cumsum([0, *map(len, words)])
        yield np.concatenate(words), np.concatenate(kinds), np.concatenate([[0], *(b[1:] + n for b, n in zip(bounds, before))])


class Vocabulary:
    """Outcomes of the model: the frequent words, sorted by hash, then for each
    class all its other words together.

    Words and classes are leaves of Huffman trees, so that frequent ones take few
    decisions.  ``prior`` holds the log-odds of each decision by word counts."""

    def __init__(self, known: np.ndarray, amounts: np.ndarray, kinds: np.ndarray, class_sums: np.ndarray):
        self.known, self.amounts = known, amounts
        others = class_sums - np.bincount(kinds, amounts + 0.5, CLASSES)
        self.sums = np.concatenate([amounts + 0.5, np.maximum(others, 0.5)])
        self.others = np.concatenate([np.zeros(len(known)), np.log10(self.sums[len(known):])])
        size = len(self.sums)
        parents, right, prior = np.full(2 * size - 1, -1), np.zeros(2 * size - 1, bool), []

        def join(roots: list[tuple[float, int]]) -> tuple[float, int]:
            heapify(roots)
            while len(roots) > 1:
                (less, a), (more, b) = heappop(roots), heappop(roots)
                parents[[a, b]], right[b] = size + len(prior), True
                heappush(roots, (less + more, size + len(prior)))
                prior.append(np.log(more / less))
            return roots[0]

        of_class = np.concatenate([kinds, np.arange(CLASSES)])
        join([join([(float(self.sums[k]), int(k)) for k in np.flatnonzero(of_class == c)]) for c in range(CLASSES)])
        self.prior = np.array(prior, np.float32)
        leaf, node, steps = np.arange(size), np.arange(size), []
        while len(leaf):
            leaf, node = leaf[parents[node] >= 0], node[parents[node] >= 0]
            steps.append((leaf, parents[node] - size, right[node]))
            node = parents[node]
        leaf, node, side = map(np.concatenate, zip(*steps))
        order = np.argsort(leaf, kind="stable")
        # Decisions are numbered from the root, so that those taken most often have
        # cells side by side.
        self.prior = self.prior[::-1].copy()
        self.nodes, self.sides = size - 2 - node[order], side[order]
        self.depths = np.bincount(leaf, minlength=size)
        self.starts = np.cumsum(self.depths) - self.depths

    def numbers(self, words: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The outcome of each word."""
        if not len(self.known):
            return kinds
        at = np.minimum(np.searchsorted(self.known, words.view(np.int64)), len(self.known) - 1)
        return np.where(self.known[at] == words.view(np.int64), at, len(self.known) + kinds)

    def decisions(self, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """For rows of three outcomes (the word before the last, the last one, the
        next one), all decisions that lead to the next: row, number, side and the
        cells of its weights."""
        further, before, word = places.T.astype(np.int64)
        depth = self.depths[word]
        row = np.repeat(np.arange(len(word)), depth)
        at = np.arange(len(row)) + (self.starts[word] - np.cumsum(depth) + depth)[row]
        node = self.nodes[at]
        contexts = np.array([before, (before << 16 | further) + (1 << 32), further + (2 << 32)])
        first = (_mix(contexts.astype(np.uint64) * BASE) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        cells = [cell[row] ^ node for cell in first]
        return row, node, self.sides[at], cells


@dataclass
class LanguageModel:
    """``counts`` (stored table of ``word``, ``n``), their number and sum, the
    outcomes, and the stored ``tables`` of weights with their number."""

    counts: DataFrame
    total: int
    distinct: int
    vocabulary: Vocabulary
    parts: int
    tables: DataFrame | None = None


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string").alias("text"))


def _places(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """All places of the texts, each sent to the table of its last word: rows of
    ``part``, ``places`` (three 16-bit outcomes each) and, for the texts they come
    from, ``keys`` and ``sizes``; ``batch`` marks texts sent together.  Words too frequent for one table use several,
    chosen by the word before."""
    vocabulary, parts = model.vocabulary, model.parts
    spread = (1 + vocabulary.sums // TABLE_WORDS).astype(np.int64)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, kinds, bounds in _more_tokens(batch["text"]):
                word, text = vocabulary.numbers(words, kinds), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                # Each text ends with an end, which also stands before the next one.
                before, further = np.roll(word, 1), np.roll(word, 2)
                further[bounds[:-1]] = word[-1]
                table = (_mix((before * 65537 + further % spread[before]).astype(np.uint64) * BASE) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(table, kind="stable")
                places = np.stack([further, before, word], axis=1).astype(np.uint16)[order]
                table, text = table[order], text[order]
                runs = np.flatnonzero(np.diff(table * len(bounds) + text, prepend=-1))
                cuts = np.flatnonzero(np.diff(table, prepend=-1))
                lists = pa.array(np.searchsorted(runs, [*cuts, len(table)]).astype(np.int32))
                keys = _keys(words, bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts), keys.sum())), pa.array(table[cuts].astype(np.int32)), pa.array([p.tobytes() for p in np.split(places, cuts[1:])], pa.binary()),
                     pa.ListArray.from_arrays(lists, pa.array(keys[text[runs]])),
                     pa.ListArray.from_arrays(lists, pa.array(np.diff(runs, append=len(table)).astype(np.int32)))],
                    names=["batch", "part", "places", "keys", "sizes"])

    return texts.mapInArrow(send, "batch long, part int, places binary, keys array<long>, sizes array<int>")


def _sent(rows: pa.RecordBatch) -> np.ndarray:
    """The places of all rows, read where they lie."""
    column = rows["places"]
    sizes, (_, offsets, data) = pc.binary_length(column), column.buffers()
    first = np.frombuffer(offsets, sizes.type.to_pandas_dtype())[column.offset]
    return np.frombuffer(data, np.uint16, pc.sum(sizes).as_py() // 2, first).reshape(-1, 3)


def _keys(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each text's words."""
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
    return np.add.reduceat(_mix(words + place), bounds[:-1]).view(np.int64)


def learn_model(docs: DataFrame) -> LanguageModel:
    """Count all words of the given texts and fit the weights to all their places."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, kinds, _ in _more_tokens(batch["text"]):
                own, at, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(kinds[at]), pa.array(n)], names=["word", "kind", "n"])

    counted = _texts(docs).mapInArrow(count, "word long, kind long, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))
    counts = stored(counted, "words")
    class_sums = np.full(CLASSES, 0.5)
    total = distinct = 0
    for row in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        class_sums[row.kind] += row.n + 0.5 * row.words
        total, distinct = total + row.n, distinct + row.words
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    vocabulary = Vocabulary(*(top[c].to_numpy(np.int64) for c in ("word", "n", "kind")), class_sums)
    model = LanguageModel(counts, total, distinct, vocabulary, 1 + total // TABLE_WORDS)
    places = _places(_texts(docs), model).select("part", "places").repartitionById(model.parts, "part")
    fitted = places.sortWithinPartitions(F.xxhash64("places")).mapInArrow(_fit(vocabulary), "part int, weights binary")
    model.tables = stored(fitted, "weights")
    return model


def _fit(vocabulary: Vocabulary):
    """Fits a table in one pass over its places.  A weight moves by what its
    decisions were off, over how much they have told so far."""

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, weights, told = None, np.zeros(1 << CELL_BITS, np.float32), np.ones(1 << CELL_BITS, np.float32)
        for batch in batches:
            if not len(batch):
                continue
            part = batch["part"][0]
            places = _sent(batch)
            for start in range(0, len(places), PLACES):
                _, node, side, cells = vocabulary.decisions(places[start : start + PLACES])
                chance = 1 / (1 + np.exp(-(vocabulary.prior[node] + sum(weights[c] for c in cells))))
                off = side - chance
                telling = np.maximum(chance * (1 - chance), np.abs(off) / 4)
                for c in cells:
                    np.add.at(told, c, telling)
                    np.add.at(weights, c, off / (told[c] * np.float32(FEATURES)))
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int32()), pa.array([weights.astype(np.float16).tobytes()])], names=["part", "weights"])

    return fit


def _chances(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Number of places and sum of their words' log10 probabilities, by text:
    ``key``, ``places``, ``chance``.  Texts sent to the tables together are summed
    together; a text that was sent more than once has several rows."""
    vocabulary = model.vocabulary

    def use(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << CELL_BITS, np.float32)
        for batch in batches:
            for fitted in batch["weights"].drop_null():
                weights = np.frombuffer(fitted.as_py(), np.float16).astype(np.float32)
            # Rows of weights have no places and come first.
            for at in range(batch["places"].null_count, len(batch), ROWS):
                sent = batch.slice(at, ROWS)
                places, chances = _sent(sent), []
                for start in range(0, len(places), PLACES):
                    now = places[start : start + PLACES]
                    row, node, side, cells = vocabulary.decisions(now)
                    odds = vocabulary.prior[node] + sum(weights[c] for c in cells)
                    lost = np.log1p(np.exp(np.where(side, -odds, odds)))
                    chances.append(-np.bincount(row, lost, len(now)) / np.log(10) - vocabulary.others[now[:, 2]])
                sizes = sent["sizes"].flatten().to_numpy()
                sums = np.add.reduceat(np.concatenate(chances), np.cumsum(sizes) - sizes)
                lists = pa.array(np.concatenate([[0], np.cumsum(sent["sizes"].value_lengths())]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [sent["batch"], sent["keys"], sent["sizes"], pa.ListArray.from_arrays(lists, pa.array(sums))], names=["batch", "keys", "sizes", "sums"])

    def add(sent: pa.Table) -> pa.Table:
        keys, sizes, sums = (pc.list_flatten(sent[c]).to_numpy() for c in ("keys", "sizes", "sums"))
        own, at = np.unique(keys, return_inverse=True)
        return pa.table({"key": own, "places": np.bincount(at, sizes).astype(np.int64), "chance": np.bincount(at, sums)})

    # A table's weights come before the places that use them.
    both = _places(texts, model).unionByName(model.tables, allowMissingColumns=True).repartitionById(model.parts, "part")
    used = both.sortWithinPartitions(F.col("weights").isNull()).mapInArrow(use, "batch long, keys array<long>, sizes array<int>, sums array<double>")
    return used.groupBy("batch").applyInArrow(add, "key long, places long, chance double")


def score_texts(docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole ``text``; null ones count as empty.

    Returns ``columns`` with ``n_tokens``, ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single-word counts)
    and ``score`` (by the model).  Repeated rows are kept.

    Counts of frequent words travel with the tasks.  All others are looked up by
    a join on the word's 64-bit hash, once for each distinct text."""
    vocabulary = model.vocabulary
    frequent = len(vocabulary.known)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for words, kinds, bounds in tokens(batch["_text"]):
                number = vocabulary.numbers(words, kinds)
                common = number < frequent
                add = lambda x: np.add.reduceat(x, bounds[:-1])
                rare = np.concatenate([[0], np.cumsum(~common)])[bounds].astype(np.int32)
                part = batch.slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in columns), pa.array(_keys(words, bounds)), pa.array(np.diff(bounds)), pa.array(add(common.astype(np.int64))),
                     pa.array(add(np.where(common, np.log10(vocabulary.sums[number]), 0.0))),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(words.view(np.int64)[~common]))],
                    names=[*columns, "key", "n_tokens", "common", "common_sum", "rare"],
                )
                row += len(bounds) - 1

    texts = docs.select(*columns, F.col("text").cast("string").alias("_text"))
    fields = "".join(f"`{c}` {t}, " for c, t in texts.dtypes[:-1])
    scored = stored(texts.mapInArrow(
        score, f"{fields}key long, n_tokens long, common long, common_sum double, rare array<long>"), "scores")
    rare = scored.select("key", "rare").dropDuplicates(["key"]).select("key", F.explode("rare").alias("word"))
    looked_up = rare.join(model.counts.select("word", "n"), "word", "left").groupBy("key").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"))
    # Equal texts share a key, so their sums are brought back to those of one.
    chances = _chances(_texts(docs), model).groupBy("key").agg((F.sum("chance") / F.sum("places")).alias("chance"))
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    spread = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return scored.join(looked_up, "key", "left").join(chances, "key", "left").select(
        *columns, "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), (F.col("common_sum") + rare_sum - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("chance") * F.col("n_tokens") + rare_sum).alias("score"),
    )
