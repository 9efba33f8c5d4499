"""Languages of texts, also of mixed ones: script ranges, character trigrams
and a Viterbi path over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obitus.llm.codepoints import chunks

#: Number of hashed trigrams, and the weight added to each count.
BUCKETS, SMOOTHING = 1 << 15, 0.5
#: Log-likelihood that a change of language between two words costs.
SWITCH_PENALTY = 12.0
#: Share of a language's words from which it counts as written in a script.
SCRIPT_SHARE = 0.01
#: First code point of ranges with mostly one script each; the first range is Latin.
SCRIPT_STARTS = [
    0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x980, 0xA00, 0xA80, 0xB00, 0xB80, 0xC00, 0xC80, 0xD00, 0xD80, 0xE00, 0xE80,
    0xF00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x3040, 0x3400, 0xAC00, 0xD7B0,
]
#: What no language has in place of a trigram count: the scripts of its words.
SCRIPT_ROW = BUCKETS


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Which code points are letters, and their lower-case forms."""
    points = range(0x110000)
    lower = np.fromiter((ord(c) if len(c := chr(k).lower()) == 1 else k for k in points), np.uint32)
    return np.fromiter((chr(k).isalpha() for k in points), bool), lower


def _words(points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Trigram bucket of every letter and word end, the start of each word
    among these, its place and length in the text, and its script."""
    is_letter, lower = _letters()
    letter = is_letter[points]
    signs = np.where(letter, lower[points], 0).astype(np.uint64)
    before = np.concatenate([[np.uint64(0)], signs[:-1]])
    further = np.where(before > 0, np.concatenate([[0, 0], signs[:-2]])[: len(signs)], 0).astype(np.uint64)
    used = letter | (before > 0)
    mixed = (signs * np.uint64(0x9E3779B97F4A7C15)) ^ (before * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (further * np.uint64(0x165667B19E3779F9))
    buckets = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)
    first = np.flatnonzero(letter & (before == 0))
    lengths = np.flatnonzero(~letter & (before > 0)) - first
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    return buckets[used], starts, first, lengths, np.searchsorted(SCRIPT_STARTS, points[first], "right") - 1


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Count the trigrams and scripts of all given texts by language.

    Returns an array of counts per language.  Tasks count their own rows and
    Spark adds them up, so what reaches the driver is bounded by the number of
    languages times ``BUCKETS``.  Rows with a null text or language are left out.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in set(langs):
                own = found.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_STARTS), np.int64))
                for points, _ in chunks(batch["text"].filter(pa.array(langs == lang)).to_pylist()):
                    buckets, _, _, _, scripts = _words(points)
                    own[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                    own[SCRIPT_ROW:] += np.bincount(scripts, minlength=len(SCRIPT_STARTS))
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], names=["lang", "bucket", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counted = texts.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    model: dict[str, np.ndarray] = {}
    for row in counted.toPandas().itertuples():
        model.setdefault(row.lang, np.zeros(BUCKETS + len(SCRIPT_STARTS)))[row.bucket] = row.n
    return dict(sorted(model.items()))


def _tables(model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each trigram, and whether a script is used, by language."""
    counts = np.array(list(model.values())).T
    trigrams, scripts = counts[:BUCKETS] + SMOOTHING, counts[SCRIPT_ROW:]
    used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    return np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), used


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word, where a change between neighbours costs
    ``penalty``.  ``bounds`` cuts the words into texts, which are worked on side
    by side."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts with more than k words
    own = np.arange(scores.shape[1], dtype=np.uint8 if scores.shape[1] <= 256 else np.int32)
    came = np.empty(scores.shape, own.dtype)
    total = np.zeros((len(starts), scores.shape[1]))
    for k in range(longest):
        n = active[k]
        at, now = starts[:n] + k, total[:n]
        top = now.argmax(axis=1)
        jump = now[np.arange(n), top][:, None] - penalty
        came[at] = np.where(now >= jump, own, top[:, None])
        total[:n] = np.maximum(now, jump) + scores[at]
    labels = np.zeros(len(scores), np.int64)
    label = total.argmax(axis=1)
    for k in range(longest - 1, -1, -1):
        at = starts[: active[k]] + k
        labels[at] = label[: active[k]]
        label[: active[k]] = came[at, labels[at]]
    return labels


def identify_languages(
    docs: DataFrame, model: dict[str, np.ndarray], text_col: str = "text", columns: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Predict the language of every whole text and of its parts.

    Returns ``columns`` with ``lang_pred`` (the language with most letters),
    ``score`` (its share of the letters) and ``spans`` (``lang``, ``start``,
    ``stop`` in characters).  Texts that are null or have no letters get ``und``
    and score 0, as do all if the model has no language.  Repeated rows are kept.

    A word's candidates are the languages that use its script; words in a
    script that none uses fit all alike.  Of languages with equally many letters
    or equally likely words, the first by name counts.
    """
    names = [*model, "und"]
    trigrams, scripts = _tables(model) if model else (np.zeros((BUCKETS, 1), np.float32), np.ones((len(SCRIPT_STARTS), 1), bool))
    langs = trigrams.shape[1]
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for points, cuts in chunks(batch["_text"].to_pylist()):
                buckets, starts, places, lengths, script = _words(points)
                size = len(cuts) - 1
                scores = np.zeros((0, langs))
                if len(starts):
                    scores = np.add.reduceat(trigrams[buckets], starts, axis=0)
                    allowed = scripts[script] | ~scripts[script].any(axis=1, keepdims=True)
                    scores[~allowed] -= 1000
                labels = best_path(scores, np.searchsorted(places, cuts), SWITCH_PENALTY)
                text = np.searchsorted(cuts, places, "right") - 1
                letters = np.bincount(text * langs + labels, lengths, minlength=size * langs).reshape(size, langs)
                total, top = letters.sum(axis=1), letters.argmax(axis=1)
                known = (total > 0) & bool(model)
                new = np.ones(len(labels), bool)
                new[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
                opens = np.flatnonzero(new)
                closes = np.concatenate([opens[1:], [len(labels)]]) - 1 if len(opens) else opens
                runs = pa.StructArray.from_arrays(
                    [pa.array(np.array(names, object)[labels[opens]], pa.string()),
                     pa.array((places[opens] - cuts[text[opens]]).astype(np.int32)),
                     pa.array((places[closes] + lengths[closes] - cuts[text[opens]]).astype(np.int32))], fields=list(span))
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[opens], np.arange(size + 1)).astype(np.int32)), runs)
                predicted = np.array(names, object)[np.where(known, top, len(names) - 1)]
                share = np.where(known, letters.max(axis=1) / np.maximum(total, 1), 0.0)
                part = batch.slice(row, size)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in columns), pa.array(predicted, pa.string()), pa.array(share), spans],
                    names=[*columns, "lang_pred", "score", "spans"],
                )
                row += size

    texts = docs.select(*columns, F.col(text_col).cast("string").alias("_text"))
    fields = "".join(f"`{c}` {t}, " for c, t in texts.dtypes[:-1])
    return texts.mapInArrow(predict, f"{fields}lang_pred string, score double, spans array<struct<lang:string,start:int,stop:int>>")
