"""Near-duplicate texts by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obitus.llm.buckets import block_pairs, whole_groups
from obitus.llm.graph import components, join_labels
from obitus.llm.stages import stored

BITS = 64
#: Seed of the shingle hash.
SEED = 42
#: Fingerprints in a leaf of the index, and leaves under an inner node.
FAN = 32
#: Shingles hashed at a time, which bounds the memory a very long text needs.
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a whole text as an unsigned 64-bit number.

    Words are runs without ASCII white space, with A-Z in lower case.  A bit is
    1 if it is set in more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - width] + 1]).tolist()
    ends = ends[width - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, len(starts), SLICE):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[k : k + SLICE], ends[k : k + SLICE], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], names=["id", "print"])


def near_duplicate_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    block_rows: int = 8192,
) -> DataFrame:
    """Group texts whose fingerprints differ in at most ``max_bits`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lower-case
    hexadecimal digits) and ``component_id``, the smallest id reachable by
    links, the own one included.

    Null texts and texts without words have fingerprint zero, which links like
    any other.  Rows with a null id take part; their component is null only
    if no member has an id.  Repeated rows are kept.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = stored(
        texts.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), "id long, print long"), "simhash"
    )
    distinct = prints.groupBy("print").agg(F.min("id").alias("id"))
    links = close_fingerprints(distinct.select("print"), max_bits, block_rows)
    groups = distinct.join(components(links).withColumnRenamed("node", "print"), "print", "left")
    groups = groups.withColumn("component", F.coalesce("component", "print"))
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(lowest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def close_fingerprints(prints: DataFrame, max_bits: int = 4, block_rows: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (distinct longs in
    column ``print``) within ``max_bits`` bits of each other.

    The top nodes of the index are masked bit patterns: the bits are cut into
    ``max_bits + 2`` runs, of which a close pair shares at least two, so it
    meets under one of the masks that keep two runs.  Below a top node the
    fingerprints stand in Gray order, see ``join_close``.
    """
    cuts = np.linspace(0, BITS, max_bits + 3).round().astype(int).tolist()
    runs = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    masks = [a | b for a, b in combinations(runs, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    top = F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m).cast("long")) for m in signed)))
    rows = prints.select(F.col("print").alias("id"), top.alias("part", "bucket"))
    return block_pairs(rows, block_rows).mapInArrow(partial(_link_batches, max_bits=max_bits), "a long, b long")


def _link_batches(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches):
        prints = table["id"].to_numpy()
        roots = join_close(prints.view(np.uint64), starts, max_bits)
        linked = roots != np.arange(len(roots))
        yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[roots[linked]])], names=["a", "b"])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray code's order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def join_close(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of one it is joined with, by chains of
    pairs within ``max_bits`` bits inside its group (``starts`` as from
    ``whole_groups``).

    Every group is sorted by Gray rank and cut into leaves.  A node holds the
    bit pattern that its members share; two nodes that differ in more than
    ``max_bits`` shared bits are pruned with all they hold.
    """
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((gray_rank(prints), group))
    prints, group = prints[order], group[order]
    inside = np.arange(len(prints)) - starts[group]
    labels = np.arange(len(prints))
    for gap in range(1, FAN):  # within a leaf
        if not len(left := np.flatnonzero((group[gap:] == group[:-gap]) & (inside[gap:] % FAN >= gap))):
            break
        left = left[np.bitwise_count(prints[left] ^ prints[left + gap]) <= max_bits]
        labels = join_labels(labels, left, left + gap)
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if end - start > FAN:
            labels = _join_leaves(prints, labels, start, end, max_bits)
    roots = np.empty_like(labels)
    roots[order] = order[labels]
    return roots


def _join_leaves(prints: np.ndarray, labels: np.ndarray, start: int, end: int, max_bits: int) -> np.ndarray:
    """Join close fingerprints of different leaves of one group."""
    levels = [_nodes(prints[start:end], ~prints[start:end])]
    while len(levels[-1][0]) > FAN:
        levels.append(_nodes(*levels[-1]))
    size = len(levels[-1][0])
    left, right = np.triu_indices(size)
    for ones, zeros in reversed(levels):  # a bit is shared if all members have it, or none has
        if ones is not levels[-1][0]:
            left, right = _children(left, right, len(ones))
        apart = (ones[left] & zeros[right]) | (zeros[left] & ones[right])
        near = np.bitwise_count(apart) <= max_bits
        left, right = left[near], right[near]
    left, right = left[left != right], right[left != right]
    for k in range(0, len(left), 4096):
        a, b = left[k : k + 4096] * FAN + start, right[k : k + 4096] * FAN + start
        open_ = labels[a] != labels[np.minimum(b + FAN, end) - 1]
        open_ |= _mixed(labels, a, end) | _mixed(labels, b, end)  # else all are joined already
        a, b = a[open_], b[open_]
        rows = np.minimum(a[:, None] + np.arange(FAN), end - 1)
        columns = np.minimum(b[:, None] + np.arange(FAN), end - 1)
        close = np.bitwise_count(prints[rows][:, :, None] ^ prints[columns][:, None, :]) <= max_bits
        pair, i, j = np.nonzero(close)
        labels = join_labels(labels, rows[pair, i], columns[pair, j])
    return labels


def _mixed(labels: np.ndarray, leaf: np.ndarray, end: int) -> np.ndarray:
    inside = labels[np.minimum(leaf[:, None] + np.arange(FAN), end - 1)]
    return (inside != inside[:, :1]).any(axis=1)


def _nodes(ones: np.ndarray, zeros: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits that are 1, and bits that are 0, in all members of each node."""
    cuts = np.arange(0, len(ones), FAN)
    return np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts)


def _children(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the paired nodes, each pair once."""
    i, j = np.divmod(np.arange(FAN * FAN), FAN)
    left = (left[:, None] * FAN + i).ravel()
    right = (right[:, None] * FAN + j).ravel()
    kept = (left <= right) & (right < size)
    return left[kept], right[kept]
