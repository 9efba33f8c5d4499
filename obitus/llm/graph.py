"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obitus.llm.stages import stored


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions in a label array.

    ``labels[i]`` is the smallest position of the group of ``i``; the result
    keeps that property after linking ``left[k]`` with ``right[k]``.
    """
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shorter := labels[labels], labels):
            labels = shorter
    return labels


def components(links: DataFrame) -> DataFrame:
    """Map nodes to the smallest node they can reach.

    ``links`` has two long columns ``a`` and ``b`` without nulls; direction,
    repeats and self-links do not matter.  Returns ``node`` and ``component``;
    nodes that reach no smaller node are absent.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then every node does the same with
    its smaller ones.  Each step is a grouped minimum and a join, so a node
    with very many links is spread over tasks.
    """
    edges = stored(_downward(links), "components")
    mark = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        spread = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        spread = spread.distinct()
        lowest = spread.groupBy("a").agg(F.min("b").alias("low"))
        pulled = spread.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("link")
        )
        edges = stored(_downward(pulled.select("link.*")), "components")
        before, mark = mark, _mark(edges)
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(edges: DataFrame):
    """A fingerprint of the set of links, to see when it stops changing."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
