"""Comparing all members of a bucket without gathering it in one task.

A bucket is cut into blocks of bounded size, and every pair of blocks becomes
a group of its own, so that a bucket holding a large part of all rows is
compared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that name a group of rows to compare; ``block`` is a row's own block.
GROUP = ["part", "bucket", "low", "high"]


def block_pairs(rows: DataFrame, block_rows: int) -> DataFrame:
    """The rows of ``dealt_to_groups``, sorted so that each group is contiguous."""
    return gathered(dealt_to_groups(rows, block_rows))


def gathered(rows: DataFrame) -> DataFrame:
    """Bring each group's rows together, in order."""
    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP)


def dealt_to_groups(rows: DataFrame, block_rows: int) -> DataFrame:
    """Deal the rows of each bucket into groups of at most about twice
    ``block_rows`` rows.

    ``rows`` has columns ``part`` (int), ``bucket`` (long) and ``id`` (long)
    besides those to compare.  Buckets with one row are dropped.  Adds
    ``block``, ``low`` and ``high``: a group holds blocks ``low`` and ``high``
    of its bucket, and any two rows of a bucket meet in exactly one group
    where they sit in both blocks (``low == high`` when they share one).
    """
    sizes = rows.groupBy("part", "bucket").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    sized = rows.join(sizes, ["part", "bucket"]).withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = sized.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ends = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return paired.withColumns(ends).drop("size", "blocks", "other")


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Re-cut a sorted stream of batches so that no group is split.

    Yields tables with the start of each group, and the table's length last.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        starts = _starts(table)
        if len(starts) > 2:
            yield table.slice(0, starts[-2]), starts[:-1]
            held = table.slice(starts[-2]).combine_chunks()
        else:
            held = table
    if held is not None and held.num_rows:
        yield held, _starts(held)


def _starts(table: pa.Table) -> np.ndarray:
    new = np.zeros(max(table.num_rows - 1, 0), bool)
    for name in GROUP:
        values = table[name].to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]]) if table.num_rows else np.zeros(1, int)
