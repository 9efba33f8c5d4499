"""Near-duplicate vectors by Euclidean p-stable hashing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from obitus.llm.buckets import dealt_to_groups, gathered, whole_groups
from obitus.llm.graph import components, join_labels
from obitus.llm.stages import stored

#: Width of a quantisation step, for projections of unit vectors.
STEP = 3.0


def collision_chance(cosine: float, step: float = STEP) -> float:
    """Chance that two unit vectors of this cosine fall into the same step of
    one random projection."""
    ratio = step / math.sqrt(2 - 2 * cosine)
    outside = math.erfc(ratio / math.sqrt(2))
    return 1 - outside - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))


def table_plan(rows: int, cosine: float, recall: float, bucket_rows: int = 128) -> tuple[int, int]:
    """Projections per table and number of tables for a corpus of ``rows``.

    Buckets stay near ``bucket_rows`` rows as the corpus grows, and a pair at
    exactly the threshold is found with probability ``recall`` at any size.
    """
    projections = max(4, math.ceil(math.log2(max(rows, 1) / bucket_rows)))
    missed = 1 - collision_chance(cosine) ** projections
    return projections, math.ceil(math.log(1 - recall) / math.log(missed))


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
    min_cosine: float = 0.93,
    recall: float = 0.998,
    block_rows: int = 1024,
) -> DataFrame:
    """Link vectors of one group whose cosine is at least ``min_cosine``.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, the own one
    included) and ``kept`` (the row is its component's smallest id).

    Normalised vectors are projected on random directions and quantised; rows
    that share all steps of one of several tables are compared exactly, in
    double precision, so no pair below the threshold is ever linked.  Equal
    vectors are compared once and counted with their number of rows.

    Vectors that are null, empty, zero or hold null or non-finite numbers, and
    rows whose group or id is null, link with nothing: 0 links, own id (kept
    is true for a null id).  Vectors of different lengths never link.  Repeated
    rows count as separate vectors; different vectors with one id share its links.
    Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("grp"), F.col(vector_col).alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    finite &= F.exists("vector", lambda x: x != 0)
    usable = rows.filter(F.col("id").isNotNull() & F.col("grp").isNotNull() & F.coalesce(finite, F.lit(False)))
    distinct = stored(
        usable.groupBy("grp", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    projections, tables = table_plan(distinct.count(), min_cosine, recall)
    spread = distinct.select("id", "copies", F.xxhash64("grp").alias("grp"), "vector")
    hashed = spread.mapInArrow(
        partial(_hash_batches, projections=projections, tables=tables),
        "id long, copies long, grp long, vector binary, keys array<long>",
    )
    hashed = stored(hashed.withColumn("row", F.monotonically_increasing_id()), "vectors")
    # vectors are large: they join only once it is known which rows share a bucket
    shared = dealt_to_groups(hashed.select("row", F.col("row").alias("id"), F.posexplode("keys").alias("part", "bucket")), block_rows)
    compared = shared.drop("id").join(hashed, "row").withColumn("keys", F.slice("keys", F.lit(1), F.col("part"))).drop("row")
    number = np.float32 if isinstance(distinct.schema["vector"].dataType.elementType, FloatType) else np.float64
    found = stored(
        gathered(compared).mapInArrow(
            partial(_compare_batches, min_cosine=min_cosine, number=number), "id long, links long, root long"
        ),
        "vectors",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.filter("root != id").select(F.col("id").alias("a"), F.col("root").alias("b")))
    nodes = (
        distinct.join(links, "id", "left")
        .join(reached.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("grp").alias("own_grp"),
            F.col("vector").alias("own_vector"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    linked = F.col("id").isNotNull() & (F.col("grp") == F.col("own_grp")) & (F.col("vector") == F.col("own_vector"))
    component = F.coalesce("component", "id")
    return rows.join(nodes, linked, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_batches(batches: Iterable[pa.RecordBatch], projections: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Add each vector's bucket in every table, and pack the vector's numbers."""
    planes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for batch in batches:
        column = batch["vector"]
        lengths = np.diff(column.offsets.to_numpy())
        flat = column.flatten().to_numpy(zero_copy_only=False)
        flat = flat if flat.dtype == np.float32 else flat.astype(np.float64)
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        group = batch["grp"].to_numpy()
        packed = np.empty(batch.num_rows, object)
        keys = np.zeros((batch.num_rows, tables), np.int64)
        for size in np.unique(lengths):
            if size not in planes:
                rng = np.random.default_rng(size)
                planes[size] = (
                    rng.standard_normal((size, tables * projections)),
                    rng.uniform(0, STEP, tables * projections),
                    rng.integers(1, 2**62, tables * projections) * 2 + 1,
                )
            directions, offsets, mix = planes[size]
            at = np.flatnonzero(lengths == size)
            numbers = flat[starts[at][:, None] + np.arange(size)]
            steps = np.floor((_unit(numbers) @ directions + offsets) / STEP).astype(np.int64)
            keys[at] = (steps * mix).reshape(len(at), tables, projections).sum(axis=2) ^ (group[at] + size)[:, None]
            for k, row in zip(at, numbers, strict=True):
                packed[k] = row.tobytes()
        key_lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["copies"], batch["grp"], pa.array(packed, pa.binary()), key_lists],
            names=["id", "copies", "grp", "vector", "keys"],
        )


def _compare_batches(batches: Iterable[pa.RecordBatch], min_cosine: float, number: type) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each group exactly.

    A pair that shares buckets in several tables counts in the first of them
    only.  Besides the counts, a group gives each row one link to the smallest
    row it is joined with there, which keeps connectivity in few rows.
    """
    for table, starts in whole_groups(batches):
        table = table.combine_chunks()
        ids, copies, group = (table[name].to_numpy() for name in ("id", "copies", "grp"))
        part, block, low, high = (table[name].to_numpy() for name in ("part", "block", "low", "high"))
        all_keys, key_at = table["keys"].combine_chunks().flatten().to_numpy(), np.concatenate([[0], np.cumsum(part, dtype=np.int64)])
        packed = table["vector"].to_pylist()
        size = max(map(len, packed))  # shorter ones are filled up with zeros
        units = _unit(np.frombuffer(b"".join(x.ljust(size, b"\0") for x in packed), number).reshape(len(ids), -1))
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            unit = units[start:end]
            keys = all_keys[key_at[start] : key_at[end]].reshape(end - start, part[start])
            first, second = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
            a, b = first + start, second + start
            earlier = (keys[first] == keys[second]).any(axis=1)
            fresh = ~earlier & (group[a] == group[b]) & ((block[a] != block[b]) | (low[start] == high[start]))
            first, second, a, b = first[fresh], second[fresh], a[fresh], b[fresh]
            if len(a):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                order = np.argsort(ids[start:end], kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                labels = join_labels(np.arange(end - start), rank[first], rank[second])
                roots[start:end] = ids[start:end][order[labels[rank]]]
        told = links > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[told]), pa.array(links[told]), pa.array(roots[told])], names=["id", "links", "root"]
        )
