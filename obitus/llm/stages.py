"""Intermediate tables written to the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from obitus.sources.storage import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the shared work folder
    and return the stored copy.

    This cuts the lineage: a lost executor costs a reread, not a recomputation
    of all earlier steps.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` starts with it."""
    while any(c.lower().startswith(name.lower()) for c in df.columns):
        name += "_"
    return name
