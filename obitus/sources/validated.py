"""Register lines stored with the outcome of their validation.

One table holds both sides, each in a partition of its own: the records of
valid lines, and the malformed lines with their reason.  A line is therefore
parsed once and written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from obitus.sources.register import FIELD_NAMES, RECORD_SCHEMA

# Partition column: whether a line is malformed.
MALFORMED = "malformed"
VALIDATED_SCHEMA = f"file_name string, {RECORD_SCHEMA}, value string, reason string, {MALFORMED} boolean"


def validated_rows(classified: DataFrame) -> DataFrame:
    """Rows to store, partitioned by ``MALFORMED``, from lines classified with
    a ``reason``; the text is kept for malformed lines only."""
    malformed = F.col("reason").isNotNull()
    return classified.select(
        "file_name", *FIELD_NAMES, F.when(malformed, F.col("value")).alias("value"), "reason", malformed.alias(MALFORMED)
    )


def read_valid_records(spark: SparkSession, path: str) -> DataFrame:
    """The deaths table: records of the valid lines, with ``file_name`` first."""
    return _read(spark, path).filter(~F.col(MALFORMED)).select("file_name", *FIELD_NAMES)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The malformed lines, unchanged, with their reason."""
    return _read(spark, path).filter(F.col(MALFORMED)).select("file_name", "value", "reason")


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VALIDATED_SCHEMA).parquet(path)
