"""Repeated register lines, overlapping files and record deduplication.

None of these emits pairs within a group of equal lines.  Overlaps between
files are found by first reducing every distinct line to the set of files
holding it, then counting lines per distinct file set; pairs of files are
generated per file set, whose number is bounded by the file catalogue and
not by the number of lines.
"""

from pyspark.sql import DataFrame, functions as F

from obitus.sources.register import FIELD_NAMES


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line values found in two or more rows: occurrences and distinct files."""
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_name").alias("files"))
        .filter(F.col("occurrences") >= 2)
    )


def overlapping_files(lines: DataFrame) -> DataFrame:
    """Pairs of different files sharing identical lines, ``file_a < file_b``
    in code-point order, with the number of distinct shared values."""
    # collect_set dedupes map-side, so even a value repeated in every line of
    # every file ships at most one entry per file.
    files_per_value = (
        lines.groupBy("value")
        .agg(F.array_sort(F.collect_set("file_name")).alias("files"))
        .filter(F.size("files") >= 2)
    )
    per_set = files_per_value.groupBy("files").agg(F.count(F.lit(1)).alias("values"))
    pairs = per_set.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("files") - 2),
                    lambda i: F.transform(
                        F.slice("files", i + 2, F.size("files")),
                        lambda b: F.struct(F.element_at("files", i + 1).alias("file_a"), b.alias("file_b")),
                    ),
                )
            )
        ).alias("pair"),
        "values",
    )
    return pairs.groupBy(F.col("pair.file_a").alias("file_a"), F.col("pair.file_b").alias("file_b")).agg(
        F.sum("values").alias("shared_lines")
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Each distinct record once, with ``copies`` = lines that gave it.
    NULL equals NULL; text compares exactly."""
    return records.groupBy(*FIELD_NAMES).agg(F.count(F.lit(1)).alias("copies"))
