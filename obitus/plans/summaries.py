"""Small stored summaries of register files, combined without rereading them."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from obitus.plans.loads import file_names, of_files
from obitus.sources.register import FIELD_NAMES, parse_deaths, register_lines
from obitus.sources.storage import path_exists

# Base-2 logarithm of a sketch's registers: a standard error of 0.8%.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "death_year int, lines bigint, deaths binary, file_name string"


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, empty when there are none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def summarise_files(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Store a summary of each file in ``lines``, in place of any earlier one.

    A summary has one row per year of death: the number of lines and a sketch of
    the different records.  Each file has its own partition, so writing a file
    again leaves the others alone.
    """
    records = parse_deaths(register_lines(lines), keep=["file_name"])
    # Hashes pass over NULL fields, so the positions of these are hashed as well.
    nullable = [F.col(name).isNull() for name in ("sex", "birth_date", "death_date")]
    summary = records.groupBy("file_name", F.year("death_date").alias("death_year")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg(F.xxhash64(*FIELD_NAMES, *nullable), SKETCH_SIZE).alias("deaths")
    )
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)


def summarise_new_files(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Summarise the files that have no summary yet, reading only their lines,
    and return the deaths per year by all summaries.  A rerun changes nothing."""
    done = read_summaries(spark, path).select("file_name").distinct()
    new = file_names(register_lines(lines).select("file_name").distinct().join(done, "file_name", "left_anti"))
    if new:
        summarise_files(spark, of_files(lines, new), path)
    return deaths_by_year(read_summaries(spark, path))


def deaths_by_year(summaries: DataFrame) -> DataFrame:
    """``lines`` and the approximate number of different ``deaths`` per year of
    death; a record held by several files counts once."""
    return summaries.groupBy("death_year").agg(
        F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("deaths")).alias("deaths")
    )
