"""Register files as a stream, and jobs that keep tables current.

Sources: a landing folder of raw register text files, or of line tables
(``file_name, value`` Parquet, e.g. from an upstream collector).  The file
source remembers every file it has consumed in its checkpoint, so a file is
read once however often the job restarts.

Sinks are exactly once:

* record tables, the quarantine among them, use Spark's file sink, whose commit log makes a batch's
  files visible only when the batch commits;
* counts are running aggregates in the state store, with no watermark, so
  no late record is ever dropped; each batch writes the whole current result
  as a new version of the table, and readers take the latest complete
  version, so a replayed batch rewrites the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from obitus.functions import days_lived, department_of
from obitus.functions.ages import DAYS_PER_YEAR
from obitus.operators import audit, life_table, reports
from obitus.sources.register import RECORD_SCHEMA, REGISTER_FILE_SUFFIX, parse_deaths, register_lines, located
from obitus.sources.storage import latest_version, remove_folder, version_path
from obitus.sources.validated import MALFORMED, read_quarantine, validated_rows

LINE_SCHEMA = "file_name string, value string"
RECORDS_WITH_FILE_SCHEMA = "file_name string, " + RECORD_SCHEMA
# Age up to which arriving files are read: all of them, whatever their date.
MAX_FILE_AGE = "36500d"


def register_line_stream(spark: SparkSession, landing: str, fmt: str = "text",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``file_name, value`` rows from files landing in a folder.

    ``fmt="text"`` reads raw register files, split on ``\\n`` only, the file
    name taken from the file itself; ``fmt="parquet"`` reads line tables
    that carry ``file_name`` (as a column or a ``file_name=`` partition).
    """
    # by default Spark skips files a week older than the newest one it has read
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        lines = reader.option("lineSep", "\n").option("pathGlobFilter", "*" + REGISTER_FILE_SUFFIX).text(landing)
        return lines.select(F.url_decode(F.col("_metadata.file_name")).alias("file_name"), "value")
    return reader.schema(LINE_SCHEMA).parquet(landing).select("file_name", "value")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(spark: SparkSession, lines: DataFrame, deaths_path: str, checkpoint: str) -> DataFrame:
    """Append each arriving file's parsed records to the deaths table exactly
    once, and return the table.  Runs until the available files are
    consumed; a restart resumes from the checkpoint."""
    records = parse_deaths(register_lines(lines), keep=["file_name"])
    _run(records.writeStream.format("parquet").outputMode("append").option("path", deaths_path), checkpoint)
    return spark.read.schema(RECORDS_WITH_FILE_SCHEMA).parquet(deaths_path)


# Versions a running stream keeps of a table it rewrites each batch.
KEEP_VERSIONS = 2


def _snapshot_writer(path: str, keep: int = KEEP_VERSIONS) -> Callable[[DataFrame, int], None]:
    """Write each batch's complete result as version ``batch_id``.

    Versions written by this writer, beyond the latest ``keep``, are removed
    once a newer one is complete; versions from earlier runs are left alone.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(path, batch_id))
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > keep:
            remove_folder(batch.sparkSession, version_path(path, written.pop(0)))

    return write


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table kept by a streaming job."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(version_path(path, version))


def keep_aggregate(spark: SparkSession, aggregated: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate in complete mode and keep its current
    result as versions of the table at ``path``; returns the latest."""
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(path))
    _run(writer, checkpoint)
    return read_snapshot(spark, path)


def _records(lines: DataFrame) -> DataFrame:
    return parse_deaths(register_lines(lines))


def death_counts_stream(spark: SparkSession, lines: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Death counts by department, year and age, kept current."""
    return keep_aggregate(spark, life_table.death_counts(_records(lines)), path, checkpoint)


def quality_counts_stream(spark: SparkSession, lines: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Running total of records and of records missing a date."""
    return keep_aggregate(spark, reports.quality_counts(_records(lines)), path, checkpoint)


def monthly_counts_stream(spark: SparkSession, lines: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Deaths per month of death, late registrations included."""
    return keep_aggregate(spark, reports.monthly_death_counts(_records(lines)), path, checkpoint)


def mean_age_stream(spark: SparkSession, lines: DataFrame, path: str, checkpoint: str,
                    min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """Mean age at death per department, kept current.

    The state holds day sums and counts per department; the mean and the
    ``min_count`` filter are applied to the final counts when read, so a
    department that passes the threshold late still appears.
    """
    rows = located(_records(lines)).select(
        department_of("death_place_code").alias("department"),
        days_lived("birth_date", "death_date").alias("days"),
    )
    sums = rows.groupBy("department").agg(
        F.sum("days").alias("days"),
        F.count("days").alias("dated"),
        F.count(F.lit(1)).alias("individuals"),
    )
    kept = keep_aggregate(spark, sums, path, checkpoint)
    return mean_age_from_sums(kept, min_count)


def mean_age_from_sums(sums: DataFrame, min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """Mean ages from kept day sums, for departments above ``min_count``."""
    return sums.filter(F.col("individuals") > min_count).select(
        "department",
        F.try_divide(F.col("days"), F.col("dated") * DAYS_PER_YEAR).alias("mean_age"),
        "individuals",
    )


def quarantine_stream(spark: SparkSession, lines: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Validate arriving lines: store valid ones' records and, apart from them,
    the malformed lines with their reason.  Returns the latter;
    ``read_valid_records`` reads the former."""
    rows = validated_rows(audit.classify_lines(lines))
    _run(rows.writeStream.format("parquet").option("path", path).partitionBy(MALFORMED), checkpoint)
    return read_quarantine(spark, path)
