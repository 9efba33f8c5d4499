"""Jobs that write tables: ingest, JSON copies, the population table,
deduplication, quarantine, and incremental loads of new or republished
register files.

Every job is safe to rerun after a stop at any point:

* whole-table writes replace the previous table, and a table counts as
  complete only with its ``_SUCCESS`` marker;
* the deaths table is partitioned by ``file_name`` and
  written with dynamic partition overwrite, so loading a file again replaces
  its partition instead of adding its lines twice; the ledger is appended
  only after the data is committed, so a stop in between makes the rerun
  rewrite the same partitions;
* the stored count table is a series of versions, each carrying the list of
  files it includes; a version is used only once complete.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F

from obitus.operators import audit, corrections, duplicates, life_table
from obitus.plans.tables import DEATH_LINES, POPULATION_CELLS
from obitus.sources import catalogue
from obitus.sources.register import FIELD_NAMES, RECORD_SCHEMA, parse_deaths, register_lines, scan_text_records
from obitus.sources.storage import (
    latest_version,
    list_folders,
    materialize_once,
    path_exists,
    read_json_lines,
    version_path,
    write_json_lines,
    write_parquet,
)
from obitus.sources.validated import MALFORMED, read_quarantine, validated_rows
from obitus.sources.workbook import read_sheet_exports

LEDGER_SCHEMA = "file_name string, loaded_at timestamp"
# Column tagging the rows written by one run of an incremental load.
LOAD_ID = "load_id"
# The deaths table, partitioned by file_name.
LOADED_DEATHS_SCHEMA = f"{RECORD_SCHEMA}, {LOAD_ID} string, file_name string"
# Fields by which an objection to publication names a death.
OPPOSED_FIELDS = ["full_name", "birth_date", "death_date"]
# JSON copies sit next to their table, with this suffix.
JSON_SUFFIX = ".json"
# Columns of a JSON copy of the deaths table, dates as text.
DEATHS_JSON_SCHEMA = RECORD_SCHEMA.replace("birth_date date", "birth_date string").replace(
    "death_date date", "death_date string"
)
BANDS_JSON_SCHEMA = "year int, department string, age_from int, age_to int, population bigint"


def ingest_death_records(spark: SparkSession, lines: DataFrame, deaths_path: str, json_path: str | None = None) -> DataFrame:
    """Parse register lines into the deaths table, replacing any previous
    one; optionally also write a JSON Lines copy.  Returns the stored records.

    The table has the layout of incremental loads, which can go on from it."""
    _write_file_partitions(_loadable_records(lines, uuid.uuid4().hex), deaths_path, "static")
    stored = read_loaded_deaths(spark, deaths_path).select(*FIELD_NAMES)
    if json_path:
        write_json_lines(stored, json_path)
    return stored


def store_raw_files(spark: SparkSession, register_folder: str, sheet_folder: str, folder: str) -> None:
    """Store register text files and a workbook's sheet exports as the tables
    ``death_lines`` and ``population_cells`` of a data folder."""
    write_parquet(scan_text_records(spark, register_folder), f"{folder.rstrip('/')}/{DEATH_LINES}.parquet")
    write_parquet(read_sheet_exports(spark, sheet_folder), f"{folder.rstrip('/')}/{POPULATION_CELLS}.parquet")


def export_deaths_json(spark: SparkSession, records: DataFrame, json_path: str) -> DataFrame:
    """Write death records as JSON Lines (dates ``yyyy-MM-dd``), replacing any
    previous copy, and return the copy as read back."""
    write_json_lines(records, json_path)
    return read_json_lines(spark, json_path, DEATHS_JSON_SCHEMA)


def ingest_population_bands(spark: SparkSession, bands: DataFrame, bands_path: str, with_json: bool = False) -> DataFrame:
    """The stored band table: reused when a complete one exists, otherwise
    built from ``bands`` and written.  ``with_json`` adds a JSON copy."""
    stored = materialize_once(spark, bands_path, lambda: bands)
    if with_json:
        export_population_json(spark, stored, bands_path)
    return stored


def export_population_json(spark: SparkSession, stored_bands: DataFrame, bands_path: str) -> DataFrame:
    """Write the JSON Lines copy next to the stored band table and return it
    as read back; department codes stay text."""
    json_path = bands_path.rstrip("/") + JSON_SUFFIX
    write_json_lines(stored_bands, json_path)
    return read_json_lines(spark, json_path, BANDS_JSON_SCHEMA)


def store_population_by_age(spark: SparkSession, bands: DataFrame, path: str) -> DataFrame:
    """Write the single-age population table and return the stored copy."""
    write_parquet(life_table.population_by_age(bands), path)
    return spark.read.parquet(path)


def deduplicate_death_records(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated deaths table (one row per distinct record, with
    ``copies``) and return it."""
    write_parquet(duplicates.deduplicate_records(records), path)
    return spark.read.parquet(path)


def resolve_corrected_deaths(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write the table with one record per death, places of death corrected by
    later files, and return it."""
    write_parquet(corrections.resolve_corrections(records), path)
    return spark.read.parquet(path)


def quarantine_malformed_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the records of valid lines and, apart from them, the malformed lines
    with their reason; return the latter.  ``read_valid_records`` reads the former."""
    write_parquet(validated_rows(audit.classify_lines(lines)), path, partition_by=[MALFORMED])
    return read_quarantine(spark, path)


# Incremental loads.

def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger of loaded files, empty when its path does not exist."""
    if path_exists(spark, ledger_path):
        return spark.read.parquet(ledger_path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def _loadable_records(lines: DataFrame, load_id: str) -> DataFrame:
    return parse_deaths(lines, keep=["file_name"]).withColumn(LOAD_ID, F.lit(load_id))


def _write_file_partitions(records: DataFrame, deaths_path: str, overwrite: str = "dynamic") -> None:
    """Replace the partitions of the records' files, or with ``static`` the whole table."""
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .partitionBy("file_name")
        .parquet(deaths_path)
    )


def _empty_file_partitions(spark: SparkSession, deaths_path: str, names: set[str | None]) -> None:
    """Overwrite the partitions of files that have no lines any more with no rows."""
    nothing = spark.createDataFrame([], f"{RECORD_SCHEMA}, {LOAD_ID} string")
    for folder in list_folders(spark, deaths_path):
        if unquote(folder.removeprefix("file_name=")) in names:
            write_parquet(nothing, f"{deaths_path.rstrip('/')}/{folder}")


def file_names(files: DataFrame) -> list[str | None]:
    """Distinct file names, read from their column alone."""
    return [row.file_name for row in files.select("file_name").distinct().collect()]


def of_files(rows: DataFrame, names: list[str | None]) -> DataFrame:
    """The rows of the named files, as a filter that reaches the scan."""
    named = F.col("file_name").isin([name for name in names if name is not None])
    return rows.filter(named | F.col("file_name").isNull() if None in names else named)


def read_loaded_deaths(spark: SparkSession, deaths_path: str) -> DataFrame:
    """The deaths table of incremental loads, with ``file_name`` first."""
    table = spark.read.schema(LOADED_DEATHS_SCHEMA).parquet(deaths_path)
    return table.select("file_name", *FIELD_NAMES, LOAD_ID)


def _record_loads(spark: SparkSession, names: list[str | None], ledger_path: str) -> None:
    rows = spark.createDataFrame([(name,) for name in names], "file_name string")
    rows.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(ledger_path)


def _unopposed(records: DataFrame, objections: DataFrame | None) -> DataFrame:
    """The records that equal no objection, NULL equalling NULL."""
    if objections is None:
        return records
    opposed = objections.select(*[F.col(name).alias(f"opposed_{name}") for name in OPPOSED_FIELDS]).distinct()
    same = reduce(lambda a, b: a & b, [records[name].eqNullSafe(opposed[f"opposed_{name}"]) for name in OPPOSED_FIELDS])
    return records.join(opposed, same, "left_anti")


def _replace_files(spark: SparkSession, lines: DataFrame, names: list[str | None], deaths_path: str,
                   ledger_path: str, objections: DataFrame | None = None) -> DataFrame:
    """Parse the lines of the named files into their partitions, without records
    that equal an objection, then record the loads; returns the records written
    by this run."""
    load_id = uuid.uuid4().hex
    _write_file_partitions(_unopposed(_loadable_records(of_files(lines, names), load_id), objections), deaths_path)
    written = of_files(read_loaded_deaths(spark, deaths_path), names).filter(F.col(LOAD_ID) == load_id)
    if emptied := set(names) - set(file_names(written)):
        _empty_file_partitions(spark, deaths_path, emptied)
        written = of_files(read_loaded_deaths(spark, deaths_path), names).filter(F.col(LOAD_ID) == load_id)
    _record_loads(spark, names, ledger_path)
    return written.drop(LOAD_ID)


def ingest_new_death_files(spark: SparkSession, lines: DataFrame, ledger_path: str, deaths_path: str,
                           objections: DataFrame | None = None) -> DataFrame:
    """Append the register files not named in the ledger to the deaths table
    and add one ledger row per newly loaded file.  Records that equal one of the
    ``objections`` (see ``erase_opposed_deaths``) are left out.

    Returns the records this run appended; a further run appends nothing.
    A file counts as loaded only once its ledger row exists, so a stop
    between the data write and the ledger write makes the rerun replace that
    file's partition rather than add its lines again.
    """
    loaded = read_ledger(spark, ledger_path).select("file_name").distinct()
    new = file_names(lines.select("file_name").distinct().join(loaded, "file_name", "left_anti"))
    return _replace_files(spark, lines, new, deaths_path, ledger_path, objections)


def erase_opposed_deaths(spark: SparkSession, objections: DataFrame, deaths_path: str) -> None:
    """Remove from the deaths table every record that equals an objection in
    name, birth date and death date, NULL equalling NULL.

    Only the partitions of files that hold such records are written again; each
    is replaced once its new content is complete, so after a stop a rerun removes
    the rest.  Pass the same objections to later loads to keep the records out.
    """
    table = read_loaded_deaths(spark, deaths_path)
    held = table.select("file_name", *OPPOSED_FIELDS).distinct()
    kept = _unopposed(held, objections).groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"))
    all_names = held.groupBy("file_name").agg(F.count(F.lit(1)).alias("held"))
    touched = file_names(all_names.join(kept, "file_name", "left").filter("kept IS NULL OR kept < held"))
    if touched:
        rest = _unopposed(of_files(table, touched), objections)
        emptied = set(touched) - set(file_names(rest))
        _write_file_partitions(rest, deaths_path)
        _empty_file_partitions(spark, deaths_path, emptied)


def refresh_republished_files(spark: SparkSession, lines: DataFrame, ledger_path: str, catalogue_df: DataFrame,
                              deaths_path: str) -> DataFrame:
    """Replace the records of files republished after their latest load.

    Stale files' partitions are overwritten with their current lines, or
    emptied if there are none, and the new load time is recorded, so running it
    again right after finds nothing stale.  Returns the current records of the stale files.
    """
    stale = catalogue.stale_files(read_ledger(spark, ledger_path), catalogue_df)
    return _replace_files(spark, lines, file_names(stale), deaths_path, ledger_path)


# Stored death counts, merged incrementally.

COUNTS = "counts"
INCLUDED = "files"


def _included_files(spark: SparkSession, counts_path: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(counts_path, version) + "/" + INCLUDED)


def _write_count_version(spark: SparkSession, counts_path: str, version: int, counts: DataFrame, files: DataFrame) -> None:
    target = version_path(counts_path, version)
    write_parquet(counts, target + "/" + COUNTS)
    # The file list is written last: its marker completes the version.
    write_parquet(files.select("file_name").distinct(), target + "/" + INCLUDED)


def read_death_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest complete version of the stored count table."""
    version = latest_version(spark, counts_path, "/" + INCLUDED)
    if version is None:
        raise FileNotFoundError(f"no complete count table under {counts_path}")
    return spark.read.parquet(version_path(counts_path, version) + "/" + COUNTS)


def start_death_counts(spark: SparkSession, lines: DataFrame, counts_path: str) -> DataFrame:
    """First version of the stored count table, over ``lines``, which also
    records the files it includes.  A no-op when a version exists."""
    if latest_version(spark, counts_path, "/" + INCLUDED) is None:
        lines = register_lines(lines)
        counts = life_table.death_counts(parse_deaths(lines))
        _write_count_version(spark, counts_path, 0, counts, lines)
    return read_death_counts(spark, counts_path)


def merge_death_counts(spark: SparkSession, lines: DataFrame, counts_path: str) -> DataFrame:
    """Add the counts of register files not yet included to the stored
    count table: existing groups are increased, new groups inserted.

    The new version is written beside the current one, with the union of
    their file lists, so a stop leaves the current version in use and a
    rerun recomputes the same new version.  Returns the stored table.
    """
    version = latest_version(spark, counts_path, "/" + INCLUDED)
    if version is None:
        return start_death_counts(spark, lines, counts_path)
    included = _included_files(spark, counts_path, version)
    names = file_names(register_lines(lines).select("file_name").distinct().join(included, "file_name", "left_anti"))
    if not names:
        return read_death_counts(spark, counts_path)
    current = spark.read.parquet(version_path(counts_path, version) + "/" + COUNTS)
    added = life_table.death_counts(parse_deaths(of_files(lines, names)))
    merged = (
        current.unionByName(added)
        .groupBy(*life_table.COUNT_KEYS)
        .agg(F.sum("deaths").alias("deaths"))
    )
    new_files = spark.createDataFrame([(name,) for name in names], "file_name string")
    _write_count_version(spark, counts_path, version + 1, merged, included.unionByName(new_files))
    return read_death_counts(spark, counts_path)
