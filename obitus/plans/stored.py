"""Write jobs over a data folder.

Each function takes a Spark session and the folder holding the input
tables, writes its tables into a fresh folder under the session's shared
work root (``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession

from obitus.plans import loads, tables as T
from obitus.sources.storage import new_run_folder


def ingest_death_records(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "ingest_death_records")
    return loads.ingest_death_records(spark, T.register_text_lines(spark, folder), f"{run}/deaths", f"{run}/deaths.json")


def export_deaths_json(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "export_deaths_json")
    return loads.export_deaths_json(spark, T.death_records(spark, folder), f"{run}/deaths.json")


def ingest_population_bands(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "ingest_population_bands")
    return loads.ingest_population_bands(spark, T.bands(spark, folder), f"{run}/population_bands", with_json=True)


def export_population_json(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "export_population_json")
    stored = loads.ingest_population_bands(spark, T.bands(spark, folder), f"{run}/population_bands")
    return loads.export_population_json(spark, stored, f"{run}/population_bands")


def store_population_by_age(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "population_by_age")
    return loads.store_population_by_age(spark, T.bands(spark, folder), f"{run}/population_by_age")


def deduplicate_death_records(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "deduplicate_death_records")
    return loads.deduplicate_death_records(spark, T.death_records(spark, folder), f"{run}/deaths_distinct")


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "quarantine_malformed_lines")
    return loads.quarantine_malformed_lines(spark, T.death_lines(spark, folder), f"{run}/lines")


def resolve_corrected_deaths(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "resolve_corrected_deaths")
    return loads.resolve_corrected_deaths(spark, T.named_death_records(spark, folder), f"{run}/deaths_settled")
