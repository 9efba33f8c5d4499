"""Input tables of a data folder, read as Parquet by name."""

from pyspark.sql import DataFrame, SparkSession

from obitus.sources.register import parse_deaths, register_lines
from obitus.sources.workbook import all_department_bands, population_bands

DEATH_LINES = "death_lines"
POPULATION_CELLS = "population_cells"
SOURCE_FILES = "source_files"
LOADED_FILES = "loaded_files"
DEPARTMENT_FEATURES = "department_features"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def death_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All raw register lines: ``file_name, value``."""
    return table(spark, folder, DEATH_LINES)


def register_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the ``.txt`` register files."""
    return register_lines(death_lines(spark, folder))


def death_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed death records of every register text line."""
    return parse_deaths(register_text_lines(spark, folder))


def population_cells(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, POPULATION_CELLS)


def bands(spark: SparkSession, folder: str) -> DataFrame:
    """Population per year, department and age band, from the workbook."""
    return population_bands(population_cells(spark, folder))


def all_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The band table with lettered and overseas departments."""
    return all_department_bands(population_cells(spark, folder))


def named_death_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed death records with the name of their file."""
    return parse_deaths(register_text_lines(spark, folder), keep=["file_name"])
