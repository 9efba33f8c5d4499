"""One analysis run: quality counts, mean ages, rankings, life expectancy
and map tables, from the stored deaths and population tables.

The register is parsed once into a stored deaths table; every report then
reads only the columns it needs from it.  Mean ages by commune and by
department share one aggregation: day sums and counts per place code are
additive, so the department figures are rolled up from the place sums
instead of scanning the records again.  Each report is written as its own
table, and the run returns a table of contents (report, rows).
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from obitus.operators import life_table, maps, reports
from obitus.plans import loads, tables as T
from obitus.sources import features
from obitus.sources.register import scan_text_records
from obitus.sources.storage import new_run_folder, write_parquet
from obitus.sources.workbook import population_bands, read_sheet_exports


def analysis_run(spark: SparkSession, lines: DataFrame, bands: DataFrame, outlines: DataFrame, out: str,
                 min_count: int = reports.MIN_RECORDS, k: int = reports.RANK_SIZE) -> DataFrame:
    """Run every report into tables under ``out``; returns ``report, rows``."""
    deaths = loads.ingest_death_records(spark, lines, f"{out}/deaths")
    write_parquet(bands, f"{out}/population_bands")
    stored_bands = spark.read.parquet(f"{out}/population_bands")
    sums_path = f"{out}/place_sums"
    write_parquet(reports.place_sums(deaths), sums_path)
    sums = spark.read.parquet(sums_path)
    communes = reports.means_from_sums(sums, "death_place_code", min_count).withColumnRenamed("death_place_code", "place_code")
    departments = reports.means_from_sums(reports.department_sums(sums), "department", min_count)
    expectancy = life_table.life_expectancy(deaths, stored_bands)
    results = {
        "data_quality_counts": reports.quality_counts(deaths),
        "mean_age_by_commune": communes,
        "mean_age_by_department": departments,
        "rank_commune_mean_age": reports.extremes(communes, "mean_age", ["place_code"], k),
        "rank_department_mean_age": reports.extremes(departments, "mean_age", ["department"], k),
        "life_expectancy": expectancy,
    }
    written = {}
    for name, df in results.items():
        write_parquet(df, f"{out}/{name}")
        written[name] = spark.read.parquet(f"{out}/{name}")
    parsed_outlines = features.parse_department_features(outlines)
    map_tables = {
        "life_expectancy_map_table": maps.region_metric(
            parsed_outlines, written["life_expectancy"], ["year", "life_expectancy"]
        ),
        "mean_age_map_table": maps.region_metric(
            parsed_outlines, written["mean_age_by_department"], ["mean_age", "individuals"]
        ),
    }
    for name, df in map_tables.items():
        write_parquet(df, f"{out}/{name}")
        written[name] = spark.read.parquet(f"{out}/{name}")
    contents = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, contents)


def mortality_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis run over a data folder, into a fresh run folder."""
    out = new_run_folder(spark, "mortality_analysis_run")
    return analysis_run(
        spark,
        T.register_text_lines(spark, folder),
        T.bands(spark, folder),
        T.table(spark, folder, T.DEPARTMENT_FEATURES),
        out,
    )


def life_expectancy_from_files(spark: SparkSession, register_folder: str, sheet_folder: str, out: str) -> DataFrame:
    """The whole way from raw files to life expectancy per department and year.

    Reads a folder of register text files and one of sheet exports, stores the
    tables ``deaths`` and ``population_bands`` under ``out`` in place of earlier
    ones, and computes the result from these.
    """
    deaths = loads.ingest_death_records(spark, scan_text_records(spark, register_folder), f"{out}/deaths")
    write_parquet(population_bands(read_sheet_exports(spark, sheet_folder)), f"{out}/population_bands")
    return life_table.life_expectancy(deaths, spark.read.parquet(f"{out}/population_bands"))
