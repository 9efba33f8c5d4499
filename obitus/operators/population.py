"""Population band reports and their match with deaths."""

from pyspark.sql import DataFrame, functions as F

from obitus.functions import coerce_count, department_of
from obitus.operators.matching import match_on_keys
from obitus.sources.register import located
from obitus.sources.workbook import (
    HEADER_ROW,
    DEPARTMENT_CODE_PATTERN,
    coerce_population_cells,
    department_rows,
    total_columns,
    year_sheet_cells,
)

# Rates are given per this many inhabitants.
RATE_PER = 1000


def population_totals(bands: DataFrame) -> DataFrame:
    """Total population per (year, department); NULL bands are ignored."""
    return bands.groupBy("year", "department").agg(F.sum("population").alias("population"))


def band_truncation_loss(bands: DataFrame) -> DataFrame:
    """People lost per (year, department) when closed bands are spread over
    single ages with truncated division."""
    closed = bands.filter(
        F.col("age_to").isNotNull() & (F.col("age_from") <= F.col("age_to")) & F.col("population").isNotNull()
    )
    rows = closed.select(
        "year",
        "department",
        F.expr(
            "population - (cast(age_to - age_from + 1 as bigint)) * "
            "(population div cast(age_to - age_from + 1 as bigint))"
        ).alias("loss"),
    )
    return rows.groupBy("year", "department").agg(
        F.count(F.lit(1)).alias("bands"), F.sum("loss").alias("lost")
    )


def population_total_check(cells: DataFrame, header_row: int = HEADER_ROW, code_pattern: str = DEPARTMENT_CODE_PATTERN) -> DataFrame:
    """Department rows whose ``Total`` cell differs from the sum of their
    band cells, or whose sheet has no ``Total`` column."""
    rows = department_rows(cells, header_row, code_pattern)
    band_sums = (
        coerce_population_cells(cells, header_row, code_pattern)
        .groupBy("year", "row_no")
        .agg(F.sum("population").alias("band_sum"))
    )
    totals_at = total_columns(cells, header_row).withColumnRenamed("col_no", "total_col")
    grid = year_sheet_cells(cells)
    total_cells = (
        rows.join(totals_at, "year", "inner")
        .join(
            grid.withColumnRenamed("col_no", "total_col"),
            ["year", "row_no", "total_col"],
            "left",
        )
        .select("year", "row_no", coerce_count("cell").alias("sheet_total"))
    )
    checked = (
        rows.join(band_sums, ["year", "row_no"], "left")
        .join(total_cells, ["year", "row_no"], "left")
        .select(
            "year",
            "row_no",
            "department",
            F.coalesce("band_sum", F.lit(0).cast("long")).alias("band_sum"),
            "sheet_total",
        )
    )
    return checked.filter(
        F.col("sheet_total").isNull() | (F.col("sheet_total") != F.col("band_sum"))
    ).select(
        "year",
        "row_no",
        "department",
        "band_sum",
        "sheet_total",
        (F.col("sheet_total") - F.col("band_sum")).alias("difference"),
    )


def crude_death_rate(deaths_by_year: DataFrame, totals: DataFrame) -> DataFrame:
    """Deaths per thousand inhabitants for each (department, year) found in
    both tables with a positive population."""
    return (
        match_on_keys(deaths_by_year, totals, ["department", "year"])
        .filter(F.col("population") > 0)
        .select(
            "department",
            "year",
            "deaths",
            "population",
            (F.lit(RATE_PER) * F.col("deaths") / F.col("population")).alias("rate"),
        )
    )


def unmatched_death_departments(records: DataFrame, bands: DataFrame) -> DataFrame:
    """Death departments with no population row in any year: located
    records and distinct death years of each."""
    deaths = (
        located(records)
        .groupBy(department_of("death_place_code").alias("department"))
        .agg(
            F.count(F.lit(1)).alias("deaths"),
            F.countDistinct(F.year("death_date")).alias("years"),
        )
    )
    known = bands.select("department").distinct()
    return deaths.join(known, "department", "left_anti")
