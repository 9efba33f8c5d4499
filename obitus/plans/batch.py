"""Batch reports, one function per report.

Each function takes a Spark session and the folder holding the input
tables (``death_lines``, ``population_cells``, ``source_files``,
``loaded_files``, ``department_features`` as Parquet) and returns a lazy
DataFrame with the report's columns; nothing runs until it is used.
Thresholds and sizes are keyword parameters with the library defaults.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from obitus.functions import full_department_of
from obitus.operators import (
    approx, audit, closed_table, corrections, duplicates, forecast, late_registrations, life_table, maps, place_names,
    population, reports, standardised, surnames, waves,
)
from obitus.plans import tables as T
from obitus.sources import catalogue, workbook
from obitus.sources import features
from obitus.sources.register import located, split_fixed_width


# Register lines and records.

def read_death_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of raw register lines, as read from Parquet."""
    return T.death_lines(spark, folder)


def scan_text_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the register text files, unchanged."""
    return T.register_text_lines(spark, folder).select("file_name", "value")


def split_fixed_width_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every line cut into its nine trimmed text fields."""
    return split_fixed_width(T.death_lines(spark, folder))


def death_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed death records, one per register text line."""
    return T.death_records(spark, folder)


def located_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a place of death, all nine columns."""
    return located(T.death_records(spark, folder))


def death_record_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Each located record's place, department, year and both ages at death."""
    return reports.record_ages(T.death_records(spark, folder))


def death_date_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date text of either field with the date it reads as."""
    return audit.date_parsing(T.death_lines(spark, folder))


def date_quality_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per date field and kind of defect."""
    return audit.date_quality_breakdown(T.death_lines(spark, folder))


def data_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All records and those missing a birth or a death date."""
    return reports.quality_counts(T.death_records(spark, folder))


def death_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per register file: lines, well-formed lines, undated records, death-year span."""
    return audit.file_audit(T.death_lines(spark, folder))


def registration_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per year of the file and year of death, with the lag between them."""
    return audit.registration_lag(T.death_lines(spark, folder))


def duplicate_death_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line values found more than once, with their occurrences and files."""
    return duplicates.duplicate_lines(T.death_lines(spark, folder))


def overlapping_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of files sharing identical lines, with the number shared."""
    return duplicates.overlapping_files(T.death_lines(spark, folder))


# Life table.

def death_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Located deaths per department, year and nearest-year age."""
    return life_table.death_counts(T.death_records(spark, folder))


def population_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Band populations spread over single ages."""
    return life_table.population_by_age(T.bands(spark, folder))


def survival_table(spark: SparkSession, folder: str) -> DataFrame:
    """Death counts matched with single-age population, with survival p."""
    counts = life_table.death_counts(T.death_records(spark, folder))
    return life_table.survival_table(counts, life_table.population_by_age(T.bands(spark, folder)))


def survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Dense survival curve for ages 1..M per department and year."""
    return life_table.survival_curve(survival_table(spark, folder))


def life_expectancy(spark: SparkSession, folder: str) -> DataFrame:
    """Life expectancy per department and year: the flagship report."""
    return life_table.life_expectancy_from_survival(survival_table(spark, folder))


def national_life_expectancy(spark: SparkSession, folder: str) -> DataFrame:
    """Life expectancy per year over all matched departments together."""
    return life_table.national_life_expectancy(survival_table(spark, folder))


def life_expectancy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's change from its previous available year."""
    return life_table.life_expectancy_change(life_expectancy(spark, folder))


def rank_life_expectancy(spark: SparkSession, folder: str, k: int = reports.RANK_SIZE) -> DataFrame:
    """The k highest and k lowest department-years by life expectancy."""
    return reports.extremes(
        life_expectancy(spark, folder), "life_expectancy", ["department", "year"], k,
        ["department", "year", "life_expectancy"],
    )


# Mean ages and counts.

def mean_age_by_commune(spark: SparkSession, folder: str, min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """Mean age at death per place, for places above min_count records."""
    return reports.mean_age_by_commune(T.death_records(spark, folder), min_count)


def mean_age_by_department(spark: SparkSession, folder: str, min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """Mean age at death per department, for departments above min_count records."""
    return reports.mean_age_by_department(T.death_records(spark, folder), min_count)


def mean_age_by_department_year(spark: SparkSession, folder: str, min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """Mean age at death per department and year of death."""
    return reports.mean_age_by_department_year(T.death_records(spark, folder), min_count)


def mean_age_by_sex_department(spark: SparkSession, folder: str, min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """Mean age at death per department and sex."""
    return reports.mean_age_by_sex_department(T.death_records(spark, folder), min_count)


def rank_commune_mean_age(spark: SparkSession, folder: str, k: int = reports.RANK_SIZE,
                          min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """The k places with the highest and the k with the lowest mean age."""
    means = mean_age_by_commune(spark, folder, min_count)
    return reports.extremes(means, "mean_age", ["place_code"], k, ["place_code", "mean_age", "individuals"])


def rank_department_mean_age(spark: SparkSession, folder: str, k: int = reports.RANK_SIZE,
                             min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """The k departments with the highest and the k with the lowest mean age."""
    means = mean_age_by_department(spark, folder, min_count)
    return reports.extremes(means, "mean_age", ["department"], k, ["department", "mean_age", "individuals"])


def rank_extremes(spark: SparkSession, folder: str, k: int = reports.RANK_SIZE,
                  min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """The four mean-age lists: highest and lowest places and departments.

    ``level`` is ``commune`` or ``department`` and ``code`` the place code or
    the department.  Departments are rolled up from the sums per place, so all
    four lists share one scan of the register.
    """
    def level(name, ranking, key):
        return ranking.select(F.lit(name).alias("level"), "side", "rank", F.col(key).alias("code"),
                              "mean_age", "individuals")

    sums = reports.place_sums(T.death_records(spark, folder))
    communes = reports.means_from_sums(sums, "death_place_code", min_count)
    departments = reports.means_from_sums(reports.department_sums(sums), "department", min_count)
    return level("commune", reports.extremes(communes, "mean_age", ["death_place_code"], k), "death_place_code").unionByName(
        level("department", reports.extremes(departments, "mean_age", ["department"], k), "department")
    )


def deaths_by_department_year(spark: SparkSession, folder: str) -> DataFrame:
    """Located deaths per department and year of death."""
    return reports.deaths_by_department_year(T.death_records(spark, folder))


def monthly_death_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per calendar month of death."""
    return reports.monthly_death_counts(T.death_records(spark, folder))


def age_at_death_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per sex and nearest-year age."""
    return reports.age_at_death_distribution(T.death_records(spark, folder))


def top_death_places(spark: SparkSession, folder: str, k: int = reports.TOP_PLACES) -> DataFrame:
    """The k places with the most records and their share."""
    return reports.top_death_places(T.death_records(spark, folder), k)


def places_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct death places and located deaths per department."""
    return reports.places_per_department(T.death_records(spark, folder))


# Approximate statistics.

def approx_median_age_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lower median of the age at death per department."""
    return approx.median_age_by_department(T.death_records(spark, folder))


def approx_distinct_places_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct death places per department."""
    return approx.distinct_places_by_department(T.death_records(spark, folder))


def approx_age_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the age at death per year of death."""
    return approx.age_quantiles_by_year(T.death_records(spark, folder))


def approx_frequent_death_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places holding at least 1% of the located records."""
    return approx.frequent_death_places(T.death_records(spark, folder))


# Population workbook.

def year_sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the year sheets, the sheet read as a year."""
    return workbook.year_sheet_cells(T.population_cells(spark, folder))


def department_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows carrying one department's counts."""
    return workbook.department_rows(T.population_cells(spark, folder))


def band_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per year sheet, the age-band header columns of the first block."""
    return workbook.band_columns(T.population_cells(spark, folder))


def parse_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct header text read as an age band or not."""
    return workbook.band_headers(T.population_cells(spark, folder))


def coerce_population_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each department-row, band-column cell as a whole number."""
    return workbook.coerce_population_cells(T.population_cells(spark, folder))


def population_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Population per year, department and age band."""
    return T.bands(spark, folder)


def population_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total population per year and department."""
    return population.population_totals(T.bands(spark, folder))


def band_truncation_loss(spark: SparkSession, folder: str) -> DataFrame:
    """People lost per year and department by the truncated spread over ages."""
    return population.band_truncation_loss(T.bands(spark, folder))


def population_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Department rows whose Total cell differs from their band sum."""
    return population.population_total_check(T.population_cells(spark, folder))


def crude_death_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per thousand inhabitants per department and year."""
    deaths = reports.deaths_by_department_year(T.death_records(spark, folder))
    return population.crude_death_rate(deaths, population.population_totals(T.bands(spark, folder)))


def unmatched_death_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Death departments with no population row in any year."""
    return population.unmatched_death_departments(T.death_records(spark, folder), T.bands(spark, folder))


# Catalogue.

def select_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue entries that are register text files to fetch."""
    return catalogue.select_source_files(T.table(spark, folder, T.SOURCE_FILES))


def pending_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Selected catalogue entries not loaded yet."""
    selected = select_source_files(spark, folder)
    return catalogue.pending_source_files(selected, T.table(spark, folder, T.LOADED_FILES))


# Sex-specific life table and other reports of the register.

def population_bands_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Population per year, department, sex and age band."""
    return workbook.population_bands_by_sex(T.population_cells(spark, folder))


def life_expectancy_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Life expectancy per department, year and sex (1 men, 2 women)."""
    return life_table.life_expectancy_by_sex(
        T.death_records(spark, folder), workbook.population_bands_by_sex(T.population_cells(spark, folder))
    )


def deaths_abroad_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths abroad per country code and year."""
    return reports.deaths_abroad_by_country(T.death_records(spark, folder))


def excess_deaths_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly deaths per department against a five-year baseline."""
    return reports.excess_deaths_by_month(T.death_records(spark, folder))


# Maps.

def parse_department_features(spark: SparkSession, folder: str) -> DataFrame:
    """Map outlines as code, name and geometry."""
    return features.parse_department_features(T.table(spark, folder, T.DEPARTMENT_FEATURES))


def life_expectancy_map_table(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Every outline with its life expectancy per year (or one year)."""
    outlines = parse_department_features(spark, folder)
    return maps.region_metric(outlines, life_expectancy(spark, folder), ["year", "life_expectancy"], year)


def mean_age_map_table(spark: SparkSession, folder: str, min_count: int = reports.MIN_RECORDS) -> DataFrame:
    """Every outline with its department's mean age at death."""
    outlines = parse_department_features(spark, folder)
    return maps.region_metric(outlines, mean_age_by_department(spark, folder, min_count), ["mean_age", "individuals"])


# Every department, and comparisons that allow for age and late registration.

def life_expectancy_all_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Life expectancy with lettered and overseas departments."""
    return life_table.life_expectancy(T.death_records(spark, folder), T.all_bands(spark, folder), full_department_of)


def standardised_mortality_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per department and year against those expected at national rates."""
    counts = life_table.death_counts(T.death_records(spark, folder), department=full_department_of)
    return standardised.mortality_ratio(standardised.deaths_by_band(counts, T.all_bands(spark, folder)))


def estimate_unregistered_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per year that later register files are expected to add."""
    return late_registrations.unregistered_deaths(late_registrations.first_registrations(T.death_lines(spark, folder)))


def name_death_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places of death with names learned from places of birth."""
    return place_names.name_death_places(T.death_records(spark, folder))


def _settled_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per department, year and age, corrected records counted once."""
    settled = corrections.resolve_corrections(T.named_death_records(spark, folder))
    return life_table.death_counts(settled, department=full_department_of)


def closed_life_table(spark: SparkSession, folder: str) -> DataFrame:
    """The country's life table to age 120."""
    return closed_table.closed_life_table(_settled_counts(spark, folder), T.all_bands(spark, folder))


def forecast_death_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The country's death rates by age band for the next ten years."""
    return forecast.forecast_death_rates(standardised.deaths_by_band(_settled_counts(spark, folder), T.all_bands(spark, folder)))


def mortality_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks with unusually many deaths per department."""
    return waves.mortality_waves(corrections.resolve_corrections(T.named_death_records(spark, folder)))


def birth_to_death_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Where people born in each department died."""
    return reports.birth_to_death_departments(T.death_records(spark, folder))


def characteristic_surnames(spark: SparkSession, folder: str, k: int = reports.RANK_SIZE) -> DataFrame:
    """The surnames most typical of each department of birth."""
    return surnames.characteristic_surnames(T.death_records(spark, folder), k)
