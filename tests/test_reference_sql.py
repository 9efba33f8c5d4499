"""Each batch report against its reference SQL, on the sf0.01 tables and on
the copy with nulls, repeated rows and repeated keys."""

import pytest

from obitus.plans import batch, reference_sql as R, stored
from tests.compare import assert_same_rows

CASES = [
    ("scan_text_records", batch.scan_text_records, R.SCAN_TEXT_RECORDS_SQL),
    ("split_fixed_width", batch.split_fixed_width_fields, R.SPLIT_FIXED_WIDTH_SQL),
    ("located_deaths", batch.located_deaths, R.LOCATED_DEATHS_SQL),
    ("death_record_ages", batch.death_record_ages, R.DEATH_RECORD_AGES_SQL),
    ("data_quality_counts", batch.data_quality_counts, R.DATA_QUALITY_COUNTS_SQL),
    ("death_counts", batch.death_counts, R.DEATH_COUNTS_SQL),
    ("deaths_by_department_year", batch.deaths_by_department_year, R.DEATHS_BY_DEPARTMENT_YEAR_SQL),
    ("monthly_death_counts", batch.monthly_death_counts, R.MONTHLY_DEATH_COUNTS_SQL),
    ("age_at_death_distribution", batch.age_at_death_distribution, R.AGE_AT_DEATH_DISTRIBUTION_SQL),
    ("mean_age_by_commune", batch.mean_age_by_commune, R.MEAN_AGE_BY_COMMUNE_SQL),
    ("mean_age_by_department", batch.mean_age_by_department, R.MEAN_AGE_BY_DEPARTMENT_SQL),
    ("mean_age_by_department_year", batch.mean_age_by_department_year, R.MEAN_AGE_BY_DEPARTMENT_YEAR_SQL),
    ("mean_age_by_sex_department", batch.mean_age_by_sex_department, R.MEAN_AGE_BY_SEX_DEPARTMENT_SQL),
    ("rank_commune_mean_age", batch.rank_commune_mean_age, R.RANK_COMMUNE_MEAN_AGE_SQL),
    ("rank_department_mean_age", batch.rank_department_mean_age, R.RANK_DEPARTMENT_MEAN_AGE_SQL),
    ("top_death_places", batch.top_death_places, R.TOP_DEATH_PLACES_SQL),
    ("places_per_department", batch.places_per_department, R.PLACES_PER_DEPARTMENT_SQL),
    ("death_date_parsing", batch.death_date_parsing, R.DEATH_DATE_PARSING_SQL),
    ("date_quality_breakdown", batch.date_quality_breakdown, R.DATE_QUALITY_BREAKDOWN_SQL),
    ("death_file_audit", batch.death_file_audit, R.DEATH_FILE_AUDIT_SQL),
    ("registration_lag", batch.registration_lag, R.REGISTRATION_LAG_SQL),
    ("duplicate_death_lines", batch.duplicate_death_lines, R.DUPLICATE_DEATH_LINES_SQL),
    ("overlapping_files", batch.overlapping_files, R.OVERLAPPING_FILES_SQL),
    ("year_sheet_cells", batch.year_sheet_cells, R.YEAR_SHEET_CELLS_SQL),
    ("department_rows", batch.department_rows, R.DEPARTMENT_ROWS_SQL),
    ("band_columns", batch.band_columns, R.BAND_COLUMNS_SQL),
    ("parse_age_band", batch.parse_age_band, R.PARSE_AGE_BAND_SQL),
    ("coerce_population_cells", batch.coerce_population_cells, R.COERCE_POPULATION_CELLS_SQL),
    ("population_bands", batch.population_bands, R.POPULATION_BANDS_SQL),
    ("population_by_age", batch.population_by_age, R.POPULATION_BY_AGE_SQL),
    ("population_totals", batch.population_totals, R.POPULATION_TOTALS_SQL),
    ("band_truncation_loss", batch.band_truncation_loss, R.BAND_TRUNCATION_LOSS_SQL),
    ("population_total_check", batch.population_total_check, R.POPULATION_TOTAL_CHECK_SQL),
    ("survival_table", batch.survival_table, R.SURVIVAL_TABLE_SQL),
    ("survival_curve", batch.survival_curve, R.SURVIVAL_CURVE_SQL),
    ("life_expectancy", batch.life_expectancy, R.LIFE_EXPECTANCY_SQL),
    ("national_life_expectancy", batch.national_life_expectancy, R.NATIONAL_LIFE_EXPECTANCY_SQL),
    ("life_expectancy_change", batch.life_expectancy_change, R.LIFE_EXPECTANCY_CHANGE_SQL),
    ("rank_life_expectancy", batch.rank_life_expectancy, R.RANK_LIFE_EXPECTANCY_SQL),
    ("crude_death_rate", batch.crude_death_rate, R.CRUDE_DEATH_RATE_SQL),
    ("unmatched_death_departments", batch.unmatched_death_departments, R.UNMATCHED_DEATH_DEPARTMENTS_SQL),
    ("select_source_files", batch.select_source_files, R.SELECT_SOURCE_FILES_SQL),
    ("pending_source_files", batch.pending_source_files, R.PENDING_SOURCE_FILES_SQL),
    ("parse_department_features", batch.parse_department_features, R.PARSE_DEPARTMENT_FEATURES_SQL),
    ("life_expectancy_map_table", batch.life_expectancy_map_table, R.LIFE_EXPECTANCY_MAP_TABLE_SQL),
    ("mean_age_map_table", batch.mean_age_map_table, R.MEAN_AGE_MAP_TABLE_SQL),
    ("deaths_abroad_by_country", batch.deaths_abroad_by_country, R.DEATHS_ABROAD_BY_COUNTRY_SQL),
    ("read_death_lines", batch.read_death_lines, R.READ_DEATH_LINES_SQL),
    ("rank_extremes", batch.rank_extremes, R.RANK_EXTREMES_SQL),
    ("excess_deaths_by_month", batch.excess_deaths_by_month, R.EXCESS_DEATHS_BY_MONTH_SQL),
    ("ingest_death_records", stored.ingest_death_records, R.INGEST_DEATH_RECORDS_SQL),
    ("export_deaths_json", stored.export_deaths_json, R.EXPORT_DEATHS_JSON_SQL),
    ("quarantine_malformed_lines", stored.quarantine_malformed_lines, R.QUARANTINE_MALFORMED_LINES_SQL),
    ("deduplicate_death_records", stored.deduplicate_death_records, R.DEDUPLICATE_DEATH_RECORDS_SQL),
    ("ingest_population_bands", stored.ingest_population_bands, R.POPULATION_BANDS_SQL),
    ("resolve_corrected_deaths", stored.resolve_corrected_deaths, R.RESOLVE_CORRECTED_DEATHS_SQL),
    ("standardised_mortality_ratio", batch.standardised_mortality_ratio, R.STANDARDISED_MORTALITY_RATIO_SQL),
    ("estimate_unregistered_deaths", batch.estimate_unregistered_deaths, R.ESTIMATE_UNREGISTERED_DEATHS_SQL),
    ("name_death_places", batch.name_death_places, R.NAME_DEATH_PLACES_SQL),
    ("life_expectancy_all_departments", batch.life_expectancy_all_departments, R.LIFE_EXPECTANCY_ALL_DEPARTMENTS_SQL),
    ("birth_to_death_departments", batch.birth_to_death_departments, R.BIRTH_TO_DEATH_DEPARTMENTS_SQL),
    ("characteristic_surnames", batch.characteristic_surnames, R.CHARACTERISTIC_SURNAMES_SQL),
    ("export_population_json", stored.export_population_json, R.POPULATION_BANDS_SQL),
]

JSON_COLUMNS = {"parse_department_features": ("geometry",), "life_expectancy_map_table": ("geometry",),
                "mean_age_map_table": ("geometry",)}


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, report, sql):
    assert_same_rows(report(spark, sf001), sf001, sql, JSON_COLUMNS.get(name, ()))


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, name, report, sql):
    assert_same_rows(report(spark, odd), odd, sql, JSON_COLUMNS.get(name, ()))


# The default threshold leaves few groups at small scales; these cases run
# the mean-age reports and their rankings with every group kept.
ALL_GROUPS = [
    ("mean_age_by_commune", lambda s, f: batch.mean_age_by_commune(s, f, min_count=0),
     R._mean_age("death_place_code", "death_place_code AS place_code", 0)),
    ("mean_age_by_department", lambda s, f: batch.mean_age_by_department(s, f, min_count=0),
     R._mean_age("department", "department", 0)),
    ("mean_age_by_department_year", lambda s, f: batch.mean_age_by_department_year(s, f, min_count=0),
     R._mean_age("department, year", "department, year", 0)),
    ("mean_age_by_sex_department", lambda s, f: batch.mean_age_by_sex_department(s, f, min_count=0),
     R._mean_age("department, sex", "department, sex", 0)),
    ("rank_commune_mean_age", lambda s, f: batch.rank_commune_mean_age(s, f, min_count=0),
     R._extremes(R._mean_age("death_place_code", "death_place_code AS place_code", 0), "mean_age", "place_code",
                 "place_code, mean_age, individuals")),
    ("rank_extremes", lambda s, f: batch.rank_extremes(s, f, k=3, min_count=0),
     "SELECT 'commune' AS level, side, rank, place_code AS code, mean_age, individuals FROM ("
     + R._extremes(R._mean_age("death_place_code", "death_place_code AS place_code", 0), "mean_age", "place_code",
                   "place_code, mean_age, individuals", k=3)
     + ") UNION ALL SELECT 'department' AS level, side, rank, department AS code, mean_age, individuals FROM ("
     + R._extremes(R._mean_age("department", "department", 0), "mean_age", "department",
                   "department, mean_age, individuals", k=3) + ")"),
    ("rank_department_mean_age", lambda s, f: batch.rank_department_mean_age(s, f, k=5, min_count=0),
     R._extremes(R._mean_age("department", "department", 0), "mean_age", "department",
                 "department, mean_age, individuals", k=5)),
]


@pytest.mark.parametrize("name,report,sql", ALL_GROUPS, ids=[c[0] for c in ALL_GROUPS])
def test_every_group_matches_sql(spark, sf001, odd, name, report, sql):
    for folder in (sf001, odd):
        assert_same_rows(report(spark, folder), folder, sql)
