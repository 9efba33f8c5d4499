"""Reference SQL (DuckDB dialect) for the batch reports.

Each constant states, over the raw input tables registered as views under
their names (``death_lines``, ``population_cells``, ``source_files``,
``loaded_files``, ``department_features``), what the report of the same name
in ``obitus.plans.batch`` returns.  The test suite runs both and compares
them.  The statements share the common table expressions below, which
restate the register layout, date rules and workbook rules in SQL.
"""

# Register lines of .txt files cut into trimmed fields, then typed.
_RECORDS = """
fields AS (
    SELECT file_name, value,
        trim(substring(value, 1, 80), ' ') AS full_name,
        trim(substring(value, 81, 1), ' ') AS sex,
        trim(substring(value, 82, 8), ' ') AS birth_date,
        trim(substring(value, 90, 5), ' ') AS birth_place_code,
        trim(substring(value, 95, 30), ' ') AS birth_commune,
        trim(substring(value, 125, 30), ' ') AS birth_country,
        trim(substring(value, 155, 8), ' ') AS death_date,
        trim(substring(value, 163, 5), ' ') AS death_place_code,
        trim(substring(value, 168, 9), ' ') AS certificate_no
    FROM death_lines
),
typed AS (
    SELECT file_name, value, full_name, try_cast(sex AS INTEGER) AS sex,
        CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') AND NOT starts_with(birth_date, '0000')
             THEN CAST(try_strptime(birth_date, '%Y%m%d') AS DATE) END AS birth_date,
        birth_place_code, birth_commune, birth_country,
        CASE WHEN regexp_full_match(death_date, '[0-9]{8}') AND NOT starts_with(death_date, '0000')
             THEN CAST(try_strptime(death_date, '%Y%m%d') AS DATE) END AS death_date,
        death_place_code, certificate_no
    FROM fields
),
records AS (SELECT * FROM typed WHERE suffix(file_name, '.txt')),
located AS (
    SELECT *, substring(death_place_code, 1, 2) AS department, year(death_date) AS year,
        date_diff('day', birth_date, death_date) AS days,
        CAST(round(round(
            (year(death_date) - year(birth_date)) * 12 + month(death_date) - month(birth_date)
            + CASE WHEN day(death_date) = day(birth_date)
                     OR (death_date = last_day(death_date) AND birth_date = last_day(birth_date)) THEN 0
                   ELSE (day(death_date) - day(birth_date)) / 31.0 END, 8) / 12) AS INTEGER) AS age
    FROM records WHERE death_place_code <> ''
)
"""

# Workbook cells to bands and single ages.
_BANDS = """
cells AS (
    SELECT TRY_CAST(sheet AS INTEGER) AS year, row_no, col_no, cell
    FROM population_cells WHERE regexp_full_match(sheet, '[0-9]+')
),
dept_rows AS (
    SELECT year, row_no, trim(cell, ' ') AS department FROM cells
    WHERE col_no = 0 AND row_no > 4 AND regexp_full_match(trim(cell, ' '), '[0-9]+')
),
headers AS (
    SELECT year, col_no, trim(cell, ' ') AS h,
        coalesce(len(regexp_extract_all(trim(cell, ' '), '([0-9]+) à ([0-9]+) ans')), 0) = 1 AS closed,
        coalesce(len(regexp_extract_all(trim(cell, ' '), '([0-9]+) ans et plus')), 0) = 1 AS opened
    FROM cells WHERE row_no = 4 AND col_no >= 2
),
header_bands AS (
    SELECT year, col_no, closed OR opened AS is_band,
        CASE WHEN closed THEN try_cast(regexp_extract(h, '([0-9]+) à ([0-9]+) ans', 1) AS INTEGER)
             WHEN opened THEN try_cast(regexp_extract(h, '([0-9]+) ans et plus', 1) AS INTEGER) END AS age_from,
        CASE WHEN closed THEN try_cast(regexp_extract(h, '([0-9]+) à ([0-9]+) ans', 2) AS INTEGER) END AS age_to
    FROM headers
),
band_cols AS (
    SELECT year, col_no, age_from, age_to FROM (
        SELECT *, bool_and(is_band) OVER w AS all_bands, count(*) OVER w AS n
        FROM header_bands
        WINDOW w AS (PARTITION BY year ORDER BY col_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ) WHERE all_bands AND n = col_no - 1
),
coerced AS (
    SELECT c.year, c.row_no, c.col_no, r.department, b.age_from, b.age_to,
        coalesce(CASE WHEN regexp_full_match(trim(c.cell, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                      THEN CAST(trunc(try_cast(trim(c.cell, ' ') AS DOUBLE)) AS BIGINT) END, 0) AS population
    FROM cells c JOIN dept_rows r USING (year, row_no) JOIN band_cols b USING (year, col_no)
),
bands AS (SELECT year, department, age_from, age_to, population FROM coerced),
single_ages AS (
    SELECT year, department, CAST(unnest(generate_series(age_from, coalesce(age_to, age_from))) AS INTEGER) AS age,
        population // (coalesce(age_to, age_from) - age_from + 1) AS population
    FROM bands WHERE age_to IS NULL OR age_from <= age_to
)
"""

# Survival per matched (department, year, age) and its dense fold.
_SURVIVAL = """
counts AS (SELECT department, year, age, count(*) AS deaths FROM located GROUP BY ALL),
survival AS (
    SELECT c.department, c.year, c.age, c.deaths, s.population,
        coalesce(CASE WHEN s.population <> 0 THEN (s.population - c.deaths) / s.population END, 0.0) AS p
    FROM counts c JOIN single_ages s ON c.department = s.department AND c.year = s.year AND c.age = s.age
),
tops AS (SELECT department, year, max(age) AS max_age FROM survival WHERE age >= 1 GROUP BY ALL),
dense AS (
    SELECT t.department, t.year, g.age, coalesce(s.p, 1.0) AS p
    FROM tops t, LATERAL (SELECT unnest(generate_series(1, t.max_age)) AS age) g
    LEFT JOIN survival s ON s.department = t.department AND s.year = t.year AND s.age = g.age
),
running AS (
    SELECT department, year, age, p,
        product(p) OVER (PARTITION BY department, year ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM dense
),
expectancy AS (SELECT department, year, sum(s) AS life_expectancy FROM running GROUP BY ALL)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


SCAN_TEXT_RECORDS_SQL = "SELECT file_name, value FROM death_lines WHERE suffix(file_name, '.txt')"

SPLIT_FIXED_WIDTH_SQL = _with(_RECORDS) + """
SELECT full_name, sex, birth_date, birth_place_code, birth_commune, birth_country,
    death_date, death_place_code, certificate_no FROM fields"""

LOCATED_DEATHS_SQL = _with(_RECORDS) + """
SELECT full_name, sex, birth_date, birth_place_code, birth_commune, birth_country,
    death_date, death_place_code, certificate_no FROM located"""

DEATH_RECORD_AGES_SQL = _with(_RECORDS) + """
SELECT death_place_code AS place_code, department, year, age AS age_nearest, days / 365 AS age_fractional
FROM located"""

DATA_QUALITY_COUNTS_SQL = _with(_RECORDS) + """
SELECT count(*) AS total, count(*) FILTER (WHERE birth_date IS NULL OR death_date IS NULL) AS missing_date
FROM records"""

DEATH_COUNTS_SQL = _with(_RECORDS) + """
SELECT department, year, age, count(*) AS deaths FROM located GROUP BY ALL"""

DEATHS_BY_DEPARTMENT_YEAR_SQL = _with(_RECORDS) + """
SELECT department, year, count(*) AS deaths FROM located GROUP BY ALL"""

MONTHLY_DEATH_COUNTS_SQL = _with(_RECORDS) + """
SELECT year(death_date) AS year, month(death_date) AS month, count(*) AS deaths
FROM records WHERE death_date IS NOT NULL GROUP BY ALL"""

AGE_AT_DEATH_DISTRIBUTION_SQL = _with(_RECORDS) + """
SELECT sex, CAST(round(round(
        (year(death_date) - year(birth_date)) * 12 + month(death_date) - month(birth_date)
        + CASE WHEN day(death_date) = day(birth_date)
                 OR (death_date = last_day(death_date) AND birth_date = last_day(birth_date)) THEN 0
               ELSE (day(death_date) - day(birth_date)) / 31.0 END, 8) / 12) AS INTEGER) AS age,
    count(*) AS deaths
FROM records GROUP BY ALL"""


def _mean_age(keys: str, select_keys: str, min_count: int = 10_000) -> str:
    return _with(_RECORDS) + f"""
SELECT {select_keys}, sum(days) / (count(days) * 365) AS mean_age, count(*) AS individuals
FROM located GROUP BY {keys} HAVING count(*) > {min_count}"""


MEAN_AGE_BY_COMMUNE_SQL = _mean_age("death_place_code", "death_place_code AS place_code")
MEAN_AGE_BY_DEPARTMENT_SQL = _mean_age("department", "department")
MEAN_AGE_BY_DEPARTMENT_YEAR_SQL = _mean_age("department, year", "department, year")
MEAN_AGE_BY_SEX_DEPARTMENT_SQL = _mean_age("department, sex", "department, sex")


def _extremes(source_sql: str, metric: str, keys: str, columns: str, k: int = 10) -> str:
    return f"""
WITH m AS ({source_sql})
SELECT side, CAST(rank AS INTEGER) AS rank, {columns} FROM (
    SELECT 'highest' AS side, row_number() OVER (ORDER BY {metric} DESC NULLS LAST, {keys}) AS rank, {columns} FROM m
    UNION ALL
    SELECT 'lowest' AS side, row_number() OVER (ORDER BY {metric} ASC NULLS LAST, {keys}) AS rank, {columns} FROM m
) WHERE rank <= {k}"""


RANK_COMMUNE_MEAN_AGE_SQL = _extremes(MEAN_AGE_BY_COMMUNE_SQL, "mean_age", "place_code", "place_code, mean_age, individuals")
RANK_DEPARTMENT_MEAN_AGE_SQL = _extremes(MEAN_AGE_BY_DEPARTMENT_SQL, "mean_age", "department", "department, mean_age, individuals")

TOP_DEATH_PLACES_SQL = _with(_RECORDS) + """
, places AS (SELECT death_place_code AS place_code, count(*) AS deaths FROM located GROUP BY ALL)
SELECT CAST(rank AS INTEGER) AS rank, place_code, deaths, share FROM (
    SELECT row_number() OVER (ORDER BY deaths DESC, place_code) AS rank, place_code, deaths,
        deaths / (SELECT count(*) FROM located) AS share
    FROM places
) WHERE rank <= 20"""

PLACES_PER_DEPARTMENT_SQL = _with(_RECORDS) + """
SELECT department, count(DISTINCT death_place_code) AS places, count(*) AS deaths FROM located GROUP BY ALL"""

DEATH_DATE_PARSING_SQL = _with(_RECORDS) + """
, texts AS (SELECT birth_date AS t FROM fields UNION SELECT death_date FROM fields)
SELECT t AS date_text,
    CASE WHEN regexp_full_match(t, '[0-9]{8}') AND NOT starts_with(t, '0000')
         THEN CAST(try_strptime(t, '%Y%m%d') AS DATE) END AS parsed
FROM texts"""

DATE_QUALITY_BREAKDOWN_SQL = _with(_RECORDS) + """
, texts AS (
    SELECT 'birth_date' AS field, birth_date AS t FROM fields
    UNION ALL SELECT 'death_date', death_date FROM fields
)
SELECT field,
    CASE WHEN t = '' THEN 'blank'
         WHEN starts_with(t, '0000') THEN 'unknown'
         WHEN NOT regexp_full_match(t, '[0-9]{8}') THEN 'other'
         WHEN substring(t, 5, 2) = '00' OR substring(t, 7, 2) = '00' THEN 'partial'
         WHEN try_strptime(t, '%Y%m%d') IS NULL THEN 'impossible'
         ELSE 'valid' END AS kind,
    count(*) AS lines
FROM texts GROUP BY ALL"""

DEATH_FILE_AUDIT_SQL = _with(_RECORDS) + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE length(value) = 176) AS well_formed,
    count(*) FILTER (WHERE birth_date IS NULL OR death_date IS NULL) AS missing_date,
    min(year(death_date)) AS min_death_year, max(year(death_date)) AS max_death_year
FROM typed GROUP BY ALL"""

REGISTRATION_LAG_SQL = _with(_RECORDS) + """
, y AS (
    SELECT CASE WHEN strpos(file_name, 'deces-') > 0
                 AND regexp_full_match(substring(file_name, strpos(file_name, 'deces-') + 6, 4), '[0-9]{4}')
                THEN CAST(substring(file_name, strpos(file_name, 'deces-') + 6, 4) AS INTEGER) END AS file_year,
        year(death_date) AS death_year
    FROM typed
)
SELECT file_year, death_year, file_year - death_year AS lag, count(*) AS deaths FROM y GROUP BY ALL"""

DUPLICATE_DEATH_LINES_SQL = """
SELECT value, count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM death_lines GROUP BY value HAVING count(*) >= 2"""

OVERLAPPING_FILES_SQL = """
WITH v AS (SELECT DISTINCT value, file_name FROM death_lines)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared_lines
FROM v a JOIN v b ON a.value = b.value AND a.file_name < b.file_name
GROUP BY ALL"""

DEDUPLICATE_DEATH_RECORDS_SQL = _with(_RECORDS) + """
SELECT full_name, sex, birth_date, birth_place_code, birth_commune, birth_country,
    death_date, death_place_code, certificate_no, count(*) AS copies
FROM records GROUP BY ALL"""

YEAR_SHEET_CELLS_SQL = _with(_BANDS) + "SELECT year, row_no, col_no, cell FROM cells"

DEPARTMENT_ROWS_SQL = _with(_BANDS) + "SELECT year, row_no, department FROM dept_rows"

BAND_COLUMNS_SQL = _with(_BANDS) + "SELECT year, col_no, age_from, age_to FROM band_cols"

PARSE_AGE_BAND_SQL = _with(_BANDS) + """
SELECT DISTINCT h AS header, closed OR opened AS is_band,
    CASE WHEN closed THEN try_cast(regexp_extract(h, '([0-9]+) à ([0-9]+) ans', 1) AS INTEGER)
         WHEN opened THEN try_cast(regexp_extract(h, '([0-9]+) ans et plus', 1) AS INTEGER) END AS age_from,
    CASE WHEN closed THEN try_cast(regexp_extract(h, '([0-9]+) à ([0-9]+) ans', 2) AS INTEGER) END AS age_to
FROM headers WHERE h IS NOT NULL"""

COERCE_POPULATION_CELLS_SQL = _with(_BANDS) + "SELECT year, row_no, col_no, population FROM coerced"

POPULATION_BANDS_SQL = _with(_BANDS) + "SELECT year, department, age_from, age_to, population FROM bands"

POPULATION_BY_AGE_SQL = _with(_BANDS) + "SELECT year, department, age, population FROM single_ages"

POPULATION_TOTALS_SQL = _with(_BANDS) + """
SELECT year, department, sum(population) AS population FROM bands GROUP BY ALL"""

BAND_TRUNCATION_LOSS_SQL = _with(_BANDS) + """
SELECT year, department, count(*) AS bands,
    sum(population - (age_to - age_from + 1) * (population // (age_to - age_from + 1))) AS lost
FROM bands WHERE age_to IS NOT NULL AND age_from <= age_to AND population IS NOT NULL
GROUP BY ALL"""

POPULATION_TOTAL_CHECK_SQL = _with(_BANDS) + """
, sums AS (SELECT year, row_no, sum(population) AS band_sum FROM coerced GROUP BY ALL),
total_col AS (SELECT year, min(col_no) AS col_no FROM headers WHERE h = 'Total' GROUP BY ALL),
totals AS (
    SELECT r.year, r.row_no,
        coalesce(CASE WHEN regexp_full_match(trim(c.cell, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                      THEN CAST(trunc(try_cast(trim(c.cell, ' ') AS DOUBLE)) AS BIGINT) END, 0) AS sheet_total
    FROM dept_rows r JOIN total_col t USING (year)
    LEFT JOIN cells c ON c.year = r.year AND c.row_no = r.row_no AND c.col_no = t.col_no
),
checked AS (
    SELECT r.year, r.row_no, r.department, coalesce(s.band_sum, 0) AS band_sum, t.sheet_total
    FROM dept_rows r LEFT JOIN sums s USING (year, row_no) LEFT JOIN totals t USING (year, row_no)
)
SELECT year, row_no, department, band_sum, sheet_total, sheet_total - band_sum AS difference
FROM checked WHERE sheet_total IS NULL OR sheet_total <> band_sum"""

SURVIVAL_TABLE_SQL = _with(_RECORDS, _BANDS, _SURVIVAL) + """
SELECT department, year, age, deaths, population, p FROM survival"""

SURVIVAL_CURVE_SQL = _with(_RECORDS, _BANDS, _SURVIVAL) + """
SELECT department, year, max(age) AS max_age, list(p ORDER BY age) AS curve FROM dense GROUP BY ALL"""

LIFE_EXPECTANCY_SQL = _with(_RECORDS, _BANDS, _SURVIVAL) + """
SELECT department, year, life_expectancy FROM expectancy"""

NATIONAL_LIFE_EXPECTANCY_SQL = _with(_RECORDS, _BANDS, _SURVIVAL) + """
, pooled AS (
    SELECT year, age, coalesce(CASE WHEN sum(population) <> 0
        THEN (sum(population) - sum(deaths)) / sum(population) END, 0.0) AS p
    FROM survival WHERE age >= 1 GROUP BY ALL
),
ntops AS (SELECT year, max(age) AS max_age FROM pooled GROUP BY ALL),
ndense AS (
    SELECT t.year, g.age, coalesce(s.p, 1.0) AS p
    FROM ntops t, LATERAL (SELECT unnest(generate_series(1, t.max_age)) AS age) g
    LEFT JOIN pooled s ON s.year = t.year AND s.age = g.age
),
nrunning AS (
    SELECT year, product(p) OVER (PARTITION BY year ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM ndense
),
deps AS (SELECT year, count(DISTINCT department) AS departments FROM survival WHERE age >= 1 GROUP BY ALL)
SELECT year, sum(s) AS life_expectancy, any_value(departments) AS departments
FROM nrunning JOIN deps USING (year) GROUP BY year"""

LIFE_EXPECTANCY_CHANGE_SQL = _with(_RECORDS, _BANDS, _SURVIVAL) + """
SELECT department, year, life_expectancy,
    lag(year) OVER w AS previous_year, lag(life_expectancy) OVER w AS previous,
    life_expectancy - lag(life_expectancy) OVER w AS change
FROM expectancy WINDOW w AS (PARTITION BY department ORDER BY year)"""

RANK_LIFE_EXPECTANCY_SQL = _extremes(
    LIFE_EXPECTANCY_SQL, "life_expectancy", "department, year", "department, year, life_expectancy"
)

CRUDE_DEATH_RATE_SQL = _with(_RECORDS, _BANDS) + """
, d AS (SELECT department, year, count(*) AS deaths FROM located GROUP BY ALL),
t AS (SELECT year, department, sum(population) AS population FROM bands GROUP BY ALL)
SELECT department, year, deaths, population, 1000 * deaths / population AS rate
FROM d JOIN t USING (department, year) WHERE population > 0"""

UNMATCHED_DEATH_DEPARTMENTS_SQL = _with(_RECORDS, _BANDS) + """
SELECT department, count(*) AS deaths, count(DISTINCT year) AS years
FROM located WHERE department NOT IN (SELECT department FROM bands WHERE department IS NOT NULL)
GROUP BY ALL"""

SELECT_SOURCE_FILES_SQL = """
SELECT * FROM source_files
WHERE format = 'txt' AND contains(title, 'deces-') AND NOT contains(lower(title), 'm')
  AND NOT contains(lower(title), 't4')"""

PENDING_SOURCE_FILES_SQL = """
WITH selected AS (""" + SELECT_SOURCE_FILES_SQL + """)
SELECT * FROM selected WHERE title NOT IN (SELECT file_name FROM loaded_files)"""

_OUTLINES = """
outlines AS (
    SELECT feature_no, json_extract_string(feature, '$.properties.code') AS code,
        json_extract_string(feature, '$.properties.nom') AS name,
        CAST(json_extract(feature, '$.geometry') AS VARCHAR) AS geometry
    FROM department_features
)
"""

PARSE_DEPARTMENT_FEATURES_SQL = _with(_OUTLINES) + "SELECT feature_no, code, name, geometry FROM outlines"

LIFE_EXPECTANCY_MAP_TABLE_SQL = _with(_RECORDS, _BANDS, _SURVIVAL, _OUTLINES) + """
SELECT o.code, o.name, o.geometry, e.year, e.life_expectancy
FROM outlines o LEFT JOIN expectancy e ON o.code = e.department"""

MEAN_AGE_MAP_TABLE_SQL = _with(_RECORDS, _OUTLINES) + """
, m AS (
    SELECT department, sum(days) / (count(days) * 365) AS mean_age, count(*) AS individuals
    FROM located GROUP BY ALL HAVING count(*) > 10000
)
SELECT o.code, o.name, o.geometry, m.mean_age, m.individuals
FROM outlines o LEFT JOIN m ON o.code = m.department"""

INGEST_DEATH_RECORDS_SQL = _with(_RECORDS) + """
SELECT full_name, sex, birth_date, birth_place_code, birth_commune, birth_country,
    death_date, death_place_code, certificate_no FROM records"""

EXPORT_DEATHS_JSON_SQL = _with(_RECORDS) + """
SELECT full_name, sex, strftime(birth_date, '%Y-%m-%d') AS birth_date, birth_place_code, birth_commune,
    birth_country, strftime(death_date, '%Y-%m-%d') AS death_date, death_place_code, certificate_no FROM records"""

QUARANTINE_MALFORMED_LINES_SQL = _with(_RECORDS) + """
SELECT file_name, value, reason FROM (
    SELECT file_name, value,
        CASE WHEN trim(value, ' ') = '' THEN 'empty'
             WHEN length(value) <> 176 THEN 'length'
             WHEN death_date IS NULL THEN 'death_date'
             WHEN birth_date IS NOT NULL AND birth_date > death_date THEN 'birth_after_death' END AS reason
    FROM records
) WHERE reason IS NOT NULL"""

INGEST_NEW_DEATH_FILES_SQL = _with(_RECORDS) + """
SELECT file_name, full_name, sex, birth_date, birth_place_code, birth_commune, birth_country,
    death_date, death_place_code, certificate_no
FROM typed WHERE file_name NOT IN (SELECT file_name FROM loaded_files)"""

REFRESH_REPUBLISHED_FILES_SQL = _with(_RECORDS) + """
, last_load AS (SELECT file_name, max(loaded_at) AS loaded_at FROM loaded_files GROUP BY ALL),
stale AS (
    SELECT DISTINCT l.file_name FROM last_load l JOIN source_files s ON s.title = l.file_name
    WHERE s.last_modified > l.loaded_at
)
SELECT file_name, full_name, sex, birth_date, birth_place_code, birth_commune, birth_country,
    death_date, death_place_code, certificate_no
FROM typed WHERE file_name IN (SELECT file_name FROM stale)"""

DEATH_RECORDS_WITH_FILE_SQL = _with(_RECORDS) + """
SELECT file_name, full_name, sex, birth_date, birth_place_code, birth_commune, birth_country,
    death_date, death_place_code, certificate_no FROM records"""

DEATHS_ABROAD_BY_COUNTRY_SQL = _with(_RECORDS) + """
SELECT death_place_code AS country_code, year, count(*) AS deaths
FROM located WHERE starts_with(death_place_code, '99') GROUP BY ALL"""

EXCESS_DEATHS_BY_MONTH_SQL = _with(_RECORDS) + """
, monthly AS (
    SELECT department, year(start) AS year, month(start) AS month, coalesce(deaths, 0) AS deaths
    FROM (SELECT DISTINCT department FROM located WHERE death_date IS NOT NULL)
    CROSS JOIN (SELECT CAST(unnest(generate_series(min(date_trunc('month', death_date)),
        max(date_trunc('month', death_date)), INTERVAL 1 MONTH)) AS DATE) AS start FROM located)
    LEFT JOIN (SELECT department, CAST(date_trunc('month', death_date) AS DATE) AS start, count(*) AS deaths
        FROM located GROUP BY ALL) USING (department, start)
),
base AS (
    SELECT *, CASE WHEN year - 5 >= (SELECT min(year) FROM monthly)
        THEN coalesce(sum(deaths) OVER (PARTITION BY department, month ORDER BY year
                                         RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) / 5 END AS baseline
    FROM monthly
)
SELECT department, year, month, deaths, baseline, deaths - baseline AS excess FROM base"""

READ_DEATH_LINES_SQL = "SELECT file_name, value FROM death_lines"

RANK_EXTREMES_SQL = (
    "SELECT 'commune' AS level, side, rank, place_code AS code, mean_age, individuals FROM ("
    + RANK_COMMUNE_MEAN_AGE_SQL
    + ") UNION ALL SELECT 'department' AS level, side, rank, department AS code, mean_age, individuals FROM ("
    + RANK_DEPARTMENT_MEAN_AGE_SQL
    + ")"
)


# Every department: overseas places by three characters, lettered and unpadded workbook codes.
_ALL_RECORDS = _RECORDS.replace(
    "substring(death_place_code, 1, 2) AS department",
    "substring(death_place_code, 1, CASE WHEN starts_with(death_place_code, '97') THEN 3 ELSE 2 END) AS department",
)
_ALL_BANDS = _BANDS.replace(
    "SELECT year, row_no, trim(cell, ' ') AS department FROM cells",
    "SELECT year, row_no, CASE WHEN length(trim(cell, ' ')) = 1 THEN '0' ELSE '' END || trim(cell, ' ') AS department FROM cells",
).replace("AND regexp_full_match(trim(cell, ' '), '[0-9]+')", "AND regexp_full_match(trim(cell, ' '), '[0-9]+|2A|2B')")

LIFE_EXPECTANCY_ALL_DEPARTMENTS_SQL = _with(_ALL_RECORDS, _ALL_BANDS, _SURVIVAL) + """
SELECT department, year, life_expectancy FROM expectancy"""

RESOLVE_CORRECTED_DEATHS_SQL = _with(_RECORDS) + """
, versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY full_name, sex, birth_date, birth_place_code, birth_commune, birth_country, death_date, certificate_no
        ORDER BY file_name DESC, death_place_code DESC) AS newest
    FROM records
),
totals AS (
    SELECT full_name, sex, birth_date, birth_place_code, birth_commune, birth_country, death_date, certificate_no,
        max(file_name) AS file_name, count(DISTINCT death_place_code) AS place_codes, count(*) AS records
    FROM records GROUP BY ALL_EIGHT
)
SELECT v.full_name, v.sex, v.birth_date, v.birth_place_code, v.birth_commune, v.birth_country, v.death_date,
    v.death_place_code, v.certificate_no, v.file_name, t.place_codes, t.records
FROM versions v JOIN totals t ON v.newest = 1 AND v.full_name = t.full_name AND v.sex IS NOT DISTINCT FROM t.sex
    AND v.birth_date IS NOT DISTINCT FROM t.birth_date AND v.birth_place_code = t.birth_place_code
    AND v.birth_commune = t.birth_commune AND v.birth_country = t.birth_country
    AND v.death_date IS NOT DISTINCT FROM t.death_date AND v.certificate_no = t.certificate_no
""".replace("ALL_EIGHT", "1, 2, 3, 4, 5, 6, 7, 8")

STANDARDISED_MORTALITY_RATIO_SQL = _with(_ALL_RECORDS, _ALL_BANDS) + """
, people AS (
    SELECT department, year, age_from, coalesce(age_to, 999) AS age_to, sum(population) AS population
    FROM bands GROUP BY ALL HAVING sum(population) > 0
),
banded AS (
    SELECT p.*, (SELECT count(*) FROM located l WHERE l.department = p.department AND l.year = p.year
                 AND l.age BETWEEN p.age_from AND p.age_to) AS deaths
    FROM people p
),
rates AS (SELECT year, age_from, age_to, sum(deaths) / sum(population) AS rate FROM banded GROUP BY ALL)
SELECT department, year, CAST(sum(deaths) AS BIGINT) AS deaths, sum(rate * population) AS expected,
    sum(deaths) / nullif(sum(rate * population), 0) AS ratio
FROM banded JOIN rates USING (year, age_from, age_to) GROUP BY ALL"""

ESTIMATE_UNREGISTERED_DEATHS_SQL = _with(_RECORDS) + """
, lags AS (
    SELECT year(death_date) AS y, min(CAST(substring(file_name, strpos(file_name, 'deces-') + 6, 4) AS INTEGER)) AS f
    FROM typed
    WHERE strpos(file_name, 'deces-') > 0 AND death_date IS NOT NULL
        AND regexp_full_match(substring(file_name, strpos(file_name, 'deces-') + 6, 4), '[0-9]{4}')
    GROUP BY value, y
),
last AS (SELECT max(f) AS last FROM lags),
grid AS (
    SELECT y, last, j, (SELECT count(*) FROM lags l WHERE l.y = g.y AND l.f - l.y BETWEEN 0 AND j) AS c
    FROM (SELECT DISTINCT y, last, unnest(generate_series(0, last - y)) AS j FROM lags, last WHERE f >= y) g
),
growth AS (
    SELECT a.j, CASE WHEN sum(a.c) > 0 THEN sum(b.c) / sum(a.c) ELSE 1 END AS f
    FROM grid a JOIN grid b ON a.y = b.y AND b.j = a.j + 1 GROUP BY a.j
),
estimates AS (
    SELECT y, c, c * coalesce((SELECT product(f) FROM growth WHERE growth.j >= last - y), 1) AS estimate
    FROM grid WHERE j = last - y
)
SELECT CAST(y AS INTEGER) AS death_year, c AS registered, estimate, estimate - c AS unregistered FROM estimates"""

NAME_DEATH_PLACES_SQL = _with(_RECORDS) + """
, named AS (
    SELECT birth_place_code AS code, CASE WHEN birth_country <> '' THEN birth_country ELSE birth_commune END AS name, count(*) AS n
    FROM records GROUP BY 1, 2 HAVING name <> ''
),
best AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, name) = 1)
SELECT death_place_code AS place_code, any_value(name) AS name, coalesce(any_value(n), 0) AS named_by, count(*) AS deaths
FROM located LEFT JOIN best ON code = death_place_code GROUP BY death_place_code"""

BIRTH_TO_DEATH_DEPARTMENTS_SQL = _with(_RECORDS) + """
, pairs AS (
    SELECT substring(birth_place_code, 1, 2) AS birth_department, department AS death_department, count(*) AS deaths
    FROM located WHERE birth_place_code <> '' GROUP BY ALL
)
SELECT *, deaths / sum(deaths) OVER (PARTITION BY birth_department) AS share FROM pairs"""

CHARACTERISTIC_SURNAMES_SQL = _with(_RECORDS) + """
, persons AS (
    SELECT DISTINCT full_name, sex, birth_date, birth_place_code FROM records
    WHERE birth_place_code <> '' AND strpos(full_name, '*') > 1
),
named AS (SELECT split_part(full_name, '*', 1) AS surname, substring(birth_place_code, 1, 2) AS department FROM persons),
counts AS (SELECT department, surname, count(*) AS people FROM named GROUP BY ALL),
expected AS (
    SELECT *, sum(people) OVER (PARTITION BY surname) * sum(people) OVER (PARTITION BY department) / sum(people) OVER () AS expected
    FROM counts
),
scored AS (SELECT *, people * ln(people / expected) AS score FROM expected)
SELECT department, CAST(row_number() OVER (PARTITION BY department ORDER BY score DESC, people DESC, surname) AS INTEGER) AS rank,
    surname, people, expected, score
FROM scored QUALIFY rank <= 10"""
