"""Approximate reports against exact answers computed by DuckDB."""

from obitus.plans import batch
from obitus.plans.reference_sql import _RECORDS, _with
from tests.compare import duckdb_rows

EXACT_MEDIANS = _with(_RECORDS) + """
SELECT department, quantile_disc(days / 365, 0.5) AS median_age, count(*) AS individuals
FROM located WHERE birth_date IS NOT NULL AND death_date IS NOT NULL GROUP BY ALL"""

EXACT_QUARTILES = _with(_RECORDS) + """
SELECT year(death_date) AS year, quantile_disc(date_diff('day', birth_date, death_date) / 365, [0.25, 0.5, 0.75]) AS q,
    count(*) AS records
FROM records WHERE birth_date IS NOT NULL AND death_date IS NOT NULL GROUP BY ALL"""

EXACT_PLACES = _with(_RECORDS) + """
SELECT department, count(DISTINCT death_place_code) AS places, count(*) AS deaths FROM located GROUP BY ALL"""

PLACE_COUNTS = _with(_RECORDS) + """
SELECT death_place_code, count(*) AS c, sum(count(*)) OVER () AS n FROM located GROUP BY ALL"""


def _close(a, b, rel):
    return abs(a - b) <= rel * abs(b) + 1e-12


def test_median_within_one_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, EXACT_MEDIANS)
    got = {r.department: r for r in batch.approx_median_age_by_department(spark, sf001).collect()}
    assert len(got) == len(exact)
    for dep, median, n in exact:
        assert got[dep].individuals == n
        assert _close(got[dep].median_age, median, 0.01)


def test_quartiles_within_one_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, EXACT_QUARTILES)
    got = {r.year: r for r in batch.approx_age_quantiles_by_year(spark, sf001).collect()}
    assert len(got) == len(exact)
    for year, q, n in exact:
        r = got[year]
        assert r.records == n
        for est, ex in zip((r.q1, r.median, r.q3), q):
            assert _close(est, ex, 0.01)


def test_distinct_places_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, EXACT_PLACES)
    got = {r.department: r for r in batch.approx_distinct_places_by_department(spark, sf001).collect()}
    for dep, places, deaths in exact:
        assert got[dep].deaths == deaths
        assert _close(got[dep].places, places, 0.05)


def test_frequent_places_bounds(spark, sf001):
    _, counts = duckdb_rows(sf001, PLACE_COUNTS)
    got = {r.place_code: r.deaths for r in batch.approx_frequent_death_places(spark, sf001).collect()}
    for place, c, n in counts:
        if c >= 0.01 * n:
            assert place in got and abs(got[place] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert place not in got
