"""Fitted life tables, mortality waves and forecasts on small made-up tables."""

import datetime
import math

import numpy as np
import pytest

from obitus.functions import full_department_of
from obitus.operators import closed_table, forecast, life_table, standardised, waves
from obitus.sources.register import parse_deaths

BANDS = "year int, department string, age_from int, age_to int, population bigint"
COUNTS = "department string, year int, age int, deaths bigint"


def test_fit_keeps_number_and_mean_age_of_deaths():
    ages = np.arange(65, 95)
    people = np.linspace(9000, 300, 30).round()
    people[4] = 0
    deaths = np.random.default_rng(1).poisson(people * np.exp(-10 + 0.1 * ages))
    u, v = closed_table.fit_death_rates(ages, deaths, people)
    fitted = people * np.exp(u + v * ages)
    assert fitted.sum() == pytest.approx(deaths.sum(), rel=1e-9)
    assert (fitted * ages).sum() == pytest.approx((deaths * ages).sum(), rel=1e-9)


@pytest.mark.parametrize("deaths", [[0, 0, 0], [0, 0, 5], [3, 0, 0]])
def test_fit_needs_deaths_at_several_ages(deaths):
    assert closed_table.fit_death_rates([70, 71, 72], deaths, [100, 100, 100]) is None


def test_closed_life_table(spark):
    bands = [(2000, "01", 0, 89, 90_000), (2000, "01", 90, None, 500), (2000, "02", 0, 89, 180_000), (2001, "01", 0, 89, 90_000)]
    counts = [("01", 2000, a, round(math.exp(a / 12 - 2))) for a in range(1, 100)] + [("99", 2000, 70, 500), (None, None, None, 9)]
    table = closed_table.closed_life_table(spark.createDataFrame(counts, COUNTS), spark.createDataFrame(bands, BANDS))
    rows = {r.age: r for r in table.collect()}
    assert len(rows) == 120 and {r.year for r in rows.values()} == {2000}  # 2001 has no deaths
    assert [a for a, r in rows.items() if not r.fitted] == list(range(1, 90))
    assert rows[70].p == pytest.approx(1 - round(math.exp(70 / 12 - 2)) / 3000)
    assert rows[95].p == pytest.approx(rows[94].p ** (math.log(rows[94].p) / math.log(rows[93].p)), rel=1e-9)
    for age in (1, 60, 119):
        assert rows[age].life_expectancy == pytest.approx(rows[age].p * (1 + rows[age + 1].life_expectancy))


def test_waves_are_found_where_planted(spark):
    monday = datetime.date(2001, 1, 1)
    rows = []
    for week in range(200):
        extra = 60 if week in (50, 51, 52, 90, 199) else 0
        deaths = round(20 + 5 * math.cos(2 * math.pi * week * 7 / 365.25)) + extra
        rows += [("75056", monday + datetime.timedelta(7 * week + 6))] * deaths
    rows += [("", monday)] * 500 + [("75056", None)] * 500 + [("75056", monday - datetime.timedelta(1))] * 500
    records = spark.createDataFrame(rows, "death_place_code string, death_date date")
    found = waves.mortality_waves(records, monday - datetime.timedelta(3), monday + datetime.timedelta(7 * 200 + 2)).collect()
    assert [(r.department, r.first_day, r.last_day) for r in found] == [
        ("75", monday + datetime.timedelta(350), monday + datetime.timedelta(370))
    ]
    assert found[0].excess == pytest.approx(found[0].deaths - found[0].expected)
    assert 150 < found[0].excess < 200


def test_forecast_goes_on_with_a_steady_course(spark):
    rows = []
    for year in range(2000, 2011):
        for first, last, slope in ((0, 49, -0.01), (50, None, -0.03)):
            rows.append(("01", year, first, last, 10**12, round(1e12 * math.exp(-5 + first / 20 + slope * (year - 2000)))))
    rows += [("01", 1999, 0, None, 10**12, 7), ("01", 2011, 0, 49, 10**12, 7)]  # other bands, and after the last year
    banded = spark.createDataFrame(rows, "department string, year int, age_from int, age_to int, population long, deaths long")
    found = {(r.year, r.age_from, r.age_to): r.rate for r in forecast.forecast_death_rates(banded, 2010, 3).collect()}
    assert len(found) == 6
    for (year, first, _), rate in found.items():
        assert rate == pytest.approx(math.exp(-5 + first / 20 + (-0.03 if first else -0.01) * (year - 2000)), rel=1e-6)
    single = forecast.forecast_death_rates(banded.filter("year = 2010"), 2010, 2).collect()
    assert len(single) == 4  # one year alone shows no change
    assert all(r.rate == pytest.approx(found[2010 + 1, r.age_from, r.age_to] * math.exp(0.03 if r.age_from else 0.01), rel=1e-6) for r in single)
    assert forecast.forecast_death_rates(banded, 2050, 2).count() == 0


def _register_filters(report, spark, tmp_path):
    """The conditions under which a report on stored register lines keeps a line."""
    spark.createDataFrame([("deces-2000.txt", "x" * 176)], "file_name string, value string").write.parquet(f"{tmp_path}/lines")
    counts = life_table.death_counts(parse_deaths(spark.read.parquet(f"{tmp_path}/lines")), department=full_department_of)
    plan = report(counts, spark.createDataFrame([(2000, "01", 0, 89, 90_000)], BANDS))._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Filter" in line and "163" in line]


def test_forecast_works_out_no_ages_to_keep_register_lines(spark, tmp_path):
    found = _register_filters(lambda c, b: forecast.forecast_death_rates(standardised.deaths_by_band(c, b)), spark, tmp_path)
    assert found and not any("last_day" in line for line in found)


def test_mortality_ratio_works_out_no_ages_to_keep_register_lines(spark, tmp_path):
    found = _register_filters(lambda c, b: standardised.mortality_ratio(standardised.deaths_by_band(c, b)), spark, tmp_path)
    assert found and not any("last_day" in line for line in found)


def test_deaths_without_an_age_or_outside_the_bands_count_nowhere(spark):
    bands = spark.createDataFrame([(2000, "01", 0, 4, 100), (2000, "01", 90, None, 10), (2000, "02", 0, 4, 300)], BANDS)
    counts = spark.createDataFrame([("01", 2000, 3, 2), ("01", 2000, None, 5), ("01", 2000, 50, 7), ("01", 2000, 99, 1), ("01", None, 3, 9)], COUNTS)
    found = {r.department: (r.deaths, r.expected) for r in standardised.mortality_ratio(standardised.deaths_by_band(counts, bands)).collect()}
    assert found == {"01": (3, pytest.approx(1.5)), "02": (0, pytest.approx(1.5))}


def test_closed_life_table_works_out_no_ages_to_keep_register_lines(spark, tmp_path):
    found = _register_filters(closed_table.closed_life_table, spark, tmp_path)
    assert found and not any("last_day" in line for line in found)
