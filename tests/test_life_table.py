"""Life table on hand-made survival rows and bands."""

import pytest

from obitus.operators import life_table

SURVIVAL = "department string, year int, age int, deaths bigint, population bigint, p double"


def _expectancy(spark, ages_ps):
    rows = [("01", 2020, a, 0, 0, p) for a, p in ages_ps]
    out = life_table.life_expectancy_from_survival(spark.createDataFrame(rows, SURVIVAL)).collect()
    return [r.life_expectancy for r in out]


@pytest.mark.parametrize("ages_ps,expected", [
    ([(1, 0.9), (2, 0.8), (3, 0.5)], [1.98]),
    ([(1, 0.9), (4, 0.5)], [3.15]),
    ([(3, 0.5)], [2.5]),
    ([(1, 0.9), (2, 0.0), (3, 0.5)], [0.9]),
    ([(1, 0.5), (2, -1.0)], [0.0]),
    ([(0, 0.2), (1, 0.9), (2, 0.5)], [1.35]),
    ([(0, 0.2)], []),
    ([(-1, 0.5), (2, 0.5)], [1.5]),
])
def test_life_expectancy_cases(spark, ages_ps, expected):
    assert _expectancy(spark, ages_ps) == pytest.approx(expected)


def test_curve_fills_gaps_with_one(spark):
    rows = [("01", 2020, 2, 1, 10, 0.9), ("01", 2020, 4, 1, 10, 0.5), ("01", 2020, 0, 1, 10, 0.1)]
    curve = life_table.survival_curve(spark.createDataFrame(rows, SURVIVAL)).first()
    assert curve.max_age == 4 and curve.curve == [1.0, 0.9, 1.0, 0.5]


def test_population_by_age(spark):
    bands = spark.createDataFrame(
        [(2020, "01", 0, 4, 1003), (2020, "01", 95, None, 40), (2020, "02", 5, 9, 3), (2020, "02", 5, 4, 10),
         (2020, "03", 0, 1, None)],
        "year int, department string, age_from int, age_to int, population bigint",
    )
    rows = sorted(tuple(r) for r in life_table.population_by_age(bands).collect())
    assert rows[:5] == [(2020, "01", a, 200) for a in range(5)]
    assert (2020, "01", 95, 40) in rows
    assert [r for r in rows if r[1] == "02"] == [(2020, "02", a, 0) for a in range(5, 10)]
    assert [r for r in rows if r[1] == "03"] == [(2020, "03", 0, None), (2020, "03", 1, None)]


def test_survival_match_and_probability(spark):
    counts = spark.createDataFrame(
        [("01", 2020, 1, 5), ("01", 2020, 2, 30), ("01", None, 1, 1), ("01", 2020, None, 2), ("2A", 2020, 1, 3),
         ("01", 2020, 3, 1)],
        "department string, year int, age int, deaths bigint",
    )
    ages = spark.createDataFrame(
        [(2020, "01", 1, 100), (2020, "01", 2, 20), (2020, "01", 3, 0)],
        "year int, department string, age int, population bigint",
    )
    rows = sorted(tuple(r) for r in life_table.survival_table(counts, ages).collect())
    assert rows == [("01", 2020, 1, 5, 100, 0.95), ("01", 2020, 2, 30, 20, -0.5), ("01", 2020, 3, 1, 0, 0.0)]


def test_national_pools_departments(spark):
    rows = [("01", 2020, 1, 10, 100, 0.9), ("02", 2020, 1, 30, 100, 0.7), ("02", 2020, 2, 50, 100, 0.5),
            ("03", 2020, 0, 1, 1, 0.0)]
    out = life_table.national_life_expectancy(spark.createDataFrame(rows, SURVIVAL)).first()
    assert out.departments == 2
    assert out.life_expectancy == pytest.approx(0.8 + 0.8 * 0.5)
