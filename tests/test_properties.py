"""Properties of the reports: totals, bounds, and independence from row
order and partitioning."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from obitus.operators import life_table, population, reports
from obitus.plans import tables
from obitus.sources.register import located, parse_deaths, register_lines

SURVIVAL = "department string, year int, age int, deaths bigint, population bigint, p double"


def test_counts_sum_to_located_records(spark, sf001):
    records = tables.death_records(spark, sf001)
    total = life_table.death_counts(records).agg(F.sum("deaths")).first()[0]
    assert total == located(records).count()
    by_year = reports.deaths_by_department_year(records).agg(F.sum("deaths")).first()[0]
    assert by_year == total


def test_band_loss_is_below_width(spark, sf001):
    bands = tables.bands(spark, sf001).filter(F.col("age_to").isNotNull() & (F.col("age_from") <= F.col("age_to")))
    loss = population.band_truncation_loss(bands.filter(F.col("population") >= 0))
    widest = bands.groupBy("year", "department").agg(F.sum(F.col("age_to") - F.col("age_from")).alias("slack"))
    bad = loss.join(widest, ["year", "department"]).filter(F.col("lost") > F.col("slack"))
    assert bad.count() == 0


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.floats(0, 1), min_size=1, max_size=12))
def test_expectancy_bounds(spark, ages_ps):
    rows = [("01", 2020, a, 0, 0, p) for a, p in ages_ps.items()]
    e = life_table.life_expectancy_from_survival(spark.createDataFrame(rows, SURVIVAL)).first().life_expectancy
    assert -1e-9 <= e <= max(ages_ps) + 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = register_lines(tables.death_lines(spark, sf001))
    bands = tables.bands(spark, sf001)
    base = sorted(map(tuple, life_table.life_expectancy(parse_deaths(lines), bands).collect()))
    shuffled = lines.repartition(7, F.rand(seed=11))
    again = sorted(map(tuple, life_table.life_expectancy(parse_deaths(shuffled), bands.repartition(3)).collect()))
    assert len(base) == len(again)
    for a, b in zip(base, again):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2], rel=1e-12)
    means = lambda df: sorted(map(tuple, reports.mean_age_by_department(parse_deaths(df), min_count=0).collect()))
    assert means(lines) == means(shuffled)
