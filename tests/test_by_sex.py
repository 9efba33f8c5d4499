"""The sex-specific life table against the plain one run on each sex alone."""

import pytest
from pyspark.sql import functions as F

from obitus.operators import life_table
from obitus.plans import tables
from obitus.sources import workbook


def test_by_sex_equals_plain_table_per_sex(spark, sf001):
    records = tables.death_records(spark, sf001)
    bands = workbook.population_bands_by_sex(tables.population_cells(spark, sf001))
    by_sex = {(r.department, r.year, r.sex): r.life_expectancy
              for r in life_table.life_expectancy_by_sex(records, bands).collect()}
    assert by_sex
    for sex in (1, 2):
        plain = life_table.life_expectancy(records.filter(F.col("sex") == sex), bands.filter(F.col("sex") == sex).drop("sex"))
        rows = plain.collect()
        assert len(rows) == sum(1 for k in by_sex if k[2] == sex)
        for r in rows:
            assert by_sex[(r.department, r.year, sex)] == pytest.approx(r.life_expectancy, rel=1e-12)
