"""Spells of weeks with far more deaths than season and trend explain."""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from obitus.functions import department_of
from obitus.sources.register import located

# Days covered by the register.
FIRST_DAY, LAST_DAY = datetime.date(1970, 1, 1), datetime.date(2025, 9, 30)
# A week is high when it exceeds the expected deaths by so many standard errors.
HIGH = 2.0
WEEKS_PER_YEAR = 365.25 / 7


def expected_deaths(deaths: np.ndarray) -> np.ndarray:
    """Weekly deaths by least squares from a linear trend and a yearly wave."""
    t = np.arange(len(deaths))
    angle = 2 * np.pi * t / WEEKS_PER_YEAR
    terms = np.stack([np.ones(len(t)), t / len(t), np.sin(angle), np.cos(angle)], axis=1)
    return terms @ np.linalg.lstsq(terms, deaths, rcond=None)[0]


def mortality_waves(records: DataFrame, first_day: datetime.date = FIRST_DAY, last_day: datetime.date = LAST_DAY,
                    high: float = HIGH) -> DataFrame:
    """Unbroken runs of two or more weeks, Monday to Sunday, in which a
    department's deaths exceed the expected ones by more than ``high`` times their
    usual difference: ``department, first_day, last_day, deaths, expected,
    excess``.

    Only weeks wholly between ``first_day`` and ``last_day`` count, those without
    deaths as 0.  Records are counted per department and week first; a
    department's weeks then fit one call.
    """
    monday = first_day + datetime.timedelta(days=-first_day.weekday() % 7)
    weeks = ((last_day - monday).days + 1) // 7

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        deaths = np.zeros(weeks, np.int64)
        deaths[rows["week"]] = rows["deaths"]
        expected = expected_deaths(deaths)
        over = deaths - expected > high * np.sqrt(np.mean((deaths - expected) ** 2))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], over, [False]])))
        runs = [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a > 1]
        found = pd.DataFrame(
            [(monday + datetime.timedelta(7 * a), monday + datetime.timedelta(7 * b - 1), deaths[a:b].sum(), expected[a:b].sum()) for a, b in runs],
            columns=["first_day", "last_day", "deaths", "expected"],
        )
        found.insert(0, "department", rows["department"].iloc[0])
        return found.assign(excess=found["deaths"] - found["expected"])

    week = F.floor(F.datediff("death_date", F.lit(monday)) / 7).cast("int")
    counts = located(records).groupBy(department_of("death_place_code").alias("department"), week.alias("week")).agg(
        F.count(F.lit(1)).alias("deaths")
    )
    return counts.filter(F.col("week").between(0, weeks - 1)).groupBy("department").applyInPandas(
        find, "department string, first_day date, last_day date, deaths long, expected double, excess double"
    )
