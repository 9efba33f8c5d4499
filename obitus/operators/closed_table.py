"""A life table to the highest ages, from a fitted mortality curve."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from obitus.operators.life_table import population_by_age
from obitus.operators.matching import match_on_keys

# Ages below the open band that the curve is fitted to.
FITTED_AGES = 30
HIGHEST_AGE = 120


def fit_death_rates(ages, deaths, people):
    """``u, v`` of the death rate ``exp(u + v * age)`` under which the deaths are
    most likely (Poisson counts), or None if they don't settle it.

    The fitted deaths have the number and the mean age of the real ones.  Their
    mean age grows with ``v``, so halving an interval finds it.
    """
    ages, deaths, people = (np.asarray(x, float)[np.asarray(people) > 0] for x in (ages, deaths, people))
    if not deaths.sum() > 0:
        return None
    middle = (ages * deaths).sum() / deaths.sum()
    if not ages.min() < middle < ages.max():
        return None
    low, high = -100.0, 100.0
    while low < (v := (low + high) / 2) < high:
        power = v * (ages - middle)
        weights = people * np.exp(power - power.max())
        low, high = (v, high) if (weights * (ages - middle)).sum() < 0 else (low, v)
    power = v * (ages - middle)
    scale = np.log(deaths.sum()) - power.max() - np.log((people * np.exp(power - power.max())).sum())
    return scale - v * middle, v


def _year_table(rows: pd.DataFrame) -> pd.DataFrame:
    """The life table of one year from deaths and people by age."""
    first_open = int(rows["first_open"].iloc[0])
    by_age = rows.set_index("age")[["deaths", "population"]].reindex(range(max(first_open, HIGHEST_AGE) + 1), fill_value=0)
    deaths, people = by_age["deaths"].to_numpy(float), by_age["population"].to_numpy(float)
    used = np.arange(max(first_open - FITTED_AGES, 0), first_open)
    fit = fit_death_rates(used, deaths[used], people[used])
    ages = np.arange(1, HIGHEST_AGE + 1)
    if fit is None:
        ages = ages[:0]
    u, v = fit or (0, 0)
    observed = np.divide(people - deaths, people, out=np.zeros(len(people)), where=people > 0)[ages]
    p = np.where(ages >= first_open, np.exp(-np.exp(u + v * ages)), observed)
    left, expectancy = 0.0, np.zeros(len(ages))
    for k in range(len(ages) - 1, -1, -1):
        expectancy[k] = left = p[k] * (1 + left)
    return pd.DataFrame({"year": rows["year"].iloc[0], "age": ages, "fitted": ages >= first_open, "p": p, "life_expectancy": expectancy})


def closed_life_table(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Survival and remaining life expectancy of the whole country per year and
    age from 1 to 120: ``year, age, fitted, p, life_expectancy``.

    Below the open band, survival comes from deaths and people summed over the
    departments that have people of that age.  From there on it follows a death
    rate that grows exponentially with age, fitted to the 30 ages before.  Years
    whose deaths don't settle the curve have no rows.

    ``counts`` holds deaths per department, year and age.  What is left per year
    is one row per age, small enough for one call.
    """
    people = population_by_age(bands).groupBy("department", "year", "age").agg(F.sum("population").alias("population"))
    people = people.filter("population > 0")
    deaths = match_on_keys(counts, people, ["department", "year", "age"]).select("year", "age", "deaths", F.lit(0).alias("population"))
    # Added up, not joined: a join on the age would have the optimizer work it
    # out a second time on each register line.
    ages = people.select("year", "age", F.lit(0).alias("deaths"), "population").unionByName(deaths).groupBy("year", "age").agg(
        F.sum("deaths").alias("deaths"), F.sum("population").alias("population")
    )
    first_open = bands.groupBy("year").agg((F.max("age_to") + 1).alias("first_open")).filter("first_open IS NOT NULL")
    return (
        match_on_keys(ages, first_open, ["year"]).groupBy("year")
        .applyInPandas(_year_table, "year int, age int, fitted boolean, p double, life_expectancy double")
    )
