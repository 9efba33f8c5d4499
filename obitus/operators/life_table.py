"""Life table: death counts, single-age population, survival and life
expectancy per department and year.

For one department and year, with ``p(a)`` the probability of surviving age
``a`` and ``M`` the highest age that has both deaths and population::

    p(a) = (population(a) - deaths(a)) / population(a), 0 when population is 0
    p(a) = 1 for ages 1..M without a row
    E    = sum over k = 1..M of p(1) * ... * p(k)

This is a truncated whole-year expectation without age 0.  ``p`` is never
clamped and never folded through logarithms, so a zero ends the growth of the
sum and a negative value can make it shrink.

The fact table is aggregated to (department, year, age) before anything is
joined, so every later step works on a table bounded by the key space
(departments x years x ages), not by the number of records.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from obitus.functions import age_nearest_year, department_of
from obitus.operators.matching import match_on_keys
from obitus.sources.register import located

COUNT_KEYS = ["department", "year", "age"]


def record_keys(records: DataFrame, extra=(), department=department_of) -> DataFrame:
    """Located records with ``department``, ``year`` and nearest-year
    ``age``, the grouping keys of the life table, plus ``extra`` columns.
    ``department`` reads a place code's department."""
    return located(records).select(
        department("death_place_code").alias("department"),
        F.year("death_date").alias("year"),
        age_nearest_year("birth_date", "death_date").alias("age"),
        *extra,
    )


def death_counts(records: DataFrame, extra=(), department=department_of) -> DataFrame:
    """Located deaths per department, year of death and age in whole years
    (and per ``extra`` record columns, such as ``sex``).

    NULL years and ages form groups of their own and negative ages are kept;
    the counts sum to the number of located records.  Partial aggregation
    before the shuffle absorbs skewed places.
    """
    extra = list(extra)
    return record_keys(records, extra, department).groupBy(*COUNT_KEYS, *extra).agg(F.count(F.lit(1)).alias("deaths"))


def population_by_age(bands: DataFrame, extra=()) -> DataFrame:
    """Spread each band evenly over its single ages.

    A closed band a..b gives one row per age with the population divided by
    its width, truncated toward zero.  An open band gives one row at its first
    age holding the whole population.  A reversed band gives no row; a NULL
    population stays NULL.
    """
    extra = list(extra)
    open_band = F.col("age_to").isNull()
    last_age = F.coalesce(F.col("age_to"), F.col("age_from"))
    width = (last_age - F.col("age_from") + 1).cast("long")
    return (
        bands.filter(open_band | (F.col("age_from") <= F.col("age_to")))
        .select(
            "year",
            "department",
            *extra,
            F.explode(F.sequence(F.col("age_from"), last_age)).alias("age"),
            F.col("population").cast("long").alias("population"),
            width.alias("width"),
        )
        .select(
            "year",
            "department",
            *extra,
            F.col("age").cast("int").alias("age"),
            F.expr("population div width").alias("population"),
        )
    )


def survival_probability(deaths: Column, population: Column) -> Column:
    """``(population - deaths) / population``, 0 when the population is 0 or NULL."""
    return F.coalesce(F.try_divide(population - deaths, population), F.lit(0.0))


def survival_table(counts: DataFrame, single_ages: DataFrame, extra=()) -> DataFrame:
    """Inner match of death counts and single-age population on department,
    year and age, with the survival probability ``p`` of each age.

    NULL keys never match, so unknown ages, departments without population
    rows and ages beyond the table fall out.  Both sides are aggregates
    bounded by the key space; adaptive execution picks the join strategy from
    their measured sizes.

    The match (``match_on_keys``) keeps the workbook's filters from being
    copied onto the register scan.
    """
    extra = list(extra)
    pop = single_ages.select("department", "year", "age", *extra, "population")
    return match_on_keys(counts, pop, COUNT_KEYS + extra).select(
        *COUNT_KEYS,
        *extra,
        "deaths",
        "population",
        survival_probability(F.col("deaths"), F.col("population")).alias("p"),
    )


def adult_max_age() -> Column:
    """Aggregate: the highest age of 1 or more in a group, NULL if none."""
    return F.max(F.when(F.col("age") >= 1, F.col("age")))


def age_entries() -> Column:
    """Aggregate collecting the ``(age, p)`` entries of ages 1 or more.

    The age condition sits inside the aggregate rather than in a filter, so
    the optimizer cannot push it below the death count onto raw lines.
    """
    return F.collect_list(F.when(F.col("age") >= 1, F.struct("age", "p")))


def dense_curve(entries: Column, max_age: Column) -> Column:
    """The dense survival curve from collected ``(age, p)`` entries: element
    k (from 1) is p at age k, or 1.0 where the age has no row.

    Several rows for one age are an input error and raise.
    """
    by_age = F.map_from_entries(entries)
    return F.transform(F.sequence(F.lit(1), max_age), lambda k: F.coalesce(F.element_at(by_age, k), F.lit(1.0)))


def curve_sum(curve: Column) -> Column:
    """Sum of the running products of a curve, folded in age order."""
    start = F.struct(F.lit(1.0).alias("s"), F.lit(0.0).alias("e"))

    def step(acc, p):
        s = acc["s"] * p
        return F.struct(s.alias("s"), (acc["e"] + s).alias("e"))

    return F.aggregate(curve, start, step, lambda acc: acc["e"])


def survival_curve(survival: DataFrame, by=("department", "year")) -> DataFrame:
    """Per group, ``max_age`` and the dense ``curve`` of p for ages 1..M.

    Age 0 and negative ages are left out.  A group holds at most one entry
    per age, so the collected lists are bounded by the age range.
    """
    by = list(by)
    return (
        survival.groupBy(*by)
        .agg(adult_max_age().alias("max_age"), age_entries().alias("entries"))
        .filter(F.col("max_age").isNotNull())
        .select(*by, "max_age", dense_curve(F.col("entries"), F.col("max_age")).alias("curve"))
    )


def life_expectancy_from_survival(survival: DataFrame, by=("department", "year")) -> DataFrame:
    """``department, year, life_expectancy`` (or other ``by`` groups) from a
    survival table."""
    curves = survival_curve(survival, by)
    return curves.select(*by, curve_sum(F.col("curve")).alias("life_expectancy"))


def life_expectancy_by_sex(records: DataFrame, bands_by_sex: DataFrame) -> DataFrame:
    """Life expectancy per department, year and sex, matching deaths of each
    sex with the population of the same sex; records with another or no sex
    code find no population and fall out."""
    counts = death_counts(records, ["sex"])
    ages = population_by_age(bands_by_sex, ["sex"])
    survival = survival_table(counts, ages, ["sex"])
    return life_expectancy_from_survival(survival, ("department", "year", "sex"))


def life_expectancy(records: DataFrame, bands: DataFrame, department=department_of) -> DataFrame:
    """Life expectancy per department and year from death records and the
    population band table."""
    counts = death_counts(records, department=department)
    return life_expectancy_from_survival(survival_table(counts, population_by_age(bands)))


def national_life_expectancy(survival: DataFrame) -> DataFrame:
    """Life expectancy per year over all matched departments together.

    Deaths and population are summed per (year, age) across the departments
    matched at that age, then folded like a single department.
    ``departments`` counts the departments with a row in that year.
    """
    pooled = survival.groupBy("year", "age").agg(
        F.sum("deaths").alias("deaths"),
        F.sum("population").alias("population"),
        F.collect_set("department").alias("departments"),
    )
    adult_departments = F.when(F.col("age") >= 1, F.col("departments"))
    return (
        pooled.select(
            "year", "age", survival_probability(F.col("deaths"), F.col("population")).alias("p"), "departments"
        )
        .groupBy("year")
        .agg(
            adult_max_age().alias("max_age"),
            age_entries().alias("entries"),
            F.array_distinct(F.flatten(F.collect_list(adult_departments))).alias("departments"),
        )
        .filter(F.col("max_age").isNotNull())
        .select(
            "year",
            curve_sum(dense_curve(F.col("entries"), F.col("max_age"))).alias("life_expectancy"),
            F.size("departments").cast("long").alias("departments"),
        )
    )


def life_expectancy_change(expectancy: DataFrame) -> DataFrame:
    """Each department's change from its previous available year.

    Missing years are skipped, not filled: the previous row in year order is
    the largest earlier year.  The window is keyed by department, a few
    dozen rows each.
    """
    w = Window.partitionBy("department").orderBy("year")
    previous_year = F.lag("year").over(w)
    previous = F.lag("life_expectancy").over(w)
    return expectancy.select(
        "department",
        "year",
        "life_expectancy",
        previous_year.alias("previous_year"),
        previous.alias("previous"),
        (F.col("life_expectancy") - previous).alias("change"),
    )
