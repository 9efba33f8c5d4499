"""Deaths by age band against those expected from national death rates."""

from pyspark.sql import DataFrame, Window, functions as F

BAND = ["year", "age_from", "age_to"]


def deaths_by_band(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """People and deaths per department, year and age band.

    ``counts`` holds deaths per department, year and age, ``bands`` the population
    bands; rows with the same code are summed and bands without people left out.
    An open band takes all higher ages.  Both sides are aggregates bounded by
    departments x years x ages, joined on department and year.  The age condition
    is never NULL: otherwise the optimizer would require an age of every death,
    and work it out a second time, far more slowly, on each register line.
    """
    people = bands.groupBy("department", *BAND).agg(F.sum("population").alias("population")).filter("population > 0")
    deaths = counts.select("department", "year", F.col("age").alias("at"), F.col("deaths").alias("died"))
    in_band = (F.col("at") >= F.col("age_from")) & (F.col("age_to").isNull() | (F.col("at") <= F.col("age_to")))
    inside = (
        people["department"].eqNullSafe(deaths["department"]) & people["year"].eqNullSafe(deaths["year"])
        & F.coalesce(in_band, F.lit(False))
    )
    return (
        people.join(deaths, inside, "left")
        .groupBy(people["department"], *[people[c] for c in BAND], "population")
        .agg(F.coalesce(F.sum("died"), F.lit(0)).alias("deaths"))
    )


def mortality_ratio(banded: DataFrame) -> DataFrame:
    """Deaths, expected deaths and their ratio per department and year.

    ``banded`` is the result of ``deaths_by_band``.  A department's expected
    deaths are its people in each band times the band's rate over all
    departments, so age structure doesn't count.  Without expected deaths the
    ratio is NULL.
    """
    country = Window.partitionBy(*BAND)
    rate = F.sum("deaths").over(country) / F.sum("population").over(country)
    return (
        banded.withColumn("expected", rate * F.col("population"))
        .groupBy("department", "year")
        .agg(F.sum("deaths").alias("deaths"), F.sum("expected").alias("expected"))
        .withColumn("ratio", F.try_divide("deaths", "expected"))
    )
