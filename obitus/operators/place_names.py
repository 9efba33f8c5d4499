"""Readable names for places of death."""

from pyspark.sql import DataFrame, functions as F


def name_death_places(records: DataFrame) -> DataFrame:
    """Each place of death with the name most often recorded for its code as a
    place of birth: ``place_code, name, named_by, deaths``.

    A record names its place of birth by the country if there is one, otherwise
    by the commune.  Of equally frequent names the first in code-point order
    counts; a code without names has a NULL one and ``named_by`` 0.  Deaths and
    names are counted in one pass, which merges frequent pairs before the shuffle.
    """
    name = F.when(F.col("birth_country") != "", F.col("birth_country")).otherwise(F.nullif("birth_commune", F.lit("")))
    died = F.struct(F.col("death_place_code").alias("place_code"), F.lit(None).cast("string").alias("name"), F.lit(1).alias("died"))
    born = F.struct(F.col("birth_place_code").alias("place_code"), name.alias("name"), F.lit(0).alias("died"))
    counts = (
        records.select(F.inline(F.array(died, born)))
        .filter("place_code <> '' AND (died = 1 OR name IS NOT NULL)")
        .groupBy("place_code", "name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("order"), "name")))
    return (
        counts.groupBy("place_code")
        .agg(best.alias("best"), F.sum(F.when(F.col("name").isNull(), F.col("n"))).alias("deaths"))
        .filter("deaths IS NOT NULL")
        .select("place_code", "best.name", F.coalesce(-F.col("best.order"), F.lit(0)).alias("named_by"), "deaths")
    )
