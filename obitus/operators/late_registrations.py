"""Deaths that later register files will still add."""

from pyspark.sql import DataFrame, Window, functions as F

from obitus.functions import UNKNOWN_DATE_PREFIX
from obitus.operators.audit import file_year
from obitus.sources.register import parse_deaths


def first_registrations(lines: DataFrame, unknown_prefix: str = UNKNOWN_DATE_PREFIX) -> DataFrame:
    """Different lines per year of death and year of the first file that holds
    them: ``death_year, file_year, deaths``."""
    rows = parse_deaths(lines, unknown_prefix, keep=["file_name", "value"]).select(
        "value", F.year("death_date").alias("death_year"), file_year("file_name").alias("file_year")
    )
    known = rows.filter("file_year IS NOT NULL AND death_year IS NOT NULL")
    first = known.groupBy("value", "death_year").agg(F.min("file_year").alias("file_year"))
    return first.groupBy("death_year", "file_year").agg(F.count(F.lit(1)).alias("deaths"))


def unregistered_deaths(registrations: DataFrame) -> DataFrame:
    """Estimate per year of death how many deaths are still to be registered.

    A year's deaths within a lag of j years grow to those within j + 1 by the
    factor that earlier years of death show together; a year's estimate applies
    the factors of all lags it has yet to see.  ``registrations`` is the result
    of ``first_registrations``; rows whose file is older than the death are left
    out, but count for the last year of the register.  All steps work on a table
    bounded by years x years.
    """
    last = registrations.agg(F.max("file_year")).scalar()
    seen = registrations.withColumn("last", last).filter("file_year >= death_year")
    by_lag = F.map_from_entries(F.collect_list(F.struct((F.col("file_year") - F.col("death_year")).alias("lag"), "deaths")))
    lags = seen.groupBy("death_year", "last").agg(by_lag.alias("by_lag")).select(
        "death_year", (F.col("last") - F.col("death_year")).alias("latest"), "by_lag",
        F.explode(F.sequence(F.lit(0), F.col("last") - F.col("death_year"))).alias("lag"),
    )
    upto = Window.partitionBy("death_year").orderBy("lag")
    within = lags.select(
        "death_year", "latest", "lag", F.sum(F.coalesce(F.try_element_at("by_lag", F.col("lag")), F.lit(0))).over(upto).alias("within")
    ).withColumn("next", F.lead("within").over(upto))
    growth = within.filter("next IS NOT NULL").groupBy("lag").agg(
        F.coalesce(F.try_divide(F.sum("next"), F.sum("within")), F.lit(1.0)).alias("factor")
    )
    factors = growth.agg(F.array_sort(F.collect_list(F.struct("lag", "factor")))).scalar()
    ahead = F.filter("factors", lambda x: x["lag"] >= F.col("latest"))
    grown = F.aggregate(ahead, F.col("within").cast("double"), lambda total, x: total * x["factor"])
    return (
        within.filter("next IS NULL").withColumn("factors", factors)
        .select("death_year", F.col("within").alias("registered"), grown.alias("estimate"))
        .withColumn("unregistered", F.col("estimate") - F.col("registered"))
    )
