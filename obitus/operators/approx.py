"""Approximate statistics for large registers.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) and
distinct counts HyperLogLog++ (``approx_count_distinct``).  Both merge
partial sketches, so memory per group stays bounded however skewed the
groups are, and a group holding a third of the records costs one sketch per
task.
"""

from pyspark.sql import DataFrame, functions as F

from obitus.functions import age_fractional, department_of
from obitus.sources.register import located
from obitus.operators.reports import place_counts

# Sketch accuracy: rank error at most 1 / QUANTILE_ACCURACY of the group size.
# Ages at death are dense around the quartiles, so a rank error of 1e-4 moves
# the value by a few thousandths of a year, far inside a 1% tolerance; groups
# smaller than the accuracy are answered exactly.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Places holding at least this share of located records are reported.
FREQUENT_SHARE = 0.01


def _with_age(records: DataFrame) -> DataFrame:
    """Records with their fractional ``age``, NULL unless both dates are
    known.  Aggregates skip the NULLs, so no filter on the parsed dates is
    needed (one would be pushed below the parse and evaluated twice)."""
    return records.withColumn("age", age_fractional("birth_date", "death_date"))


def age_quantiles_by_year(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of the fractional age at death per year of
    death, over records with both dates; ``records`` is exact."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (
        _with_age(records)
        .groupBy(F.year("death_date").alias("year"))
        .agg(q.alias("q"), F.count("age").alias("records"))
        .filter(F.col("records") > 0)
        .select(
            "year",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
            "records",
        )
    )


def median_age_by_department(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate lower median of the fractional age at death per
    department, over located records with both dates."""
    return (
        _with_age(located(records))
        .groupBy(department_of("death_place_code").alias("department"))
        .agg(
            F.percentile_approx("age", 0.5, accuracy).alias("median_age"),
            F.count("age").alias("individuals"),
        )
        .filter(F.col("individuals") > 0)
    )


def distinct_places_by_department(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct place codes and exact located records per
    department."""
    return (
        located(records)
        .groupBy(department_of("death_place_code").alias("department"))
        .agg(
            F.approx_count_distinct("death_place_code", rsd).alias("places"),
            F.count(F.lit(1)).alias("deaths"),
        )
    )


def frequent_death_places(records: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Places holding at least ``share`` of all located records.

    Place codes are a bounded key space (communes and countries), so their
    counts are a small partial aggregate; the counts reported are exact,
    which is within any heavy-hitter error bound.
    """
    counts = place_counts(records)
    total = counts.agg(F.sum("deaths")).scalar()
    return counts.filter(F.col("deaths") >= F.lit(share) * total).select("place_code", "deaths")
