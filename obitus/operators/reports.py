"""Reports over death records: mean ages, counts, rankings, shares.

All grouped reports aggregate with partial (map-side) aggregation, so a
place holding a large share of the records costs one buffer per task, not
one hot task.
"""

from pyspark.sql import DataFrame, Window, functions as F

from obitus.functions import age_fractional, age_nearest_year, days_lived, department_of, is_located
from obitus.functions.ages import DAYS_PER_YEAR
from obitus.sources.register import located

# Groups with at most this many records are left out of mean-age reports.
MIN_RECORDS = 10_000
# Length of a ranking side.
RANK_SIZE = 10
# Number of places in the top places report.
TOP_PLACES = 20


def _with_department(records: DataFrame) -> DataFrame:
    return records.withColumn("department", department_of("death_place_code"))


def mean_age(records: DataFrame, by, min_count: int = MIN_RECORDS) -> DataFrame:
    """Mean age at death (days lived / 365) and record count per group of
    located records, kept when the count is strictly above ``min_count``.

    ``by`` lists grouping columns; ``department`` is derived from the place
    code when asked for.  ``individuals`` counts every record, unknown dates
    included, while the mean uses the records with both dates.  Days are
    summed as integers before dividing, so the mean does not depend on the
    order rows arrive in.
    """
    by = [by] if isinstance(by, str) else list(by)
    rows = _with_department(located(records)).withColumn("days", days_lived("birth_date", "death_date"))
    return (
        rows.groupBy(*by)
        .agg(
            F.try_divide(F.sum("days"), F.count("days") * DAYS_PER_YEAR).alias("mean_age"),
            F.count(F.lit(1)).alias("individuals"),
        )
        .filter(F.col("individuals") > min_count)
    )


def mean_age_by_commune(records: DataFrame, min_count: int = MIN_RECORDS) -> DataFrame:
    return mean_age(records, "death_place_code", min_count).select(
        F.col("death_place_code").alias("place_code"), "mean_age", "individuals"
    )


def mean_age_by_department(records: DataFrame, min_count: int = MIN_RECORDS) -> DataFrame:
    return mean_age(records, "department", min_count).select("department", "mean_age", "individuals")


def mean_age_by_department_year(records: DataFrame, min_count: int = MIN_RECORDS) -> DataFrame:
    rows = records.withColumn("year", F.year("death_date"))
    return mean_age(rows, ["department", "year"], min_count).select("department", "year", "mean_age", "individuals")


def mean_age_by_sex_department(records: DataFrame, min_count: int = MIN_RECORDS) -> DataFrame:
    return mean_age(records, ["department", "sex"], min_count).select("department", "sex", "mean_age", "individuals")


def place_sums(records: DataFrame) -> DataFrame:
    """Day sums, dated and total counts per place of death."""
    rows = located(records).select("death_place_code", days_lived("birth_date", "death_date").alias("days"))
    return rows.groupBy("death_place_code").agg(
        F.sum("days").alias("days"), F.count("days").alias("dated"), F.count(F.lit(1)).alias("individuals")
    )


def means_from_sums(sums: DataFrame, key: str, min_count: int) -> DataFrame:
    """Mean ages from day sums, for groups above ``min_count`` records."""
    return sums.filter(F.col("individuals") > min_count).select(
        key, F.try_divide(F.col("days"), F.col("dated") * DAYS_PER_YEAR).alias("mean_age"), "individuals"
    )


def department_sums(sums: DataFrame) -> DataFrame:
    """Day sums per department, rolled up from those per place."""
    return sums.groupBy(department_of("death_place_code").alias("department")).agg(
        F.sum("days").alias("days"), F.sum("dated").alias("dated"), F.sum("individuals").alias("individuals")
    )


def quality_counts(records: DataFrame) -> DataFrame:
    """One row: all records, and records missing a birth or a death date."""
    missing = F.col("birth_date").isNull() | F.col("death_date").isNull()
    return records.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(missing).alias("missing_date"),
    )


def extremes(df: DataFrame, metric: str, keys, k: int = RANK_SIZE, columns=None) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows by ``metric``.

    Output ``side`` (``highest`` or ``lowest``) and ``rank`` 1..k, then
    ``columns``.  NULL ranks after every value on both sides and ties are
    broken by ``keys`` ascending.  Each side is a sort-and-limit, which Spark
    runs as a per-task top-k (no global sort); numbering works on k rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = list(columns) if columns else df.columns
    sides = []
    for side, order in (
        ("highest", F.col(metric).desc_nulls_last()),
        ("lowest", F.col(metric).asc_nulls_last()),
    ):
        ordering = [order, *[F.col(c).asc() for c in keys]]
        top = df.orderBy(*ordering).limit(k)
        sides.append(
            top.select(
                F.lit(side).alias("side"),
                F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
                *columns,
            )
        )
    return sides[0].unionByName(sides[1])


def located_total(records: DataFrame) -> DataFrame:
    return located(records).agg(F.count(F.lit(1)).alias("located"))


def place_counts(records: DataFrame) -> DataFrame:
    """Located records per exact place code."""
    return located(records).groupBy(F.col("death_place_code").alias("place_code")).agg(
        F.count(F.lit(1)).alias("deaths")
    )


def top_death_places(records: DataFrame, k: int = TOP_PLACES) -> DataFrame:
    """The ``k`` places with the most located records, their ``rank`` and
    ``share`` of all located records (ties by place code).

    The total is a scalar subquery summing the same place counts, so it
    reuses their shuffle instead of scanning the records again.
    """
    counts = place_counts(records)
    total = counts.agg(F.sum("deaths")).scalar()
    ordering = [F.col("deaths").desc(), F.col("place_code").asc()]
    top = counts.orderBy(*ordering).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "place_code",
        "deaths",
        (F.col("deaths") / total).alias("share"),
    )


def places_per_department(records: DataFrame) -> DataFrame:
    """Distinct place codes and located records per department."""
    return (
        _with_department(located(records))
        .groupBy("department")
        .agg(
            F.countDistinct("death_place_code").alias("places"),
            F.count(F.lit(1)).alias("deaths"),
        )
    )


def deaths_by_department_year(records: DataFrame) -> DataFrame:
    """Located records per department and year of death."""
    return (
        _with_department(located(records))
        .groupBy("department", F.year("death_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("deaths"))
    )


def monthly_death_counts(records: DataFrame) -> DataFrame:
    """Records with a death date per calendar month of death; a late
    registration still counts in the month the death happened."""
    # Counting the dates themselves leaves the undated group at 0, dropped
    # after the aggregate rather than by a filter on parsed dates.
    return (
        records.groupBy(F.year("death_date").alias("year"), F.month("death_date").alias("month"))
        .agg(F.count("death_date").alias("deaths"))
        .filter(F.col("deaths") > 0)
    )


def age_at_death_distribution(records: DataFrame) -> DataFrame:
    """Records per sex and nearest-year age, NULLs forming their own groups."""
    return records.groupBy(
        "sex", age_nearest_year("birth_date", "death_date").alias("age")
    ).agg(F.count(F.lit(1)).alias("deaths"))


def record_ages(records: DataFrame) -> DataFrame:
    """Each located record with its department, year of death and both
    ages at death."""
    return located(records).select(
        F.col("death_place_code").alias("place_code"),
        department_of("death_place_code").alias("department"),
        F.year("death_date").alias("year"),
        age_nearest_year("birth_date", "death_date").alias("age_nearest"),
        age_fractional("birth_date", "death_date").alias("age_fractional"),
    )


# Place codes of deaths abroad start with this department code.
ABROAD_PREFIX = "99"
# Years of the same month that make up the excess-deaths baseline.
BASELINE_YEARS = 5


def deaths_abroad_by_country(records: DataFrame) -> DataFrame:
    """Deaths recorded abroad (place codes starting ``99``) per country code
    (the place code) and year of death."""
    abroad = located(records).filter(F.col("death_place_code").startswith(ABROAD_PREFIX))
    return abroad.groupBy(
        F.col("death_place_code").alias("country_code"), F.year("death_date").alias("year")
    ).agg(F.count(F.lit(1)).alias("deaths"))


def excess_deaths_by_month(records: DataFrame, baseline_years: int = BASELINE_YEARS) -> DataFrame:
    """Located deaths per department and calendar month, against the mean of
    the same month over the ``baseline_years`` previous years.

    Each department has a row for every month between the register's first and
    last death, with 0 where nobody died.  The baseline is NULL until the
    register has run for ``baseline_years`` years before the month, so early
    months are not compared with a short history.  The months of a department
    are few enough to stand in one map.
    """
    dated = located(records).filter(F.col("death_date").isNotNull()).select(
        department_of("death_place_code").alias("department"), F.trunc("death_date", "month").alias("start")
    )
    counts = dated.groupBy("department", "start").agg(F.count(F.lit(1)).alias("deaths"))
    by_start = F.map_from_entries(F.collect_list(F.struct("start", "deaths"))).alias("by_start")
    span = counts.agg(F.struct(F.min("start").alias("first"), F.max("start").alias("last"))).scalar()
    monthly = (
        counts.groupBy("department").agg(by_start).withColumn("span", span)
        .select("*", F.explode(F.sequence("span.first", "span.last", F.expr("interval 1 month"))).alias("start"))
        .select(
            "department",
            F.year("start").alias("year"),
            F.month("start").alias("month"),
            F.coalesce(F.try_element_at("by_start", F.col("start")), F.lit(0)).alias("deaths"),
            F.year("span.first").alias("first_year"),
        )
    )
    previous = Window.partitionBy("department", "month").orderBy("year").rangeBetween(-baseline_years, -1)
    baseline = F.when(
        F.col("year") - baseline_years >= F.col("first_year"),
        F.coalesce(F.sum("deaths").over(previous), F.lit(0)) / F.lit(baseline_years),
    )
    return monthly.select("department", "year", "month", "deaths", baseline.alias("baseline")).withColumn(
        "excess", F.col("deaths") - F.col("baseline")
    )


def birth_to_death_departments(records: DataFrame) -> DataFrame:
    """Deaths per department of birth and of death, with the ``share`` of all
    deaths of people born there.  Both places must be known."""
    born = located(records).filter(is_located("birth_place_code"))
    pairs = born.groupBy(
        department_of("birth_place_code").alias("birth_department"), department_of("death_place_code").alias("death_department")
    ).agg(F.count(F.lit(1)).alias("deaths"))
    return pairs.withColumn("share", F.col("deaths") / F.sum("deaths").over(Window.partitionBy("birth_department")))
