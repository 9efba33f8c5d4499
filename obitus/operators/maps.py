"""Map-ready tables: each department outline with a metric.

The outlines drive a left join, so departments without data stay on the
map with NULL; metric rows without an outline are dropped.
"""

from pyspark.sql import DataFrame, functions as F


def region_metric(outlines: DataFrame, metric: DataFrame, columns, year: int | None = None) -> DataFrame:
    """Left match of outlines (``code, name, geometry``) to ``metric`` on
    ``code = department``, keeping the metric ``columns``.

    When the metric has a year, ``year`` restricts it before the join, so a
    map shows one year instead of every year drawn over each other.
    """
    if year is not None:
        metric = metric.filter(F.col("year") == year)
    m = metric.select(F.col("department").alias("code"), *columns)
    return outlines.select("code", "name", "geometry").join(m, "code", "left").select(
        "code", "name", "geometry", *columns
    )
