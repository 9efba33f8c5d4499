"""Death rates of coming years from their past course."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

# The register's last full year, and the years to forecast.
LAST_YEAR, YEARS_AHEAD = 2024, 10


def forecast_death_rates(banded: DataFrame, last_year: int = LAST_YEAR, years: int = YEARS_AHEAD) -> DataFrame:
    """Deaths per person and year by age band for the ``years`` after ``last_year``.

    ``banded`` is the result of ``standardised.deaths_by_band``.  The logarithms
    of the country's rates are split into a mean per band and one common course
    over the years that each band follows to its own degree (the best such
    product by squared error).  The course goes on by its mean yearly change.
    Only years with the same bands as ``last_year`` count.  The table worked on
    has one row per year and band.
    """
    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rates = np.log((rows["deaths"] + 0.5) / rows["population"])
        # The open band has no last age; -1 stands for it in the column names.
        bands = pd.MultiIndex.from_arrays([rows["age_from"], rows["age_to"].fillna(-1).astype(int)])
        table = pd.DataFrame({"year": rows["year"].to_numpy(), "band": bands.to_flat_index(), "rate": rates.to_numpy()})
        table = table.pivot(index="year", columns="band", values="rate").sort_index()
        if last_year not in table.index:
            return pd.DataFrame(columns=["year", "age_from", "age_to", "rate"])
        same = table.notna().eq(table.loc[last_year].notna(), axis=1).all(axis=1)
        table = table.loc[same].dropna(axis=1)
        mean = table.mean()
        u, s, v = np.linalg.svd((table - mean).to_numpy(), full_matrices=False)
        course, first = u[:, 0] * s[0], int(table.index[0])
        step = (course[-1] - course[0]) / (last_year - first) if last_year > first else 0.0
        ahead = np.arange(1, years + 1)
        new = np.exp(mean.to_numpy() + np.outer(course[-1] + step * ahead, v[0]))
        return pd.DataFrame(
            [(last_year + int(k), a, None if b < 0 else b, rate) for k, row in zip(ahead, new) for (a, b), rate in zip(table.columns, row)],
            columns=["year", "age_from", "age_to", "rate"],
        ).astype({"age_to": "Int32"})

    country = banded.filter(F.col("year") <= last_year).groupBy("year", "age_from", "age_to").agg(
        F.sum("deaths").alias("deaths"), F.sum("population").alias("population")
    )
    return country.groupBy().applyInPandas(forecast, "year int, age_from int, age_to int, rate double")
