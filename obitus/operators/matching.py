"""Matching a fact aggregate with a dimension table on equal keys."""

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def match_on_keys(facts: DataFrame, dimension: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join ``facts`` to ``dimension`` on equal ``keys``; NULL keys never match.

    Dimension rows with a NULL key are dropped first, so a null-safe
    equality selects exactly the rows of a plain equi-join.  Unlike plain
    equality, it does not let the optimizer copy the dimension's filters onto
    the fact side, where they would be pushed below the fact aggregate and
    evaluated again on every raw input row.  The output has the fact columns,
    then the dimension's other columns.
    """
    keys = list(keys)
    renamed = dimension.select(
        *[F.col(k).alias(f"_dim_{k}") for k in keys], *[c for c in dimension.columns if c not in keys]
    )
    present = reduce(lambda a, b: a & b, [F.col(f"_dim_{k}").isNotNull() for k in keys])
    renamed = renamed.filter(present)
    condition = reduce(lambda a, b: a & b, [facts[k].eqNullSafe(renamed[f"_dim_{k}"]) for k in keys])
    joined = facts.join(renamed, condition, how)
    return joined.drop(*[f"_dim_{k}" for k in keys])
