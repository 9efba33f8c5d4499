"""Small helpers for Column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value worked out once.

    An expression used inside a lambda function is otherwise evaluated again
    for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
