"""Unpivot numeric columns to long format so that a single aggregation covers all of them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles named ``cells``."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})").alias(
        "cells"
    )


def melt(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows with the ``keep`` columns, ``column_index`` and ``value`` as a double.

    Grouping by an index rather than a name keeps the aggregation keys fixed-width and the generated
    code small, regardless of the number of columns.
    """
    return df.select(
        *keep, F.posexplode(as_array(columns)).alias("column_index", "value")
    )


def column_name(columns: Sequence[str]) -> Column:
    """Map a melted row's ``column_index`` back to its column name."""
    return F.expr(f"array({', '.join(map(repr, columns))})[column_index]")
