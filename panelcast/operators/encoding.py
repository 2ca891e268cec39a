"""One-hot encoding of the store type into named boolean columns."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learn_store_types(
    sales: DataFrame, stores: DataFrame, max_levels: int | None = None
) -> list[str]:
    """Return the distinct types of stores with sales, compared exactly and sorted by code point.

    Each type becomes a column, so the collected list is no larger than the resulting schema. Raises
    ``ValueError`` if ``max_levels`` is set and the number of types exceeds it.
    """
    stores_with_sales = stores.join(
        sales.select("store").distinct(), "store", "left_semi"
    )
    distinct_types = stores_with_sales.select("store_type").dropna().distinct()
    levels = (
        distinct_types.collect()
        if max_levels is None
        else distinct_types.take(max_levels + 1)
    )
    if max_levels is not None and len(levels) > max_levels:
        raise ValueError(
            f"store_type has more than {max_levels} values, too many for a column each."
        )
    return sorted(row.store_type for row in levels)


def store_type_column(level: str) -> str:
    """Return the one-hot column name for a store type, e.g. ``store_type_a`` for ``A``.

    Column names are case-insensitive, but ``A``, ``a`` and ``A `` are distinct types. To avoid collisions,
    a type containing anything other than uppercase letters and digits gets a hash of its exact value as a suffix.
    """
    normalized = re.sub("[^a-z0-9]", "", level.lower())
    if re.fullmatch("[A-Z0-9]+", level):
        return f"store_type_{normalized}"
    return f"store_type_{normalized}_{hashlib.sha256(level.encode()).hexdigest()[:8]}"


def store_type_flags(levels: Sequence[str]) -> dict[str, Column]:
    """Return one boolean column per level. All are false for a null or unknown store type."""
    return {
        store_type_column(level): F.col("store_type").eqNullSafe(level)
        for level in levels
    }


def decode_store_type(levels: Sequence[str]) -> Column:
    """Decode the :func:`store_type_flags` columns back to a store type, or null if no flag is set."""
    candidates = (F.when(F.col(store_type_column(level)), level) for level in levels)
    return F.coalesce(*candidates, F.lit(None).cast("string"))
