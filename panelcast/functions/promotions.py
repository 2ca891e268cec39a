"""Summary features for the sparse markdown columns, where a null amount means no promotion."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.columns import MARKDOWNS

MARKDOWN_SUMMARY = ["markdown_total", "markdown_count", "markdown_active"]


def markdown_fields(markdown_cols: Sequence[str] = MARKDOWNS) -> dict[str, Column]:
    """Return the zero-filled markdowns, their total, the count of positive amounts, and a positive-total flag.

    Refunds are negative and count towards the total, so a week with a promotion can still be flagged inactive.
    """
    amounts = {name: F.coalesce(name, F.lit(0.0)) for name in markdown_cols}
    total = reduce(add, amounts.values())
    return {
        **amounts,
        "markdown_total": total,
        "markdown_count": reduce(
            add, ((amount > 0).cast("int") for amount in amounts.values())
        ),
        "markdown_active": (total > 0).cast("int"),
    }
