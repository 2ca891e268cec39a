"""A group-mean baseline model, and a minimal example of the estimator interface used by cross-validation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import PREDICTION, SALES
from panelcast.sources.sinks import materialize


@dataclass(frozen=True)
class GroupMeanModel:
    """A fitted :class:`GroupMean`. ``means`` is a materialized table with one row per group seen in training."""

    column: str
    means: DataFrame
    overall_mean: float

    def transform(self, df: DataFrame) -> DataFrame:
        return df.join(self.means, self.column, "left").fillna(
            {PREDICTION: self.overall_mean}
        )


@dataclass(frozen=True)
class GroupMean:
    """Predicts the mean training sales of the row's group, falling back to the overall mean for unseen groups."""

    column: str = "dept"

    def fit(self, df: DataFrame) -> GroupMeanModel:
        sums_df = materialize(
            df.groupBy(self.column).agg(
                F.sum(SALES).alias("total"), F.count(SALES).alias("n")
            )
        )
        overall_mean = sums_df.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]
        if overall_mean is None:
            raise ValueError("There are no rows to learn from.")
        means_df = sums_df.select(
            self.column, F.try_divide("total", "n").alias(PREDICTION)
        )
        return GroupMeanModel(self.column, means_df, overall_mean)
