"""Holiday and promotion sales lift relative to each series' baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import SALES, SERIES, STORE_WEEK
from panelcast.functions.promotions import markdown_fields
from panelcast.operators.context import join_holidays
from panelcast.operators.series import labelled


def compute_holiday_index(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute the ratio of sales to the same series' non-holiday baseline, per department and holiday."""
    non_holiday_mean = F.when(F.col("holiday").isNull(), F.col("total") / F.col("n"))
    return (
        join_holidays(labelled(sales), holidays)
        .groupBy(*SERIES, "holiday")
        .agg(F.count("*").alias("n"), F.sum(SALES).alias("total"))
        .withColumn("usual", F.max(non_holiday_mean).over(Window.partitionBy(*SERIES)))
        .filter("holiday IS NOT NULL AND usual IS NOT NULL")
        .groupBy("dept", "holiday")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("total").alias("holiday_sales"),
            F.sum(F.col("usual") * F.col("n")).alias("usual_sales"),
        )
        .withColumn("sales_index", F.try_divide("holiday_sales", "usual_sales"))
    )


def compute_markdown_index(sales: DataFrame, covariates: DataFrame) -> DataFrame:
    """Compute the ratio of sales to the same series' overall means, per store and number of active promotions.

    Sales are pre-aggregated by store and week so that very large stores do not skew the join.
    """
    weekly_totals = (
        labelled(sales)
        .withColumn("usual", F.avg(SALES).over(Window.partitionBy(*SERIES)))
        .groupBy(*STORE_WEEK)
        .agg(
            F.count("*").alias("n"),
            F.sum(SALES).alias("total"),
            F.sum("usual").alias("usual"),
        )
    )
    return (
        weekly_totals.join(covariates.dropDuplicates(STORE_WEEK), STORE_WEEK, "left")
        .withColumns(markdown_fields())
        .groupBy("store", "markdown_count")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_weeks"),
            F.sum("total").alias("total_sales"),
            F.sum("usual").alias("usual_sales"),
        )
        .withColumn("sales_index", F.try_divide("total_sales", "usual_sales"))
    )
