"""Data quality checks for the feature job's inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import DATE, KEY, SALES, STORE_TYPES, STORE_WEEK
from panelcast.operators.context import join_covariates, join_holidays, join_stores
from panelcast.sources.tables import SalesInputs, create_local_dataframe

# Each check is a SQL expression giving the failure count for a deduplicated row; true counts as one.
SALES_CHECKS = {
    "repeated_sales": "copies - 1",
    "missing_label": f"{SALES} IS NULL",
    "not_friday": f"dayofweek({DATE}) != 6",
    "unknown_store": "has_store IS NULL",
    "no_covariates": "has_covariates IS NULL",
    "flag_conflict": "is_holiday != covariate_flag",
    "calendar_conflict": "is_holiday != (holiday IS NOT NULL)",
}
COVARIATE_CHECKS = {"repeated_covariates": "copies - 1"}
STORE_CHECKS = {
    "odd_store_type": f"store_type IS NULL OR store_type NOT IN {STORE_TYPES}",
    "store_without_sales": "has_sales IS NULL",
}


def find_violations(inputs: SalesInputs) -> DataFrame:
    """Return one row per failed check and key, with ``n_failed``. Key columns that a table lacks are null."""
    row_count = F.count("*").alias("copies")
    flags = inputs.covariates.withColumns(
        {"covariate_flag": F.col("is_holiday"), "has_covariates": F.lit(True)}
    )
    sales = (
        inputs.sales.groupBy(*KEY)
        .agg(
            row_count,
            F.first(SALES).alias(SALES),
            F.first("is_holiday").alias("is_holiday"),
        )
        .transform(
            join_stores, inputs.stores.select("store", F.lit(True).alias("has_store"))
        )
        .transform(join_covariates, flags, ["covariate_flag", "has_covariates"])
        .transform(join_holidays, inputs.holidays)
    )
    covariate_counts = inputs.covariates.groupBy(*STORE_WEEK).agg(row_count)
    stores_with_sales = inputs.sales.select(
        "store", F.lit(True).alias("has_sales")
    ).distinct()
    stores = inputs.stores.join(stores_with_sales, "store", "left")
    return (
        _evaluate_checks(sales, KEY, SALES_CHECKS)
        .unionByName(
            _evaluate_checks(covariate_counts, STORE_WEEK, COVARIATE_CHECKS),
            allowMissingColumns=True,
        )
        .unionByName(
            _evaluate_checks(stores, ["store"], STORE_CHECKS), allowMissingColumns=True
        )
    )


def summarize_checks(inputs: SalesInputs, violations: DataFrame) -> DataFrame:
    """Return the checked and failed row counts for every check, including those that passed."""
    totals = violations.groupBy("check_name").agg(F.sum("n_failed"))
    for name in ("sales", "covariates", "stores"):
        totals = totals.union(getattr(inputs, name).agg(F.lit(name), F.count("*")))
    counts = dict(totals.collect())

    checked_counts = {
        **dict.fromkeys(
            SALES_CHECKS, counts["sales"] - counts.get("repeated_sales", 0)
        ),
        "repeated_sales": counts["sales"],
        **dict.fromkeys(COVARIATE_CHECKS, counts["covariates"]),
        **dict.fromkeys(STORE_CHECKS, counts["stores"]),
    }
    rows = [
        (name, n_checked, counts.get(name, 0))
        for name, n_checked in checked_counts.items()
    ]
    return create_local_dataframe(
        violations.sparkSession,
        rows,
        "check_name string, n_checked bigint, n_failed bigint",
    )


def _evaluate_checks(
    df: DataFrame, key: list[str], checks: dict[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', bigint({check_sql})" for name, check_sql in checks.items()
    )
    return df.selectExpr(
        *key, f"stack({len(checks)}, {stack_args}) AS (check_name, n_failed)"
    ).filter("n_failed > 0")
