"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import uniform, unique_column_name
from panelcast.sources.sinks import materialize
from panelcast.sources.tables import create_local_dataframe


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute each ``source``'s ``size``, ``target_share`` of the mix and the ``repeat_rate`` needed to reach it.

    Shares are proportional to ``weights``, and unlisted sources get zero weight. Without weights, shares
    are proportional to ``size ** (1 / temperature)``, which upsamples small sources. The expected size of
    the mix is ``epochs`` times that of the corpus. ``size`` measures each document and defaults to its character
    count; null or values below 1 count as 1. A null source is treated like any other. Weights that exclude
    every source in the corpus raise an error, since a misspelled name would otherwise produce an empty mix.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and weights and epochs finite and not negative."
        )
    size = F.greatest(F.length("text") if size is None else size, F.lit(1))
    sizes = docs.groupBy("source").agg(F.sum(size.cast("double")).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_dataframe(
            docs.sparkSession, weight_rows, "named string, weight double"
        )
        weighted = sizes.join(
            weights_df, F.col("source").eqNullSafe(F.col("named")), "left"
        ).fillna(0.0, "weight")
    weighted = materialize(weighted)
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    if total_weight == 0:
        raise ValueError("The weights give no share to any source of the corpus.")
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0.0)) / F.col("size")
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("repeat_rate")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Only counts within ten standard deviations of the mean have significant mass in double precision. Masses
    are computed from the lowest count upward using the ratio ``mean / count`` and compared against their sum.
    This avoids ``exp(-mean)``, which underflows for large means.
    """
    min_count = F.greatest(F.floor(mean - 10 * F.sqrt(mean)), F.lit(0))
    counts = F.sequence(min_count, F.ceil(mean + 10 * F.sqrt(mean) + 10))

    def accumulate_mass(threshold: Column) -> Column:
        def update_state(state: Column, count: Column) -> Column:
            total = state["total"] + state["mass"]
            quantile = F.when(total <= threshold, count + 1).otherwise(state["passed"])
            return make_state(state["mass"] * mean / (count + 1), total, quantile)

        return F.aggregate(
            counts, make_state(F.lit(1.0), F.lit(0.0), min_count), update_state
        )

    def make_state(mass: Column, total: Column, quantile: Column) -> Column:
        return F.struct(
            mass.alias("mass"), total.alias("total"), quantile.alias("passed")
        )

    total_mass = F.array(accumulate_mass(F.lit(0.0))["total"])
    # Bind the total as a lambda argument so it is evaluated once rather than at every step.
    return F.transform(
        total_mass, lambda total: accumulate_mass(probability * total)["passed"]
    )[0]


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson count with its source's rate as the mean, then shuffle globally.

    Adds ``repeat_rate``, ``copy_index`` (zero-based) and ``shuffle_key``, overwriting existing columns with those
    names. Rows are sorted by that key within and across partitions. Counts and keys are derived from a hash of
    the seed, ``doc_id`` and text, so they are stable across partitionings and retries. Keys are uniformly
    distributed, so range partitioning needs no sampling and large sources are spread evenly.

    Null ids and null, empty or long texts are sampled like any other row. Rows with the same id and text
    share one random draw. Sources without a rate are dropped, and empty input yields empty output.
    """
    docs = docs.drop("repeat_rate", "copy_index", "shuffle_key")
    rate_source_col = unique_column_name(docs, "rated_source")
    hash_col = unique_column_name(docs, "identity")
    rates = rates.select(F.col("source").alias(rate_source_col), "repeat_rate")
    n_copies = poisson_quantile(F.col("repeat_rate"), uniform(hash_col))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.join(rates, F.col("source").eqNullSafe(F.col(rate_source_col)))
        .withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn(
            "copy_index",
            F.explode(F.array_remove(F.sequence(F.lit(-1), n_copies - 1), -1)),
        )
        .withColumn("shuffle_key", uniform(hash_col, "copy_index"))
        .drop(rate_source_col, hash_col)
        .repartitionById(
            n_partitions, F.floor(F.col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
