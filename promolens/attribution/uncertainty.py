"""Estimate the uncertainty of the average purchase amount with the Poisson bootstrap.

Instead of sampling customers with replacement, each customer gets an independent Poisson(1) weight
in each resample (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). This
takes a single pass, and each task shuffles only one row per campaign and resample.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.plans.conversion import MART_KEY
from promolens.settings import SEED

# P(weight <= k) for k = 0, 1, ...; the truncated tail has a probability below 1e-11.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(14)))


def _poisson_weight(draw: Column) -> Column:
    """Convert a uniformly distributed 64-bit ``draw`` to a Poisson(1) count."""
    thresholds = [int((probability - 0.5) * 2**64) for probability in _POISSON_CDF]
    return F.coalesce(
        *[F.when(draw < threshold, k) for k, threshold in enumerate(thresholds)],
        F.lit(len(thresholds))
    )


def bootstrap_average_purchase(
    mart: DataFrame, num_resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """Compute each campaign's average purchase, standard error and 95% confidence interval by resampling converters.

    Weights are derived from hashes of the seed and the row key, and amounts are summed as whole cents,
    so the result does not depend on row order or partitioning.
    """
    converters = mart.filter("is_converted").select(
        "campaign_id",
        F.xxhash64(F.lit(seed), *MART_KEY).alias("identity"),
        F.expr("double(purchase_amount * 100) AS cents"),
        "purchase_count",
    )
    # The input is small but expensive to resample, so repartition across all cores regardless of its size.
    num_partitions = mart.sparkSession.sparkContext.defaultParallelism
    # Resample 0 is the original sample.
    weight = F.when(F.col("resample") == 0, 1).otherwise(_poisson_weight(F.col("draw")))
    resample_means = (
        converters.repartition(num_partitions, "identity")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("draw", F.xxhash64("identity", "resample"))
        .withColumn("weight", weight)
        .groupBy("campaign_id", "resample")
        .agg(
            F.count("*").alias("converted"),
            F.expr(
                "try_divide(sum(weight * cents), sum(weight * purchase_count) * 100) AS average"
            ),
        )
    )
    stats = resample_means.groupBy("campaign_id").agg(
        F.max("converted").alias("converted"),
        F.expr("max(average) FILTER (WHERE resample = 0) AS average_purchase"),
        F.expr(
            "sort_array(collect_list(average) FILTER (WHERE resample > 0)) AS results"
        ),
        F.expr("percentile(average, 0.025) FILTER (WHERE resample > 0) AS low"),
        F.expr("percentile(average, 0.975) FILTER (WHERE resample > 0) AS high"),
    )
    # Sum in sorted order to make the floating-point result deterministic.
    with_mean = stats.selectExpr(
        "*", "aggregate(results, 0D, (total, x) -> total + x) / size(results) AS mean"
    )
    return with_mean.selectExpr(
        "campaign_id",
        "converted",
        "average_purchase",
        "sqrt(aggregate(results, 0D, (total, x) -> total + pow(x - mean, 2)) / (size(results) - 1)) AS std_error",
        "low",
        "high",
    )
