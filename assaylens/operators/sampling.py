"""Reproducible stratified sampling and bootstrap resampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.functions import draws
from assaylens.functions.moments import control_limits, sd_from_sums
from assaylens.operators.capability import compute_batch_test_moments
from assaylens.scale.lookup import Lookup
from assaylens.scale.ranking import top_n_per_group
from assaylens.scale.workspace import materialize
from assaylens.schema import BATCH_TEST_KEY, CONTROL_LOWER, CONTROL_UPPER, RESULT

DEFAULT_SEED = 42
# Bootstrap estimates are unreliable with fewer batch tests than this.
BOOTSTRAP_MINIMUM_TESTS = 30
_INTERVAL = {"low": 0.025, "high": 0.975}


def stratified_sample(
    analysed: DataFrame, per_stratum: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``per_stratum`` results (or all, if fewer) from each product and status, without replacement.

    ``weight`` is the number of results that each sampled row represents.
    """
    stratum_keys = ["product", "qc_status"]
    candidates = analysed.select(
        "sample_id",
        *stratum_keys,
        RESULT,
        draws.uniform(seed, "review", "sample_id").alias("lot"),
    )
    sampled = top_n_per_group(
        candidates, stratum_keys, ["lot", "sample_id"], per_stratum, "draw"
    ).drop("lot", "draw")
    stratum_sizes = Lookup.of(
        analysed.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_size")),
        stratum_keys,
    )
    size = F.col("stratum_size")
    return stratum_sizes.attach(sampled).withColumn(
        "weight", size / F.least(size, F.lit(per_stratum))
    )


def compute_bootstrap_intervals(
    analysed: DataFrame, resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap the standard error of each product's mean and 95% intervals for its limits from in-spec results.

    Whole batch tests are resampled because their replicates are not independent. Each test gets a Poisson
    weight in each resample (Poisson bootstrap), which requires no coordination between tasks.
    """
    size = F.col("size")
    total = F.col("total")
    pivot = F.col("pivot")
    test_moments = materialize(
        compute_batch_test_moments(analysed).select(
            "product",
            F.xxhash64(*BATCH_TEST_KEY).alias("test"),
            F.col("reference_mean").alias("pivot"),
            size,
            (size * F.col("offset")).alias("total"),
            (F.col("squares") + size * F.pow("offset", 2)).alias("squares"),
        )
    )
    product_stats = test_moments.groupBy("product").agg(
        F.count("*").alias("batch_test_count"),
        (F.min(pivot) + F.sum(total) / F.sum(size)).alias("baseline_mean"),
    )
    eligible_products = Lookup.of(
        product_stats.where(F.col("batch_test_count") >= BOOTSTRAP_MINIMUM_TESTS),
        ["product"],
    )

    weight = F.col("times")
    count, deviation_sum, sum_of_squares = (
        F.sum(weight * F.col(name)) for name in ("size", "total", "squares")
    )
    resample_limits = (
        eligible_products.attach(test_moments, "semi", salt_by=["test"])
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("draw", draws.uniform(seed, "bootstrap", "test", "resample"))
        .withColumn("times", draws.poisson_count(F.col("draw")))
        .groupBy("product", "resample")
        .agg(
            (F.min(pivot) + F.try_divide(deviation_sum, count)).alias("reference_mean"),
            sd_from_sums(count, deviation_sum, sum_of_squares).alias("reference_sd"),
        )
        .withColumns(control_limits())
    )
    intervals = resample_limits.groupBy("product").agg(
        F.stddev_samp("reference_mean").alias("mean_se"),
        *[
            F.percentile(limit, quantile).alias(f"{name}_{bound}")
            for name, limit in {
                "lower_limit": CONTROL_LOWER,
                "upper_limit": CONTROL_UPPER,
            }.items()
            for bound, quantile in _INTERVAL.items()
        ],
    )
    return eligible_products.table.join(intervals, "product")
