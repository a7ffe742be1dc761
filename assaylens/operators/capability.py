"""Process capability indices and variance components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.functions.moments import (
    SIGMA_MULTIPLE,
    squared_deviations,
    stable_mean,
    stable_sd,
)
from assaylens.functions.numeric import finite_or_null, snap_to_zero
from assaylens.operators.analysis import baseline_results, filter_batch_results
from assaylens.schema import BATCH_TEST_KEY, RESULT, SPEC_LOWER, SPEC_UPPER


def compute_capability_indices(results: DataFrame) -> DataFrame:
    """Compute the process performance indices Pp and Ppk per product and specification.

    Out-of-spec results are included. A one-sided specification has a Ppk but no Pp.
    """
    stats = (
        results.dropna(subset="product")
        .groupBy("product", SPEC_LOWER, SPEC_UPPER)
        .agg(
            F.count("*").alias("result_count"),
            snap_to_zero(stable_mean(F.col(RESULT))).alias("mean_assay_pct"),
            snap_to_zero(stable_sd(F.col(RESULT))).alias("sd_assay_pct"),
        )
        .where(F.col("result_count") > 1)
    )
    lower = finite_or_null(F.col(SPEC_LOWER))
    upper = finite_or_null(F.col(SPEC_UPPER))
    mean = F.col("mean_assay_pct")
    half_width = SIGMA_MULTIPLE * F.col("sd_assay_pct")
    return stats.withColumns(
        {
            "pp": snap_to_zero(F.try_divide(upper - lower, 2 * half_width)),
            "ppk": snap_to_zero(
                F.try_divide(F.least(upper - mean, mean - lower), half_width)
            ),
        }
    )


def compute_batch_test_moments(analysed: DataFrame) -> DataFrame:
    """Compute summary statistics for the in-spec results of each batch test.

    ``size`` is the result count, ``offset`` is the batch test mean minus the product's ``reference_mean``,
    and ``squares`` is the sum of squared deviations from the batch test mean.
    """
    deviation = F.col(RESULT) - F.col("reference_mean")
    return (
        filter_batch_results(baseline_results(analysed))
        .groupBy(*BATCH_TEST_KEY, "reference_mean")
        .agg(
            F.count("*").alias("size"),
            F.avg(deviation).alias("offset"),
            squared_deviations(deviation).alias("squares"),
        )
    )


def compute_variance_components(analysed: DataFrame) -> DataFrame:
    """Estimate each product's in-spec variance between and within batch tests by one-way random-effects ANOVA."""
    size, offset = F.col("size"), F.col("offset")
    test_count = F.col("batch_test_count")
    result_count = F.col("result_count")
    product_stats = (
        compute_batch_test_moments(analysed)
        .groupBy("product")
        .agg(
            F.count("*").alias("batch_test_count"),
            F.sum(size).alias("result_count"),
            F.sum(F.pow(size, 2)).alias("squared_sizes"),
            F.sum("squares").alias("within_squares"),
            (
                F.sum(size * offset * offset)
                - F.pow(F.sum(size * offset), 2) / F.sum(size)
            ).alias("between_squares"),
        )
        .where((test_count > 1) & (result_count > test_count))
    )
    within_mean_square = F.col("within_squares") / (result_count - test_count)
    between_mean_square = F.col("between_squares") / (test_count - 1)
    effective_size = (result_count - F.col("squared_sizes") / result_count) / (
        test_count - 1
    )
    between_variance = F.greatest(
        (between_mean_square - within_mean_square) / effective_size, F.lit(0.0)
    )
    variances = product_stats.select(
        "product",
        test_count,
        result_count,
        snap_to_zero(within_mean_square).alias("within_variance"),
        snap_to_zero(between_variance).alias("between_variance"),
    )
    total_variance = F.col("between_variance") + F.col("within_variance")
    return variances.withColumn(
        "between_share", F.try_divide(F.col("between_variance"), total_variance)
    )
