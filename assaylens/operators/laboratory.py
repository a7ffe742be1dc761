"""Compare instruments and analysts, adjusting for differences in product mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.functions.clock import month_of
from assaylens.functions.moments import squared_deviations, stable_sd
from assaylens.functions.numeric import FLOAT_TOLERANCE, snap_to_zero
from assaylens.functions.status import in_spec, is_flagged, out_of_spec
from assaylens.operators.analysis import filter_batch_results
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize
from assaylens.schema import BATCH_TEST_KEY, RESULT

# A replicate this many standard errors from the other replicates occurs by chance about once in 15,000.
DISCORDANT_SCORE = 4.0


def compare_flags_to_expected(analysed: DataFrame) -> DataFrame:
    """Compare each instrument's flag count with the count expected from its product mix.

    ``z_score`` is the excess in binomial standard deviations, or null if the variance is zero.
    """
    result_count = F.col("results")
    flagged_count = F.col("flagged")
    flag_rate = F.col("share")
    counts = materialize(
        analysed.groupBy("product", "instrument_id").agg(
            F.count("*").alias("results"), F.count_if(is_flagged()).alias("flagged")
        )
    )
    product_rates = counts.groupBy("product").agg(
        (F.sum(flagged_count) / F.sum(result_count)).alias("share")
    )
    expected_flags = F.sum(result_count * flag_rate)
    binomial_sd = F.sqrt(F.sum(result_count * flag_rate * (1 - flag_rate)))
    return (
        Lookup.of(product_rates, ["product"])
        .attach(counts, salt_by=["instrument_id"])
        .groupBy("instrument_id")
        .agg(
            F.sum(result_count).alias("result_count"),
            F.sum(flagged_count).alias("flagged_results"),
            (100.0 * F.sum(flagged_count) / F.sum(result_count)).alias("flag_rate_pct"),
            snap_to_zero(expected_flags).alias("expected_flags"),
            snap_to_zero(
                F.try_divide(F.sum(flagged_count) - expected_flags, binomial_sd)
            ).alias("z_score"),
        )
    )


def filter_instrument_scores(standardised: DataFrame) -> DataFrame:
    """Return the standardised results that are in spec and have an ``instrument_id``."""
    return standardised.where(in_spec() & F.col("instrument_id").isNotNull())


def compute_monthly_bias(standardised: DataFrame) -> DataFrame:
    """Compute each instrument's monthly bias and variability as the mean and SD of its in-spec z-scores."""
    return (
        filter_instrument_scores(standardised)
        .groupBy("instrument_id", month_of().alias("month"))
        .agg(
            F.count("*").alias("result_count"),
            F.count_distinct("product").alias("product_count"),
            snap_to_zero(F.avg("z")).alias("mean_z"),
            snap_to_zero(stable_sd(F.col("z"))).alias("sd_z"),
        )
    )


def compute_repeatability(results: DataFrame) -> DataFrame:
    """Compute each analyst's failure count and the pooled and maximum relative SD (RSD) of their replicate sets.

    A replicate set is two or more results by one analyst in one batch test, with a positive mean.
    """
    size, rsd = F.col("size"), F.col("rsd")
    in_batch_test = F.col("product").isNotNull() & F.col("batch_id").isNotNull()
    is_replicate_set = in_batch_test & (F.count("*") > 1) & (F.avg(RESULT) > 0)
    replicate_stats = (
        results.dropna(subset="analyst_id")
        .groupBy("analyst_id", *BATCH_TEST_KEY)
        .agg(
            F.count("*").alias("size"),
            F.count_if(out_of_spec()).alias("failures"),
            F.when(
                is_replicate_set, 100 * stable_sd(F.col(RESULT)) / F.avg(RESULT)
            ).alias("rsd"),
        )
    )
    weight = F.when(rsd.isNotNull(), size - 1)
    return replicate_stats.groupBy("analyst_id").agg(
        F.sum(size).alias("result_count"),
        F.sum("failures").alias("oos_count"),
        F.count(rsd).alias("set_count"),
        snap_to_zero(F.sqrt(F.sum(weight * rsd * rsd) / F.sum(weight))).alias(
            "pooled_rsd_pct"
        ),
        snap_to_zero(F.max(rsd)).alias("max_rsd_pct"),
    )


def find_discordant_replicates(results: DataFrame) -> DataFrame:
    """Return each batch test's single outlier, if any, relative to the method's replicate variability.

    Such an outlier suggests a laboratory error rather than a batch problem. Variability is the product's pooled SD
    within batch tests that have no failures. Identifying an outlier requires at least three results. None is
    reported if the minimum and maximum are equidistant from the mean, or if the most extreme value is repeated.
    """
    value, size = F.col(RESULT), F.col("size")
    test_stats = materialize(
        filter_batch_results(results)
        .groupBy(*BATCH_TEST_KEY)
        .agg(
            F.count("*").alias("size"),
            F.avg(value).alias("mean"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.when(F.bool_and(in_spec()), squared_deviations(value)).alias("squares"),
        )
    )
    pooled_sd = F.sqrt(F.try_divide(F.sum("squares"), F.sum(size - 1))).alias(
        "replicate_sd"
    )
    product_sds = (
        test_stats.dropna(subset="squares")
        .groupBy("product")
        .agg(pooled_sd)
        .where(F.col("replicate_sd") > FLOAT_TOLERANCE)
    )

    asymmetry = F.col("highest") + F.col("lowest") - 2 * F.col("mean")
    extreme_value = F.when(asymmetry > FLOAT_TOLERANCE, F.col("highest")).when(
        asymmetry < -FLOAT_TOLERANCE, F.col("lowest")
    )
    others_mean = F.try_divide(size * F.col("mean") - extreme_value, size - 1)
    score = (
        (extreme_value - others_mean)
        * F.sqrt((size - 1) / size)
        / F.col("replicate_sd")
    )
    outliers = (
        Lookup.of(product_sds, ["product"])
        .attach(test_stats, salt_by=BATCH_TEST_KEY)
        .select(
            *BATCH_TEST_KEY,
            extreme_value.alias(RESULT),
            others_mean.alias("others_mean_pct"),
            score.alias("score")
        )
        .where(F.abs("score") > DISCORDANT_SCORE)
    )
    result_columns = (
        "sample_id",
        *BATCH_TEST_KEY,
        "analyst_id",
        "instrument_id",
        RESULT,
    )
    matches = Lookup.of(outliers, [*BATCH_TEST_KEY, RESULT]).attach(
        results.select(*result_columns)
    )
    match_counts = matches.groupBy(*BATCH_TEST_KEY).agg(
        F.count("*").alias("holders"), F.min(F.struct("*")).alias("holder")
    )
    return match_counts.where(F.col("holders") == 1).select("holder.*")
