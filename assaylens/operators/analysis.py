"""Core analysis: fit three-sigma limits per product, label each result and roll labels up to batches.

A product's baseline consists of all its in-spec results, regardless of test date or trend status.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.moments import (
    SIGMA_MULTIPLE,
    control_limits,
    stable_mean,
    stable_sd,
)
from assaylens.functions.numeric import TOLERANCE_PLACES, finite_or_null
from assaylens.functions.status import (
    flag_counts,
    in_spec,
    out_of_spec,
    out_of_trend,
    worst_status,
)
from assaylens.operators.validation import InvalidInput, validate
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import reuse_shuffles
from assaylens.schema import (
    BATCH_TEST_KEY,
    CONTROL_LOWER,
    CONTROL_UPPER,
    LIMIT_COLUMNS,
    RESULT,
    quoted,
)

# Minimum number of in-spec results needed to estimate a standard deviation.
MINIMUM_BASELINE = 2
THIN_BASELINE = "thin_baseline"
REPEATED_LIMITS = "repeated_limits"


def has_baseline(count_col: str = "reference_n") -> Column:
    """Return whether a product is non-null and has enough in-spec results (``count_col``) for control limits."""
    return F.col("product").isNotNull() & (F.col(count_col) >= MINIMUM_BASELINE)


@dataclass(frozen=True)
class Analysis:
    """Validated results and the baselines fitted on them. Derived tables are evaluated lazily."""

    results: DataFrame
    baselines: Lookup

    @classmethod
    def fit(cls, results: DataFrame, scope: Sequence[str] = ()) -> "Analysis":
        """Fit each product's baseline in one pass, separately for each value of the ``scope`` columns."""
        keys = [*scope, "product"]
        in_spec_value = F.when(in_spec(), F.col(RESULT))
        baselines = results.groupBy(*keys).agg(
            stable_mean(in_spec_value).alias("reference_mean"),
            stable_sd(in_spec_value).alias("reference_sd"),
            F.count(in_spec_value).alias("reference_n"),
            F.count("*").alias("result_count"),
        )
        return cls(results, Lookup.of(baselines.withColumns(control_limits()), keys))

    @property
    def limits(self) -> Lookup:
        """Mean, SD, baseline size and control limits of each product with a sufficient baseline."""
        fitted = self.baselines.table.where(has_baseline())
        return self.baselines.with_table(
            fitted.select(*self.baselines.keys, *LIMIT_COLUMNS)
        )

    @property
    def products_left_out(self) -> DataFrame:
        """Result counts for products without limits, including the null product."""
        unfitted = self.baselines.table.where(~has_baseline())
        return unfitted.select(
            *self.baselines.keys,
            "result_count",
            F.col("reference_n").alias("in_spec_count"),
        )

    @property
    def thin_baselines(self) -> DataFrame:
        """Non-null products with at least one in-spec result, but too few to fit limits."""
        return self.products_left_out.where(
            F.col("product").isNotNull() & (F.col("in_spec_count") > 0)
        )

    @property
    def analysed(self) -> DataFrame:
        """Results joined to their limits and labelled, excluding products without limits."""
        return label(self.results, self.limits)

    @property
    def all_labelled(self) -> DataFrame:
        """All results with labels. Results without limits are checked against the specification only."""
        return label(self.results, self.limits, keep_unmatched=True)

    @property
    def batch_summary(self) -> DataFrame:
        """The analysed results aggregated by batch test."""
        return summarise_batches(self.analysed, scope=self.baselines.keys[:-1])

    @property
    def standardised(self) -> DataFrame:
        """The analysed results with ``z`` scores, comparable across products. Excludes zero-variance products."""
        return with_z_scores(self.analysed)

    def by_range(
        self,
        labelled: DataFrame,
        order_by: Sequence[Column | str],
        *,
        reusable: bool = False,
    ) -> DataFrame:
        """Range-partition results labelled by this analysis. ``order_by`` must not use limit or label columns.

        Broadcast limits are available to every task, so they and the labels are dropped before the shuffle and
        added back afterwards. With ``reusable``, the shuffle runs eagerly and is reused by all later actions.
        """

        def repartition(df: DataFrame) -> DataFrame:
            partitioned = df.repartitionByRange(*order_by)
            return reuse_shuffles(partitioned) if reusable else partitioned

        if not self.limits.is_broadcast_to(labelled):
            return repartition(labelled)
        unlabelled = repartition(
            labelled.drop(*LIMIT_COLUMNS, "is_oos", "is_oot", "qc_status")
        )
        return label(unlabelled, self.limits, keep_unmatched=True).select(
            *map(quoted, labelled.columns)
        )

    def require_baselines(self) -> None:
        """Raise :class:`InvalidInput` if a baseline's SD is undefined: it has a single result or an infinite one."""
        undefined_sd = self.limits.table.where(F.isnan("reference_sd")).select(
            "product"
        )
        invalid_products = undefined_sd.union(self.thin_baselines.select("product"))
        count, example = invalid_products.agg(F.count("*"), F.min("product")).first()
        if count:
            raise InvalidInput(
                THIN_BASELINE,
                f"Products whose baseline gives no SD: {count}, such as {example!r}",
            )


def analyse(
    df: DataFrame, *, date_format: str | None = None, strict: bool = False
) -> Analysis:
    """Validate the input and fit its control limits.

    A product with a single in-spec result is excluded and reported, or raises an error if ``strict`` is set.
    """
    analysis = Analysis.fit(validate(df, date_format))
    if strict:
        analysis.require_baselines()
    return analysis


def label(
    results: DataFrame, limits: Lookup, keep_unmatched: bool = False
) -> DataFrame:
    """Join ``limits`` to the results and add ``is_oos``, ``is_oot`` and ``qc_status``.

    Limit and label columns from an earlier analysis are replaced.
    """
    stale_columns = set(limits.table.columns) - set(limits.keys)
    return (
        limits.attach(
            results.drop(*stale_columns), "left" if keep_unmatched else "inner"
        )
        .withColumns({"is_oos": out_of_spec(), "is_oot": out_of_trend()})
        .withColumn("qc_status", worst_status(F.col("is_oos"), F.col("is_oot")))
    )


def with_z_scores(analysed: DataFrame) -> DataFrame:
    """Add the z-score column ``z``, keeping only products whose SD is positive and finite."""
    z = (F.col(RESULT) - F.col("reference_mean")) / F.nullif("reference_sd", F.lit(0.0))
    return analysed.where(finite_or_null(F.col("reference_sd")) > 0).withColumn("z", z)


def validate_supplied_limits(limits: DataFrame) -> Lookup:
    """Validate supplied limits for :func:`label`, rejecting duplicate products that would fan out the join."""
    lookup = Lookup.of(
        limits.select("product", CONTROL_LOWER, CONTROL_UPPER), ["product"]
    )
    duplicates = (
        lookup.table.dropna(subset="product")
        .groupBy("product")
        .count()
        .where(F.col("count") > 1)
    )
    example = duplicates.agg(F.min("product")).first()[0]
    if example is not None:
        raise InvalidInput(
            REPEATED_LIMITS,
            f"The supplied limits list product {example!r} more than once",
        )
    return lookup


def nominal_limits(catalog: DataFrame) -> DataFrame:
    """Compute control limits from each catalog product's target and sigma, rounded to remove floating-point noise."""
    target = F.col("target_pct")
    half_width = SIGMA_MULTIPLE * F.col("sigma_pct")
    return catalog.select(
        "product",
        F.round(target - half_width, TOLERANCE_PLACES).alias(CONTROL_LOWER),
        F.round(target + half_width, TOLERANCE_PLACES).alias(CONTROL_UPPER),
    )


def baseline_results(results: DataFrame) -> DataFrame:
    """Return in-spec results with a non-null product, which are used to estimate limits and trends."""
    return results.where(F.col("product").isNotNull() & in_spec())


def filter_batch_results(results: DataFrame) -> DataFrame:
    """Return results with a non-null product and batch ID."""
    return results.where(F.col("product").isNotNull() & F.col("batch_id").isNotNull())


def batch_means(results: DataFrame) -> DataFrame:
    """Compute the mean result of each batch test."""
    return (
        filter_batch_results(results)
        .groupBy(*BATCH_TEST_KEY)
        .agg(F.avg(RESULT).alias("mean_assay_pct"))
    )


def summarise_batches(analysed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per batch test. The status is determined by the worst result, not the mean."""
    return roll_up(filter_batch_results(analysed), [*scope, *BATCH_TEST_KEY])


def roll_up(analysed: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Group by ``keys`` and compute the batch summary statistics and status, plus any ``extra_aggs``."""
    return (
        analysed.groupBy(*keys)
        .agg(
            F.avg(RESULT).alias("mean_assay_pct"),
            F.min(RESULT).alias("min_assay_pct"),
            F.max(RESULT).alias("max_assay_pct"),
            *flag_counts(),
            *extra_aggs,
        )
        .withColumn(
            "batch_status", worst_status(F.col("oos_count") > 0, F.col("oot_count") > 0)
        )
    )
