"""Data quality checks for issues in stored results that input validation cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.clock import hours_between, month_of
from assaylens.functions.status import in_spec, out_of_spec
from assaylens.operators.analysis import has_baseline
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize
from assaylens.schema import (
    BATCH_TEST_KEY,
    MEASUREMENT_COLUMNS,
    RESULT,
    SPEC_LOWER,
    SPEC_UPPER,
)

# A result that takes longer than this to arrive has missed the weekly review.
LATE_AFTER_HOURS = 7 * 24


def find_products_without_limits(results: DataFrame) -> DataFrame:
    """Return the non-null products that have too few in-spec results to compute control limits."""
    product_stats = results.groupBy("product").agg(
        F.count("*").alias("result_count"),
        F.count_if(in_spec()).alias("in_spec_count"),
        F.count_if(out_of_spec()).alias("oos_count"),
        F.max("test_date").alias("last_test_date"),
    )
    return product_stats.where(
        F.col("product").isNotNull() & ~has_baseline("in_spec_count")
    )


def reconcile_records(results: DataFrame) -> DataFrame:
    """Reconcile stored, analysed and summarised row counts per product, counting excluded rows by reason."""
    has_batch_id = F.col("batch_id").isNotNull()
    product_counts = results.groupBy("product").agg(
        F.count("*").alias("stored"),
        F.count_if(in_spec()).alias("passing"),
        F.count_if(has_batch_id).alias("batched"),
        F.count_if(has_batch_id & out_of_spec()).alias("batched_failures"),
    )
    analysed_count, summarised_count, summarised_oos_count = (
        F.when(has_baseline("passing"), F.col(name)).otherwise(0)
        for name in ("stored", "batched", "batched_failures")
    )
    return product_counts.select(
        "product",
        F.col("stored").alias("stored_count"),
        analysed_count.alias("analysed_count"),
        summarised_count.alias("summarised_count"),
        (F.col("stored") - analysed_count).alias("no_limits_count"),
        (analysed_count - summarised_count).alias("no_batch_count"),
        (F.col("stored") - F.col("passing") - summarised_oos_count).alias(
            "unsummarised_oos_count"
        ),
    )


def find_duplicate_entries(results: DataFrame) -> DataFrame:
    """Return the results that are duplicates on every measurement column except ``sample_id``."""
    dedup_keys = [name for name in MEASUREMENT_COLUMNS if name != "sample_id"]
    # Duplicates are rare, so shuffle only a hash of each row to find candidates. Then compare the
    # candidates on the full key to rule out hash collisions.
    hashed = results.select(
        *MEASUREMENT_COLUMNS, F.xxhash64(*dedup_keys).alias("fingerprint")
    )
    duplicate_hashes = (
        hashed.groupBy("fingerprint")
        .count()
        .where(F.col("count") > 1)
        .select("fingerprint")
    )
    candidates = materialize(
        Lookup.of(duplicate_hashes, ["fingerprint"]).attach(hashed, "semi")
    )
    duplicate_groups = (
        candidates.groupBy(*dedup_keys)
        .agg(
            F.min("sample_id").alias("first_sample_id"),
            F.count("*").alias("copy_count"),
        )
        .where(F.col("copy_count") > 1)
    )
    duplicates = Lookup.of(duplicate_groups, dedup_keys).attach(
        candidates, match_nulls=True
    )
    return duplicates.select(
        "sample_id", *BATCH_TEST_KEY, "first_sample_id", "copy_count"
    )


def find_catalog_mismatches(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the specifications in use that differ from the catalog or belong to an unknown product.

    ``verdict_changes`` counts the results whose pass/fail outcome would change under the catalog specification.
    """
    catalog_lower = F.col("registered_lower")
    catalog_upper = F.col("registered_upper")
    catalog_specs = catalog.select(
        "product",
        F.col(SPEC_LOWER).alias("registered_lower"),
        F.col(SPEC_UPPER).alias("registered_upper"),
    )
    spec_differs = (F.col(SPEC_LOWER) != catalog_lower) | (
        F.col(SPEC_UPPER) != catalog_upper
    )
    mismatch_type = F.when(catalog_lower.isNull(), "unknown_product").when(
        spec_differs, "other_spec"
    )
    return (
        Lookup.of(catalog_specs, ["product"])
        .attach(results, "left")
        .withColumn("problem", mismatch_type)
        .dropna(subset="problem")
        .groupBy("product", SPEC_LOWER, SPEC_UPPER, "problem")
        .agg(
            F.count("*").alias("result_count"),
            F.min("test_date").alias("first_test_date"),
            F.max("test_date").alias("last_test_date"),
            F.sum(
                (in_spec() != F.col(RESULT).between(catalog_lower, catalog_upper)).cast(
                    "long"
                )
            ).alias("verdict_changes"),
        )
    )


def find_misspelt_products(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return unregistered product codes that match exactly one catalog code, ignoring case, spaces and dashes.

    The analysis treats each spelling as a separate product, so these results are not checked against the
    intended product's limits.
    """
    unique_match = F.when(F.count("*") == 1, F.min("product")).alias(
        "registered_product"
    )
    catalog_lookup = Lookup.of(
        catalog.groupBy(_normalise_product_code()).agg(unique_match), ["plain_code"]
    )
    product_stats = results.groupBy("product").agg(
        F.count("*").alias("result_count"),
        F.count_if(out_of_spec()).alias("oos_count"),
        F.max("test_date").alias("last_test_date"),
    )
    matched = catalog_lookup.attach(
        product_stats.select("*", _normalise_product_code()), salt_by=["product"]
    )
    return matched.where(F.col("product") != F.col("registered_product")).drop(
        "plain_code"
    )


def _normalise_product_code() -> Column:
    return F.lower(F.regexp_replace("product", r"[\s\p{Z}\p{Pd}]", "")).alias(
        "plain_code"
    )


def compute_arrival_delays(results: DataFrame) -> DataFrame:
    """Compute arrival delay statistics and late result counts per instrument and test month."""
    delay_hours = hours_between("test_date", "received_at")
    return results.groupBy("instrument_id", month_of().alias("month")).agg(
        F.count("*").alias("result_count"),
        F.count_if(delay_hours.isNull()).alias("undated_count"),
        F.count_if(delay_hours > LATE_AFTER_HOURS).alias("late_count"),
        F.count_if((delay_hours > LATE_AFTER_HOURS) & out_of_spec()).alias(
            "late_oos_count"
        ),
        F.avg(delay_hours).alias("mean_delay_hours"),
        F.max(delay_hours).alias("max_delay_hours"),
    )
