"""Approximate aggregations using mergeable, bounded-size sketches, for when exact ones are too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.functions.status import in_spec, out_of_spec
from assaylens.operators.analysis import baseline_results, has_baseline
from assaylens.operators.selections import Selections
from assaylens.schema import RESULT

# The tail percentiles correspond to the three-sigma limits of a normal distribution.
PERCENTILES = {
    "low_tail": 0.00135,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "high_tail": 0.99865,
}
# The maximum relative rank error of a percentile is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers take about 8 kB and have a standard error of 0.8%.
BATCH_SKETCH_BITS = 14
FAILURE_DIMENSIONS = ("product", "batch_id", "analyst_id", "instrument_id")
# A frequent-items sketch with m counters has an error of at most 3.5/m of the total count.
_COUNTERS_PER_REPORTED_ITEM = 80


def estimate_percentiles(results: DataFrame) -> DataFrame:
    """Estimate the median, quartiles and tails of each product's in-spec results. Estimates are observed values."""
    estimates = F.percentile_approx(
        RESULT, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        baseline_results(results)
        .groupBy("product")
        .agg(
            F.count("*").alias("reference_n"),
            *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
    )


def batch_sketches(results: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the batch ids for each product that has control limits."""
    # Hash the ids first, because the sketch ignores empty strings.
    batch_hash = F.when(F.col("batch_id").isNotNull(), F.xxhash64("batch_id"))
    sketches = results.groupBy("product").agg(
        F.count_if(in_spec()).alias("reference_n"),
        F.hll_sketch_agg(batch_hash, BATCH_SKETCH_BITS).alias("sketch"),
    )
    return sketches.where(has_baseline()).drop("reference_n")


def estimate_batch_counts(
    sketches: DataFrame, saved_selections: DataFrame
) -> DataFrame:
    """Return each selection's product count and approximate distinct batch count from :func:`batch_sketches`."""
    selections = Selections.resolve(saved_selections, sketches)
    counts = (
        selections.by_product(sketches, salt_by=["product"])
        .groupBy("selection_id")
        .agg(
            F.count("*").alias("product_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_batch_count"
            ),
        )
    )
    return selections.for_every_selection(counts)


def find_frequent_failure_sources(
    results: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the products, batches, analysts and instruments that each account for at least ``min_share`` of failures.

    There are no false negatives, but sources up to one seventh below the threshold may also be returned.
    """
    cutoff = 0.9 * min_share
    max_reported = math.ceil(1 / cutoff)
    num_counters = max_reported * _COUNTERS_PER_REPORTED_ITEM
    sources = results.where(out_of_spec()).unpivot(
        [], list(FAILURE_DIMENSIONS), "dimension", "source"
    )
    # Request extra items, because the sketch counts null as an item and may slightly overestimate counts.
    top_items = F.call_function(
        "approx_top_k", F.col("source"), F.lit(2 * max_reported), F.lit(num_counters)
    )
    return (
        sources.groupBy("dimension")
        .agg(top_items.alias("items"), F.count("*").alias("total_oos"))
        .select(
            "dimension",
            F.inline("items").alias("source", "approx_oos_count"),
            "total_oos",
        )
        .where(
            F.col("source").isNotNull()
            & (F.col("approx_oos_count") >= cutoff * F.col("total_oos"))
        )
    )
