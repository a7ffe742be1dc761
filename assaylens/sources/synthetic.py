"""Generate reproducible synthetic measurements at any scale for test runs and demos."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.functions import draws
from assaylens.functions.numeric import integer_divide
from assaylens.operators.corrections import override_results
from assaylens.scale.lookup import Lookup
from assaylens.scale.series import Series
from assaylens.schema import RESULT, SPEC_LOWER, SPEC_UPPER

DEFAULT_SEED = 42
DEFAULT_BATCHES_PER_PRODUCT = 18

# Simulated laboratory parameters: schedule, staff, equipment and batch-to-batch variation.
START_DAY = date(2025, 1, 6)
DAYS_BETWEEN_BATCHES = 3
REPLICATES = 3
ANALYSTS = 4
INSTRUMENTS = 3
BATCH_SHIFT_IN_SIGMAS = 0.35
_SAMPLE_ID = "S-%d%03d-%d"

# Anomalies injected for test runs to detect: (product number, batch, replicate, result).
INJECTED_RESULTS = ((1, 8, 2, 101.95), (1, 15, 1, 98.05), (2, 6, 3, 103.1))

# Fallback products when no catalog is available: (product, target, sigma, lower and upper spec limit).
DEMO_PRODUCTS = (
    ("API-A", 99.5, 0.55, 98.0, 102.0),
    ("API-B", 100.0, 0.70, 97.5, 102.5),
)


def demo_catalog(spark: SparkSession) -> DataFrame:
    """Return a product catalog containing the two demo products."""
    schema = f"product string, target_pct double, sigma_pct double, {SPEC_LOWER} double, {SPEC_UPPER} double"
    return spark.createDataFrame(list(DEMO_PRODUCTS), schema)


def synthetic_results(
    catalog_df: DataFrame,
    seed: int = DEFAULT_SEED,
    batches_per_product: int = DEFAULT_BATCHES_PER_PRODUCT,
    calendar_days: int | None = None,
) -> DataFrame:
    """Generate valid measurements for each catalog product as its target plus a batch shift and per-result noise.

    Output is deterministic for a given seed on any cluster, and sample IDs do not depend on the table size.
    Batches are tested sequentially, three days apart. If test dates would run past the year 9999, set
    ``calendar_days`` to wrap them around after that many days.
    """
    product_lookup = Lookup.of(
        Series.of(catalog_df, [], ["product"]).numbered("product_no", 1).rows,
        ["product_no"],
    )
    calendar_days = (
        calendar_days
        or DAYS_BETWEEN_BATCHES * product_lookup.row_count * batches_per_product + 1
    )
    if calendar_days - 1 > (date.max - START_DAY).days:
        raise ValueError(
            "The test dates would run past the year 9999; give fewer calendar_days to start them over"
        )
    test_index = integer_divide(F.col("id"), REPLICATES)
    grid_df = catalog_df.sparkSession.range(
        product_lookup.row_count * batches_per_product * REPLICATES
    ).select(
        (test_index + 1).alias("test_no"),
        (integer_divide(test_index, batches_per_product) + 1).alias("product_no"),
        (test_index % batches_per_product + 1).alias("batch_no"),
        (F.col("id") % REPLICATES + 1).cast("int").alias("replicate"),
    )

    batch_key = ("product_no", "batch_no")
    sample_key = ("product_no", "batch_no", "replicate")
    # From batch 1000 on, a dash prevents ID collisions such as product 1, batch 1001 with product 11, batch 1.
    sample_id = F.when(
        F.col("batch_no") < 1000, F.format_string(_SAMPLE_ID, *sample_key)
    )
    sample_id = sample_id.otherwise(F.format_string("S-%d-%d-%d", *sample_key))
    day_offset = DAYS_BETWEEN_BATCHES * F.col("test_no") % calendar_days
    deviation = BATCH_SHIFT_IN_SIGMAS * draws.normal(
        seed, "shift", *batch_key
    ) + draws.normal(seed, "noise", *sample_key)
    results_df = product_lookup.attach(grid_df, salt_by=["batch_no"]).select(
        sample_id.alias("sample_id"),
        F.format_string("%s-%03d", "product", "batch_no").alias("batch_id"),
        "product",
        F.date_add(F.lit(START_DAY), day_offset.cast("int"))
        .cast("timestamp_ntz")
        .alias("test_date"),
        "replicate",
        F.bround(F.col("target_pct") + F.col("sigma_pct") * deviation, 3).alias(RESULT),
        SPEC_LOWER,
        SPEC_UPPER,
        F.format_string(
            "AN-%02d", draws.uniform_int(ANALYSTS, seed, "analyst", *sample_key)
        ).alias("analyst_id"),
        F.format_string(
            "HPLC-%02d", draws.uniform_int(INSTRUMENTS, seed, "unit", *sample_key)
        ).alias("instrument_id"),
    )
    return override_results(
        results_df,
        {_SAMPLE_ID % tuple(id_parts): value for *id_parts, value in INJECTED_RESULTS},
    )
