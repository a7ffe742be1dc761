"""Follow-up analysis of out-of-specification (OOS) results: retests, instrument context and linked failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.clock import (
    MICROS_PER_HOUR,
    day_of,
    hours_between,
    quarter_of,
    to_micros,
)
from assaylens.functions.status import out_of_spec, worst_status
from assaylens.operators.analysis import filter_batch_results
from assaylens.scale.components import connected_components
from assaylens.scale.lookup import Lookup
from assaylens.scale.ranges import sum_within_radius
from assaylens.scale.series import Series
from assaylens.scale.workspace import materialize, run_concurrently
from assaylens.schema import BATCH_TEST_KEY, OOS, OOT, RESULT

CONTEXT_HOURS = 24


def match_retests(results: DataFrame) -> DataFrame:
    """Match each failed batch test to the batch's next test and report whether it confirmed the failure."""
    batch_keys = ["product", "batch_id"]
    batch_results = filter_batch_results(results)
    failed_batches = Lookup.of(
        batch_results.where(out_of_spec()).select(*batch_keys).distinct(), batch_keys
    )
    batch_tests = (
        failed_batches.attach(batch_results, "semi")
        .groupBy(*BATCH_TEST_KEY)
        .agg(F.count_if(out_of_spec()).alias("oos_count"), F.avg(RESULT).alias("mean"))
    )
    with_retests = Series.of(batch_tests, batch_keys, [F.desc("test_date")]).lagged(
        {
            "retest_date": ("test_date", 1),
            "retest_mean_pct": ("mean", 1),
            "retest_failures": ("oos_count", 1),
        }
    )
    retest_failures = F.col("retest_failures")
    outcome = (
        F.when(retest_failures.isNull(), "not_retested")
        .when(retest_failures > 0, "confirmed")
        .otherwise("not_confirmed")
    )
    return with_retests.rows.where(F.col("oos_count") > 0).select(
        *BATCH_TEST_KEY,
        "oos_count",
        "retest_date",
        hours_between("test_date", "retest_date").alias("hours_to_retest"),
        "retest_mean_pct",
        outcome.alias("outcome"),
    )


def compute_batch_dispositions(summary: DataFrame) -> DataFrame:
    """Aggregate each batch's tests and derive the required ``action``.

    The action is ``hold`` if the latest test failed, ``investigate`` if an earlier one did (a passing retest does
    not override a failure), ``review`` if any test was out of trend, and ``none`` otherwise.
    """
    batches = summary.groupBy("product", "batch_id").agg(
        F.count("*").alias("test_count"),
        F.count_if(F.col("batch_status") == OOS).alias("failed_tests"),
        F.min("test_date").alias("first_test_date"),
        F.max("test_date").alias("last_test_date"),
        worst_status(F.max("oos_count") > 0, F.max("oot_count") > 0).alias(
            "worst_status"
        ),
        worst_status(
            *[F.max_by(name, "test_date") > 0 for name in ("oos_count", "oot_count")]
        ).alias("latest_status"),
    )
    action = (
        F.when(F.col("latest_status") == OOS, "hold")
        .when(F.col("worst_status") == OOS, "investigate")
        .when(F.col("worst_status") == OOT, "review")
    )
    return batches.withColumn("action", action.otherwise("none"))


def summarise_investigations(
    results: DataFrame, investigations: DataFrame
) -> DataFrame:
    """Count failures per product and quarter by investigation status: none, any open or all closed."""
    investigation_status = investigations.groupBy("sample_id").agg(
        F.bool_or(F.col("closed_at").isNull()).alias("is_open"),
        F.max("closed_at").alias("closed_at"),
    )
    is_open = F.col("is_open")
    return (
        Lookup.of(investigation_status, ["sample_id"])
        .attach(results.where(out_of_spec()), "left")
        .groupBy("product", quarter_of().alias("quarter"))
        .agg(
            F.count("*").alias("oos_count"),
            F.count_if(is_open.isNull()).alias("uninvestigated_count"),
            F.count_if(is_open).alias("open_count"),
            F.count_if(~is_open).alias("closed_count"),
            F.avg(F.when(~is_open, hours_between("test_date", "closed_at") / 24)).alias(
                "mean_days_to_close"
            ),
        )
    )


def compute_instrument_context(
    results: DataFrame, hours: int = CONTEXT_HOURS
) -> DataFrame:
    """For each failure, aggregate the other results from the same instrument within ``hours`` before or after."""
    required_columns = ("sample_id", "instrument_id", "product", "test_date", RESULT)
    timestamped = results.select(
        *required_columns, to_micros().alias("instant"), out_of_spec().alias("failed")
    )
    failures = materialize(timestamped.where("failed"))

    def sum_around_failures(df: DataFrame, keys: list[str], **values: Column) -> Lookup:
        with_failure_ids = df.dropna(subset="instrument_id").withColumn(
            "sample_id", F.when(is_failure, F.col("sample_id"))
        )
        return sum_within_radius(
            with_failure_ids,
            keys,
            "instant",
            hours * MICROS_PER_HOUR,
            values,
            "sample_id",
        )

    one, is_failure = F.lit(1), F.col("failed")
    instrument_totals, same_product_totals = run_concurrently(
        results.sparkSession,
        lambda: sum_around_failures(
            timestamped,
            ["instrument_id"],
            results=one,
            failures=is_failure.cast("int"),
            total=F.col(RESULT),
        ),
        lambda: sum_around_failures(
            failures, ["instrument_id", "product"], own_failures=one
        ),
    )
    context = same_product_totals.attach(
        instrument_totals.attach(failures, "left"), "left"
    )
    return context.fillna(0, subset=["results", "failures", "own_failures"]).select(
        "sample_id",
        "instrument_id",
        "test_date",
        F.col("results").alias("neighbour_count"),
        F.col("failures").alias("neighbour_oos_count"),
        (F.col("failures") - F.col("own_failures")).alias("other_product_oos_count"),
        F.try_divide("total", "results").alias("neighbour_mean_pct"),
    )


def group_linked_failures(results: DataFrame) -> DataFrame:
    """Group failures into cases: connected components linked by a shared batch or a shared instrument and day.

    The ``case_id`` is the smallest sample id in the case.
    """
    batch_keys = ["product", "batch_id"]
    shift_keys = ["instrument_id", "day"]
    failures = materialize(
        results.where(out_of_spec())
        .withColumn("day", day_of())
        .select("sample_id", "test_date", *batch_keys, *shift_keys)
    )

    # Each batch and each instrument-day is a node, identified by its smallest failed sample id. Each failure
    # is an edge between its two nodes, so the graph grows linearly with the failures rather than quadratically.
    with_nodes = failures
    for node_column, keys in {
        "batch_node": batch_keys,
        "shift_node": shift_keys,
    }.items():
        nodes = (
            failures.dropna(subset=keys)
            .groupBy(*keys)
            .agg(F.min("sample_id").alias(node_column))
        )
        with_nodes = Lookup.of(nodes, keys).attach(
            with_nodes, "left", keys_as_in=failures
        )
    node = F.coalesce("batch_node", "shift_node", "sample_id").alias("node")
    edges = materialize(
        with_nodes.select(
            "sample_id", "test_date", node, F.col("shift_node").alias("neighbour")
        )
    )
    members = materialize(
        Lookup.of(connected_components(edges), ["node"])
        .attach(edges, "left")
        .select(
            "sample_id", "test_date", F.coalesce("component", "node").alias("component")
        )
    )
    cases = members.groupBy("component").agg(
        F.min("sample_id").alias("case_id"),
        F.count("*").alias("case_size"),
        F.min("test_date").alias("case_first_test"),
        F.max("test_date").alias("case_last_test"),
    )
    return (
        Lookup.of(cases, ["component"]).attach(members).drop("test_date", "component")
    )
