"""Mine a small set of patterns that explain most of the excess failures, using sequential covering."""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from assaylens.functions.clock import month_of
from assaylens.functions.status import out_of_spec
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize

DIMENSIONS = ("product", "instrument_id", "analyst_id", "month")
# Minimum support: fewer failures than this are treated as an isolated incident.
MINIMUM_FAILURES = 5
# Log-likelihood ratios below this occur by chance when testing a few million combinations.
MINIMUM_EVIDENCE = 15.0

_COUNT_COLUMNS = ("result_count", "oos_count")


def failure_patterns(results_df: DataFrame, max_patterns: int = 10) -> DataFrame:
    """Return up to ``max_patterns`` combinations of product, instrument, analyst and month, strongest first.

    A pattern constrains one to four of these dimensions, with null as a wildcard. Each iteration selects the
    combination whose failure rate most significantly exceeds that of the remaining results, by the binomial
    log-likelihood ratio (``evidence``), then removes the results it covers. No failure is counted twice, so a
    pattern's metrics include only results not covered by a higher-ranked pattern.
    """
    cells_df = materialize(
        results_df.withColumn("month", month_of())
        .groupBy(*DIMENSIONS)
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(out_of_spec()).alias("oos_count"),
        )
    )
    total_results, total_failures = cells_df.agg(
        *[F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS]
    ).first()
    combination = _combinations()
    # Failures are rare, so prune combinations by failure count before aggregating all results.
    grouped_failures = (
        cells_df.where("oos_count > 0")
        .select(combination, "oos_count")
        .groupBy(*DIMENSIONS)
    )
    frequent_df = grouped_failures.agg(F.sum("oos_count").alias("oos_count")).where(
        F.col("oos_count") >= MINIMUM_FAILURES
    )
    candidate_lookup = Lookup.of(frequent_df.drop("oos_count"), DIMENSIONS)

    def explode_counts(df: DataFrame, sign: int) -> DataFrame:
        signed_counts = [(sign * F.col(name)).alias(name) for name in _COUNT_COLUMNS]
        exploded_df = df.select(
            combination, *signed_counts, F.xxhash64(*DIMENSIONS).alias("cell")
        )
        return candidate_lookup.attach(
            exploded_df, "semi", salt_by=["cell"], match_nulls=True
        ).drop("cell")

    candidates_df = _aggregate_candidates(explode_counts(cells_df, 1))

    pattern_dfs = []
    for rank in range(1, max_patterns + 1):
        pattern_dfs.append(
            materialize(
                _select_best_candidate(
                    candidates_df, total_results, total_failures, rank
                )
            )
        )
        pattern = pattern_dfs[-1].first()
        if pattern is None or rank == max_patterns:
            break
        count_deltas_df = explode_counts(cells_df.where(_matches(pattern)), -1)
        candidates_df = _aggregate_candidates(candidates_df.union(count_deltas_df))
        cells_df = cells_df.where(~_matches(pattern))
        total_results = total_results - pattern.result_count
        total_failures = total_failures - pattern.oos_count
    return reduce(DataFrame.union, pattern_dfs)


def _combinations() -> Column:
    """Explode a cell into one row per combination of its non-null values, with null for the other dimensions."""

    def project_subset(subset: tuple[str, ...]) -> Column:
        all_non_null = reduce(and_, (F.col(name).isNotNull() for name in subset))
        values = [
            (F.col(name) if name in subset else F.lit(None)).alias(name)
            for name in DIMENSIONS
        ]
        return F.when(all_non_null, F.struct(*values))

    subsets = [
        subset
        for size in range(1, len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    return F.inline(F.array_compact(F.array(*map(project_subset, subsets))))


def _aggregate_candidates(counts_df: DataFrame) -> DataFrame:
    """Sum counts per combination and prune those below minimum support, which is safe as counts never increase."""
    totals_df = counts_df.groupBy(*DIMENSIONS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return materialize(totals_df.where(F.col("oos_count") >= MINIMUM_FAILURES))


def _matches(pattern: Row) -> Column:
    return reduce(
        and_,
        (
            F.col(name).eqNullSafe(pattern[name])
            for name in DIMENSIONS
            if pattern[name] is not None
        ),
    )


def _select_best_candidate(
    candidates_df: DataFrame, total_results: int, total_failures: int, rank: int
) -> DataFrame:
    """Return the highest-evidence candidate with excess failures, or no rows if none reaches ``MINIMUM_EVIDENCE``."""
    result_count, oos_count = map(F.col, _COUNT_COLUMNS)
    evidence = (
        _log_likelihood(oos_count, result_count)
        + _log_likelihood(total_failures - oos_count, total_results - result_count)
        - _log_likelihood(F.lit(total_failures), F.lit(total_results))
    )
    expected_oos = result_count * F.try_divide(
        total_failures - oos_count, total_results - result_count
    )
    scored_df = candidates_df.select(
        F.lit(rank).alias("pattern_rank"),
        "*",
        (100.0 * oos_count / result_count).alias("oos_rate_pct"),
        expected_oos.alias("expected_oos"),
        (oos_count - expected_oos).alias("excess_oos"),
        evidence.alias("evidence"),
    )
    num_conditions = sum(F.col(name).isNotNull().cast("int") for name in DIMENSIONS)
    significant_df = scored_df.where(
        (F.col("excess_oos") > 0) & (F.col("evidence") >= MINIMUM_EVIDENCE)
    )
    return significant_df.orderBy(
        F.desc("evidence"), num_conditions, *DIMENSIONS
    ).limit(1)


def _log_likelihood(failures: Column, total: Column) -> Column:
    """Return the binomial log-likelihood at the observed rate. Spark's log(0) is null, so such terms become zero."""
    return sum(
        F.zeroifnull(count * F.log(F.try_divide(count, total)))
        for count in (failures, total - failures)
    )
