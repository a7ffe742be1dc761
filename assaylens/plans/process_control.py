"""Statistical process control: patterns in sequences of results and batch means that single-point limits miss."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.operators import batch_charts
from assaylens.operators.analysis import Analysis, baseline_results, batch_means
from assaylens.operators.reports import batch_changes
from assaylens.operators.run_rules import detect_rule_signals
from assaylens.plans.shared_sql import (
    ANALYSIS_CTES,
    CHART_ORDER,
    IN_BATCH_TEST,
    IN_SPEC,
    round_sql,
    snap_to_zero_sql,
)
from assaylens.sources.tables import read_results

_BATCH_WINDOW = "WINDOW in_turn AS (PARTITION BY product ORDER BY test_date, batch_id)"


def _build_chart_ctes(condition: str) -> str:
    """Build the CTEs for ``charted``: batch means of the results matching ``condition``, with centre and sigma."""
    return f"""
means AS (
    SELECT product, batch_id, test_date, avg(assay_result_pct) AS mean_assay_pct,
        row_number() OVER in_turn AS position, abs(mean_assay_pct - lag(mean_assay_pct) OVER in_turn) AS step
    FROM assay_results WHERE {IN_BATCH_TEST} AND {condition} GROUP BY product, batch_id, test_date {_BATCH_WINDOW}),
charted AS (
    SELECT *, avg(mean_assay_pct) OVER whole AS centre, avg(step) OVER whole / 1.128 AS sigma
    FROM means WINDOW whole AS (PARTITION BY product) QUALIFY sigma IS NOT NULL)"""


def run_rule_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs and trends on each product's control chart."""
    results = read_results(spark, data_dir)
    return detect_rule_signals(results, Analysis.fit(results).limits)


RUN_RULE_SIGNALS_SQL = f"""
WITH {ANALYSIS_CTES},
sided AS (
    SELECT sample_id, product, direction, reference_sd AS sd, row_number() OVER in_turn AS position,
        if(direction = 'up', 1, -1) * (assay_result_pct - reference_mean) AS away,
        if(direction = 'up', 1, -1) * (assay_result_pct - lag(assay_result_pct) OVER in_turn) AS step
    FROM (SELECT *, unnest(['up', 'down']) AS direction FROM analysed)
    WINDOW in_turn AS (PARTITION BY product, direction ORDER BY {CHART_ORDER})),
tested AS (
    SELECT sample_id, product, direction,
        position >= 3 AND away - 2 * sd > 1e-9
            AND count_if(away - 2 * sd > 1e-9) OVER (in_turn ROWS 2 PRECEDING) >= 2 AS two_of_three,
        position >= 5 AND away - sd > 1e-9
            AND count_if(away - sd > 1e-9) OVER (in_turn ROWS 4 PRECEDING) >= 4 AS four_of_five,
        count_if(away > 1e-9) OVER (in_turn ROWS 7 PRECEDING) = 8 AS eight_one_side,
        count_if(step > 1e-9) OVER (in_turn ROWS 4 PRECEDING) = 5 AS six_trending
    FROM sided WINDOW in_turn AS (PARTITION BY product, direction ORDER BY position))
SELECT sample_id, rule, product, direction
FROM tested UNPIVOT (holds FOR rule IN (two_of_three, four_of_five, eight_one_side, six_trending))
WHERE holds"""


def batch_mean_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an individuals chart of batch means with moving-range control limits, to detect whole-batch shifts."""
    return batch_charts.compute_individuals_chart(
        batch_means(read_results(spark, data_dir))
    )


BATCH_MEAN_CONTROL_CHART_SQL = f"""
WITH {_build_chart_ctes("true")}
SELECT product, batch_id, test_date, mean_assay_pct, {snap_to_zero_sql("step")} AS moving_range, centre,
    centre - 3 * sigma AS lower_limit, centre + 3 * sigma AS upper_limit,
    abs(mean_assay_pct - centre) > 3 * sigma + 1e-9 AS is_signal
FROM charted"""


def batch_mean_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average of each product's in-spec batch means, to detect slow drift."""
    return batch_charts.compute_ewma_chart(
        batch_means(baseline_results(read_results(spark, data_dir)))
    )


BATCH_MEAN_EWMA_SQL = f"""
WITH RECURSIVE {_build_chart_ctes(IN_SPEC)},
smoothed AS (
    SELECT product, 0::BIGINT AS position, centre AS ewma FROM charted WHERE position = 1
    UNION ALL
    SELECT charted.product, charted.position, 0.2 * mean_assay_pct + 0.8 * ewma
    FROM smoothed JOIN charted ON charted.product = smoothed.product AND charted.position = smoothed.position + 1)
SELECT product, batch_id, test_date, position, mean_assay_pct, ewma,
    centre - sigma * sqrt(1 - 0.64 ** position) AS lower_limit,
    centre + sigma * sqrt(1 - 0.64 ** position) AS upper_limit,
    ewma < lower_limit - 1e-9 OR ewma > upper_limit + 1e-9 AS is_signal
FROM charted JOIN smoothed USING (product, position)"""


def batch_mean_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a two-sided CUSUM chart of each product's in-spec batch means, to detect small sustained shifts."""
    return batch_charts.compute_cusum_chart(
        batch_means(baseline_results(read_results(spark, data_dir)))
    )


BATCH_MEAN_CUSUM_SQL = f"""
WITH RECURSIVE {_build_chart_ctes(IN_SPEC)},
sums AS (
    SELECT product, 0::BIGINT AS position, 0::DOUBLE AS high, 0::DOUBLE AS low FROM charted WHERE position = 1
    UNION ALL
    SELECT charted.product, charted.position, greatest(high + (mean_assay_pct - centre) - sigma / 2, 0),
        greatest(low + (centre - mean_assay_pct) - sigma / 2, 0)
    FROM sums JOIN charted ON charted.product = sums.product AND charted.position = sums.position + 1)
SELECT product, batch_id, test_date, mean_assay_pct, {snap_to_zero_sql("high")} AS cusum_high,
    {snap_to_zero_sql("low")} AS cusum_low, greatest(high, low) > 5 * sigma + 1e-9 AS is_signal
FROM charted JOIN sums USING (product, position)"""


def largest_batch_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five largest absolute changes between consecutive batch means."""
    means = batch_means(Analysis.fit(read_results(spark, data_dir)).analysed)
    return batch_charts.find_largest_shifts(batch_changes(means))


LARGEST_BATCH_SHIFTS_SQL = f"""
WITH {ANALYSIS_CTES},
changes AS (
    SELECT product, batch_id, test_date, lag(batch_id) OVER in_turn AS previous_batch_id,
        {round_sql("mean_assay_pct - lag(mean_assay_pct) OVER in_turn")} AS change_from_previous
    FROM summary {_BATCH_WINDOW} QUALIFY previous_batch_id IS NOT NULL)
SELECT product, (row_number() OVER by_size)::INT AS shift_rank, * EXCLUDE product
FROM changes
WINDOW by_size AS (PARTITION BY product ORDER BY abs(change_from_previous) DESC, test_date, batch_id)
QUALIFY shift_rank <= 5"""


def flagged_batch_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive flagged batch tests, which suggest a persistent problem."""
    return batch_charts.find_flagged_streaks(
        Analysis.fit(read_results(spark, data_dir)).batch_summary
    )


FLAGGED_BATCH_STREAKS_SQL = f"""
WITH {ANALYSIS_CTES},
flagged AS (
    SELECT *, position - row_number() OVER in_turn AS streak
    FROM (SELECT *, row_number() OVER in_turn AS position FROM summary {_BATCH_WINDOW})
    WHERE oos_count + oot_count > 0 {_BATCH_WINDOW})
SELECT product, arg_min(batch_id, position) AS first_batch_id, min(test_date) AS first_test_date,
    arg_max(batch_id, position) AS last_batch_id, max(test_date) AS last_test_date,
    count(*) AS streak_length, count(*) FILTER (oos_count > 0) AS oos_tests
FROM flagged GROUP BY product, streak HAVING count(*) > 1"""
