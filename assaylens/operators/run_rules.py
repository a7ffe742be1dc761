"""Control chart run rules, which detect a process shift even when no single point exceeds a control limit."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.numeric import FLOAT_TOLERANCE
from assaylens.operators.ordering import observation_order
from assaylens.scale.lookup import Lookup
from assaylens.scale.series import Series
from assaylens.schema import BATCH_TEST_KEY, RESULT

# Zone rules as (m, n, k): at least m of the last n points are more than k SDs from the mean on the same side.
ZONE_RULES = {
    "two_of_three": (2, 3, 2),
    "four_of_five": (4, 5, 1),
    "eight_one_side": (8, 8, 0),
}
TREND_RULE = "six_trending"
TREND_LENGTH = 6


def detect_rule_signals(results: DataFrame, limits: Lookup) -> DataFrame:
    """Return one row for each result and run rule that it triggers, with the ``direction`` of the pattern."""
    max_length = max(TREND_LENGTH, *(length for _, length, _ in ZONE_RULES.values()))
    lags = {f"back_{offset}": (RESULT, offset) for offset in range(1, max_length)}
    points = [F.col(name) for name in (RESULT, *lags)]
    observations = results.select("sample_id", *BATCH_TEST_KEY, "replicate", RESULT)
    with_lags = (
        Series.of(observations, ["product"], observation_order())
        .lagged(lags)
        .joined(limits)
        .rows
    )

    signs = {
        rule: _zone_sign(points[:length], min_points, num_sds)
        for rule, (min_points, length, num_sds) in ZONE_RULES.items()
    }
    signs[TREND_RULE] = _trend_sign(points[:TREND_LENGTH])
    direction = F.when(F.col("sign") > 0, "up").otherwise("down")
    return (
        with_lags.withColumns(signs)
        .unpivot(["sample_id", "product"], list(signs), "rule", "sign")
        .dropna(subset="sign")
        .select("sample_id", "rule", "product", direction.alias("direction"))
    )


def _zone_sign(points: list[Column], min_points: int, num_sds: int) -> Column:
    """Return 1 if the zone rule triggers above the mean, -1 if it triggers below, and null otherwise.

    ``points`` are ordered newest first, and the newest must itself exceed the threshold. A missing point makes
    the sum null.
    """
    deviations = [point - F.col("reference_mean") for point in points]
    sign = F.signum(deviations[0])
    threshold = num_sds * F.col("reference_sd") + FLOAT_TOLERANCE
    exceeds_threshold = [sign * deviation > threshold for deviation in deviations]
    return F.when(
        exceeds_threshold[0]
        & (sum(flag.cast("double") for flag in exceeds_threshold) >= min_points),
        sign,
    )


def _trend_sign(points: list[Column]) -> Column:
    """Return 1 or -1 if all points are present and strictly increase or decrease over time, and null otherwise."""
    diffs = [newer - older for newer, older in pairwise(points)]
    sign = F.when(F.least(*diffs) > FLOAT_TOLERANCE, 1.0).when(
        F.greatest(*diffs) < -FLOAT_TOLERANCE, -1.0
    )
    return F.when(points[-1].isNotNull(), sign)
