"""Sliding range sums computed without a self-join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.scale.lookup import Lookup
from assaylens.scale.series import Series

# Sort order for events at the same position. The start and end values also give their direction from the centre.
_RANGE_START, _VALUES, _RANGE_END = -1, 0, 1


def sum_within_radius(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    radius: int,
    values: Mapping[str, Column],
    centre_col: str,
) -> Lookup:
    """For each centre row, sum ``values`` over the other rows with the same key within ``radius`` (inclusive).

    ``position_col`` is an integer column. ``centre_col`` identifies each centre row and is null for all other rows;
    the result is keyed by it.

    Positions are bucketed into panes of width ``radius``. A range then has four segments: a suffix of the previous
    pane, the parts of the centre's pane before and after it, and a prefix of the next pane. Each is a forward or
    backward running total. Nothing is subtracted, so large values outside the range cannot cause rounding errors.
    """
    sums = df.groupBy(*keys, position_col, centre_col).agg(
        *[F.sum(expr).alias(name) for name, expr in values.items()]
    )
    kinds = F.when(F.col(centre_col).isNull(), F.lit([_VALUES])).otherwise(
        F.lit([_RANGE_START, _VALUES, _RANGE_END])
    )
    kind = F.col("_kind")
    event_position = F.col("_at")
    events = (
        sums.withColumn("_kind", F.explode(kinds))
        .withColumn("_at", F.col(position_col) + kind * radius)
        .withColumn("_pane", event_position - F.pmod(event_position, F.lit(radius)))
    )

    def add_running_totals(series: Series, suffix: str) -> Series:
        terms = {
            f"{name}_{suffix}": F.when(kind == _VALUES, F.col(name)) for name in values
        }
        return series.running_totals(terms, include_current=False)

    def sum_segments(name: str) -> Column:
        before = F.when(kind != _RANGE_START, F.col(f"{name}_before"))
        after = F.when(kind != _RANGE_END, F.col(f"{name}_after"))
        return (F.sum(before) + F.sum(after)).alias(name)

    ordered = Series.of(events, [*keys, "_pane"], ["_at", "_kind", centre_col])
    forward = add_running_totals(ordered, "before").rows
    backward = add_running_totals(ordered.reversed(), "after").rows
    segments = forward.unionByName(backward, allowMissingColumns=True).dropna(
        subset=centre_col
    )
    return Lookup.of(
        segments.groupBy(centre_col).agg(*map(sum_segments, values)), [centre_col]
    )
