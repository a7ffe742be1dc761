"""Ranks, top-N rows and exact quantiles, computed without moving a whole group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylens.scale.lookup import Lookup
from assaylens.scale.series import Series
from assaylens.scale.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies a small limit on ``row_number`` both before and after the shuffle, so each task
    shuffles at most ``n`` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group, comparing ``recency_cols`` in order."""
    return top_n_per_group(
        df, keys, [F.desc(column) for column in recency_cols], 1, "_rank"
    ).drop("_rank")


def with_global_rank(
    df: DataFrame,
    order_col: str,
    rank_col: str,
    *,
    salt_by: Sequence[str],
    descending: bool = False
) -> DataFrame:
    """Add a global rank by ``order_col``: 1 plus the number of strictly preceding rows, so ties share a rank."""
    df = materialize(df)
    counts = df.groupBy(order_col).agg(F.count("*").alias("_tied"))
    cumulative = Series.of(
        counts, [], [F.desc(order_col) if descending else F.asc(order_col)]
    ).running_totals({"_ahead": F.col("_tied")}, include_current=False)
    ranks = cumulative.rows.select(order_col, (F.col("_ahead") + 1).alias(rank_col))
    return Lookup.of(ranks, [order_col]).attach(df, salt_by=salt_by)


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values and their counts as ``value`` and ``occurrences``.

    Instruments report only a few decimal places, so the output is far smaller than the input.
    """
    return df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("occurrences")
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles for each group in the output of :func:`value_counts`.

    Quantile q of n values is linearly interpolated at the 0-based position q(n - 1). Keys must not be null.
    """
    series = Series.of(counts, keys, ["value"])
    group_sizes = series.rows.groupBy(*keys).agg(
        F.sum("occurrences").alias("value_count")
    )
    cumulative = series.running_totals(
        {"_below": F.col("occurrences")}, include_current=False
    )

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("_below") <= position, F.col("value")))

    def interpolate_quantile(quantile: float) -> Column:
        position = quantile * (F.col("value_count") - 1)
        low = get_value_at(F.floor(position))
        high = get_value_at(F.ceil(position))
        return F.when(low == high, low).otherwise(
            low + (high - low) * (position - F.floor(position))
        )

    return (
        cumulative.joined(Lookup.of(group_sizes, keys))
        .rows.groupBy(*keys, "value_count")
        .agg(
            *[
                interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ]
        )
    )
