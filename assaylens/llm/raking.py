"""Iterative proportional fitting (Deming and Stephan, 1940) over an arbitrarily large table of cells.

A cell's sampling rate is the product of one factor per category, and its probability is that rate capped at 1.
Raking rescales the factors one dimension at a time until the expected token counts match all marginal targets.

Most iterations are spent on the few large categories, whose factors are strongly coupled. These run on the driver,
on a summary that pools the remaining categories of each dimension. In between, a Spark sweep fits a separate factor
for each pooled category. Both update types converge to the same factors, so pooling affects only the cost.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import LoopState, materialize_as_table

# Driver-side iterations are cheap, so they converge to this fraction of the tolerance.
_SUMMARY_PRECISION = 1e-3


@dataclass(frozen=True)
class Raking:
    """A raking solver that stops once all token shares are within ``tolerance`` of their targets.

    ``iterations`` limits the driver-side iterations and ``sweeps`` limits the Spark passes. The summary has at most
    two rows per combination of the top ``leading_categories`` categories and pools across all dimensions.
    """

    tolerance: float = 1e-6
    iterations: int = 2000
    sweeps: int = 50
    leading_categories: int = 64

    def calibrate(
        self, cells: DataFrame, dimension_count: int, budget: float
    ) -> tuple[DataFrame, float]:
        """Return the sampling ``probability`` per ``cell`` and the maximum error between a share and its target.

        Each cell must have positive ``tokens`` and arrays of ``categories`` and their ``weights``, with no nulls.
        ``budget`` is the fraction of all tokens to keep. Cells with a weight of 0 are never sampled and are omitted.
        In a pooled dimension, individual shares may be tiny, so the error is summed over all its categories.
        """
        cells = materialize_as_table(cells)
        is_eligible = F.array_min("weights") > 0
        total_tokens, eligible_tokens = cells.agg(
            F.sum("tokens"), F.sum(F.when(is_eligible, F.col("tokens")))
        ).first()
        token_budget = float(min(budget * (total_tokens or 0), eligible_tokens or 0))
        if token_budget <= 0:
            return (
                cells.select("cell", F.lit(0.0).alias("probability")).where(
                    F.lit(False)
                ),
                0.0,
            )

        cells = cells.where(is_eligible).withColumn(
            "log_rate", F.log(F.lit(token_budget / eligible_tokens))
        )
        targets = _allocate_budget(cells, dimension_count, token_budget)
        margins = _Margin.leading(
            targets, dimension_count, token_budget, self.leading_categories
        )
        cells, summary_error = self._rake_summary(cells, margins, token_budget)

        pooled_margins = [margin for margin in margins if margin.has_pool]
        pooled_error = 0.0
        state = LoopState()
        for _ in range(self.sweeps if pooled_margins else 0):
            pooled_error = 0.0
            for margin in pooled_margins:
                cells, token_error = _rake_dimension(cells, targets, margin.dimension)
                pooled_error = max(pooled_error, token_error / token_budget)
            cells, summary_error = self._rake_summary(
                state.advance(cells), margins, token_budget
            )
            if pooled_error <= self.tolerance:
                break
        return cells.select("cell", _sampling_probability().alias("probability")), max(
            summary_error, pooled_error
        )

    def _rake_summary(
        self, cells: DataFrame, margins: Sequence["_Margin"], token_budget: float
    ) -> tuple[DataFrame, float]:
        """Fit the rates to the targets of the top categories and pools. Return the cells and the residual error."""
        # Aggregate capped and uncapped cells separately so that the summary preserves the expected token count.
        log_mean_rate = F.log(
            F.sum(F.col("tokens") * _sampling_probability()) / F.sum("tokens")
        )
        summary = cells.groupBy(
            F.array(*[margin.place for margin in margins]), F.col("log_rate") >= 0
        ).agg(F.sum("tokens"), F.greatest(log_mean_rate, F.min("log_rate")))
        target_indices, _, tokens, log_rates = map(
            np.array, zip(*sorted(summary.collect()))
        )

        log_factors = [np.zeros(len(margin.goals)) for margin in margins]
        max_error = 1.0
        for _ in range(self.iterations):
            max_error = 0.0
            for margin, indices, log_factor in zip(
                margins, target_indices.T, log_factors
            ):
                expected = np.bincount(
                    indices,
                    tokens * np.exp(np.minimum(log_rates, 0)),
                    len(margin.goals),
                )
                max_error = max(
                    max_error, np.abs(expected - margin.goals).max() / token_budget
                )
                is_adjustable = (expected > 0) & (margin.goals > 0)
                step = np.log(
                    np.divide(
                        margin.goals,
                        expected,
                        out=np.ones(len(expected)),
                        where=is_adjustable,
                    )
                )
                log_factor += step
                log_rates += step[indices]
            if max_error <= self.tolerance * _SUMMARY_PRECISION:
                break
        adjustment = sum(
            F.lit(factors.tolist())[margin.place]
            for margin, factors in zip(margins, log_factors)
        )
        return cells.withColumn("log_rate", F.col("log_rate") + adjustment), float(
            max_error
        )


@dataclass(frozen=True)
class _Margin:
    """One dimension of the summary. ``goals`` holds the pool's target, then the targets of the top ``categories``."""

    dimension: int
    categories: list[str]
    goals: np.ndarray
    has_pool: bool

    @classmethod
    def leading(
        cls, targets: DataFrame, dimension_count: int, token_budget: float, top_n: int
    ) -> list["_Margin"]:
        rank = F.row_number().over(
            Window.partitionBy("dimension").orderBy(F.desc("goal"), "category")
        )
        top_rows = sorted(
            targets.select(rank.alias("rank"), "*")
            .where(F.col("rank") <= top_n + 1)
            .collect()
        )
        margins = []
        for dimension in range(dimension_count):
            rows = [row for row in top_rows if row.dimension == dimension]
            names = [row.category for row in rows[:top_n]]
            top_targets = [row.goal for row in rows[:top_n]]
            margins.append(
                cls(
                    dimension,
                    names,
                    np.array([token_budget - sum(top_targets), *top_targets]),
                    len(rows) > top_n,
                )
            )
        return margins

    @property
    def place(self) -> Column:
        """The index of a cell's target in ``goals``."""
        return F.array_position(
            F.lit(self.categories).cast("array<string>"),
            F.col("categories")[self.dimension],
        )


def _allocate_budget(
    cells: DataFrame, dimension_count: int, token_budget: float
) -> DataFrame:
    """Allocate each category's ``goal`` by weight, redistributing any excess over its available tokens."""
    supply, weight = F.col("supply"), F.col("weight")
    categories = materialize_as_table(
        cells.select(
            "tokens",
            "weights",
            F.posexplode("categories").alias("dimension", "category"),
        )
        .groupBy("dimension", "category")
        .agg(
            F.sum("tokens").alias("supply"),
            F.max(F.get("weights", "dimension")).alias("weight"),
        )
    )

    def compute_next_level(dimension: int, level: float) -> Column:
        """Return the water-filling level (tokens per unit weight) that spends the budget if no more categories saturate."""
        in_dimension = F.col("dimension") == dimension
        is_saturated = supply <= level * weight
        remaining = token_budget - F.zeroifnull(
            F.sum(F.when(in_dimension & is_saturated, supply))
        )
        return F.greatest(
            F.try_divide(
                remaining, F.sum(F.when(in_dimension & ~is_saturated, weight))
            ),
            F.lit(level),
        )

    prev_levels, levels = None, [0.0] * dimension_count
    while prev_levels is None or not np.allclose(
        prev_levels, levels, rtol=1e-13, atol=0
    ):
        prev_levels, levels = levels, list(
            categories.agg(
                *[compute_next_level(*entry) for entry in enumerate(levels)]
            ).first()
        )
    target = F.least(supply, weight * F.get(F.lit(levels), "dimension"))
    return categories.select("dimension", "category", target.alias("goal"))


def _rake_dimension(
    cells: DataFrame, targets: DataFrame, dimension: int
) -> tuple[DataFrame, float]:
    """Scale every category of a dimension towards its target.

    Return the updated cells and the total absolute error in tokens before the update.
    """
    cells = cells.withColumn("category", F.col("categories")[dimension])
    sampled_tokens = F.col("tokens") * _sampling_probability()
    target = F.col("goal")
    expected = F.col("expected")
    totals = cells.groupBy("category").agg(
        F.sum(sampled_tokens).alias("expected"),
        F.sum(F.when(F.col("log_rate") < 0, sampled_tokens)).alias("uncapped"),
    )
    # Only uncapped cells can make up a token shortfall.
    factor = F.greatest(
        F.try_divide(target, expected), 1 + F.try_divide(target - expected, "uncapped")
    )
    steps = totals.join(
        targets.where(F.col("dimension") == dimension), "category"
    ).select(
        "category",
        F.zeroifnull(F.log(factor)).alias("step"),
        F.abs(target - expected).alias("missed"),
    )
    steps = Lookup.of(steps, ["category"])
    updated_cells = steps.attach(cells, salt_by=["cell"]).withColumn(
        "log_rate", F.col("log_rate") + F.col("step")
    )
    return (
        updated_cells.drop(*steps.table.columns),
        steps.table.agg(F.sum("missed")).first()[0],
    )


def _sampling_probability() -> Column:
    return F.exp(F.least("log_rate", F.lit(0.0)))
