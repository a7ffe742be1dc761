"""Separate instrument bias from product level by fitting both jointly.

The model is ``result = product level + instrument offset``, with a unit ridge penalty on the offsets.
Given the offsets, each level is a simple mean. That leaves a symmetric positive definite system with
one unknown per instrument, which is solved by preconditioned conjugate gradients. Vectors are stored
as DataFrames and each iteration is two joins over the product-instrument cells, so the number of
instruments and products is not limited by a single machine.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.functions.numeric import finite_or_null
from assaylens.operators.analysis import baseline_results
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import LoopState, materialize
from assaylens.schema import RESULT

# All eigenvalues of the system are at least 1, so the residual norm bounds the error in the offsets.
_ABSOLUTE_TOLERANCE = 1e-9
_RELATIVE_TOLERANCE = 1e-12
# Convergence takes about ten iterations when labs share products. Reaching this limit raises an error.
_STEP_LIMIT = 10_000


@dataclass(frozen=True)
class InstrumentEffects:
    """Fitted ``levels`` per product and ``offsets`` per instrument."""

    levels: DataFrame
    offsets: DataFrame


def fit_instrument_effects(results: DataFrame) -> InstrumentEffects:
    """Fit the model to in-spec results with a non-null product and instrument.

    Infinite results can pass a one-sided specification but have no least-squares fit, so they are excluded.
    """
    finite_results = results.where(finite_or_null(F.col(RESULT)).isNotNull())
    cells = _Cells.of(baseline_results(finite_results).dropna(subset="instrument_id"))
    solution = _solve_offsets(cells)
    overall_mean = cells.table.agg(F.try_divide(F.sum("total"), F.sum("size"))).first()[
        0
    ]
    offsets = cells.instruments.table.join(
        solution.select("instrument_id", "offset"), "instrument_id"
    ).select(
        "instrument_id",
        "result_count",
        "raw_mean_pct",
        F.col("offset").alias("offset_pct"),
        (F.col("offset") + F.lit(overall_mean)).alias("adjusted_mean_pct"),
    )
    level = F.sum(F.col("total") - F.col("size") * F.col("offset")) / F.sum("size")
    levels = (
        cells.with_vector(solution, "offset")
        .groupBy("product")
        .agg(level.alias("level_pct"))
    )
    return InstrumentEffects(levels, offsets)


@dataclass(frozen=True)
class _Cells:
    """Sufficient statistics for the fit: the count and sum of results per product and instrument."""

    table: DataFrame
    products: Lookup
    instruments: Lookup

    @classmethod
    def of(cls, results: DataFrame) -> "_Cells":
        size, total = F.col("size"), F.col("total")
        table = materialize(
            results.groupBy("product", "instrument_id").agg(
                F.count("*").alias("size"), F.sum(RESULT).alias("total")
            )
        )
        product_totals = table.groupBy("product").agg(
            F.sum(size).alias("product_size"),
            (F.sum(total) / F.sum(size)).alias("product_mean"),
        )
        products = Lookup.of(product_totals, ["product"])
        equations = (
            products.attach(table, salt_by=["instrument_id"])
            .groupBy("instrument_id")
            .agg(
                F.sum(size).alias("result_count"),
                (F.sum(total) / F.sum(size)).alias("raw_mean_pct"),
                (1 + F.sum(size * (1 - size / F.col("product_size")))).alias(
                    "diagonal"
                ),
                F.sum(total - size * F.col("product_mean")).alias("residual"),
            )
        )
        return cls(table, products, Lookup.of(equations, ["instrument_id"]))

    def with_vector(self, state: DataFrame, vector_col: str) -> DataFrame:
        """Join the ``vector_col`` column of ``state`` to the cells by instrument."""
        entries = self.instruments.with_table(state.select("instrument_id", vector_col))
        return entries.attach(self.table, salt_by=["product"])

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add ``image``, the matrix-vector product of the system matrix and ``direction``."""
        size = F.col("size")
        direction = F.col("direction")
        cells = self.with_vector(state, "direction")
        product_means = cells.groupBy("product").agg(
            (F.sum(size * direction) / F.sum(size)).alias("absorbed")
        )
        demeaned_sums = (
            self.products.with_table(product_means)
            .attach(cells, salt_by=["instrument_id"])
            .groupBy("instrument_id")
            .agg(F.sum(size * (direction - F.col("absorbed"))).alias("image"))
        )
        return state.join(demeaned_sums, "instrument_id").withColumn(
            "image", F.col("image") + direction
        )


def _solve_offsets(cells: _Cells) -> DataFrame:
    """Solve for the offsets. They sum to zero, so searching only zero-sum vectors saves iterations."""
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("diagonal")
    state = cells.instruments.table.select(
        "instrument_id",
        diagonal,
        residual,
        F.lit(0.0).alias("offset"),
        F.lit(0.0).alias("direction"),
    )
    state = state.withColumn(
        "residual", residual - F.lit(state.agg(F.avg(residual)).first()[0])
    )
    tolerance = None
    previous_rho = math.inf
    loop_state = LoopState()
    for _ in range(_STEP_LIMIT):
        residual_norm, rho, preconditioned_mean = state.agg(
            F.sqrt(F.var_pop(residual) * F.count("*")),
            F.sum(residual * residual / diagonal),
            F.avg(residual / diagonal),
        ).first()
        if residual_norm is None:
            return state
        if not math.isfinite(residual_norm):
            raise ValueError(
                "Instrument effects cannot be fitted to results whose squares overflow"
            )
        tolerance = tolerance or max(
            _ABSOLUTE_TOLERANCE, _RELATIVE_TOLERANCE * residual_norm
        )
        if residual_norm <= tolerance:
            return state

        next_direction = (
            residual / diagonal - preconditioned_mean + rho / previous_rho * direction
        )
        state = loop_state.advance(
            cells.with_image(state.withColumn("direction", next_direction))
        )
        step_size = rho / state.agg(F.sum(direction * F.col("image"))).first()[0]
        state = state.withColumns(
            {
                "offset": F.col("offset") + step_size * direction,
                "residual": residual - step_size * F.col("image"),
            }
        ).drop("image")
        previous_rho = rho
    raise RuntimeError(
        f"The instrument effects did not converge in {_STEP_LIMIT} steps"
    )
