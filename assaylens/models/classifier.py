"""Logistic regression fitted with MLlib and stored as a small, auditable table of weights."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTERCEPT = "intercept"
_REGULARISATION = 1e-3
# Gradient aggregation order is nondeterministic and affects the last digits. Rounding makes reruns reproducible.
_WEIGHT_PLACES = 5


@dataclass(frozen=True)
class Classifier:
    """A multinomial logistic regression model holding the feature weights and ``intercept`` of each class."""

    weights: dict[str, dict[str, float]]

    @classmethod
    def fit(
        cls, training_df: DataFrame, label: Column, features: Sequence[str]
    ) -> "Classifier":
        """Fit a model that predicts ``label``, a non-null string column, from finite numeric features.

        ``training_df`` is read several times, so materialize it if it is expensive to compute. The model has one row
        per distinct label, so limit the number of training rows if the label is free text.
        """
        classes = sorted(
            name for (name,) in training_df.select(label).distinct().collect()
        )
        if len(classes) < 2:
            return cls({name: {INTERCEPT: 0.0} for name in classes})

        vectors_df = training_df.select(
            (
                F.array_position(_nested_literal(classes, "array<string>"), label) - 1
            ).alias("label"),
            array_to_vector(F.array(*features)).alias("features"),
        )
        model = LogisticRegression(family="multinomial", regParam=_REGULARISATION).fit(
            vectors_df
        )
        weights = {}
        for name, intercept, coefficients in zip(
            classes, model.interceptVector, model.coefficientMatrix.toArray()
        ):
            terms = zip([INTERCEPT, *features], [intercept, *coefficients])
            weights[name] = {
                term: round(float(weight), _WEIGHT_PLACES) for term, weight in terms
            }
        return cls(weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table of ``class`` and ``weights``, overwriting ``path``."""
        rows = [
            {"class": name, "weights": terms} for name, terms in self.weights.items()
        ]
        rows_literal = _nested_literal(
            rows, "array<struct<class: string, weights: map<string, double>>>"
        )
        spark.range(1, numPartitions=1).select(F.inline(rows_literal)).write.mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Read a model written by :meth:`save`."""
        return cls(dict(sorted(spark.read.parquet(path).collect())))

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, a map from each class to its probability; empty if the model has no classes."""
        features = sorted(
            {name for terms in self.weights.values() for name in terms} - {INTERCEPT}
        )
        weight_matrix = [
            [terms[name] for name in (INTERCEPT, *features)]
            for terms in self.weights.values()
        ]

        def compute_logit(weights: Column) -> Column:
            return sum(
                (weights[i] * F.col(name) for i, name in enumerate(features, start=1)),
                weights[0],
            )

        def zip_with_scalar(
            array_col: str, scalar: Column, combine: Callable[[Column, Column], Column]
        ) -> Column:
            return F.zip_with(
                array_col, F.array_repeat(scalar, len(weight_matrix)), combine
            )

        total_odds = F.aggregate("_odds", F.lit(0.0), lambda acc, odds: acc + odds)
        probabilities = zip_with_scalar(
            "_odds", total_odds, lambda odds, total: odds / total
        )
        return (
            df.withColumn(
                "_scores",
                F.transform(
                    _nested_literal(weight_matrix, "array<array<double>>"),
                    compute_logit,
                ),
            )
            .withColumn(
                "_odds",
                zip_with_scalar(
                    "_scores",
                    F.array_max("_scores"),
                    lambda logit, max_logit: F.exp(logit - max_logit),
                ),
            )
            .withColumn(
                "probabilities",
                F.map_from_arrays(
                    _nested_literal(list(self.weights), "array<string>"), probabilities
                ),
            )
            .drop("_scores", "_odds")
        )


def _nested_literal(values: list, data_type: str) -> Column:
    """Build a nested literal as one expression, keeping the query plan small for any number of classes."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
