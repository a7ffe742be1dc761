"""PII detection and redaction with candidate generators and gradient-boosted trees.

Well-formed matches of four strict patterns are always treated as PII. Looser generators propose additional,
overlapping candidate spans. Boosted trees score each candidate from its format and context, and it is accepted if its
calibrated probability reaches the threshold for its kind. Detection is a single projection of built-in SQL functions,
with no shuffle or Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from assaylens.llm.boosting import BoostedTrees, Tally
from assaylens.llm.model_files import load_parts, save_parts
from assaylens.llm.pii_patterns import (
    BASE_PATTERNS,
    CANDIDATE_PATTERNS,
    KINDS,
    extract_features,
    find_candidates,
)
from assaylens.llm.spans import mask_spans, span, drop_contained_spans
from assaylens.llm.texts import row_struct, sanitised_text
from assaylens.scale.workspace import materialize

_CALIBRATION_FOLDS = 4
_THRESHOLDS = np.arange(50, 100) / 100
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """Calibrated boosted trees, with a probability threshold for redaction for each of the PII ``KINDS``."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_precision: float = 0.95,
        max_training_rows: int = 50_000,
        trees: int = 40,
        depth: int = 5,
    ) -> "PiiDetector":
        """Train on rows of ``text`` labelled with all their ground-truth ``spans`` (``kind``, ``start``, ``end``).

        A candidate is positive if it exactly matches a labelled span. Spark counts candidates by feature vector, and
        only the ``max_training_rows`` most frequent combinations are used. A quarter of the texts is held out to
        calibrate the probabilities and to select, per kind, the lowest threshold of at least 0.5 that achieves
        ``min_precision``. A kind that never achieves it is detected by the strict patterns only.
        """
        labelled_df = materialize(
            examples.select(sanitised_text().alias("text"), "spans")
        )
        candidate = F.col("candidate")

        def matches_candidate(gold: Column) -> Column:
            return (
                (gold.start == candidate.start)
                & (gold.end == candidate.end)
                & (gold.kind == _kind_name(candidate))
            )

        counts = (
            labelled_df.withColumn(
                "candidate",
                F.explode_outer(find_candidates("text", CANDIDATE_PATTERNS)),
            )
            .where(candidate.isNotNull())
            .select(
                (F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
                    "held_out"
                ),
                candidate.kind.alias("kind"),
                extract_features(candidate).alias("features"),
                F.exists("spans", matches_candidate).alias("right"),
            )
            .groupBy("held_out", "kind", "features")
            .agg(F.count_if("right").alias("positives"), F.count("*").alias("total"))
            .orderBy(F.desc("total"), "held_out", "features")
            .limit(max_training_rows)
            .collect()
        )
        train_rows, holdout_rows = (
            [row for row in counts if row.held_out == held_out]
            for held_out in (False, True)
        )
        if not train_rows or not holdout_rows:
            raise ValueError(
                "The examples hold too few candidates to learn from and to calibrate on"
            )
        holdout_counts = _to_label_counts(holdout_rows)
        kinds = np.array([row.kind for row in holdout_rows])
        model = BoostedTrees.fit(_to_label_counts(train_rows), trees, depth).calibrated(
            holdout_counts
        )
        meets_threshold = (
            model.probabilities(holdout_counts.features) >= _THRESHOLDS[:, None]
        )
        masks_by_kind = [
            meets_threshold & (kinds == kind) for kind in range(len(KINDS))
        ]
        return cls(
            model,
            tuple(
                _select_threshold(mask, holdout_counts, min_precision)
                for mask in masks_by_kind
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PiiDetector":
        """Load a detector written by :meth:`save`."""
        parts = load_parts(spark, path, cls.__name__)
        thresholds = tuple(parts.pop("kind_thresholds"))
        return cls(BoostedTrees(**parts), thresholds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to a new directory so that later deliveries are redacted consistently."""
        save_parts(
            spark,
            path,
            type(self).__name__,
            kind_thresholds=self.thresholds,
            **vars(self.trees),
        )

    def detect(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Detect PII and return the ``keep`` columns with ``base_spans``, all ``spans`` and the ``redacted`` text.

        Base spans come from the strict patterns and are always included in ``spans``. An accepted candidate is added
        unless another span contains it. Both arrays are sorted by start offset, then in ``KINDS`` order. A null text
        is treated as empty and has no spans.
        """
        strict_matches = F.filter(
            find_candidates("text", BASE_PATTERNS), lambda match: match.well_formed
        )
        accepted = F.filter(find_candidates("text", CANDIDATE_PATTERNS), self._accepts)
        return (
            docs.select(F.struct(*keep).alias("kept"), sanitised_text().alias("text"))
            .withColumn(
                "base_spans", F.sort_array(F.transform(strict_matches, _as_span))
            )
            .withColumn("accepted", F.transform(accepted, _as_span))
            .withColumn(
                "spans",
                F.sort_array(
                    F.concat(
                        "base_spans", drop_contained_spans("accepted", "base_spans")
                    )
                ),
            )
            .select(
                "kept.*",
                "base_spans",
                "spans",
                mask_spans("text", "spans").alias("redacted"),
            )
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with a mask such as ``[EMAIL]``, preserving all columns. A null text stays null."""
        redacted_text = F.when(F.col("row.text").isNotNull(), F.col("redacted"))
        rows = self.detect(docs, [row_struct()]).select(
            F.col("row").withField("text", redacted_text).alias("row")
        )
        return rows.select("row.*")

    def _accepts(self, candidate: Column) -> Column:
        # Wrap the features in a single-element array so they are computed once, not at every node of every tree.
        probability = F.transform(
            F.array(extract_features(candidate)), self.trees.probability
        )[0]
        return probability >= F.lit(list(self.thresholds))[candidate.kind]


def _to_label_counts(rows: Sequence[Row]) -> Tally:
    return Tally(
        *(
            np.array([row[name] for row in rows])
            for name in ("features", "positives", "total")
        )
    )


def _select_threshold(
    accepted: np.ndarray, label_counts: Tally, min_precision: float
) -> float:
    """Return the lowest threshold that achieves ``min_precision``, given each one's mask of accepted candidates."""
    true_pos = accepted @ label_counts.positives
    n_pred = accepted @ label_counts.total
    return float(
        _THRESHOLDS[(n_pred > 0) & (true_pos >= min_precision * n_pred)].min(
            initial=_UNREACHABLE_THRESHOLD
        )
    )


def _kind_name(candidate: Column) -> Column:
    return F.lit(list(KINDS))[candidate.kind]


def _as_span(candidate: Column) -> Column:
    return span(candidate.start, candidate.end, _kind_name(candidate), candidate.kind)
