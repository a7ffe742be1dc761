"""Sample a corpus to target token proportions using iterative proportional fitting (raking).

Spark sums the token counts of every cell, i.e. combination of source, language and topic. Raking then scales the
cells' sampling rates by one factor per source, language and topic, regardless of cardinality, until the expected
token counts meet all targets at once. Each document is sampled with its cell's probability, so texts are shuffled
only if the cell table is too large to broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.functions.draws import uniform
from assaylens.llm.batches import map_texts
from assaylens.llm.raking import Raking
from assaylens.llm.texts import row_struct
from assaylens.llm.words import Words
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize_as_table

DIMENSIONS = ("source", "lang", "topic")
GENERAL_TOPIC = "general"
# Keywords used to classify documents by topic.
TOPIC_KEYWORDS = {
    "commerce": ("price", "discount", "shipping", "checkout", "invoice", "customer"),
    "legal": ("license", "licensed", "copyright", "rights", "liability", "court"),
    "science": (
        "experiment",
        "theorem",
        "hypothesis",
        "equation",
        "molecule",
        "laboratory",
    ),
    "software": ("function", "import", "server", "database", "token", "password"),
}
_PUNCTUATION = ".,;:!?()[]\"'"

# Maps each dimension to its per-value weights, given as a mapping or as a DataFrame of ``value`` and ``weight``.
# The value None is a single catch-all category for null and all unlisted values.
Targets = Mapping[str, Mapping[str | None, float] | DataFrame]


def profile_documents(
    docs: DataFrame,
    topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    seed: int = 0,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's mixing inputs: ``source``, ``lang``, a random ``draw``, ``topic`` and ``n_tokens``.

    Tokens are whitespace-delimited words. The topic is the one whose lowercase keywords occur most often (ties go to
    the first listed), or ``general`` if none match. The draw is a hash of id and text, so it is deterministic across
    task retries. A DataFrame that already has topics and token counts can be passed to :class:`Mixture` directly.
    """
    topic_names = [GENERAL_TOPIC, *topics]
    keywords = [word for words in topics.values() for word in words]
    topic_ids = np.repeat(
        np.arange(1, len(topic_names)), [len(words) for words in topics.values()]
    )

    def profile_batch(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        normalised = pc.ascii_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
        keyword_ids = (
            pc.index_in(normalised, pa.array(keywords, normalised.type))
            .fill_null(-1)
            .to_numpy()[words.indices]
        )
        positions = np.flatnonzero(keyword_ids >= 0)
        hits = np.zeros((len(texts), len(topic_names)), int)
        np.add.at(
            hits,
            (
                np.searchsorted(words.offsets, positions, "right") - 1,
                topic_ids[keyword_ids[positions]],
            ),
            1,
        )
        return [pa.array(topic_names).take(hits.argmax(axis=1)), pa.array(words.counts)]

    draw = uniform(seed, "mixing", "doc_id", "text").alias("draw")
    return map_texts(
        docs,
        profile_batch,
        "topic string, n_tokens bigint",
        [*keep, "source", "lang", draw],
    )


def tempered_targets(
    rows: DataFrame, exponent: float = 0.7, dimensions: Sequence[str] = DIMENSIONS
) -> Targets:
    """Weight each value, including null, by its total ``n_tokens`` raised to ``exponent``, upweighting rare values."""
    totals_df = materialize_as_table(
        rows.select(
            F.posexplode(_cell_key(dimensions)).alias("dimension", "value"), "n_tokens"
        )
        .groupBy("dimension", "value")
        .agg(F.sum("n_tokens").alias("tokens"))
        .where("tokens > 0")
    )
    weight = F.pow("tokens", exponent).alias("weight")
    dimension = F.col("dimension")
    return {
        name: totals_df.where(dimension == idx).select("value", weight)
        for idx, name in enumerate(dimensions)
    }


@dataclass(frozen=True)
class Mixture:
    """Per-cell sampling probabilities. ``shortfall`` is the largest deviation from a target share after raking."""

    dimensions: tuple[str, ...]
    cells: Lookup
    shortfall: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        targets: Targets,
        budget: float = 0.5,
        raking: Raking = Raking(),
    ) -> "Mixture":
        """Fit sampling rates by raking raw or pre-aggregated rows with ``n_tokens`` and a column per target dimension.

        ``budget`` is the fraction of all tokens to keep. Documents are never oversampled: a value with too few tokens
        for its target is kept in full, and the deficit is spread proportionally over the others. Values without a
        positive weight and cells without tokens get probability 0. Weights of duplicate values are summed.
        Conflicting targets result in a ``shortfall``.
        """
        if not targets or not 0 <= budget <= 1:
            raise ValueError("Mixing needs targets, and a budget between 0 and 1")
        dimensions = tuple(targets)
        cells = rows.groupBy(_cell_key(dimensions).alias("cell")).agg(
            F.sum("n_tokens").cast("double").alias("tokens")
        )
        calibrated, shortfall = raking.calibrate(
            _with_target_weights(cells.where("tokens > 0"), targets),
            len(targets),
            budget,
        )
        return cls(dimensions, Lookup.of(calibrated, ["cell"]), shortfall)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add the sampling ``probability`` (0 for unseen cells) and a ``selected`` flag (``draw < probability``)."""
        keyed_df = rows.select(
            row_struct(), "draw", _cell_key(self.dimensions).alias("cell")
        )
        probability = F.coalesce("probability", F.lit(0.0))
        row = (
            F.col("row")
            .withField("probability", probability)
            .withField("selected", F.col("draw") < probability)
        )
        return (
            self.cells.attach(keyed_df, "left", salt_by=["draw"])
            .select(row.alias("row"))
            .select("row.*")
        )


def mix(
    docs: DataFrame, targets: Targets | None = None, budget: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample rows to match ``targets`` (default: :func:`tempered_targets`), preserving all columns.

    Rows with the same id, text, source and language are kept or dropped together. Empty input gives empty output.
    """
    totals = materialize_as_table(
        profile_documents(docs)
        .groupBy(*DIMENSIONS)
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    mixture = Mixture.fit(totals, targets or tempered_targets(totals), budget)
    return (
        mixture.apply(profile_documents(docs, seed=seed, keep=[row_struct()]))
        .where("selected")
        .select("row.*")
    )


def _cell_key(dimensions: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("string") for name in dimensions])


def _with_target_weights(cells: DataFrame, targets: Targets) -> DataFrame:
    """Add ``categories`` and ``weights`` to each cell. Values with no explicit target share a catch-all category."""
    dimension, value, weight = map(F.col, ("dimension", "value", "weight"))
    dfs = [
        _as_table(cells.sparkSession, target, idx)
        for idx, target in enumerate(targets.values())
    ]
    lookup = (
        reduce(DataFrame.union, dfs)
        .groupBy(dimension, value)
        .agg(F.zeroifnull(F.sum(weight)).alias("weight"))
    )
    lookup = Lookup.of(materialize_as_table(lookup), ["value"])
    dim_indices = range(len(targets))
    other_weights = [
        F.zeroifnull(F.sum(F.when((dimension == idx) & value.isNull(), weight)))
        for idx in dim_indices
    ]
    invalid, *other_weights = lookup.table.agg(
        F.count_if((weight < 0) | (weight >= math.inf)), *other_weights
    ).first()
    if invalid:
        raise ValueError(
            "The weights of targets must be finite, and cannot be negative"
        )

    categories, weights = [], []
    for idx in dim_indices:
        target_weight = F.col(f"weight_{idx}")
        weights_df = lookup.table.where(dimension == idx).select(
            value, weight.alias(f"weight_{idx}")
        )
        cells = cells.withColumn("value", F.col("cell")[idx])
        cells = lookup.with_table(weights_df).attach(cells, "left", salt_by=["cell"])
        categories.append(
            F.when(target_weight.isNull(), "other").otherwise(
                F.concat(F.lit("value "), F.col("cell")[idx])
            )
        )
        weights.append(F.coalesce(target_weight, F.lit(other_weights[idx])))
    return cells.select(
        "cell",
        "tokens",
        F.array(*categories).alias("categories"),
        F.array(*weights).alias("weights"),
    )


def _as_table(
    spark: SparkSession, target: Mapping[str | None, float] | DataFrame, dim_index: int
) -> DataFrame:
    if not isinstance(target, DataFrame):
        columns = pa.array(list(target), pa.string()), pa.array(
            list(target.values()), pa.float64()
        )
        target = spark.createDataFrame(pa.table(columns, ["value", "weight"]))
    cast_columns = F.col("value").cast("string"), F.col("weight").cast("double")
    return target.select(F.lit(dim_index).alias("dimension"), *cast_columns)
