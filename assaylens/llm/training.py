"""Train text models on Spark with iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010).

In each epoch, every shard of a bounded sample runs stochastic gradient descent from the same parameters, and the
results are averaged. Texts stay on the executors; only parameters are broadcast and collected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.llm.batches import Batches, map_batches, split_text_batches
from assaylens.llm.texts import sanitised_text
from assaylens.scale.workspace import materialize

_ROWS_PER_SHARD, _BYTES_PER_SHARD = 500, 2 << 20
_MINIBATCH_BYTES = 48 << 10
# Pre-filter each label to this multiple of its row quota before shuffling and ranking.
_MAX_DRAW = 2
_DRAW_RANGE = 1 << 53

# Pairs of texts and their label indices into ``TrainingSet.labels``.
Minibatches = Iterator[tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows of ``label`` (an index into ``labels``) and ``text``, in one shuffled partition per shard."""

    rows: DataFrame
    labels: tuple

    @classmethod
    def draw(
        cls, docs: DataFrame, labels_df: DataFrame, max_rows: int
    ) -> "TrainingSet | None":
        """Draw a stratified sample of at most ``max_rows`` documents from ``labels_df`` (``doc_id``, ``label``).

        Each label has the same quota, which it meets on average. Null ids, null labels and ids with conflicting labels
        are ignored. A sample smaller than one shard is oversampled to fill it, with fewer repeats for long texts.
        Returns None if there are no labels.
        """
        labels_df = labels_df.select("doc_id", "label").dropna()
        label_counts = dict(labels_df.groupBy("label").count().collect())
        if not label_counts:
            return None
        labels = sorted(label_counts)
        quota = max(max_rows // len(label_counts), 1)
        sample_size = sum(min(count, quota) for count in label_counts.values())

        label_index = (F.array_position(F.lit(labels), F.col("label")) - 1).cast("int")
        # Scale the sampling keys so that each label is expected to have its quota of keys below 1.
        scales = F.lit([label_counts[label] / quota for label in labels])
        sampling_key = (
            F.pmod(F.xxhash64("doc_id"), F.lit(_DRAW_RANGE))
            / _DRAW_RANGE
            * F.get(scales, "label")
        )
        sampled_df = (
            labels_df.withColumn("label", label_index)
            .where(sampling_key < _MAX_DRAW)
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"), F.max("label").alias("rival"))
            .where(F.col("label") == F.col("rival"))
            .orderBy(sampling_key, "doc_id")
            .limit(sample_size)
        )
        num_shards = math.ceil(sample_size / _ROWS_PER_SHARD)
        shuffle_key = F.xxhash64("repeat", "doc_id")
        max_repeats_by_bytes = F.ceil(
            _BYTES_PER_SHARD / sample_size / (F.octet_length("text") + 1)
        )
        repeats = F.least(
            max_repeats_by_bytes, F.lit(math.ceil(_ROWS_PER_SHARD / sample_size))
        )
        training_df = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_df), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max(sanitised_text()).alias("text"))
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), repeats)))
            .repartitionById(
                num_shards, F.pmod(shuffle_key, F.lit(num_shards)).cast("int")
            )
            .sortWithinPartitions(shuffle_key)
        )
        return cls(materialize(training_df.select("label", "text")), tuple(labels))

    def fit(
        self,
        initial: np.ndarray,
        update_fn: Callable[[np.ndarray, Minibatches], None],
        epochs: int,
    ) -> np.ndarray:
        """Train and return the parameters. ``update_fn`` updates them in place with one pass over a shard."""
        parameters = initial
        for _ in range(epochs):
            parameters = self._epoch(parameters, update_fn)
        return parameters

    def _epoch(
        self,
        parameters: np.ndarray,
        update_fn: Callable[[np.ndarray, Minibatches], None],
    ) -> np.ndarray:
        broadcast_params = self.rows.sparkSession.sparkContext.broadcast(parameters)

        def train_shard(batches: Batches) -> Batches:
            local_params = broadcast_params.value.copy()
            minibatches = split_text_batches(batches, _MINIBATCH_BYTES)
            update_fn(
                local_params,
                ((batch["text"], batch["label"].to_numpy()) for batch in minibatches),
            )
            yield pa.record_batch({"parameters": [local_params.tobytes()]})

        shard_rows = map_batches(self.rows, train_shard, "parameters binary").collect()
        broadcast_params.unpersist()
        shard_params = [
            np.frombuffer(row.parameters, parameters.dtype).reshape(parameters.shape)
            for row in shard_rows
        ]
        return sum(shard_params) / len(shard_params) if shard_params else parameters
