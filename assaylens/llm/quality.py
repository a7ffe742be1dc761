"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., EACL 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is represented by the
mean of its feature embeddings, which a softmax layer maps to the probabilities of low and high quality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    sum_by_group,
)
from assaylens.llm.batches import map_texts
from assaylens.llm.model_files import load_parts, save_parts
from assaylens.llm.training import Minibatches, TrainingSet
from assaylens.llm.words import Spellings, Words, buckets_of

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# The end-of-text token has a dedicated embedding row.
_END_OF_TEXT = _BUCKETS
_FEATURES = _BUCKETS + 1
# Placeholder for a word that repeats the previous one, so the model learns repetition independently of the word.
_DITTO = "〃" * 4
_CLASSES = 2
_NGRAM_SIZES = range(2, 5)
_EMBEDDING_RATE, _OUTPUT_RATE = 0.5, 0.01


@dataclass(frozen=True)
class QualityClassifier:
    """A binary text quality classifier. ``embeddings`` has one row per feature and ``output`` one row per class."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 4000,
        dimensions: int = 8,
        epochs: int = 4,
    ) -> "QualityClassifier":
        """Train on the full text of at most ``max_training_rows`` documents, with up to half that many per class.

        ``labels`` has ``doc_id`` and ``quality`` columns. Labels other than 0 and 1 are ignored, as are documents
        with conflicting labels. If there are no labels, every text scores 0.5.
        """
        valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
            "doc_id", F.col("quality").cast("int").alias("label")
        )
        parameters = np.zeros((_FEATURES + _CLASSES, dimensions), np.float32)
        parameters[_FEATURES:] = np.random.default_rng(0).normal(
            0, dimensions**-0.5, (_CLASSES, dimensions)
        )
        if training_set := TrainingSet.draw(docs, valid_labels, max_training_rows):
            classes = np.array(training_set.labels)
            parameters = training_set.fit(
                parameters,
                lambda params, batches: _descend(params, batches, classes),
                epochs,
            )
        return cls(parameters[:_FEATURES], parameters[_FEATURES:])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by :meth:`save`."""
        return cls(**load_parts(spark, path, cls.__name__))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory so that later batches are scored consistently."""
        save_parts(spark, path, type(self).__name__, **vars(self))

    def score(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the probability of high quality based only on the text.

        A text with no words is scored on the end-of-text token, the one feature that every text has.
        """
        # The output layer is linear, so apply it once to the embedding table instead of to every document embedding.
        feature_logits = docs.sparkSession.sparkContext.broadcast(
            self.embeddings @ self.output.T
        )

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            return [
                pa.array(
                    _softmax(_Features.of(texts).averages(feature_logits.value))[:, 1]
                )
            ]

        return map_texts(docs, score_batch, "score double", keep)


@dataclass(frozen=True)
class _Features:
    """Hashed features for a batch of texts, as row indices into the embedding table."""

    words: Words
    # For each word or character n-gram feature type: the vocabulary's row indices and the count per vocabulary entry.
    within_words: list[tuple[np.ndarray, np.ndarray]]
    # For each word, the row index of its bigram with the previous word, or with the start of the text.
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        raw_words = Words.of(texts)
        is_first = np.diff(raw_words.owners, prepend=-1) > 0
        is_repeat = (np.diff(raw_words.indices, prepend=-1) == 0) & ~is_first
        vocabulary = pa.concat_arrays(
            [raw_words.vocabulary, pa.array([_DITTO], raw_words.vocabulary.type)]
        )
        words = Words(
            vocabulary,
            np.where(is_repeat, len(raw_words.vocabulary), raw_words.indices),
            raw_words.offsets,
        )
        spellings = Spellings.of(words.vocabulary)
        word_hashes = spellings.word_hashes()
        feature_groups = [
            (word_hashes, np.ones_like(spellings.lengths)),
            *spellings.ngrams(_NGRAM_SIZES),
        ]

        current = word_hashes[words.indices]
        previous = np.where(is_first, np.uint64(0), np.roll(current, 1))
        bigrams = buckets_of(mix(previous * GOLDEN_GAMMA + current), _BUCKET_BITS)
        return cls(
            words,
            [
                (buckets_of(hashes, _BUCKET_BITS), counts)
                for hashes, counts in feature_groups
            ],
            bigrams,
        )

    def averages(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of ``table`` over each text's features."""
        text_indices = self.words.owners
        text_count = len(self.words.counts)
        vocab_sums = sum(
            sum_by_group(lengths_to_segment_ids(n), table.take(rows, 0), len(n))
            for rows, n in self.within_words
        )
        word_sums = vocab_sums.take(self.words.indices, 0) + table.take(self.pairs, 0)
        features_per_word = (sum(counts for _, counts in self.within_words) + 1)[
            self.words.indices
        ]
        text_sums = (
            sum_by_group(text_indices, word_sums, text_count) + table[_END_OF_TEXT]
        )
        return (
            text_sums
            / (np.bincount(text_indices, features_per_word, text_count) + 1)[:, None]
        )

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature rows of one text and their relative frequencies."""
        span = slice(*self.words.offsets[text_index : text_index + 2])
        word_ids = self.words.indices[span]
        word_rows = [
            rows[ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])]
            for rows, counts in self.within_words
        ]
        rows, freqs = np.unique(
            np.concatenate([*word_rows, self.pairs[span], [_END_OF_TEXT]]),
            return_counts=True,
        )
        return rows, (freqs / freqs.sum()).astype(np.float32)


def _descend(
    parameters: np.ndarray, minibatches: Minibatches, classes: np.ndarray
) -> None:
    """Update ``parameters`` in place with one SGD step on the cross-entropy loss per document."""
    embeddings = parameters[:_FEATURES]
    output = parameters[_FEATURES:]
    for texts, labels in minibatches:
        features = _Features.of(texts)
        for text_index, label in enumerate(classes[labels]):
            rows, weights = features.bag(text_index)
            doc_embedding = weights @ embeddings[rows]
            error = _softmax(output @ doc_embedding)
            error[label] -= 1
            # Normalize the step so that the document embedding moves equally far regardless of the feature count.
            embeddings[rows] -= np.outer(
                weights * (_EMBEDDING_RATE / (weights @ weights)), error @ output
            )
            output -= _OUTPUT_RATE * np.outer(error, doc_embedding)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
