"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word gets a per-language emission score from its affixes, character n-grams and lexicon membership.
Learned transition scores couple adjacent words, so ambiguous words are resolved by context and a text may switch
language at any position. Labels are only available per document, so training builds synthetic code-switched
sequences by concatenating runs of words from the labelled documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.llm.arrays import (
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_by_group,
)
from assaylens.llm.batches import map_texts
from assaylens.llm.crf import forward_backward
from assaylens.llm.model_files import load_parts, save_parts
from assaylens.llm.texts import row_struct
from assaylens.llm.training import Minibatches, TrainingSet
from assaylens.llm.words import Spellings, Words, buckets_of

UNDETERMINED = "und"

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Sizes include the word boundary markers, so affixes have three or four letters; n-grams cover the shorter ones.
_NGRAM_SIZES = range(1, 4)
_AFFIX_SIZES = range(4, 6)
_WORDS_PER_RUN, _WORDS_PER_CHAIN = 40, 100
_LEARNING_RATE, _TRANSITION_RATE = 0.1, 0.5
_SEGMENT = pa.struct([("lang", pa.string()), ("n_words", pa.int64())])

# One pair of parallel arrays per feature type: (row indices into the weight matrix, vocabulary indices).
_Features = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageTagger:
    """CRF tagger. ``weights`` has one column per language, and rows for hashed features, lexicons and transitions."""

    languages: tuple[str, ...]
    lexicons: tuple[list[str], ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_training_rows: int = 3000,
        lexicon_size: int = 200,
        epochs: int = 3,
    ) -> "LanguageTagger":
        """Train on the ``lang`` and full ``text`` of at most ``max_training_rows`` documents.

        The row limit is split evenly across languages, and each gets a lexicon of about ``lexicon_size`` frequent
        words. Rows with a null ``doc_id`` or ``lang`` are ignored. A tagger fitted on no languages labels every text
        as undetermined.
        """
        labels_df = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
        sample = TrainingSet.draw(docs, labels_df, max_training_rows)
        if not sample:
            return cls((), (), np.zeros((_BUCKETS, 0), np.float32))
        n_langs = len(sample.labels)
        untrained = cls(
            sample.labels,
            _build_lexicons(sample, lexicon_size),
            np.zeros((0, n_langs), np.float32),
        )
        weights = sample.fit(
            np.zeros((_BUCKETS + 2 * n_langs, n_langs), np.float32),
            lambda local_weights, minibatches: replace(
                untrained, weights=local_weights
            )._descend(minibatches),
            epochs,
        )
        return replace(untrained, weights=weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageTagger":
        """Load a tagger written by :meth:`save`."""
        parts = load_parts(spark, path, cls.__name__)
        return cls(
            tuple(parts["languages"]), tuple(parts["lexicons"]), parts["weights"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger to a new directory so that later deliveries are tagged consistently."""
        save_parts(spark, path, type(self).__name__, **vars(self))

    def identify(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Predict each row's language from its text alone, and return the result with the ``keep`` columns.

        ``lang_pred`` is the language with the highest expected word count, with ties broken alphabetically, and
        ``score`` is its expected fraction of the words. ``segments`` lists the runs of words with the same most likely
        language. Only words containing a letter count. A text with none gets ``und``, score 0 and no segments.
        """
        tagger = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, segments array<struct<lang: string, n_words: bigint>>"
        return map_texts(
            docs, lambda texts: tagger.value._identify(texts), schema, keep
        )

    def _identify(self, texts: pa.Array) -> list[pa.Array]:
        words = _extract_alphabetic_words(texts)
        n_texts = len(texts)
        if not self.languages or not len(words.indices):
            empty_segments = pa.array([[]] * n_texts, pa.list_(_SEGMENT))
            return [
                pa.repeat(UNDETERMINED, n_texts),
                pa.repeat(0.0, n_texts),
                empty_segments,
            ]
        text_ids = words.owners
        is_start = np.diff(text_ids, prepend=-1) > 0
        emissions = self._emissions(
            self._features(words.vocabulary), len(words.vocabulary)
        ).take(words.indices, 0)
        marginals = forward_backward(emissions, self._transitions, is_start).marginals

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        lang_shares = (
            sum_by_group(text_ids, marginals, n_texts)
            / np.maximum(words.counts, 1)[:, None]
        )
        predictions = np.where(
            words.counts > 0, lang_shares.argmax(axis=1), len(self.languages)
        )

        tags = marginals.argmax(axis=1)
        segment_starts = np.flatnonzero(is_start | (np.diff(tags, prepend=-1) != 0))
        segment_arrays = [
            lang_codes.take(tags[segment_starts]),
            pa.array(np.diff(segment_starts, append=len(tags))),
        ]
        offsets = np.searchsorted(segment_starts, words.offsets).astype(np.int32)
        segments = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(segment_arrays, fields=list(_SEGMENT))
        )
        return [
            lang_codes.take(predictions),
            pa.array(lang_shares.max(axis=1).clip(0, 1)),
            segments,
        ]

    @property
    def _transitions(self) -> np.ndarray:
        return self.weights[-len(self.languages) :]

    def _features(self, vocabulary: pa.Array) -> _Features:
        spellings = Spellings.of(vocabulary)
        hashed_features = [(spellings.word_hashes(), np.arange(len(vocabulary)))]
        sizes = range(_NGRAM_SIZES.start, _AFFIX_SIZES.stop)
        for size, (hashes, counts) in zip(sizes, spellings.ngrams(sizes)):
            if size in _NGRAM_SIZES:
                hashed_features.append((hashes, lengths_to_segment_ids(counts)))
            else:
                vocab_ids, offsets = np.flatnonzero(counts), lengths_to_offsets(counts)
                prefixes = hashes[offsets[vocab_ids]]
                suffixes = hashes[offsets[vocab_ids + 1] - 1]
                hashed_features += [(prefixes, vocab_ids), (mix(suffixes), vocab_ids)]
        features = [
            (buckets_of(hashes, _BUCKET_BITS), vocab_ids)
            for hashes, vocab_ids in hashed_features
        ]
        for row, lexicon in enumerate(self.lexicons, _BUCKETS):
            vocab_ids = np.flatnonzero(
                pc.is_in(vocabulary, pa.array(lexicon, vocabulary.type))
            )
            features.append((np.full(len(vocab_ids), row), vocab_ids))
        return features

    def _emissions(self, features: _Features, vocab_size: int) -> np.ndarray:
        scores = sum(
            sum_by_group(vocab_ids, self.weights.take(rows, 0), vocab_size)
            for rows, vocab_ids in features
        )
        return scores.astype(np.float32)

    def _descend(self, minibatches: Minibatches) -> None:
        """Apply one in-place AdaGrad update per minibatch to maximise the conditional log-likelihood."""
        weights = self.weights
        n_langs = len(self.languages)
        rng = np.random.default_rng(0)
        sum_sq_grads = np.ones_like(weights)
        learning_rates = np.full((len(weights), 1), _LEARNING_RATE, np.float32)
        learning_rates[-n_langs:] = _TRANSITION_RATE
        for texts, labels in minibatches:
            words = _extract_alphabetic_words(texts)
            if len(words.indices):
                gradient = self._gradient(words, labels, rng).astype(np.float32)
                sum_sq_grads += gradient**2
                weights += learning_rates * gradient / np.sqrt(sum_sq_grads)

    def _gradient(
        self, words: Words, labels: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute observed minus expected feature counts on sequences built from shuffled runs of words."""
        n_words = len(words.indices)
        n_langs = len(self.languages)
        text_ids = words.owners
        run_ids = np.cumsum(
            (rng.random(n_words) < 1 / _WORDS_PER_RUN)
            | (np.diff(text_ids, prepend=0) > 0)
        )
        order = np.argsort(rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable")
        is_start = (rng.random(n_words) < 1 / _WORDS_PER_CHAIN) | (
            np.arange(n_words) == 0
        )
        indices = words.indices[order]
        y_true = np.eye(n_langs)[labels[text_ids[order]]]

        features = self._features(words.vocabulary)
        vocab_size = len(words.vocabulary)
        posterior = forward_backward(
            self._emissions(features, vocab_size)[indices], self._transitions, is_start
        )
        residuals = sum_by_group(indices, y_true - posterior.marginals, vocab_size)
        rows, vocab_ids = map(np.concatenate, zip(*features))
        gradient = sum_by_group(rows, residuals.take(vocab_ids, 0), len(self.weights))
        non_starts = np.flatnonzero(~is_start)
        gradient[-n_langs:] = (
            y_true[non_starts - 1].T @ y_true[non_starts]
            - posterior.transition_counts()
        )
        return gradient


def drop_unidentified(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose top language covers at least ``min_score`` of the words, and fill a null ``lang`` with it.

    Texts with no letters are dropped. If the tagger was fitted on no languages, that is the only filter applied.
    A ``lang`` column is added if the input has none.
    """
    if "lang" not in map(str.lower, docs.columns):
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    if not tagger.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    accepted_df = tagger.identify(docs, [row_struct()]).where(
        (F.size("segments") > 0) & (F.col("score") >= min_score)
    )
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return accepted_df.select(labelled_row.alias("row")).select("row.*")


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Return the words containing a letter, lowercased and stripped of everything but letters and combining marks."""
    words = Words.of(texts)
    return words.respelled(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"^\PL+|[^\pL\pM]+", ""
        )
    )


def _build_lexicons(sample: TrainingSet, lexicon_size: int) -> tuple[list[str], ...]:
    """Select about ``lexicon_size`` words per language, ranked by relative document frequency in its sample."""
    words = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\s]+", ""), r"\s+")
    n_docs = dict(sample.rows.groupBy("label").count().collect())
    doc_freq = F.col("count") / F.get(
        F.lit([n_docs.get(label, 1) for label in range(len(sample.labels))]), "label"
    )
    top_words_df = (
        sample.rows.select("label", F.explode(F.array_distinct(words)).alias("word"))
        .where(F.col("word") != "")
        .groupBy("label", "word")
        .count()
        .orderBy(doc_freq.desc(), "label", "word")
        .limit(lexicon_size * len(sample.labels))
    )
    lexicons = tuple([] for _ in sample.labels)
    for label, word in top_words_df.select("label", "word").collect():
        lexicons[label].append(word)
    return lexicons
