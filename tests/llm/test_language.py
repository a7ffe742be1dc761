"""Tests for CRF inference against brute force, and for tagger accuracy on held-out and code-switched texts."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylens.llm.crf import forward_backward
from assaylens.llm.language import LanguageTagger, drop_unidentified
from assaylens.llm.queries import document_languages
from assaylens.llm.training import TrainingSet
from assaylens.sources.tables import read_table
from tests.builders import stored_rows, collect_tuples
from tests.llm.corpus import (
    SYLLABLES,
    document,
    documents,
    sort_rows,
    numbered,
    generate_text,
)


@pytest.fixture(scope="module")
def tagger(spark) -> LanguageTagger:
    rows = [
        document(doc_id, generate_text(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20, 100)
    ]
    return LanguageTagger.fit(documents(spark, rows))


def brute_force_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute marginals and expected transition counts for one sequence by enumerating all label paths."""
    marginals = np.zeros_like(emissions)
    counts = np.zeros_like(transitions)
    positions = np.arange(len(emissions))
    for path in map(np.array, product(range(len(transitions)), repeat=len(emissions))):
        weight = np.exp(
            emissions[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
        )
        marginals[positions, path] += weight
        np.add.at(counts, (path[:-1], path[1:]), weight)
    return marginals / marginals[0].sum(), counts / marginals[0].sum()


@pytest.mark.parametrize("lengths", [[1], [7], [1, 1, 1], [3, 7, 1, 2, 6, 7, 5]])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(len(lengths))
    sequences = [rng.normal(0, 2, (length, 3)) for length in lengths]
    transitions = rng.normal(0, 2, (3, 3))
    start_mask = np.concatenate([np.arange(length) == 0 for length in lengths])
    posterior = forward_backward(np.concatenate(sequences), transitions, start_mask)
    marginals, counts = zip(
        *(brute_force_marginals(emissions, transitions) for emissions in sequences)
    )
    assert posterior.marginals == pytest.approx(np.concatenate(marginals), abs=1e-5)
    assert posterior.transition_counts() == pytest.approx(sum(counts), abs=1e-4)


def test_long_sequence_with_extreme_scores_does_not_overflow_or_underflow():
    labels = np.random.default_rng(0).integers(0, 4, 200_000)
    posterior = forward_backward(
        5000.0 * np.eye(4)[labels], 12 * np.eye(4), np.arange(len(labels)) == 0
    )
    assert np.allclose(posterior.marginals, np.eye(4)[labels])


def test_detects_code_switching_at_exact_word_boundaries(spark, tagger):
    mixed_text = f"{generate_text(1, 30, 'bb')} {generate_text(2, 10, 'aa')} 12.5 {generate_text(3, 60, 'cc')}"
    (prediction,) = tagger.identify(numbered(spark, [mixed_text])).collect()
    assert list(map(tuple, prediction.segments)) == [("bb", 30), ("aa", 10), ("cc", 60)]
    assert (prediction.lang_pred, prediction.score) == (
        "cc",
        pytest.approx(0.6, abs=0.01),
    )


def test_unknown_word_inherits_language_from_context(spark, tagger):
    texts = [
        f"{generate_text(1, 5, lang)} жук {generate_text(2, 5, lang)}"
        for lang in SYLLABLES
    ]
    predictions = tagger.identify(numbered(spark, texts)).orderBy("doc_id").collect()
    assert [list(map(tuple, row.segments)) for row in predictions] == [
        [(lang, 11)] for lang in SYLLABLES
    ]


def test_fit_and_identify_handle_edge_case_rows(odd_docs):
    predictions = collect_tuples(
        LanguageTagger.fit(odd_docs.where("doc_id IS NULL OR doc_id <> 6")).identify(
            odd_docs
        )
    )
    assert len(predictions) == odd_docs.count() and all(
        0 <= score <= 1 for _, _, score, _ in predictions
    )
    assert sort_rows(row for row in predictions if row[1] == "und") == [
        (n, "und", 0.0, []) for n in (1, 2, 3, 4, None)
    ]
    assert {(6, "aa"), (7, "aa"), (8, "bb")} == {
        row[:2] for row in predictions if row[0] in (6, 7, 8)
    }


def test_filter_drops_non_alphabetic_and_ambiguous_texts_and_fills_null_labels(
    spark, tagger
):
    mixed_text = " ".join(generate_text(1, 20, lang) for lang in SYLLABLES)
    rows = [
        document(0, generate_text(0, 9, "bb"), None),
        document(1, generate_text(1, 9), "own"),
    ]
    rows += [document(2, mixed_text), document(3, "?")]
    filtered_df = drop_unidentified(documents(spark, rows), tagger)
    assert sorted(collect_tuples(filtered_df, "doc_id", "lang")) == [
        (0, "bb"),
        (1, "own"),
    ]


def test_tagger_without_labels_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark,
):
    docs_df = documents(
        spark,
        [document(0, "words", None), document(1, "123", None), document(2, None, None)],
    )
    tagger = LanguageTagger.fit(docs_df)
    assert set(collect_tuples(tagger.identify(docs_df), "lang_pred", "score")) == {
        ("und", 0.0)
    }
    assert collect_tuples(drop_unidentified(docs_df, tagger), "doc_id") == [(0,)]


def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id < 3, 'rare', 'common') AS label"
    )
    conflicting_df = spark.sql("VALUES (20001, 'x', 'rare'), (20001, 'x', 'other')")
    sample = TrainingSet.draw(
        docs_df.union(conflicting_df), docs_df.union(conflicting_df), 3000
    )
    assert sample.labels == ("common", "other", "rare")
    assert dict(collect_tuples(sample.rows.groupBy("label").count())) == {
        0: pytest.approx(1000, abs=2),
        2: 3,
    }


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored_rows(sample_dir, "documents")
    }
    predictions = sorted(collect_tuples(document_languages(spark, sample_dir)))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )

    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "wrong"
    ).otherwise(F.col("lang"))
    masked_df = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": masked_lang, "source": F.lit("other")}
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    masked_predictions = sorted(
        collect_tuples(document_languages(spark, str(tmp_path)))
    )
    assert [row[:3] for row in masked_predictions] == [row[:3] for row in predictions]
    assert [row[3] for row in masked_predictions] == pytest.approx(
        [row[3] for row in predictions], abs=1e-5
    )


def test_save_and_load_preserves_predictions(spark, tagger, tmp_path):
    docs_df = numbered(
        spark,
        [
            generate_text(1, 30, "bb") + " " + generate_text(2, 20, "cc"),
            generate_text(3, 2),
            None,
        ],
    )
    tagger.save(spark, f"{tmp_path}/model")
    assert collect_tuples(
        LanguageTagger.load(spark, f"{tmp_path}/model").identify(docs_df)
    ) == collect_tuples(tagger.identify(docs_df))
