"""Tests that the quality classifier is accurate on held-out documents, without label leakage."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylens.llm.quality import QualityClassifier
from assaylens.llm.queries import quality_scores
from assaylens.sources.tables import read_table
from tests.builders import stored_rows, collect_tuples
from tests.llm.corpus import numbered, generate_text


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def corrupt_text(text: str, mode: int) -> str:
    """Apply the corruption selected by ``mode``; mode 0 returns the text unchanged."""
    words = text.split()
    return [
        text,
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ][mode]


def test_detects_each_corruption_mode_with_unseen_vocabulary(spark):
    modes = [0 if doc_id % 2 else 1 + doc_id // 2 % 3 for doc_id in range(360)]
    docs_df = numbered(
        spark,
        [
            corrupt_text(generate_text(doc_id, 80), mode)
            for doc_id, mode in enumerate(modes)
        ],
    )
    classifier = QualityClassifier.fit(
        docs_df,
        labels(spark, [(doc_id, int(modes[doc_id] == 0)) for doc_id in range(240)]),
    )
    scores = collect_tuples(
        classifier.score(docs_df.where("doc_id >= 240")).orderBy("doc_id"), "score"
    )
    assert [score >= 0.7 for (score,) in scores] == [mode == 0 for mode in modes[240:]]


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = labels(
        spark,
        [
            (1, 0),
            (2, 0),
            (4, 0),
            (7, 1),
            (7, 1),
            (8, 1),
            (3, None),
            (None, 1),
            (5, 7),
            (99, 1),
        ],
    )
    scores = collect_tuples(QualityClassifier.fit(odd_docs, labels_df).score(odd_docs))
    assert len(scores) == odd_docs.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert (
        scores_by_id[1] == scores_by_id[2] == scores_by_id[3] < 0.3
        and scores_by_id[6] > 0.7
    )
    assert scores_by_id[-(2**63)] == scores_by_id[2**63 - 1]


@pytest.mark.parametrize(
    ("given", "score"),
    [([], 0.5), ([(0, 0), (0, 1)], 0.5), ([(9, 1)], 0.5), ([(0, 1)], 1), ([(0, 0)], 0)],
)
def test_returns_scores_with_insufficient_labels(spark, given, score):
    docs_df = numbered(spark, ["some words"])
    classifier = QualityClassifier.fit(docs_df, labels(spark, given))
    assert collect_tuples(classifier.score(docs_df)) == [
        (0, pytest.approx(score, abs=0.01))
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored_rows(sample_dir, "labels")
    }
    predictions = sorted(collect_tuples(quality_scores(spark, sample_dir)))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in predictions
    )
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in predictions)
    for quality in (0, 1):
        is_correct = [
            predicted == quality
            for doc_id, held_out, _, predicted in predictions
            if held_out and true_labels.get(doc_id) == quality
        ]
        assert np.mean(is_correct) > 0.9

    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(collect_tuples(quality_scores(spark, str(tmp_path)))) == predictions
