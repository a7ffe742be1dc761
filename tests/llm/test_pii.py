"""Tests that base spans match reference regexes and that boosted trees add the correct spans. All PII is fake."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assaylens.llm.boosting import BoostedTrees, Tally
from assaylens.llm.pii import PiiDetector
from assaylens.llm.pii_examples import generate_synthetic_examples
from assaylens.llm.queries import personal_data
from tests.builders import stored_rows, collect_tuples
from tests.llm.corpus import sort_rows, numbered, edge_case_rows, generate_text
from tests.llm.span_checks import (
    random_fragment_texts,
    plain,
    expected_report_row,
    find_spans,
)
from tests.sessions import physical_plan


def extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return PiiDetector.fit(
        generate_synthetic_examples(
            numbered(spark, [generate_text(seed, 20) for seed in range(50)])
        )
    )


def run_detector(detector, spark, texts) -> list:
    return (
        detector.detect(numbered(spark, texts).repartition(4))
        .orderBy("doc_id")
        .collect()
    )


def test_calibrated_trees_learn_feature_interaction_and_match_sql_scores(spark):
    features = np.array(
        [(a, b, noise) for a in range(6) for b in range(6) for noise in range(3)]
    )
    true_probs = np.where((features[:, 0] > 1) ^ (features[:, 1] > 3), 0.9, 0.2)
    rng = np.random.default_rng(0)
    totals = np.full(len(true_probs), 2000)
    training, held_out = (
        Tally(features, rng.binomial(totals, true_probs), totals) for _ in range(2)
    )
    model = BoostedTrees.fit(training, trees=2, depth=2)
    assert model.probabilities(features) != pytest.approx(true_probs, abs=0.1)
    model = model.calibrated(held_out)
    assert model.probabilities(features) == pytest.approx(true_probs, abs=0.02)
    examples_df = spark.createDataFrame(pa.table({"features": features.tolist()}))
    scores_df = examples_df.select(model.probability(F.col("features")))
    assert [prob for (prob,) in collect_tuples(scores_df)] == pytest.approx(
        model.probabilities(features)
    )


def test_base_spans_match_reference_regexes(spark, detector):
    fragments = [
        *"@.- +()10😀",
        "a@b.c",
        "_d",
        "255.",
        "256.",
        "007.",
        "25",
        "0000 ",
        "4111",
    ]
    texts = random_fragment_texts(
        [*fragments, "+1 555", "4111 1111 1111 1111", "\n"], 3000
    )
    results = run_detector(detector, spark, texts)
    assert [plain(row.base_spans) for row in results] == [
        find_spans(BASE_RULES, text) for text in texts
    ]
    assert {span.kind for row in results for span in row.base_spans} == set(BASE_RULES)
    assert all(
        set(row.base_spans) <= set(row.spans) and row.spans == sorted(row.spans)
        for row in results
    )


def test_handles_long_repetitive_texts_and_many_spans(spark, detector):
    texts = [
        "7" * 300_000,
        "1 " * 300_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é😀 a@b.org, " * 10_000,
    ]
    results = run_detector(detector, spark, texts)
    assert [row.redacted for row in results] == [
        *texts[:3],
        "[EMAIL]",
        "é😀 [EMAIL], " * 10_000,
    ]
    assert plain(results[4].spans) == [
        ("email", start, start + 7) for start in range(3, 120_000, 12)
    ]


def test_redacts_additional_pii_based_on_format_and_context(spark, detector):
    redactions = {
        "Please call (415) 555-0132 today.": "Please call [PHONE] today.",
        "Write to jane.doe [at] example [dot] org soon": "Write to [EMAIL] soon",
        "The SSN is 219-09-9999.": "The SSN is [NATIONAL_ID].",
        "Pay to DE89 3704 0044 0532 0130 00, thanks": "Pay to [IBAN], thanks",
        "The host 2001:db8::8a2e:370:7334 is down": "The host [IP] is down",
        "Try 4111111111111111 4012888888881881 next": "Try [CARD] [CARD] next",
        "My phone: 4155550132": "My phone: [PHONE]",
        "Both +1 555 010 9999 and a@10.0.0.1!": "Both [PHONE] and [EMAIL]!",
    }
    non_pii_texts = [
        "Your order: 4155550132",
        "Released on 2024-03-15 at 12:30:45 as version 2.0.",
        "The years 1914-1918 cost 1 250 000 in all",
        "ISBN 978-3-161-48410-0 has it",
    ]
    results = run_detector(detector, spark, [*redactions, *non_pii_texts])
    assert [row.redacted for row in results] == [*redactions.values(), *non_pii_texts]


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples_df = generate_synthetic_examples(
        numbered(spark, [generate_text(seed, 20, "bb") for seed in range(50)]),
        2000,
        seed=1,
    )
    rows = detector.detect(
        examples_df.checkpoint(), [F.col("spans").alias("truth")]
    ).collect()
    is_true_positive = [
        span in plain(row.truth)
        for row in rows
        for span in set(plain(row.spans)) - set(plain(row.base_spans))
    ]

    def recall(column):
        hits = [
            any(s.start <= t.start and t.end <= s.end for s in row[column])
            for row in rows
            for t in row.truth
        ]
        return np.mean(hits)

    assert np.mean(is_true_positive) > 0.95
    assert recall("spans") > 0.9 > 0.5 > recall("base_spans")


def test_detect_preserves_edge_case_rows_without_python_udfs_or_shuffle(odd_docs):
    result_df = PiiDetector.fit(generate_synthetic_examples(odd_docs, 2000)).detect(
        odd_docs
    )
    expected = [(row["doc_id"], [], [], row["text"] or "") for row in edge_case_rows()]
    assert sort_rows(collect_tuples(result_df)) == sort_rows(expected)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))


def test_fit_rejects_examples_without_candidates(spark):
    with pytest.raises(ValueError, match="too few candidates"):
        PiiDetector.fit(generate_synthetic_examples(numbered(spark, []), 0))


def test_personal_data_query_matches_reference_and_adds_only_valid_card_numbers(
    spark, sample_dir
):
    rows = sorted(stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    actual = sorted(collect_tuples(personal_data(spark, sample_dir)))
    expected = [expected_report_row(BASE_RULES, row) for row in rows]
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert any(row[-1] for row in expected)
    # The strict regex treats two adjacent card numbers as one match that is too long, so only the model detects them.
    for row, (*_, spans), (*_, base_spans) in zip(rows, actual, expected):
        assert set(base_spans.split(",")) <= {"", *spans.split(",")}
        for added_span in set(spans.split(",")) - set(base_spans.split(",")):
            kind, start, end = added_span.split(":")
            assert find_spans(BASE_RULES, row["text"][int(start) : int(end)]) == [
                (kind, 0, int(end) - int(start))
            ]


def test_save_and_load_preserves_trees_and_thresholds(spark, detector, tmp_path):
    detector.save(spark, f"{tmp_path}/model")
    loaded = PiiDetector.load(spark, f"{tmp_path}/model")
    np.testing.assert_equal(vars(loaded.trees), vars(detector.trees))
    assert loaded.thresholds == detector.thresholds


def test_redact_preserves_edge_case_rows_without_pii(odd_docs, detector):
    redacted_df = detector.redact(odd_docs)
    assert redacted_df.dtypes == odd_docs.dtypes
    assert sort_rows(collect_tuples(redacted_df)) == sort_rows(collect_tuples(odd_docs))
