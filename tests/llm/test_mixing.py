"""Tests that raking jointly satisfies all target marginals and that sampling follows the calibrated probabilities."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assaylens.functions.draws import uniform
from assaylens.llm.mixing import Mixture, mix, profile_documents, tempered_targets
from assaylens.llm.queries import source_mixture
from assaylens.llm.raking import Raking
from tests.builders import stored_rows, collect_tuples
from tests.llm.corpus import numbered

TWO_BY_TWO = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])


def run_raking(
    spark, tokens, categories, weights, budget, raking=Raking(tolerance=1e-9)
):
    columns = {
        f"dimension_{i}": list(map(str, category))
        for i, category in enumerate(categories)
    }
    df = spark.createDataFrame(
        pa.table({**columns, "n_tokens": tokens, "draw": np.arange(len(tokens))})
    )
    targets = {
        name: {str(value): share for value, share in enumerate(weight)}
        for name, weight in zip(columns, weights)
    }
    mixture = Mixture.fit(df, targets, budget / sum(tokens), raking)
    return (
        np.array(
            collect_tuples(mixture.apply(df).orderBy("draw"), "probability")
        ).ravel(),
        mixture.shortfall,
    )


def reference_raking(tokens, categories, weights, budget):
    """Find target marginals by bisection, then run iterative proportional fitting over all cells."""
    targets, rates = [], np.ones(len(tokens))
    for category, weight in zip(categories, weights):
        available = np.bincount(category, tokens)
        low = 0
        high = budget / min(weight)
        for _ in range(100):
            scale = (low + high) / 2
            low, high = (
                (scale, high)
                if np.minimum(available, scale * weight).sum() < budget
                else (low, scale)
            )
        targets.append(np.minimum(available, scale * weight))
    for _ in range(20_000):
        for category, target in zip(categories, targets):
            rates *= (target / np.bincount(category, tokens * np.minimum(rates, 1)))[
                category
            ]
    return np.minimum(rates, 1)


def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark):
    probabilities, shortfall = run_raking(
        spark, [400, 100, 200, 200], TWO_BY_TWO, [[1, 1], [1, 1]], 120
    )
    assert probabilities * [400, 100, 200, 200] == pytest.approx([40, 20, 20, 40])
    assert shortfall <= 1e-12


def test_exhausted_category_is_fully_sampled_and_remaining_budget_is_redistributed(
    spark,
):
    probabilities, shortfall = run_raking(
        spark, [10, 1000, 1000, 500], [[0, 1, 2, 3]], [[5, 1, 3, 0]], 410
    )
    assert probabilities == pytest.approx([1, 0.1, 0.3, 0])
    assert shortfall <= 1e-12


def test_conflicting_targets_report_shortfall_with_valid_probabilities(spark):
    probabilities, shortfall = run_raking(
        spark, [100, 100], [[0, 1], [0, 1]], [[9, 1], [1, 9]], 50
    )
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert shortfall == pytest.approx(0.8)


def test_conflicting_targets_in_pooled_categories_report_shortfall(spark):
    raking = Raking(sweeps=2, leading_categories=0)
    probabilities, shortfall = run_raking(
        spark, [100, 100], [[0, 1], [0, 1]], [[9, 1], [1, 9]], 50, raking
    )
    assert probabilities == pytest.approx([0.05, 0.45])
    assert shortfall == pytest.approx(2 * 0.8)


def test_high_cardinality_raking_matches_reference(spark):
    rng = np.random.default_rng(0)
    categories = np.indices((1000, 3, 2)).reshape(3, -1)
    tokens = (
        rng.integers(50, 100, 6000)
        * (1 + 10**6 // (1 + categories[0]) ** 2)
        * (1 + categories[1])
    )
    weights = [np.bincount(category, tokens) ** 0.8 for category in categories]
    budget = 0.1 * tokens.sum()
    expected = reference_raking(tokens, categories, weights, budget)
    probabilities, shortfall = run_raking(
        spark, tokens, categories, weights, budget, Raking()
    )
    assert 0.02 < np.mean(expected == 1) < 0.9
    assert probabilities == pytest.approx(expected, rel=1e-3)
    assert shortfall <= 1e-6


def test_probabilities_match_when_cells_exceed_broadcast_and_summary_limits(spread_out):
    raking = Raking(tolerance=1e-2, leading_categories=0)
    probabilities, shortfall = run_raking(
        spread_out, [400, 100, 200, 200], TWO_BY_TWO, [[1, 1], [1, 1]], 120, raking
    )
    assert probabilities * [400, 100, 200, 200] == pytest.approx(
        [40, 20, 20, 40], abs=0.1
    )
    assert shortfall <= 1e-2


def test_skewed_corpus_sample_meets_targets_on_three_dimensions(spark):
    df = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN concat('s', id % 7) END AS source",
        "if(id % 11 < if(id % 3 = 0, 9, 5), 'aa', 'bb') AS lang",
        "if(id % 13 < 3, 'legal', 'general') AS topic",
        "10 + id % 97 AS n_tokens",
        "'own' AS probability",
    )
    targets = {
        "source": {"hot": 0.2, "s1": 0.3, "s2": 0.0, None: 0.5},
        "lang": {"aa": 0.5, "bb": 0.5},
        "topic": {"legal": 0.4, "general": 0.6},
    }
    mixture = Mixture.fit(df, targets, budget=0.2)
    pdf = mixture.apply(df.withColumn("draw", uniform(0, "test", "doc_id"))).toPandas()
    pdf.loc[~pdf.source.isin(targets["source"]) | pdf.source.isna(), "source"] = "None"
    budget = 0.2 * pdf.n_tokens.sum()
    assert mixture.shortfall < 1e-6
    for dimension, target in targets.items():
        for weight_col, tolerance in {"probability": 1e-6, "selected": 0.015}.items():
            shares = (pdf.n_tokens * pdf[weight_col]).groupby(
                pdf[dimension]
            ).sum() / budget
            expected = {str(value): share for value, share in target.items()}
            assert shares.to_dict() == pytest.approx(expected, abs=tolerance)


def test_tempered_targets_cover_every_category_with_tokens(spark):
    values = "('a', 60), ('a', 40), ('b', 25), ('c', 25), (NULL, 36), ('d', NULL)"
    df = spark.sql(f"VALUES {values} AS rows(source, n_tokens)")
    assert dict(collect_tuples(tempered_targets(df, 0.5, ["source"])["source"])) == {
        "a": 10,
        "b": 5,
        "c": 5,
        None: 6,
    }


def test_tempering_upweights_small_sources_at_high_cardinality(spark):
    df = spark.range(1, 601).selectExpr(
        "concat('s', id) AS source", "1000 * id AS n_tokens", "0.5 AS draw"
    )
    mixture = Mixture.fit(df, tempered_targets(df, 0.5, ["source"]), budget=0.02)
    tokens, probabilities = np.array(
        collect_tuples(mixture.apply(df), "n_tokens", "probability")
    ).T
    assert tokens * probabilities == pytest.approx(
        0.02 * tokens.sum() * tokens**0.5 / (tokens**0.5).sum()
    )


def test_topic_is_assigned_by_keyword_frequency(spark):
    texts = [
        "The (Server) and its database: a license.",
        "server license",
        "licenses, servers",
        " ",
        None,
    ]
    actual = collect_tuples(
        profile_documents(numbered(spark, texts)).orderBy("doc_id"), "topic", "n_tokens"
    )
    assert actual == [
        ("software", 7),
        ("legal", 2),
        ("general", 2),
        ("general", 0),
        ("general", 0),
    ]


def test_mixing_edge_case_rows_preserves_columns_and_is_independent_of_partitioning(
    odd_docs,
):
    sample_df = mix(odd_docs)
    assert (
        sample_df.columns == odd_docs.columns
        and sample_df.exceptAll(odd_docs).isEmpty()
    )
    assert sorted(collect_tuples(sample_df), key=repr) == sorted(
        collect_tuples(mix(odd_docs.repartition(3))), key=repr
    )
    assert sample_df.where("doc_id = 7").count() in (0, 2)
    assert mix(odd_docs, budget=1).count() == odd_docs.count()
    assert collect_tuples(mix(odd_docs, {"lang": {"bb": 1}}, budget=1), "doc_id") == [
        (8,),
        (8,),
    ]


@pytest.mark.parametrize("weight", [-1, np.inf, np.nan])
def test_rejects_negative_and_non_finite_weights(odd_docs, weight):
    with pytest.raises(ValueError, match="negative"):
        Mixture.fit(odd_docs, {"lang": {"aa": weight}})


@pytest.mark.parametrize("budget", [-0.1, 50, np.nan])
def test_rejects_invalid_budget_fraction(odd_docs, budget):
    with pytest.raises(ValueError, match="budget"):
        Mixture.fit(odd_docs, {"lang": {"aa": 1}}, budget)


def test_source_mixture_query_targets_half_the_tokens_with_tempered_language_shares(
    spark, sample_dir
):
    mixture_df = source_mixture(spark, sample_dir)
    word_counts = {
        row["doc_id"]: len(row["text"].split())
        for row in stored_rows(sample_dir, "documents")
    }
    assert dict(collect_tuples(mixture_df, "doc_id", "n_tokens")) == word_counts
    totals_df = mixture_df.groupBy("lang").agg(
        F.sum("n_tokens"), F.sum(F.col("n_tokens") * F.col("probability"))
    )
    available, expected_tokens = np.array(
        [row[1:] for row in collect_tuples(totals_df)]
    ).T
    assert expected_tokens == pytest.approx(
        available.sum() / 2 * available**0.7 / (available**0.7).sum(), rel=1e-4
    )
