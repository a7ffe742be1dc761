"""Tests that prefix forest search has high recall against brute-force search and returns exact scores."""

import math

import numpy as np
import pyarrow as pa
import pytest

from assaylens.llm import prefix_forest
from assaylens.llm.arrays import ranges
from assaylens.llm.prefix_forest import Forest, PrefixForestIndex
from assaylens.llm.queries import nearest_neighbours
from tests.builders import stored_rows, collect_tuples


def embeddings(spark, rows):
    vec_ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(vec_ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    conflicting_columns = dict.fromkeys(
        ("shard", "dimension", "score"), ["own"] * len(vec_ids)
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def exact_nearest_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    return [
        vec_id
        for vec_id in np.argsort(-(vectors @ vectors[query_id]), kind="stable")[
            : k + 1
        ].tolist()
        if vec_id != query_id
    ][:k]


def assert_finds_neighbours(
    actual: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> None:
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], rel=1e-12
    )
    expected_pairs = {
        (query_id, neighbour)
        for query_id in query_ids
        for neighbour in exact_nearest_neighbours(vectors, query_id, k)
    }
    assert len(expected_pairs & {(row[0], row[2]) for row in actual}) >= 0.95 * len(
        expected_pairs
    )


def clustered(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.normal(size=(count // 50, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.2, (count, 32)
    )


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven lengths"])
def test_recall_across_multiple_shards_and_query_blocks(spread_out, tmp_path, shape):
    rng = np.random.default_rng(1)
    vectors = (
        clustered(rng, 6000) if shape == "clustered" else rng.normal(size=(6000, 32))
    )
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (6000, 1))
    embeddings_df = embeddings(spread_out, enumerate(vectors))
    PrefixForestIndex.build(embeddings_df, f"{tmp_path}/index", vectors_per_shard=2500)
    index = PrefixForestIndex.open(spread_out, f"{tmp_path}/index")
    neighbours_df = index.search(
        embeddings_df.where("vec_id % 50 = 0"), 10, queries_per_block=70
    )
    assert_finds_neighbours(
        sorted(collect_tuples(neighbours_df)), vectors, range(0, 6000, 50), 10
    )


def test_finds_clustered_neighbours_by_scoring_few_candidates(monkeypatch):
    def spy_ranges(starts, lengths):
        scored_pairs.update(
            (query_id, row) for row in forest.rows[ranges(starts, lengths)].tolist()
        )
        return ranges(starts, lengths)

    vectors = clustered(np.random.default_rng(2), 10_000)
    query_ids = range(0, 10_000, 100)
    forest = Forest.of(np.arange(10_000), vectors, 64)
    scored_pairs = set()
    hits = 0
    monkeypatch.setattr(prefix_forest, "ranges", spy_ranges)
    for query_id in query_ids:
        ((vec_ids, _),) = forest.search(
            np.array([query_id]), vectors[[query_id]], 10, 0.95
        )
        hits += len(set(vec_ids) & set(exact_nearest_neighbours(vectors, query_id, 10)))
    assert hits >= 950
    assert 0 < len(scored_pairs) < 0.25 * len(query_ids) * len(vectors)


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(900, 37))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors))
    index = PrefixForestIndex.build(
        embeddings_df, f"{tmp_path}/index", vectors_per_shard=400
    )
    neighbours_df = index.search(embeddings_df.where("vec_id = 6"), 4)
    assert collect_tuples(neighbours_df.orderBy("rank"), "vec_id") == [
        (0,),
        (3,),
        (9,),
        (12,),
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 1e-200]),
        (3, [5.0, 5.0]),
        (4, [1.0]),
    ]
    invalid_rows = [(None, [1.0, 0.0]), (5, None), (6, []), (7, [0.0, -0.0])]
    invalid_rows += [(8, [1.0, None]), (9, [math.nan, 1.0]), (10, [-math.inf, 1.0])]
    embeddings_df = embeddings(spark, valid_rows + invalid_rows)
    assert sorted(
        collect_tuples(
            PrefixForestIndex.build(embeddings_df, f"{tmp_path}/index").search(
                embeddings_df, 20
            )
        )
    ) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -2.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_nearest_neighbours_meets_recall_target_on_sample_data(spark, sample_dir):
    rows = sorted(stored_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert_finds_neighbours(
        sorted(collect_tuples(nearest_neighbours(spark, sample_dir))),
        vectors,
        range(0, len(rows), 20),
        20,
    )
