"""Tests that near-duplicate clusters match a brute-force pairwise comparison of shingle multisets."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylens.llm.arrays import lengths_to_offsets
from assaylens.llm.bag_minhash import Bags
from assaylens.llm.group_links import JaccardLinks, spanning_links
from assaylens.llm.near_dedup import NearDuplicates
from assaylens.llm.queries import near_duplicates
from tests.builders import stored_rows, collect_tuples
from tests.llm.corpus import numbered, generate_text


def bag_of(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def is_near_duplicate(left: Counter, right: Counter) -> bool:
    return 5 * (left & right).total() >= 4 * (left | right).total()


def connected_components(nodes, edges) -> dict:
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        if low < high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Cluster texts by comparing every pair that shares a shingle."""
    bags = {doc_id: bag_of(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    candidates = (
        pair
        for pair in pairs
        if 5 * min(map(sizes.get, pair)) >= 4 * max(map(sizes.get, pair))
    )
    return connected_components(
        texts, [pair for pair in candidates if is_near_duplicate(*map(bags.get, pair))]
    )


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_bags(weights: list[list[int]], element_offset: int = 0) -> Bags:
    matrix = np.array(weights)
    elements = (np.nonzero(matrix)[1] + element_offset).astype(np.uint64)
    return Bags(
        elements, matrix[matrix > 0], lengths_to_offsets((matrix > 0).sum(axis=1))
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1], [2]),
        ([3], [4]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5, 0, 100, 7], [6, 30, 77, 7]),
        ([1_000_000, 1], [700_001, 1]),
        ([1] * 3000 + [0] * 500, [2] * 1000 + [1] * 2500),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(left, right):
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    trials = 100
    num_hashes = 128
    pairs = [
        make_bags([left, right], 10_000 * trial).signatures(num_hashes)
        for trial in range(trials)
    ]
    estimates = np.array([np.mean(first == second) for first, second in pairs])
    expected_std = (similarity * (1 - similarity) / num_hashes) ** 0.5
    assert estimates.mean() == pytest.approx(
        similarity, abs=4 * expected_std / trials**0.5
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.3)


def test_signatures_are_independent_of_batching():
    texts = [
        "",
        "one",
        "a b c d e",
        "ha " * 5000,
        generate_text(1, 40),
        generate_text(2, 4000),
        " ",
    ]
    batched = Bags.of_shingles(pa.array(texts), 5).signatures(64)
    unbatched = [
        Bags.of_shingles(pa.array([text]), 5).signatures(64)[0] for text in texts
    ]
    assert np.array_equal(batched, unbatched)
    assert np.isfinite(batched).all(axis=1).tolist() == [
        bool(text.strip()) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("abA \n", min_size=1, max_size=40).filter(str.strip),
        min_size=2,
        max_size=2,
    )
)
def test_as_sets_preserves_multiset_intersection_and_union_sizes(texts):
    left, right = (
        set(members.tolist())
        for members in Bags.of_shingles(pa.array(texts), 5).as_sets()
    )
    left_bag, right_bag = map(bag_of, texts)
    assert (len(left & right), len(left | right)) == (
        (left_bag & right_bag).total(),
        (left_bag | right_bag).total(),
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12),
    st.integers(0, 3),
)
def test_spanning_links_preserve_connected_components(sets, num_connected):
    num_connected, nodes = min(num_connected, len(sets)), range(len(sets))
    known_edges = [(0, node) for node in range(num_connected)]
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    spanning_edges = list(
        spanning_links(
            [np.array(list(members)) for members in sets], 0.6, num_connected
        )
    )
    assert len(spanning_edges) < len(sets)
    assert connected_components(
        nodes, known_edges + spanning_edges
    ) == connected_components(nodes, known_edges + edges)


@pytest.mark.parametrize("anchor", [7, 249], ids=["in the crowd", "a loner"])
def test_group_exceeding_block_size_preserves_connectivity(spread_out, anchor):
    clique = [[*range(20), 1000 + n] for n in range(150)]
    chain = [list(range(start, start + 20)) for start in range(2000, 2120, 2)]
    singletons = [
        [*range(10), *range(start, start + 10)] for start in range(3000, 3400, 10)
    ]
    sets = [*clique, *chain, *singletons]
    payloads = [np.array(members, np.int16).tobytes() for members in sets]
    members = spread_out.createDataFrame(
        pa.table({"group": [0] * 250, "doc_id": range(250), "payload": payloads})
    )
    members = members.selectExpr("*", f"int(doc_id = {anchor}) AS centrality")
    links = JaccardLinks(
        lambda payload: np.frombuffer(payload, np.int16), 0.8, 2000
    ).within_groups(members)
    edges = collect_tuples(links.edges)
    assert len(edges) < 6 * len(sets)
    assert list(connected_components(range(250), edges).values()) == [0] * 150 + [
        150
    ] * 60 + list(range(210, 250))


def test_threshold_is_inclusive_and_counts_repeated_shingles(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    texts = [
        first,
        first[:84],
        second,
        second[:83],
        ["ha"] * 104,
        ["HA"] * 84,
        ["ha"] * 40,
        ["short"],
        ["Short"],
    ]
    clusters_df = (
        NearDuplicates()
        .classes(numbered(spark, map(" ".join, texts)))
        .orderBy("doc_id")
    )
    assert [class_id for (class_id,) in collect_tuples(clusters_df, "class_id")] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        7,
    ]


def test_dense_clusters_chains_and_shared_passages_match_brute_force_with_small_blocks(
    spread_out, monkeypatch
):
    def spy_prefix_buckets(deduplicator, oversized_df):
        buckets = prefix_buckets(deduplicator, oversized_df)
        row_counts.append((oversized_df.count(), buckets.row_count))
        return buckets

    prefix_buckets = NearDuplicates._prefix_buckets
    row_counts = []
    monkeypatch.setattr(NearDuplicates, "_prefix_buckets", spy_prefix_buckets)
    rng = Random(4)
    original = generate_text(0, 150)
    passage = generate_text(1, 100)
    chain = [generate_text(2, 150)]
    for _ in range(15):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        *chain,
        *(apply_random_edits(original, rng.randint(0, 5), rng) for _ in range(150)),
    ]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randint(5, 80))}" for n in range(150)
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    clusters_df = NearDuplicates(block_bytes=6000).classes(numbered(spread_out, texts))
    assert dict(collect_tuples(clusters_df, "doc_id", "class_id")) == expected
    assert 100 < len(set(expected.values())) < 200
    assert [after < before for before, after in row_counts] == [True]


def test_deduplicates_edge_case_rows(odd_docs):
    min_id = -(2**63)
    assignments = collect_tuples(NearDuplicates().classes(odd_docs))
    assert (
        len(assignments) == odd_docs.count()
        and assignments.count((None, None, True)) == 2
    )
    assert sorted(row[:2] for row in assignments if not row[2]) == [
        (2, 1),
        (3, 1),
        (2**63 - 1, min_id),
    ]
    deduped_df = NearDuplicates().survivors(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert sorted(collect_tuples(odd_docs.exceptAll(deduped_df), "doc_id")) == [
        (2,),
        (3,),
        (2**63 - 1,),
    ]


@pytest.mark.parametrize("threshold", [0, 0.01, 1.1])
def test_rejects_unsupported_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        NearDuplicates(threshold)


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in stored_rows(sample_dir, "documents")}
    )
    expected_rows = [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    ]
    assert sorted(collect_tuples(near_duplicates(spark, sample_dir))) == sorted(
        expected_rows
    )
