"""Tests that exact deduplication matches grouping by text, both within a table and across batches."""

import numpy as np
import pytest

from assaylens.llm import exact_dedup
from assaylens.llm.exact_dedup import (
    DigestIndex,
    ExactDuplicates,
    UnverifiedDuplicateError,
)
from assaylens.llm.perfect_hash import PerfectHash
from assaylens.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.builders import collect_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpus import document, documents, sort_rows, numbered

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys, unknown_keys = np.random.default_rng(count).integers(
        0, 2**64, (2, count, 4), np.uint64
    )
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert (perfect_hash.slots(unknown_keys) < count).all()
    assert 8 * len(perfect_hash.bits) < 3.5 * count + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([[1, 2], [3, 4], [1, 2]], np.uint64))


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a  b",
        "a\t\r\n\x0b\x0c b",
        "a\nb",
        " a b",
        "A b",
        "a b",
        "ab",
        None,
        "",
        " ",
        "\n\n",
    ]
    flags_df = ExactDuplicates.within(numbered(spark, texts)).marks().orderBy("doc_id")
    assert [keep_id for (keep_id,) in collect_tuples(flags_df, "keep_id")] == [
        0,
        0,
        0,
        0,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
        10,
    ]


def test_deduplicates_skewed_input(spread_out):
    texts = ["hot" if n % 3 == 2 else f"text {n // 2}" for n in range(900)]
    result = ExactDuplicates.within(numbered(spread_out, texts))
    expected = [
        (n, texts.index(text), texts.count(text), texts.index(text) == n)
        for n, text in enumerate(texts)
    ]
    assert sorted(collect_tuples(result.marks(), *DEDUP_COLUMNS)) == expected
    assert sorted(collect_tuples(result.survivors(), "doc_id")) == [
        (doc_id,) for doc_id, *_, kept in expected if kept
    ]


def test_deduplicates_batch_against_saved_index(spread_out, tmp_path, monkeypatch):
    history_df = documents(
        spread_out, [document(1000 + n, f"old {n % 200}") for n in range(300)]
    )
    DigestIndex.build(history_df, f"{tmp_path}/index", digests_per_shard=20)
    index = DigestIndex.open(spread_out, f"{tmp_path}/index")
    assert index.shard_count == 10

    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 20)
    batch_df = numbered(
        spread_out,
        [
            "old 7",
            "old  7",
            "old 199",
            "twice",
            "twice",
            *(f"new {n}" for n in range(500)),
        ],
    )
    actual = sorted(
        collect_tuples(
            ExactDuplicates.against(batch_df, index, history_df).marks(), *DEDUP_COLUMNS
        )
    )
    assert actual[:3] == [(0, 1007, 2, False), (1, 1007, 2, False), (2, 1199, 1, False)]
    assert actual[3:5] == [(3, 3, 2, True), (4, 3, 2, False)]
    assert actual[5:] == [(doc_id, doc_id, 1, True) for doc_id in range(5, 505)]


@pytest.mark.parametrize("old_count", [0, 100])
def test_extended_index_covers_both_batches_and_preserves_canonical_ids(
    spark, tmp_path, old_count
):
    first_df = documents(
        spark, [document(1000 + n, f"text {n}") for n in range(old_count)]
    )
    second_df = documents(
        spark,
        [*(document(n, f"text {n}") for n in range(50, 300)), document(None, "no id")],
    )
    DigestIndex.build(first_df, f"{tmp_path}/first").extended(
        second_df, f"{tmp_path}/both", digests_per_shard=20
    )
    index = DigestIndex.open(spark, f"{tmp_path}/both")
    assert index.shard_count == (16 if old_count else 13)

    third_df = documents(
        spark,
        [
            *(document(5000 + n, f"text\t{n}") for n in range(301)),
            document(6000, "no id"),
        ],
    )
    duplicates_df = (
        ExactDuplicates.against(third_df, index, first_df.union(second_df))
        .marks()
        .where("NOT kept")
    )
    expected = (
        {5000 + n: n for n in range(50, 300)}
        | {5000 + n: 1000 + n for n in range(old_count)}
        | {6000: None}
    )
    assert dict(collect_tuples(duplicates_df, "doc_id", "keep_id")) == expected


@pytest.mark.parametrize("history_now", [["rewritten"], []])
def test_raises_when_canonical_text_cannot_be_verified(spark, tmp_path, history_now):
    index = DigestIndex.build(numbered(spark, ["original"]), f"{tmp_path}/index")
    with pytest.raises(UnverifiedDuplicateError):
        ExactDuplicates.against(
            documents(spark, [document(5, "original")]),
            index,
            numbered(spark, history_now),
        )


def test_edge_case_rows_deduplicate_to_one_row_per_text(odd_docs):
    result = ExactDuplicates.within(odd_docs)
    min_id = -(2**63)
    expected = [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (None, 1, 3, False),
        (7, 7, 2, True),
        (7, 7, 2, True),
    ]
    expected += [(min_id, min_id, 2, True), (2**63 - 1, min_id, 2, False)]
    assert sort_rows(
        collect_tuples(result.marks().where("group_size > 1"), *DEDUP_COLUMNS)
    ) == sort_rows(expected)
    deduped_df = result.survivors()
    assert (
        deduped_df.columns == odd_docs.columns
        and deduped_df.exceptAll(odd_docs).isEmpty()
    )
    assert sort_rows(collect_tuples(deduped_df, "doc_id")) == sort_rows(
        zip([1, 3, 4, 5, 6, 7, 8, 8, None, min_id])
    )


def test_exact_duplicates_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicates(spark, sample_dir), EXACT_DUPLICATES_SQL, sample_dir
    )
