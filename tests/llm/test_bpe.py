"""Tests that byte-pair encoding matches tiktoken and that decoding restores the original bytes."""

import hashlib
import struct
import sys
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylens.llm.bpe import BytePairEncoding, RankQueue
from assaylens.llm.memo import BoundedCache
from assaylens.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize
from assaylens.llm.queries import BYTE_RANKS_FILE, byte_pair_round_trip, tokenizer_path
from tests.builders import stored_rows, collect_tuples
from tests.llm.corpus import sort_rows, numbered, edge_case_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def encoding() -> BytePairEncoding:
    return BytePairEncoding.from_file(tokenizer_path(BYTE_RANKS_FILE))


def reference_encoder(encoding: BytePairEncoding):
    pattern = encoding.split_pattern
    ranks = encoding.ranks
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")


def random_texts(alphabet: list[str] | str, count: int, max_length: int) -> list[str]:
    rng = Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


def assert_split_matches_pattern(texts: list[str]) -> None:
    result = pre_tokenize(pa.array(texts, pa.string()))
    tokens = result.vocabulary.take(result.indices).to_pylist()
    tokens_by_text = [tokens[start:stop] for start, stop in pairwise(result.offsets)]
    assert tokens_by_text == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.text("'''strevmldS  \n\xa07.é😀", max_size=12) | st.text()))
def test_batch_pre_tokenization_matches_regex(texts):
    assert_split_matches_pattern(texts)


def test_contractions_and_spaces_do_not_cross_text_boundaries():
    assert_split_matches_pattern(
        [
            "we'",
            "re",
            "we'r",
            "",
            "e",
            "a ",
            "b",
            "a  ",
            "'",
            "'s's 's\n's''s'llx",
            "'l",
        ]
    )
    assert_split_matches_pattern(random_texts("''strevmld \n.1", 20_000, 6))


def test_pre_tokenization_matches_regex_for_all_unicode_characters():
    characters = (
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    assert_split_matches_pattern(["".join(characters)])


def test_custom_split_pattern_matches_tiktoken(spark, encoding):
    encoding = BytePairEncoding(encoding.ranks, r"(\p{N}{1,3})| ?\p{L}+|\s+|\S")
    texts = ["", *random_texts("the 12345'.\né", 200, 40)]
    encoded_df = encoding.encode(numbered(spark, texts)).orderBy("doc_id")
    assert [ids for (ids,) in collect_tuples(encoded_df, "ids")] == list(
        map(reference_encoder(encoding), texts)
    )


@given(st.lists(st.tuples(st.integers(0, 70_000), st.integers(0, 5))))
def test_rank_queue_orders_by_rank_then_position(entries):
    queue = RankQueue(70_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@pytest.mark.parametrize("file_name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_for_edge_case_texts(spark, file_name):
    encoding = BytePairEncoding.from_file(tokenizer_path(file_name))
    alphabet = [*"aaeth  \n\r\t\x1c\x85 　٣²7.!é中😀́", "'s", "'LL", "ing"]
    texts = [
        *random_texts(alphabet, 1500, 40),
        *(f"a{chr(code)}1{chr(code)} " for code in range(0x3100)),
    ]
    texts += ["a" * 50_001, " " * 20_000 + "x", *random_texts("etaoin", 2, 200_000)]
    encoded_df = encoding.encode(numbered(spark, texts)).orderBy("doc_id")
    assert [ids for (ids,) in collect_tuples(encoded_df, "ids")] == list(
        map(reference_encoder(encoding), texts)
    )


def test_handles_merges_that_create_lower_rank_pairs(spark):
    tokens = sorted(
        {text.encode() for text in random_texts("ab", 60, 5)} - SINGLE_BYTES.keys()
    )
    Random(2).shuffle(tokens)
    encoding = BytePairEncoding(
        SINGLE_BYTES | {token: 256 + 40 * i for i, token in enumerate(tokens)}
    )
    texts = random_texts("ab", 500, 60)
    encoded_df = encoding.encode(numbered(spark, texts)).orderBy("doc_id")
    assert [ids for (ids,) in collect_tuples(encoded_df, "ids")] == list(
        map(reference_encoder(encoding), texts)
    )


def test_edge_case_rows_round_trip_losslessly(encoding, odd_docs):
    decoded_df = encoding.decode(encoding.encode(odd_docs), ["doc_id", "n_tokens"])
    encode = reference_encoder(encoding)
    expected = [
        (row["doc_id"], len(encode(row["text"])), (row["text"] or "").encode())
        for row in edge_case_rows()
    ]
    assert sort_rows(collect_tuples(decoded_df)) == sort_rows(expected)


def test_out_of_vocabulary_ids_decode_to_null(spark, encoding):
    values = "(0, array(15496, 995)), (1, array()), (2, NULL), (3, array(1, NULL)), (4, array(-1)), (5, array(50256))"
    decoded_df = encoding.decode(
        spark.sql(f"VALUES {values} AS encoded(doc_id, ids)").coalesce(1)
    )
    assert dict(collect_tuples(decoded_df)) == {
        0: b"Hello world",
        1: b"",
        2: None,
        3: None,
        4: None,
        5: None,
    }


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairEncoding({b"a": 0})


def test_full_cache_retains_earliest_entries():
    cache = BoundedCache(str.encode, max_bytes=10_000)
    assert [cache[str(number)] for number in range(1000)] == [
        b"%d" % number for number in range(1000)
    ]
    assert "0" in cache and len(cache) < 100


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir, encoding):
    def compute_digests(text):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    encode = reference_encoder(encoding)
    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in stored_rows(sample_dir, "documents")
    ]
    assert sorted(collect_tuples(byte_pair_round_trip(spark, sample_dir))) == sorted(
        expected
    )
