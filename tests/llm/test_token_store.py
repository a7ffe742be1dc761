"""Tests that token files round-trip the exact IDs produced by the tokenizers library, in document order."""

import io
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from assaylens.llm import token_store
from assaylens.llm.bit_planes import DOCUMENT, PlaneLayout, PlaneReader, PlaneWriter
from assaylens.llm.queries import WORD_TOKENIZER_FILE, token_files, tokenizer_path
from assaylens.llm.token_store import TextEncoder, TokenStore, WordEncoder
from tests.builders import stored_rows, collect_tuples
from tests.llm.corpus import (
    document,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
)


def reference_token_ids(texts, file_name=WORD_TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def serialize_token_file(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.add(np.array([(doc_id, True, len(doc_tokens))], DOCUMENT), doc_tokens)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 13, 26, 100])
def test_reads_arbitrary_token_ranges(plane_bits, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, np.uint32)
    reader = PlaneReader(
        io.BytesIO(serialize_token_file(ids, PlaneLayout(13, plane_bits)))
    )
    assert reader.documents["n_tokens"].sum() == reader.id_count == count
    for start in range(0, count + 1, 3):
        for stop in {start, min(start + 13, count), count}:
            assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(0, count + 1)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_bits_add_negligible_storage_overhead(plane_bits):
    ids = np.random.default_rng(0).integers(0, 4096, 300_000, np.uint32)
    file_size = len(serialize_token_file(ids, PlaneLayout(plane_bits=plane_bits)))
    assert (
        file_size < 1.02 * len(ids) * 12 / 8 < len(zstandard.compress(ids.tobytes(), 1))
    )


def test_corruption_is_detected_and_isolated_to_one_chunk():
    # The file is corrupted on purpose.
    ids = np.random.default_rng(0).integers(0, 2**16, 2000, np.uint32)
    content = bytearray(serialize_token_file(ids, PlaneLayout(1000)))
    content[100] ^= 1
    reader = PlaneReader(io.BytesIO(content))
    assert reader.read(1000, 2000).tolist() == ids[1000:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(io.BytesIO(content[:-1]))


def test_word_encoder_matches_reference_tokenizer():
    rng = Random(3)
    alphabet = [
        *"aZéΣİ中😀7.  \n\t\x0b\x1c\x85 　́",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [f"{char} A{char}. {char}b!! c.{char}" for char in map(chr, range(0x400))]
    encoder = WordEncoder(tokenizer_path(WORD_TOKENIZER_FILE))
    expected = reference_token_ids(texts)
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_word_encoder_rejects_tokenizer_that_preserves_case_or_whitespace():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(tokenizer_path("byte_bpe_50k.json"))


def test_token_offsets_are_contiguous_across_tasks_and_files(
    spread_out, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "_PIECE_BYTES", 20_000)
    rows = [
        document(i * 7 % 40, generate_text(i, 2000 if i < 30 else 3)) for i in range(40)
    ]
    store = TokenStore(spread_out, f"{tmp_path}/a store")
    encoder = WordEncoder(tokenizer_path(WORD_TOKENIZER_FILE))
    store.write(
        documents(spread_out, rows), encoder, 1, PlaneLayout(5000, 1), ids_per_file=1000
    )
    (tmp_path / "a store" / "files" / "left-by-a-lost-task.planes").write_bytes(
        b"never listed"
    )

    actual = collect_tuples(store.read().orderBy("start"))
    assert store.manifest().count() > 5
    assert [doc_id for doc_id, *_ in actual] == list(range(40))
    assert [start for _, start, *_ in actual] == [
        0,
        *accumulate(count for _, _, count, _ in actual[:-1]),
    ]
    for row in (rows[0], rows[29], rows[39]):
        assert actual[row["doc_id"]][3] == pack_token_ids(
            [*reference_token_ids([row["text"]])[0], 1]
        )


def test_stores_all_edge_case_rows_with_null_ids_last(spark, odd_docs, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    file_name = "byte_bpe_50k.json"
    store.write(odd_docs, TextEncoder(tokenizer_path(file_name)), 50256)
    actual = collect_tuples(store.read().orderBy("start"), "doc_id", "packed_ids")
    rows = edge_case_rows()
    ids = reference_token_ids([row["text"] for row in rows], file_name)
    assert sort_rows(actual) == sort_rows(
        (row["doc_id"], pack_token_ids([*doc_tokens, 50256]))
        for row, doc_tokens in zip(rows, ids)
    )
    assert [doc_id for doc_id, _ in actual] == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        8,
        2**63 - 1,
        None,
        None,
    ]


def test_token_files_query_reports_offsets_counts_and_checksums(spark, sample_dir):
    rows = sorted(stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    token_sequences = [
        [*ids, 1] for ids in reference_token_ids(row["text"] for row in rows)
    ]
    offsets = accumulate(map(len, token_sequences), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, offset, ids in zip(rows, offsets, token_sequences)
    ]
    assert sorted(collect_tuples(token_files(spark, sample_dir))) == expected
