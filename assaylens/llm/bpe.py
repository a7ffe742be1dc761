"""Byte-level byte-pair encoding (BPE) and decoding using a rank table.

Each pre-token starts as a linked list of bytes. The adjacent pair whose concatenation has the lowest rank is
merged, leftmost first, until no pair has a rank. Candidate pairs are held in a bucket queue keyed by rank, so the
next merge is found without a scan and the running time is roughly linear, even for very long pre-tokens.
"""

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from assaylens.llm.arrays import lengths_to_offsets, gather_sequences, unpack_ids
from assaylens.llm.batches import Batches, as_objects, map_batches, map_texts
from assaylens.llm.memo import BoundedCache
from assaylens.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize

_WORD_SHIFT = 8
_WORD_MASK = (1 << _WORD_SHIFT) - 1
# Per-worker memory limits: the text pre-tokenized at once, and the pre-token cache (about 400,000 entries).
_PIECE_BYTES, _MEMO_BYTES = 512 << 10, 64 << 20


class RankQueue:
    """A bucket priority queue of positions keyed by rank, with a two-level bitmap of the non-empty buckets.

    Each lower-level word has one bit for each of 256 ranks, and the summary has one bit per word. Two
    find-first-set operations give the lowest rank.
    """

    __slots__ = ("_buckets", "_words", "_summary")

    def __init__(self, max_rank: int):
        self._buckets: defaultdict[int, list[int]] = defaultdict(list)
        self._words = [0] * ((max_rank >> _WORD_SHIFT) + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for ``rank``."""
        heappush(self._buckets[rank], position)
        index = rank >> _WORD_SHIFT
        self._words[index] |= 1 << (rank & _WORD_MASK)
        self._summary |= 1 << index

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the smallest ``(rank, position)`` until the queue is empty. Pushing during iteration is allowed."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            summary_bit = summary & -summary
            index = summary_bit.bit_length() - 1
            word = words[index]
            word_bit = word & -word
            rank = (index << _WORD_SHIFT) + word_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                words[index] = word ^ word_bit
                if word == word_bit:
                    self._summary = summary ^ summary_bit
            yield rank, position


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary. A token's rank is both its id and its merge priority."""

    ranks: Mapping[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )

    @classmethod
    def from_file(
        cls, path: str, split_pattern: str = SPLIT_PATTERN
    ) -> "BytePairEncoding":
        """Load a local ``.tiktoken`` file with one Base64 token and rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def encode(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Tokenize each text and return the ``keep`` columns with ``n_tokens`` and ``ids``.

        There are no special tokens, and an empty or null text has no ids.
        """
        broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
            _WorkerEncoder(self)
        )

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = broadcast_encoder.value.encode(texts)
            return [ids.value_lengths().cast(pa.int64()), ids]

        return map_texts(
            docs, encode_batch, "n_tokens bigint, ids array<int>", keep, _PIECE_BYTES
        )

    def decode(
        self, encoded_df: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Decode each row's ``ids`` and return the ``keep`` columns with the binary ``decoded`` column.

        ``decoded`` is null if the list is null or contains a null or out-of-vocabulary id.
        """
        broadcast_encoder = encoded_df.sparkSession.sparkContext.broadcast(
            _WorkerEncoder(self)
        )
        input_df = encoded_df.select(
            *keep, F.col("ids").cast("array<int>").alias("_ids")
        )
        schema = StructType(
            [*input_df.schema.fields[:-1], StructField("decoded", BinaryType())]
        )

        def decode_batches(batches: Batches) -> Batches:
            for *passthrough, ids in (batch.columns for batch in batches):
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, broadcast_encoder.value.decode(ids)], schema.names
                )

        return map_batches(input_df, decode_batches, schema)

    def round_trip(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Run :meth:`encode` and :meth:`decode` in one pass, with ``packed_ids`` as little-endian 32-bit integers."""
        broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
            _WorkerEncoder(self)
        )

        def encode_decode(texts: pa.Array) -> list[pa.Array]:
            ids = broadcast_encoder.value.encode(texts)
            packed = pa.array(
                [row.values.to_numpy().astype("<u4").tobytes() for row in ids],
                pa.binary(),
            )
            return [
                ids.value_lengths().cast(pa.int64()),
                packed,
                broadcast_encoder.value.decode(ids),
            ]

        return map_texts(
            docs,
            encode_decode,
            "n_tokens bigint, packed_ids binary, decoded binary",
            keep,
            _PIECE_BYTES,
        )


class _WorkerEncoder:
    """Encoder state for one Python worker. It is broadcast so that all tasks on the worker reuse it."""

    def __init__(self, encoding: BytePairEncoding):
        self._ranks = encoding.ranks
        self._pattern = encoding.split_pattern
        self._queue = RankQueue(max(encoding.ranks.values()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = pre_tokenize(texts, self._pattern)
        encoded_vocab = unpack_ids(
            list(map(self._memo.__getitem__, as_objects(pre_tokens.vocabulary)))
        )
        ids, counts = gather_sequences(
            *encoded_vocab, pre_tokens.indices, pre_tokens.offsets
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), ids.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, ids.values, None))
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b""),
            None,
        )

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache(self._encode_pre_token, _MEMO_BYTES)

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )

    def _encode_pre_token(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        token_id = self._ranks.get(data)
        return array(
            "i", self._merge(data) if token_id is None else [token_id]
        ).tobytes()

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges and return the token ids. Nodes are indexed by start offset, pairs by their left node."""
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(data)
        next_offsets = list(range(1, size + 1))
        prev_offsets = list(range(-1, size))
        pair_ranks = [get_rank(data[left : left + 2]) for left in range(size - 1)] + [
            None
        ]
        for left, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, left)

        for rank, left in self._queue.drain():
            if pair_ranks[left] != rank:
                continue  # Stale entry: one of the two nodes was merged after this pair was queued.
            right = next_offsets[left]
            end = next_offsets[left] = next_offsets[right]
            prev_offsets[end], pair_ranks[right] = left, None
            rank = pair_ranks[left] = (
                get_rank(data[left : next_offsets[end]]) if end < size else None
            )
            if rank is not None:
                push(rank, left)
            if left:
                prev = prev_offsets[left]
                rank = pair_ranks[prev] = get_rank(data[prev:end])
                if rank is not None:
                    push(rank, prev)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(data[start : next_offsets[start]]))
            start = next_offsets[start]
        return ids
