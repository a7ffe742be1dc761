"""Dictionary-encode the words in a batch of texts so that each distinct word is processed only once."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylens.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from assaylens.llm.batches import as_objects


@dataclass(frozen=True)
class Words:
    """Text ``i`` consists of the ``vocabulary`` entries ``indices[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on runs of ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode pre-split texts, dropping empty words."""
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )._without_empty()

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry. Words that become empty are dropped."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.indices], self.offsets
        )._without_empty()

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    def _without_empty(self) -> "Words":
        non_empty_mask = (pc.binary_length(self.vocabulary).to_numpy() > 0)[
            self.indices
        ]
        return Words(
            self.vocabulary,
            self.indices[non_empty_mask],
            lengths_to_offsets(non_empty_mask)[self.offsets],
        )


@dataclass(frozen=True)
class Spellings:
    """Words as code points, each padded with a space on both sides as a boundary marker."""

    characters: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "Spellings":
        """Convert words to padded code points. Words must not contain spaces."""
        lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 2
        padded = f" {'  '.join(as_objects(vocabulary))} ".encode("utf-32-le")
        return cls(
            np.frombuffer(padded, "<u4", lengths.sum()).astype(np.uint64), lengths
        )

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        positions = ranges(1, self.lengths).astype(np.uint64)
        return mix(
            np.add.reduceat(
                mix(self.characters + positions * GOLDEN_GAMMA),
                lengths_to_offsets(self.lengths)[:-1],
            )
        )

    def ngrams(self, sizes: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, yield the character n-gram hashes in word order and the n-gram count of each word."""
        remaining = np.repeat(self.lengths, self.lengths) - ranges(0, self.lengths)
        hashes = np.ones(len(self.characters) + 1, np.uint64)
        for size in range(1, sizes.stop):
            hashes = (
                hashes[:-1]
                ^ (hashes[:-1] >> np.uint64(29))
                ^ self.characters[size - 1 :]
            ) * GOLDEN_GAMMA
            if size in sizes:
                yield hashes[remaining[: len(hashes)] >= size], np.maximum(
                    self.lengths - size + 1, 0
                )


def buckets_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
