"""Store a tokenized corpus as one stream of token ids in ``doc_id`` order, split across bit-plane-compressed files.

Each task encodes a range of documents and writes its own files (see ``bit_planes``). Spark commits a Parquet
manifest listing the valid files, so a failed or duplicated task leaves at worst an orphaned file.
"""

import posixpath
import re
import uuid
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assaylens.llm.arrays import lengths_to_offsets, gather_sequences, unpack_ids
from assaylens.llm.batches import (
    BATCH_BYTES,
    Batches,
    as_objects,
    map_batches,
    shuffle_partitions,
    split_text_batches,
)
from assaylens.llm.bit_planes import DOCUMENT, PlaneLayout, PlaneReader, PlaneWriter
from assaylens.llm.memo import BoundedCache
from assaylens.llm.texts import sanitised_text
from assaylens.llm.words import Words
from assaylens.sources.folders import qualify_path

_MANIFEST = "task int, number int, file string, n_ids bigint"
_IDS_PER_BATCH = 1 << 21
# Larger chunks have a higher share of repeated words, which only need encoding once.
_PIECE_BYTES = BATCH_BYTES
# Latin-1 letters and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_CLOSING_SIGNS = '!"#$%&)*,.:;?'
_PROBE = "The Café's 12 NAÏVE dogs,\n(re)read:  e-mail?!"


class TextEncoder:
    """Wraps any ``tokenizers`` tokenizer, loaded from a local JSON file that is not needed on the executors."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. No special tokens are added."""
        return unpack_ids([self._encode_text(text) for text in as_objects(texts)])

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


class WordEncoder(TextEncoder):
    """Encoder for CLIP-style tokenizers, which ignore case, drop whitespace and split letters from other characters.

    A text's token ids are the concatenated ids of its words and their trailing punctuation. Each distinct part is
    therefore encoded only once, which is many times faster than encoding whole texts.
    """

    def __init__(self, path: str):
        super().__init__(path)
        if self._encode_words(pa.array([_PROBE]), self._encode_part)[
            0
        ].tobytes() != self._encode_text(_PROBE):
            raise ValueError(
                "This tokenizer cannot be applied word by word; use a TextEncoder"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as :meth:`TextEncoder.encode`, using cached word encodings."""
        return self._encode_words(texts, self._memo.__getitem__)

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache(self._encode_part)

    @staticmethod
    def _encode_words(
        texts: pa.Array, encode_part: Callable[[str], bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        suffixes = pc.utf8_ltrim(words.vocabulary, _LETTERS)
        is_splittable = pc.equal(pc.ascii_ltrim(suffixes, _CLOSING_SIGNS), "")
        stems = pc.if_else(
            is_splittable,
            pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, _CLOSING_SIGNS)),
            words.vocabulary,
        )
        parts = pa.concat_arrays(
            [stems, pc.if_else(is_splittable, suffixes, "")]
        ).dictionary_encode()
        encoded_parts = unpack_ids(list(map(encode_part, as_objects(parts.dictionary))))
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        encoded_words = gather_sequences(
            *encoded_parts, interleaved_indices, 2 * np.arange(len(stems) + 1)
        )
        return gather_sequences(*encoded_words, words.indices, words.offsets)

    def _encode_part(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():
            # Skip normalisation and pre-tokenization: they dominate the run time and would not change these letters.
            return array(
                "I", [token.id for token in self._tokenizer.model.tokenize(part)]
            ).tobytes()
        return self._encode_text(part)


@dataclass(frozen=True)
class TokenStore:
    """Token files stored under ``folder``, which must be accessible to both Spark and pyarrow on every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        layout: PlaneLayout = PlaneLayout(),
        ids_per_file: int = 1 << 28,
    ) -> None:
        """Tokenize each text, append ``end_id`` and write the token ids. The folder must not already contain a store.

        Empty or null text produces only ``end_id``. All rows are written, including duplicates. Ties on
        ``doc_id`` are broken by a hash of the text, and rows with a null ``doc_id`` sort last.
        """
        broadcast_encoder = self.spark.sparkContext.broadcast(encoder)
        files_uri = self._files

        def write_files(batches: Batches) -> Batches:
            file_system, folder = _resolve_file_system(files_uri)
            partition_id = TaskContext.get().partitionId()
            chunks = split_text_batches(batches, _PIECE_BYTES)
            for file_index, first_chunk in enumerate(chunks):
                file_name = (
                    f"ids-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.planes"
                )
                file_system.create_dir(folder)
                with file_system.open_output_stream(
                    posixpath.join(folder, file_name)
                ) as stream:
                    writer = PlaneWriter(stream, layout)
                    for chunk in chain([first_chunk], chunks):
                        ids, counts = broadcast_encoder.value.encode(chunk["text"])
                        writer.add(
                            _build_document_records(chunk["doc_id"], counts + 1),
                            np.insert(ids, np.cumsum(counts), end_id),
                        )
                        if writer.id_count >= ids_per_file:
                            break
                    writer.finish()
                sort_key = {
                    "task": pa.array([partition_id], pa.int32()),
                    "number": pa.array([file_index], pa.int32()),
                }
                yield pa.record_batch(
                    {**sort_key, "file": [file_name], "n_ids": [writer.id_count]}
                )

        # Sort before encoding: texts are smaller than their token ids, and sampling the range partition
        # boundaries would otherwise run the tokenizer a second time.
        sort_cols = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
        texts_df = docs.select(
            F.col("doc_id").cast("long"), sanitised_text().alias("text")
        )
        sorted_df = texts_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        map_batches(sorted_df, write_files, _MANIFEST).write.parquet(
            f"{self.folder}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return one row per ``file``: its ordinal ``position``, ``n_ids`` and ``start`` offset in the stream."""
        # Each row covers up to hundreds of millions of ids, so a single task can compute the running total.
        file_window = Window.partitionBy(F.col("task") >= 0).orderBy("task", "number")
        manifest_df = self.spark.read.schema(_MANIFEST).parquet(
            f"{self.folder}/manifest"
        )
        return manifest_df.select(
            "file",
            (F.row_number().over(file_window) - 1).alias("position"),
            "n_ids",
            (F.sum("n_ids").over(file_window) - F.col("n_ids")).alias("start"),
        )

    def read(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``packed_ids``.

        Token ids, including the end id, are packed as little-endian unsigned 32-bit integers.
        """
        files_uri = self._files

        def read_files(batches: Batches) -> Batches:
            file_system, folder = _resolve_file_system(files_uri)
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with file_system.open_input_file(
                    posixpath.join(folder, entry["file"])
                ) as stream:
                    yield from _documents(PlaneReader(stream), entry["start"])

        repartitioned_df = self.manifest().repartitionById(
            shuffle_partitions(self.spark), "position"
        )
        return map_batches(
            repartitioned_df,
            read_files,
            "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary",
        )

    @property
    def _files(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/files")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri.removeprefix("file:")))


def _build_document_records(doc_ids: pa.Array, counts: np.ndarray) -> np.ndarray:
    records = np.empty(len(counts), DOCUMENT)
    records["doc_id"], records["has_id"], records["n_tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        counts,
    )
    return records


def _documents(reader: PlaneReader, file_start: int) -> Batches:
    offsets = lengths_to_offsets(reader.documents["n_tokens"])
    _, batch_starts, batch_sizes = np.unique(
        offsets[:-1] // _IDS_PER_BATCH, return_index=True, return_counts=True
    )
    for start, size in zip(batch_starts, batch_sizes):
        records = reader.documents[start : start + size]
        bounds = offsets[start : start + size + 1]
        ids_by_document = np.split(
            reader.read(int(bounds[0]), int(bounds[-1])), bounds[1:-1] - bounds[0]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(records["doc_id"].copy(), mask=~records["has_id"]),
                "start": bounds[:-1] + file_start,
                "n_tokens": np.diff(bounds),
                "packed_ids": pa.array(
                    [ids.tobytes() for ids in ids_by_document], pa.binary()
                ),
            }
        )
