"""A binary file format for token ids with per-plane compression and random access.

The ids of consecutive documents are concatenated and split into chunks with a fixed number of ids; only the last
chunk may be shorter. Each chunk is transposed into planes that hold the same bit or byte of every id, and each plane
is stored as one Zstandard frame. With a small vocabulary, the high-order planes are zero and compress to a few bytes.

File layout (all numbers are little-endian):

1. the frames, in chunk order with the least significant plane first;
2. the chunk index: the 64-bit start offset of each frame, followed by the end offset of the last frame;
3. one record per document: its id, a flag for whether the id is present, and its token count;
4. the footer: token id count, document count, ids per chunk, bits per plane and magic bytes.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import zstandard

from assaylens.llm.arrays import lengths_to_offsets

TOKEN_ID = np.dtype("<u4")
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_OFFSET = np.dtype("<i8")
_FOOTER = struct.Struct("<qqii8s")
_MARK = b"IDPLANE1"


@dataclass(frozen=True)
class PlaneLayout:
    """Encoding layout: ``chunk_ids`` ids per chunk, split into bit planes (``plane_bits`` 1) or byte planes (8)."""

    chunk_ids: int = 1 << 17
    plane_bits: int = 8

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                "Planes have 1 or 8 bits, and a chunk holds at least one id"
            )

    @property
    def plane_count(self) -> int:
        """The number of planes per chunk."""
        return 8 * TOKEN_ID.itemsize // self.plane_bits

    def planes_of(self, token_ids: np.ndarray) -> Iterator[bytes]:
        """Transpose one chunk of token ids into planes, least significant first."""
        for byte_plane in np.ascontiguousarray(
            token_ids.view(np.uint8).reshape(-1, TOKEN_ID.itemsize).T
        ):
            if self.plane_bits == 8:
                yield byte_plane.tobytes()
            else:
                yield from (
                    np.packbits(byte_plane & (1 << bit)).tobytes() for bit in range(8)
                )

    def ids_of(self, planes: list[bytes], id_count: int) -> np.ndarray:
        """Reconstruct a chunk of ``id_count`` token ids from its planes. The inverse of :meth:`planes_of`."""
        token_ids = np.zeros(id_count, TOKEN_ID)
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if values.any():
                values = (
                    values
                    if self.plane_bits == 8
                    else np.unpackbits(values, count=id_count)
                )
                token_ids |= values.astype(TOKEN_ID) << (plane_index * self.plane_bits)
        return token_ids


class PlaneWriter:
    """Writes documents to a stream, buffering less than one chunk of token ids between calls."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.empty(0, TOKEN_ID)
        self._frame_sizes: list[int] = []
        self._documents = [np.empty(0, DOCUMENT)]
        self.id_count = 0

    def add(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append ``DOCUMENT`` records and their token ids."""
        self._documents.append(documents)
        self.id_count += len(token_ids)
        self._waiting = np.concatenate(
            [self._waiting, token_ids.astype(TOKEN_ID, copy=False)]
        )
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk, then write the chunk index, document records and footer."""
        if len(self._waiting):
            self._write_chunk()
        documents = np.concatenate(self._documents)
        layout = self._layout
        self._stream.write(
            lengths_to_offsets(np.array(self._frame_sizes, np.int64))
            .astype(_OFFSET)
            .tobytes()
        )
        self._stream.write(documents.tobytes())
        self._stream.write(
            _FOOTER.pack(
                self.id_count,
                len(documents),
                layout.chunk_ids,
                layout.plane_bits,
                _MARK,
            )
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.planes_of(chunk):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frame_sizes.append(len(frame))


class PlaneReader:
    """Reads a range of token ids from a seekable stream, decompressing only the chunks that overlap the range."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self.id_count, document_count, chunk_size, plane_bits, magic = _FOOTER.unpack(
            self._tail(_FOOTER.size)
        )
        if magic != _MARK:
            raise ValueError("This is not a complete file of token ids")
        self.layout = PlaneLayout(chunk_size, plane_bits)
        offset_count = -(-self.id_count // chunk_size) * self.layout.plane_count + 1
        metadata = self._tail(
            offset_count * _OFFSET.itemsize
            + document_count * DOCUMENT.itemsize
            + _FOOTER.size
        )
        self._frame_offsets = np.frombuffer(metadata, _OFFSET, offset_count)
        self.documents = np.frombuffer(
            metadata, DOCUMENT, document_count, self._frame_offsets.nbytes
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in this file."""
        if not 0 <= start <= stop <= self.id_count:
            raise IndexError(
                f"{start} to {stop} is not within the {self.id_count} ids of this file"
            )
        chunk_size = self.layout.chunk_ids
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(start // chunk_size, -(-stop // chunk_size))
        ]
        return np.concatenate([np.empty(0, TOKEN_ID), *chunks])[start % chunk_size :][
            : stop - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        chunk_size = self.layout.chunk_ids
        plane_count = self.layout.plane_count
        offsets = self._frame_offsets[
            chunk_index * plane_count : (chunk_index + 1) * plane_count + 1
        ]
        self._stream.seek(int(offsets[0]))
        planes = [
            self._decompressor.decompress(self._stream.read(length))
            for length in np.diff(offsets).tolist()
        ]
        return self.layout.ids_of(
            planes, min(chunk_size, self.id_count - chunk_index * chunk_size)
        )

    def _tail(self, byte_count: int) -> bytes:
        self._stream.seek(-byte_count, 2)
        return self._stream.read(byte_count)
