"""A random-access file format for token ids, compressed by byte or bit plane.

The ids are split into fixed-size blocks. Each block is transposed into planes, the first holding the least significant
byte or bit of every id, and each plane is one zstandard frame. High-order planes are nearly constant and compress
extremely well. File layout, with all integers little-endian::

    chunks   the frames of each block's planes, in order
    index    per chunk: offset (u64), CRC-32 of its ids as u32 (u32), size of each frame (u32 each)
    footer   number of ids (u64), ids per block (u32), bits per plane (u8), planes (u8), "PLANES01"
"""

import struct
import zlib
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import zstandard

from sitecat.llm.tokenizing import TOKEN_ID_DTYPE

_MAGIC = b"PLANES01"
_FOOTER_FORMAT = "<QIBB8s"


@dataclass(frozen=True)
class PlaneLayout:
    """Blocks of ``block_ids`` ids, each stored as ``planes`` planes of ``plane_bits`` (1 or 8) bits per id."""

    block_ids: int
    plane_bits: int
    planes: int

    @property
    def index_entry(self) -> np.dtype:
        return np.dtype(
            [("offset", "<u8"), ("crc32", "<u4"), ("sizes", "<u4", (self.planes,))]
        )

    def transpose(self, ids: np.ndarray) -> list[bytes]:
        shifted = [
            (ids >> (plane * self.plane_bits)).astype(np.uint8)
            for plane in range(self.planes)
        ]
        return [
            (np.packbits(values & 1) if self.plane_bits == 1 else values).tobytes()
            for values in shifted
        ]

    def restore(self, planes: list[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, TOKEN_ID_DTYPE)
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            values = (
                np.unpackbits(values, count=count) if self.plane_bits == 1 else values
            )
            ids |= values.astype(TOKEN_ID_DTYPE) << (plane_index * self.plane_bits)
        return ids


class PlaneWriter:
    """Appends ids to an open file, buffering any partial block. Call ``finish`` to flush it and finalize the file."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout, level: int = 3) -> None:
        self.count = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._index = []

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        buffer = np.concatenate([self._waiting, ids])
        block_size = self._layout.block_ids
        aligned_length = len(buffer) - len(buffer) % block_size
        for start in range(0, aligned_length, block_size):
            self._write_chunk(buffer[start : start + block_size])
        self._waiting = buffer[aligned_length:]

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        layout = self._layout
        self._stream.write(np.array(self._index, layout.index_entry).tobytes())
        self._stream.write(
            struct.pack(
                _FOOTER_FORMAT,
                self.count,
                layout.block_ids,
                layout.plane_bits,
                layout.planes,
                _MAGIC,
            )
        )

    def _write_chunk(self, ids: np.ndarray) -> None:
        frames = [
            self._compressor.compress(plane) for plane in self._layout.transpose(ids)
        ]
        self._index.append(
            (self._stream.tell(), zlib.crc32(ids), [len(frame) for frame in frames])
        )
        self._stream.write(b"".join(frames))


class PlaneReader:
    """Reads id ranges from an open file, decompressing only the chunks needed. Raises ``OSError`` on corrupt data."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = (-1, np.empty(0, TOKEN_ID_DTYPE))
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        stream.seek(max(footer_offset, 0))
        footer = stream.read()
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise OSError("this is not a complete file of token planes")
        self.count, *layout_fields, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self.layout = PlaneLayout(*layout_fields)
        index_bytes = (
            -(-self.count // self.layout.block_ids) * self.layout.index_entry.itemsize
        )
        stream.seek(footer_offset - index_bytes)
        self.index = np.frombuffer(stream.read(index_bytes), self.layout.index_entry)

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"the file has {self.count} ids, not {count} from {start} on"
            )
        block_size = self.layout.block_ids
        stop = start + count
        chunk_indices = range(start // block_size, -(-stop // block_size))
        parts = [
            self._chunk(i)[max(start - i * block_size, 0) : stop - i * block_size]
            for i in chunk_indices
        ]
        return np.concatenate(parts) if parts else np.empty(0, TOKEN_ID_DTYPE)

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if self._latest[0] != chunk_index:
            entry = self.index[chunk_index]
            block_size = self.layout.block_ids
            self._stream.seek(int(entry["offset"]))
            frame_ends = np.cumsum(entry["sizes"]).tolist()
            compressed = self._stream.read(frame_ends[-1])
            try:
                planes = [
                    self._decompressor.decompress(compressed[start:stop])
                    for start, stop in zip([0, *frame_ends], frame_ends)
                ]
                ids = self.layout.restore(
                    planes, min(block_size, self.count - chunk_index * block_size)
                )
            except (zstandard.ZstdError, ValueError) as error:
                raise OSError(f"chunk {chunk_index} is damaged") from error
            if zlib.crc32(ids) != entry["crc32"]:
                raise OSError(f"chunk {chunk_index} is damaged")
            self._latest = (chunk_index, ids)
        return self._latest[1]
