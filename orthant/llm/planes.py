"""A token id file format that splits each block into planes and compresses them separately.

The high bits of token ids vary far less than the low bits, so separating them improves
compression. All numbers are little-endian::

    block *   number of planes (u8), their sizes (u32 each), then one zstandard frame per plane
    index     the offset of each block and of the index itself (u64 each)
    footer    index offset (u64), total ids (u64), ids per block (u32), bits per plane (u8), magic

Planes are stored least significant first. Planes above a block's largest id are omitted.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from orthant.llm.arrays import lengths_to_bounds

ID_TYPE = np.dtype("<u4")
BIT_PLANES, BYTE_PLANES = 1, 8

_MAGIC = b"IDPLANE1"
_FOOTER = "<QQIB8s"
_COMPRESSION_LEVEL = 1


class PlaneWriter:
    """Appends ids to ``sink``, buffering only the last incomplete block."""

    def __init__(self, sink: BinaryIO, block_ids: int, plane_bits: int):
        self.n_ids = 0
        self._sink = sink
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._pending = np.zeros(0, ID_TYPE)
        self._offsets = [0]
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, write_checksum=True
        )

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        pending = np.concatenate([self._pending, ids.astype(ID_TYPE, copy=False)])
        n_complete = len(pending) - len(pending) % self._block_ids
        for block in pending[:n_complete].reshape(-1, self._block_ids):
            self._write_block(block)
        self._pending = pending[n_complete:].copy()

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        if len(self._pending):
            self._write_block(self._pending)
        footer = (
            self._offsets[-1],
            self.n_ids,
            self._block_ids,
            self._plane_bits,
            _MAGIC,
        )
        self._sink.write(
            np.array(self._offsets, "<u8").tobytes() + struct.pack(_FOOTER, *footer)
        )

    def _write_block(self, ids: np.ndarray) -> None:
        frames = [
            self._compressor.compress(plane)
            for plane in _split_planes(ids, self._plane_bits)
        ]
        block = struct.pack(
            f"<B{len(frames)}I", len(frames), *map(len, frames)
        ) + b"".join(frames)
        self._sink.write(block)
        self._offsets.append(self._offsets[-1] + len(block))


class PlaneReader:
    """Reads any range of ids from ``source``, decoding only the blocks that overlap the range."""

    def __init__(self, source: BinaryIO):
        self._source = source
        index_end = source.seek(0, 2) - struct.calcsize(_FOOTER)
        footer = self._bytes(max(index_end, 0), struct.calcsize(_FOOTER))
        if index_end < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete file of token ids")
        index_start, self.n_ids, self._block_ids, self._plane_bits, _ = struct.unpack(
            _FOOTER, footer
        )
        self._offsets = np.frombuffer(
            self._bytes(index_start, index_end - index_start), "<i8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._held_number, self._held = -1, None

    def read(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` ids starting at position ``start``."""
        if start < 0 or start + count > self.n_ids:
            raise IndexError(
                f"ids {start} to {start + count} lie outside the {self.n_ids} stored"
            )
        parts = [np.zeros(0, ID_TYPE)]
        stop = start + count
        while start < stop:
            block_idx, offset = divmod(start, self._block_ids)
            parts.append(self._block(block_idx)[offset : offset + stop - start])
            start += len(parts[-1])
        return np.concatenate(parts)

    def _block(self, block_idx: int) -> np.ndarray:
        if block_idx != self._held_number:
            start, end = self._offsets[block_idx : block_idx + 2].tolist()
            block = self._bytes(start, end - start)
            bounds = (
                1
                + 4 * block[0]
                + lengths_to_bounds(np.frombuffer(block, "<u4", block[0], 1))
            )
            planes = [
                self._decompressor.decompress(block[a:b])
                for a, b in zip(bounds, bounds[1:])
            ]
            n_ids = min(self._block_ids, self.n_ids - block_idx * self._block_ids)
            self._held_number, self._held = block_idx, _merge_planes(
                planes, n_ids, self._plane_bits
            )
        return self._held

    def _bytes(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)


def _split_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = [(ids >> shift).astype(np.uint8) for shift in shifts]
    return (
        planes
        if plane_bits == BYTE_PLANES
        else [np.packbits(plane & 1) for plane in planes]
    )


def _merge_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    ids = np.zeros(n_ids, ID_TYPE)
    for plane_idx, packed in enumerate(planes):
        plane = np.frombuffer(packed, np.uint8)
        if plane_bits == BIT_PLANES:
            plane = np.unpackbits(plane, count=n_ids)
        ids |= plane.astype(ID_TYPE) << (plane_idx * plane_bits)
    return ids
