"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the low-order bits of every value, and each subsequent level stores the next bits of
the values that need them. A continuation bitmap flags those values, and the rank of a set bit is the
value's index in the next level. Any value can therefore be decoded with at most three small reads
per level, without decoding the others.

Layout (little-endian, least significant bit first)::

    "DAC1", number of levels (u32), then bit width (u32) and number of chunks (u32) of each level
    for each level:
        chunks, bit-packed and padded to a multiple of eight chunks
        except in the last level:
            continuation bitmap, in blocks of 512 bits
            rank directory: the number of set bits before each block (u32)
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fareword.llm.kernels.ragged import lengths_to_offsets

_MAGIC = b"DAC1"
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_MAX_BIT_WIDTH = 24


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` using the per-level bit widths that minimize the output size."""
    values = values.astype(np.uint32)
    widths = _choose_bit_widths(values)
    header = [struct.pack("<4sI", _MAGIC, len(widths))]
    body = []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack("<II", width, len(values)))
        body.append(_pack(values & (1 << width) - 1, width))
        if level < len(widths):
            has_more_bits = values >= 1 << width
            padded_bits = np.pad(has_more_bits, (0, -len(values) % _BLOCK_BITS))
            bitmap = np.packbits(padded_bits, bitorder="little")
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            body += [
                bitmap.tobytes(),
                lengths_to_offsets(popcounts)[:-1].astype("<u4").tobytes(),
            ]
            values = values.compress(has_more_bits) >> width
    return b"".join(header + body)


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class Reader:
    """Random-access reader for DAC data starting at ``offset``, backed by ``read_at(size, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        self._read_at = read_at
        magic, n_levels = struct.unpack("<4sI", self._bytes(offset, 8))
        if magic != _MAGIC:
            raise ValueError(f"no directly addressable code starts at byte {offset}")
        level_headers = list(
            struct.iter_unpack("<II", self._bytes(offset + 8, 8 * n_levels))
        )
        self._length = level_headers[0][1]
        self._levels = []
        level_offset = offset + 8 + 8 * n_levels
        for width, count in level_headers:
            n_blocks = -(-count // _BLOCK_BITS)
            bitmap_offset = level_offset + -(-count // 8) * width
            self._levels.append(
                _Level(
                    width,
                    level_offset,
                    bitmap_offset,
                    bitmap_offset + n_blocks * _BLOCK_BYTES,
                )
            )
            level_offset = bitmap_offset + n_blocks * (_BLOCK_BYTES + 4)

    def __len__(self) -> int:
        return self._length

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"places {start} to {stop} are not within {len(self)} numbers"
            )
        return (
            self._read_level(0, start, stop) if start < stop else np.zeros(0, np.uint32)
        )

    def _read_level(self, level_index: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[level_index]
        start_group, end_group = start // 8, -(-stop // 8)
        packed = self._bytes(
            level.chunks_at + start_group * level.width,
            (end_group - start_group) * level.width,
        )
        values = _unpack(packed, level.width)[
            start - 8 * start_group : stop - 8 * start_group
        ]
        if level_index + 1 == len(self._levels):
            return values

        block, bit_offset = divmod(start, _BLOCK_BITS)
        bitmap = self._bytes(
            level.bitmap_at + block * _BLOCK_BYTES, end_group - block * _BLOCK_BYTES
        )
        has_more_bits = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), bitorder="little"
        ).view(bool)
        continuation_indices = np.flatnonzero(
            has_more_bits[bit_offset : bit_offset + stop - start]
        )
        if len(continuation_indices):
            rank = int.from_bytes(self._bytes(level.ranks_at + 4 * block, 4), "little")
            rank += int(np.count_nonzero(has_more_bits[:bit_offset]))
            high_bits = self._read_level(
                level_index + 1, rank, rank + len(continuation_indices)
            )
            values[continuation_indices] |= high_bits << level.width
        return values

    def _bytes(self, offset: int, size: int) -> bytes:
        data = self._read_at(size, offset)
        if len(data) < size:
            raise EOFError(f"the code is cut off before byte {offset + size}")
        return data


def _choose_bit_widths(values: np.ndarray) -> list[int]:
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    overhead_bits = 1 + 32 / _BLOCK_BITS
    best = {max_bits: (0.0, [])}
    for bit in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << bit) if bit else len(values)
        best[bit] = min(
            (
                count * (end - bit + overhead_bits * (end < max_bits)) + cost,
                [end - bit, *widths],
            )
            for end, (cost, widths) in best.items()
            if end - bit <= _MAX_BIT_WIDTH
        )
    return best[0][1]


def _pack(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack ``chunks``. Each group of eight fills ``width`` bytes, so all use the same shifts."""
    lanes = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8).T
    packed = np.zeros((width, lanes.shape[1]), np.uint8)
    for lane, values in enumerate(lanes):
        byte_offset, shift = divmod(lane * width, 8)
        shifted = values << shift
        for byte in range(-(-(shift + width) // 8)):
            packed[byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    n_groups = len(packed) // width
    padded = packed + bytes(4)
    chunks = np.empty((n_groups, 8), np.uint32)
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        chunks[:, lane] = (
            np.ndarray(n_groups, "<u4", padded, byte_offset, width) >> shift
        )
    return chunks.ravel() & (1 << width) - 1
