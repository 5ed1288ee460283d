"""Patched frame-of-reference blocks of token ids, and the files that hold them.

Ids are cut into blocks.  A block stores its least id and, for every id, the distance to
it in as few bits as suffice for most of the block; the bits that are missing in the
others are kept in a list of exceptions.

A file is a run of documents, each one's ids after the last one's:

    blocks      one after the other, in chunks
    starts      where each block begins in the file, 8 bytes each
    documents   their ids, then their numbers of token ids, 8 bytes each
    trailer     the fixed-size record ``TRAILER``, by which a reader finds the rest

Each chunk and each of the other parts ends with a line feed, which no position counts on.
All numbers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK = 128

# Share of a block's ids whose distance must fit into its bits.
FITTING = 0.9

# Mark of the format, part number, position of ``starts``, and the numbers of blocks, documents and ids.
TRAILER = struct.Struct("<8sQQQQQ")
MARK = b"IDBLOCKS"

# A block begins with its least id (4 bytes), its width and its number of exceptions.
_HEADER = 6

# Blocks that are packed or unpacked at once.
_AT_ONCE = 4096


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of every value of each row, packed into bytes."""
    bits = np.unpackbits(values.astype(">u4").view(np.uint8).reshape(*values.shape, 4), axis=2)
    return np.packbits(bits[:, :, 32 - width :].reshape(len(values), -1), axis=1)


def _values(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed), BLOCK, 32), np.uint8)
    bits[:, :, 32 - width :] = np.unpackbits(packed, axis=1).reshape(len(packed), BLOCK, width)
    return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.uint32)


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Pack whole blocks of ids; their bytes, and the length of each block."""
    blocks = ids.reshape(-1, BLOCK).astype(np.uint32)
    least = blocks.min(axis=1)
    apart = blocks - least[:, None]
    needed = np.frexp(apart.astype(np.float64))[1]
    width = np.sort(needed, axis=1)[:, int(np.ceil(FITTING * BLOCK)) - 1]
    block, place = np.nonzero(needed > width[:, None])
    exceptions = np.bincount(block, minlength=len(blocks))
    body = _HEADER + width * (BLOCK // 8)
    lengths = body + exceptions * 5
    starts = np.cumsum(lengths) - lengths

    out = np.empty(int(lengths.sum()), np.uint8)
    out[starts[:, None] + np.arange(4)] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts + 4], out[starts + 5] = width, exceptions
    for w in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == w)
        packed = _bits(apart[chosen], w)
        out[starts[chosen][:, None] + _HEADER + np.arange(packed.shape[1])] = packed
    # Exceptions: their places, then the upper bits of each.
    rank = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    first = starts[block] + body[block]
    out[first + rank] = place
    upper = (apart[block, place] >> width[block].astype(np.uint32)).astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(first + exceptions[block] + 4 * rank)[:, None] + np.arange(4)] = upper
    return out.tobytes(), lengths


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at the given places of a file's bytes."""
    least = data[starts[:, None] + np.arange(4)].view("<u4")
    width, exceptions = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    apart = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == w)
        apart[chosen] = _values(data[starts[chosen][:, None] + _HEADER + np.arange(w * BLOCK // 8)], int(w))
    block = np.repeat(np.arange(len(starts)), exceptions)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    first = starts[block] + _HEADER + width[block] * (BLOCK // 8)
    upper = data[(first + exceptions[block] + 4 * rank)[:, None] + np.arange(4)].view("<u4")[:, 0]
    apart[block, data[first + rank]] |= upper << width[block].astype(np.uint32)
    return (apart + least).ravel()


class IdFileWriter:
    """The parts of one file, in the order in which they are written."""

    def __init__(self, part: int):
        self._part, self._position, self._held = part, 0, np.empty(0, np.uint32)
        self._starts: list[np.ndarray] = []
        self._documents: list[int] = []
        self._counts: list[int] = []

    def add(self, documents: list[int], ids: list[np.ndarray]) -> Iterator[bytes]:
        """Add documents; the blocks that are full now."""
        self._documents += documents
        self._counts += map(len, ids)
        self._held = np.concatenate([self._held, *ids])
        whole = len(self._held) // BLOCK * BLOCK
        yield from self._chunks(self._held[:whole])
        self._held = self._held[whole:].copy()

    def _chunks(self, ids: np.ndarray) -> Iterator[bytes]:
        for i in range(0, len(ids), BLOCK * _AT_ONCE):
            chunk, lengths = pack_blocks(ids[i : i + BLOCK * _AT_ONCE])
            self._starts.append(self._position + np.cumsum(lengths) - lengths)
            self._position += len(chunk) + 1
            yield chunk

    def close(self) -> Iterator[bytes]:
        """The last block, filled up with its last id, and all that follows the blocks."""
        if len(self._held):
            yield from self._chunks(np.pad(self._held, (0, BLOCK - len(self._held)), mode="edge"))
        starts = np.concatenate([np.empty(0, np.int64), *self._starts])
        yield starts.astype("<u8").tobytes()
        yield np.array([self._documents, self._counts], "<i8").tobytes()
        yield TRAILER.pack(MARK, self._part, self._position, len(starts), len(self._documents), sum(self._counts))


@dataclass(frozen=True)
class Trailer:
    part: int
    starts_at: int
    blocks: int
    documents: int
    ids: int

    @classmethod
    def of(cls, end: bytes | memoryview) -> Trailer:
        """Read the trailer from the last bytes of a file."""
        mark, *fields = TRAILER.unpack(end[-TRAILER.size - 1 : -1])
        if mark != MARK:
            raise ValueError("not a file of packed token ids, or a damaged one")
        return cls(*fields)


class IdFile:
    """Reads any document's ids from the bytes of a file, without unpacking the others."""

    def __init__(self, content: bytes | memoryview):
        self.trailer = t = Trailer.of(content)
        self._data = np.frombuffer(content, np.uint8)
        self._starts = np.frombuffer(content, "<u8", t.blocks, t.starts_at).astype(np.int64)
        table = np.frombuffer(content, "<i8", 2 * t.documents, t.starts_at + 8 * t.blocks + 1)
        self.documents, self.counts = table[: t.documents], table[t.documents :]
        self.firsts = np.cumsum(self.counts) - self.counts

    def ids(self, first: int, end: int) -> np.ndarray:
        """The file's ids from number ``first`` up to ``end``."""
        block = first // BLOCK
        return unpack_blocks(self._data, self._starts[block : -(-end // BLOCK)])[first - block * BLOCK : end - block * BLOCK]

    def runs(self) -> Iterator[tuple[int, int]]:
        """Runs of documents whose ids are worth unpacking together."""
        first = 0
        while first < len(self.counts):
            end = int(np.searchsorted(self.firsts, self.firsts[first] + BLOCK * _AT_ONCE, "left"))
            yield first, max(end, first + 1)
            first = max(end, first + 1)
