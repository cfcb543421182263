"""Words and shingles of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than ASCII white space (0x20 and 0x09 to 0x0D). Texts are
hashed many at a time, in blocks of bounded size, so that no per-word Python runs and
memory does not depend on the batch. A text longer than the block size is a block of its
own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Block:
    """Some consecutive rows: `data` holds their texts end to end, row i at offsets[i]:offsets[i + 1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of a string column in blocks of about `block_bytes`; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(2)
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[0x41:0x5B] += np.uint64(0x20)
    return mix(codes + np.uint64(1))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        values = np.full(size, base, np.uint64)
        values[0] = 1
        return np.cumprod(values, dtype=np.uint64)

    return of(_BASE), of(_BASE_INVERSE)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each values[start:end], equal for equal 64-bit values wherever they stand."""
    size = 1 << max(len(values), BLOCK_BYTES).bit_length()
    powers, inverses = _powers(size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each data[start:end], equal for equal bytes wherever they stand.

    Starts and ends ascend. Long data is hashed in pieces, so that only one byte of memory
    per byte of text, and not dozens, depends on its length.
    """
    codes, hashes, done = _byte_values(fold_case), np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        first = int(starts[done])
        stop = max(done + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        if int(ends[stop - 1]) - first > BLOCK_BYTES:
            hashes[done] = _long_hash(data[first : ends[done]], codes)
        else:
            hashes[done:stop] = run_hashes(codes[data[first : ends[stop - 1]]], starts[done:stop] - first, ends[done:stop] - first)
        done = stop
    return hashes


def _long_hash(data: np.ndarray, codes: np.ndarray) -> np.uint64:
    """The hash of one span of any length: the running sum and the power of its place are carried on."""
    powers, total, place = _powers(2 * BLOCK_BYTES)[0], 0, 1
    for start in range(0, len(data), BLOCK_BYTES):
        values = codes[data[start : start + BLOCK_BYTES]]
        total += place * int((values * powers[: len(values)]).sum(dtype=np.uint64))
        place = place * pow(_BASE, len(values), 1 << 64) % (1 << 64)
    return mix(np.array([(total + len(data)) % (1 << 64)], np.uint64))[0]


@dataclass
class Words:
    """Words of a block in order: byte spans, and for row i the words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words_of(block: Block, gaps: np.ndarray = _SPACE) -> Words:
    """The words of a block: runs of bytes for which `gaps`, with one value for each byte, is false."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~gaps[block.data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = block.offsets[1:-1]  # words of neighbouring rows may touch
    touching = cuts[inside[cuts] & inside[cuts + 1]]
    opens[touching] = True
    closes[touching] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of `length` consecutive hashes; run i begins at element i."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for place in range(length):
        total = total * np.uint64(_BASE) + hashes[place : place + count]
    return mix(total)


def row_shingles(hashes: np.ndarray, bounds: np.ndarray, length: int) -> list[np.ndarray]:
    """Each row's distinct shingle hashes, ascending.

    A row with fewer words than `length` has its whole sequence as its one shingle; a row
    without words has none.
    """
    runs = shingle_hashes(hashes, length)
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= length:
            values = np.sort(runs[start : end - length + 1])
            found.append(values[np.concatenate(([True], values[1:] != values[:-1]))])
        elif end > start:
            found.append(shingle_hashes(hashes[start:end], end - start) ^ np.uint64(end - start))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
