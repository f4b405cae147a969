"""Word and line arithmetic on Arrow text columns, without a Python object per word.

Texts arrive in Arrow batches whose UTF-8 bytes lie in one buffer. The helpers
here view that buffer as a numpy array and find words, hash them, and hash runs
of words for many documents at once. Work is cut into blocks of whole documents
of a few MB, so memory does not depend on the size of an Arrow batch.

Hashes are 64 bits wide: two different words or runs are taken for equal with a
probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000
# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_RANDOM = np.random.default_rng(20240501)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_STEPS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to exponent ``n``."""
    if "up" not in _powers or len(_powers["up"]) <= n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, BLOCK_BYTES) + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def forget_long_tables() -> None:
    """Drops power tables that a very long text has made larger than a usual block needs."""
    if "up" in _powers and len(_powers["up"]) > BLOCK_BYTES + 1:
        _powers.clear()


@dataclass
class TextBlock:
    """Whole documents laid end to end: document i is ``data[offsets[i]:offsets[i + 1]]``."""
    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rolling(self, folded: bool = False) -> np.ndarray:
        """Prefix sums from which ``span_hashes`` reads the hash of any byte range."""
        up, _ = _power_table(len(self.data))
        codes = (_FOLDED_CODES if folded else _BYTE_CODES)[self.data]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:len(codes)], out=sums[1:])
        return sums

    def per_document(self, counts: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each document."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(counts, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; it depends on the bytes only, not on their place."""
    _, down = _power_table(len(sums) - 1)
    return mixed((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of a block in text order; ``splits[i]:splits[i + 1]`` are those of document i."""
    starts: np.ndarray
    ends: np.ndarray
    document: np.ndarray
    splits: np.ndarray


def words_of(block: TextBlock, separators: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes other than the separators, white space by default; no word spans two documents."""
    solid = ~separators[block.data]
    n = len(solid)
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    # A document's first and last byte end a word that would run into its neighbour.
    edges = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    splits = np.searchsorted(starts, block.offsets)
    document = np.repeat(np.arange(len(block)), np.diff(splits))
    return Words(starts, ends, document, splits)


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive word hashes (``len - k + 1`` values)."""
    n = max(len(hashes) - k + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(k if n else 0):
        total += hashes[j:j + n] * _STEPS[j]
    return mixed(total)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cuts a string column into blocks of whole documents of about ``limit`` bytes.

    Null texts count as empty; a document longer than the limit is a block alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][:len(column) + 1]
    whole = column.buffers()[2]
    data = np.frombuffer(whole, dtype=np.uint8) if whole is not None and whole.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers ``start .. start + length - 1`` of every pair, one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return np.arange(total) + shift
