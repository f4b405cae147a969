"""Hashed character trigrams of many texts at once, with numpy.

A trigram has the place that Spark's ``HashingTF`` gives to the three characters joined by
spaces, so counts and weights made here belong to the same feature columns as that stage's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

PLACES = 1 << 16
# Characters hashed together; it bounds the memory for batches of long texts.
BLOCK_CHARS = 500_000
# Largest table of trigrams that is looked up directly.
TABLE_SIZE = 4_000_000
HASH_SEED = 42


def _murmur3(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """32-bit MurmurHash3 of short byte ranges."""
    width = -(-int(lengths.max()) // 4) * 4
    at = np.arange(width)
    padded = np.where(at < lengths[:, None], np.append(data, np.zeros(width, np.uint8))[starts[:, None] + at], 0)
    hashes = np.full(len(starts), HASH_SEED, np.uint32)
    rotated = lambda x, bits: (x << np.uint32(bits)) | (x >> np.uint32(32 - bits))
    for i, word in enumerate(padded.astype(np.uint8).view("<u4").T):
        mixed = hashes ^ rotated(word * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)
        # A word past the end is zero and changes nothing; one that is cut off is only mixed in.
        hashes = np.where(lengths >= 4 * i + 4, rotated(mixed, 13) * np.uint32(5) + np.uint32(0xE6546B64), mixed)
    hashes ^= lengths.astype(np.uint32)
    hashes = (hashes ^ (hashes >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    hashes = (hashes ^ (hashes >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return hashes ^ (hashes >> np.uint32(16))


def trigram_places(*characters: np.ndarray) -> np.ndarray:
    """The feature place of each trigram, given as its first, second and third 16-bit characters."""
    if not len(characters[0]):
        return np.zeros(0, np.int64)
    spaced = np.full((len(characters[0]), 5), ord(" "), np.uint16)
    spaced[:, ::2] = np.stack(characters, axis=1)
    data = np.frombuffer(spaced.astype("<u2").tobytes().decode("utf-16-le").encode(), np.uint8)
    lengths = (1 + (spaced >= 0x80) + (spaced >= 0x800)).sum(axis=1)
    return _murmur3(data, np.cumsum(lengths) - lengths, lengths).astype(np.int64) % PLACES


def _blocks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    first, size, block = 0, 0, []
    for text in texts:
        block.append((text or "").encode("utf-16-le"))
        size += len(block[-1]) // 2
        if size >= BLOCK_CHARS:
            yield first, block
            first, size, block = first + len(block), 0, []
    if block:
        yield first, block


def text_trigrams(texts: Iterable[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: first text, number of texts, and text and place of every trigram.

    Texts are expected in lower case. Texts of fewer than three characters have no trigram.
    """
    for first, block in _blocks(texts):
        chars = np.frombuffer(b"".join(block), "<u2").astype(np.int64)
        # Each half of a character beyond 16 bits counts as a question mark, as in Spark's tokens.
        chars[(chars >= 0xD800) & (chars < 0xE000)] = ord("?")
        text = np.repeat(np.arange(len(block)), [len(t) // 2 for t in block])
        inside = np.flatnonzero(text[2:] == text[:-2])
        letters = np.flatnonzero(np.bincount(chars, minlength=1))
        rank = np.zeros(1 << 16, np.int64)
        rank[letters] = np.arange(len(letters))
        ranks, base = rank[chars], len(letters)
        codes = (ranks[inside] * base + ranks[inside + 1]) * base + ranks[inside + 2]
        if base ** 3 <= TABLE_SIZE:
            # Few different characters: a table of all their trigrams is quicker than sorting.
            distinct, which = np.flatnonzero(np.bincount(codes, minlength=1)), codes
        else:
            distinct, which = np.unique(codes, return_inverse=True)
        places = trigram_places(letters[distinct // base ** 2], letters[distinct // base % base], letters[distinct % base])
        if which is codes:
            table = np.zeros(base ** 3, np.int64)
            table[distinct] = places
            places = table
        yield first, len(block), text[inside], places[which]
