"""Packing documents into fixed-length token sequences, related texts side by side.

Documents are taken in shards of a few MB, in table order. Each shard gets an
inverted index with BM25 weights. A sequence starts with the next unused document
and is filled with that document's best unused neighbours; whatever does not fit
opens the next sequence. So only the end of a shard leaves a sequence unfilled, and
that rest is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import arrays
from paddock.llm.memory import frugal
from paddock.llm.tokens import WordTokenizer, worker_tokenizer
from paddock.sources.tables import load

SEQUENCE_TOKENS = 2048
# Id that closes every document.
DOCUMENT_END = 1
SHARD_BYTES = 4_000_000
# Index entries read together for the neighbours of a long document.
READ_AT_ONCE = 200_000
TOKENIZER_FILE = "word_bpe_49k.json"
# Usual BM25 settings: how fast repeated terms saturate, and how far length is evened out.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Terms held by more than this share of a shard say little about a subject. They are only asked
# for neighbours when the others have no more.
COMMON_SHARE = 0.05


class TermIndex:
    """Inverted index of one shard: for every term its documents with their BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        self.documents = documents
        lengths = np.array([len(d) for d in documents])
        n = len(documents)
        keys = np.sort(np.concatenate(documents).astype(np.int64) * n + np.repeat(np.arange(n), lengths))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        times = np.diff(np.append(first, len(keys)))
        terms, self.holders = np.divmod(keys[first], n)
        spread = np.bincount(terms)
        self.starts = np.cumsum(spread) - spread
        self.sizes = spread
        self.is_common = spread > max(COMMON_SHARE * n, 2)
        rarity = np.log1p((n - spread + 0.5) / (spread + 0.5))
        evened = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / lengths.mean())
        self.weights = rarity[terms] * times * (SATURATION + 1) / (times + evened[self.holders])

    def neighbours(self, document: int, unused: np.ndarray) -> Iterator[int]:
        """Every unused document that shares a term with a document: those with an uncommon one first.

        Both parts are sorted by score, ties by table order. The second is worked out when it is reached.
        """
        terms = np.sort(self.documents[document])
        terms = terms[np.append(True, terms[1:] != terms[:-1])]
        for some in (terms[~self.is_common[terms]], terms[self.is_common[terms]]):
            if len(some):
                yield from self._holders(some, unused).tolist()

    def _holders(self, terms: np.ndarray, unused: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(unused))
        read = np.cumsum(self.sizes[terms])
        for some in np.split(terms, np.searchsorted(read, np.arange(READ_AT_ONCE, read[-1], READ_AT_ONCE))):
            at = arrays.ranges(self.starts[some], self.sizes[some])
            scores += np.bincount(self.holders[at], self.weights[at], minlength=len(unused))
        scores *= unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def packed_pieces(documents: list[np.ndarray], length: int) -> tuple[np.ndarray, int]:
    """Pieces ``(document, start, size, sequence, offset)`` of a shard, and its number of sequences."""
    index = TermIndex(documents)
    unused = np.ones(len(documents), dtype=bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    neighbours = iter(())
    sequence = offset = following = 0
    while following < len(documents):
        # The seed's neighbours come first, then the next document in table order.
        document = next((d for d in neighbours if unused[d]), following)
        if not unused[document]:
            following += 1
            continue
        unused[document] = False
        start, size, opened = 0, len(documents[document]), sequence
        is_seed = offset == 0
        while start < size:
            taken = min(size - start, length - offset)
            pieces.append((document, start, taken, sequence, offset))
            start, offset = start + taken, offset + taken
            if offset == length:
                sequence, offset = sequence + 1, 0
        if is_seed or sequence > opened:
            neighbours = index.neighbours(document, unused) if offset else iter(())
    table = np.array(pieces, dtype=np.int64).reshape(-1, 5)
    if offset:
        table, sequence = _cut_rest(table, sequence, offset)
    return table, sequence


def _cut_rest(table: np.ndarray, sequence: int, size: int) -> tuple[np.ndarray, int]:
    """Splits the last, unfilled sequence into sequences whose lengths are powers of two."""
    whole, rest = table[table[:, 3] < sequence], table[table[:, 3] == sequence]
    cuts = np.cumsum([1 << b for b in reversed(range(size.bit_length())) if size >> b & 1])
    rows = []
    for document, start, taken, _, offset in rest.tolist():
        while taken:
            part = int(np.searchsorted(cuts, offset, side="right"))
            now = min(taken, int(cuts[part]) - offset)
            rows.append((document, start, now, sequence + part, offset - (int(cuts[part - 1]) if part else 0)))
            start, taken, offset = start + now, taken - now, offset + now
    return np.concatenate([whole, np.array(rows, dtype=np.int64)]), sequence + len(cuts)


def _shards(column: pa.Array, encoder: WordTokenizer, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, token ids and document limits of each shard; texts are encoded block by block."""
    first_row = rows = size = 0
    tokens, limits = [], [np.zeros(1, np.int64)]
    for block in arrays.text_blocks(column):
        if size and size + len(block.data) > SHARD_BYTES:
            yield first_row, np.concatenate(tokens), np.concatenate(limits)
            first_row, size, tokens, limits = rows, 0, [], limits[:1]
        ids, offsets = encoder.encode(block, end)
        limits.append(offsets[1:] + limits[-1][-1])
        tokens.append(ids)
        size, rows = size + len(block.data), rows + len(block)
    if tokens:
        yield first_row, np.concatenate(tokens), np.concatenate(limits)


def packed_sequences(documents: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id",
                     length: int = SEQUENCE_TOKENS, end: int = DOCUMENT_END) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``start`` and ``size`` count tokens of the document, whose whole length is
    ``doc_tokens`` with the closing ``end`` id; ``token_ids`` holds the piece as
    little-endian 32-bit numbers. A null or empty text is a document of the closing id
    alone. Ids are passed through, so null and repeated ones are allowed; other columns
    are ignored. ``tokenizer`` is a tokenizer file on the submitting machine, of a kind that
    drops white space. The sequence number is made from the input partition, so a repeated task gives the same rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches):
        encoder = worker_tokenizer(vocabulary.value)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = batch.column("doc_id")
            for first_row, tokens, offsets in _shards(batch.column("text"), encoder, end):
                pieces, sequences = packed_pieces(np.split(tokens, offsets[1:-1]), length)
                raw = tokens.astype("<u4").tobytes()
                for part in np.array_split(pieces, len(pieces) // 2000 + 1):
                    document, start, size, sequence, offset = part.T
                    begins = (offsets[document] + start) * 4
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(document + first_row)), pa.array(start), pa.array(size),
                         pa.array(np.diff(offsets)[document]), pa.array(sequence + number), pa.array(offset),
                         pa.array([raw[a:b] for a, b in zip(begins, begins + size * 4)], pa.binary())],
                        names=["doc_id", "start", "size", "doc_tokens", "sequence_id", "offset", "token_ids"])
                number += sequences

    return documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        frugal(pack), "doc_id long, start long, size long, doc_tokens long, sequence_id long, offset long, token_ids binary")


def packed_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The packing plan of a document table, each piece with a checksum of its tokens.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the folder named by ``TOKENIZER_DIR``.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed_sequences(documents, file).select(
        "doc_id", "start", F.col("size").alias("length"), F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return packed_documents(load(spark, root, "documents"))
