"""Ranked lexical search over a K²-treap of terms and documents.

A shard of documents is a grid: a row per term, a column per document, and in each cell
what the term adds to the document's score before its weight. The grid is cut into
quarters again and again. Only quarters that hold something are kept, each with the
greatest value inside it, stored as the difference from the quarter around it.

An item follows the paths of all its terms down this tree together. The greatest values of
the cells that its terms reach bound the score of every document in a range of columns,
so the most promising ranges are opened first and the search ends when no open range can
beat the documents found. The ranking is exact: a range of one document has its score as bound.

Rows are ordered by how many documents hold the term. So rare terms share cells with rare
terms, and common ones do not blur their bounds.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import arrays
from paddock.llm.memory import frugal
from paddock.llm.scratch import stored
from paddock.sources.tables import load

BEST = 20
SHARD_BYTES = 16_000_000
# Documents are opened by groups of this many ranges.
RANGES_AT_ONCE = 256
# Items are searched in blocks of about this many terms, so their number has no bound.
TERMS_AT_ONCE = 1_000_000
# Everything but ASCII letters and digits, and the bytes of other characters, parts terms.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
# How a term's value grows with its repeats and falls with the document's length.
VALUE_UNIT, REPEAT_UNIT, LENGTH_UNIT = 1_000_000_000, 1000, 12
LENGTH_PERCENT = 25
WEIGHT_UNIT = 1000
# Stands for a missing id, which sorts last.
_NO_ID = 2**63 - 1
_BELOW = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)])


def _terms(block: arrays.TextBlock) -> tuple[np.ndarray, arrays.Words]:
    """A hash per term of a block, with letters A-Z in lower case."""
    words = arrays.words_of(block, SEPARATORS)
    return arrays.span_hashes(block.rolling(folded=True), words.starts, words.ends), words


def term_totals(documents: DataFrame) -> tuple[int, int]:
    """Number of documents with a term, and of all their terms."""
    def count(batches):
        found = total = 0
        for batch in batches:
            for block in arrays.text_blocks(batch.column("text")):
                sizes = np.diff(arrays.words_of(block, SEPARATORS).splits)
                found, total = found + int((sizes > 0).sum()), total + int(sizes.sum())
        yield pa.RecordBatch.from_pydict({"found": [found], "total": [total]})

    row = documents.select("text").mapInArrow(frugal(count), "found long, total long").agg(F.sum("found"), F.sum("total")).collect()[0]
    return row[0] or 0, row[1] or 0


class Treap:
    """The tree of one shard. Each level begins with an empty cell, which stands for all that is missing."""

    def __init__(self, terms: np.ndarray, rows: np.ndarray, masks: list[np.ndarray], greatest: list[np.ndarray]):
        self.terms, self.rows, self.masks, self.greatest = terms, rows, masks, greatest
        self.first = [np.cumsum(_BELOW[m, 3] + (m >> 3)) - _BELOW[m, 3] - (m >> 3) + 1 for m in masks]

    @staticmethod
    def cells(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Levels from the whole grid to single cells: which quarters are there, and their greatest values."""
        height = max(int(rows.max(initial=0)), int(columns.max(initial=0)), 1).bit_length()
        codes = np.zeros(len(rows), dtype=np.int64)
        for bit in range(height):
            codes |= ((rows >> bit) & 1) << (2 * bit + 1) | ((columns >> bit) & 1) << (2 * bit)
        order = np.argsort(codes)
        codes, level = codes[order], values[order]
        masks, greatest = [], [level]
        for _ in range(height):
            around = codes >> 2
            starts = np.flatnonzero(np.concatenate([[True], around[1:] != around[:-1]]))
            masks.append(np.bitwise_or.reduceat(1 << (codes & 3), starts).astype(np.uint8))
            greatest.append(np.maximum.reduceat(greatest[-1], starts))
            codes = around[starts]
        return masks[::-1], greatest[::-1]

    @staticmethod
    def packed(masks: list[np.ndarray], greatest: list[np.ndarray]) -> tuple[bytes, list[int]]:
        """The levels in bytes: masks of quarters, then how far each value lies below the one around it."""
        falls = [greatest[0]] + [np.repeat(g, _BELOW[m, 3] + (m >> 3)) - below
                                 for m, g, below in zip(masks, greatest, greatest[1:])]
        raw = b"".join([*(m.tobytes() for m in masks), *(f.astype("<u4").tobytes() for f in falls)])
        return pa.compress(raw, "zstd", asbytes=True), [len(m) for m in masks] + [len(greatest[-1])]

    @staticmethod
    def unpacked(terms: np.ndarray, rows: np.ndarray, raw: bytes, sizes: list[int]) -> "Treap":
        inner = sum(sizes[:-1])
        data = pa.decompress(raw, inner + 4 * sum(sizes), "zstd", asbytes=True)
        masks = np.split(np.frombuffer(data, np.uint8, inner), np.cumsum(sizes[:-2]))
        falls = np.split(np.frombuffer(data, "<u4", offset=inner).astype(np.int64), np.cumsum(sizes[:-1]))
        greatest = [falls[0]]
        for m, fall in zip(masks, falls[1:]):
            greatest.append(np.repeat(greatest[-1], _BELOW[m, 3] + (m >> 3)) - fall)
        empty = lambda level: np.concatenate([np.zeros(1, level.dtype), level])
        return Treap(terms, rows, [empty(m) for m in masks], [empty(g) for g in greatest])

    def rows_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the given terms (sorted hashes), and which of them the shard has."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return self.rows[at], self.terms[at] == terms

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the best documents, ties by column; those below ``least`` may be missing."""
        height, tick = len(self.masks), 0
        columns = scores = np.zeros(0, dtype=np.int64)
        queue = [(-int(self.greatest[0][1] * weights.sum()), 0, 0, np.zeros(1, np.int64), np.ones((1, len(rows)), np.int64))]
        while queue and -queue[0][0] >= max(least, 1):
            _, _, level, ranges, cells = heapq.heappop(queue)
            masks, first = self.masks[level][cells], self.first[level][cells]
            half = (rows >> (height - level - 1)) & 1
            parts = []
            for side in (0, 1):
                quarter = 2 * half + side
                below = np.where((masks >> quarter) & 1, first + _BELOW[masks, quarter], 0)
                parts.append((2 * ranges + side, below, self.greatest[level + 1][below] @ weights))
            ranges, cells, bounds = (np.concatenate(p) for p in zip(*parts))
            kept = np.flatnonzero(bounds >= max(least, 1))
            kept = kept[np.lexsort((ranges[kept], -bounds[kept]))]
            if level + 1 == height:
                columns, scores = np.concatenate([columns, ranges[kept]]), np.concatenate([scores, bounds[kept]])
                order = np.lexsort((columns, -scores))[:count]
                columns, scores = columns[order], scores[order]
                if len(scores) == count:
                    least = max(least, int(scores[-1]))
                continue
            for at in range(0, len(kept), RANGES_AT_ONCE):
                some, tick = kept[at:at + RANGES_AT_ONCE], tick + 1
                heapq.heappush(queue, (-int(bounds[some[0]]), tick, level + 1, ranges[some], cells[some]))
        return columns, scores


def _postings(block: arrays.TextBlock) -> tuple[np.ndarray, ...]:
    """Different terms of each document with their repeats, and the length of each document in terms."""
    hashes, words = _terms(block)
    order = np.lexsort((hashes, words.document))
    hashes, document = hashes[order], words.document[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    return hashes[first], document[first], np.diff(np.append(first, len(hashes))), np.diff(words.splits)


def build_index(documents: DataFrame, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, int]:
    """The stored shards of an index over all documents, and the number of documents with a term.

    Whole texts are read; a null text has no terms. Documents are taken in shards of some MB
    as they lie in the table, so nothing but the index itself is written.
    """
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    found, total = term_totals(docs)

    def shard(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, hashes, document, repeats, lengths = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(ids, kind="stable")
        column = np.empty(len(ids), dtype=np.int64)
        column[order] = np.arange(len(ids))
        terms, which, holders = np.unique(hashes, return_inverse=True, return_counts=True)
        rows = np.empty(len(terms), dtype=np.int64)
        rows[np.argsort(-holders, kind="stable")] = np.arange(len(terms))
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * found // max(total, 1)
        values = VALUE_UNIT * repeats // (REPEAT_UNIT * repeats + LENGTH_UNIT * length[document])
        raw, sizes = Treap.packed(*Treap.cells(rows[which], column[document], values))
        return pa.RecordBatch.from_pydict({
            "ids": [ids[order].tobytes()], "terms": [terms.tobytes()], "holders": [holders.astype(np.int32).tobytes()],
            "rows": [rows.astype(np.int32).tobytes()], "cells": [raw], "sizes": pa.array([sizes], pa.list_(pa.int64()))})

    def build(batches):
        parts, size, documents_before = [], 0, 0
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy(zero_copy_only=False)
            for block in arrays.text_blocks(batch.column("text")):
                hashes, document, repeats, lengths = _postings(block)
                own = ids[block.first_row:block.first_row + len(block)]
                parts.append((own, hashes, document + documents_before, repeats, lengths))
                size, documents_before = size + len(block.data), documents_before + len(block)
                if size >= SHARD_BYTES:
                    yield shard(parts)
                    parts, size, documents_before = [], 0, 0
        if any(len(p[1]) for p in parts):
            yield shard(parts)

    columns = "ids binary, terms binary, holders binary, rows binary, cells binary, sizes array<long>"
    return stored(docs.mapInArrow(frugal(build), columns).filter(F.octet_length("terms") > 0), "term_index"), found


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[object, dict[int, int]]]]:
    """Items with the number of times each holds its terms, in blocks of bounded size."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        counts: Counter = Counter()
        for part in arrays.text_blocks(pa.array([text], pa.string())):
            counts.update(_terms(part)[0].tolist())
        block.append((item, counts))
        size += len(counts)
        if size >= TERMS_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


def _holders(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents of the whole index hold each of the given terms."""
    def count(batches):
        found = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for known, holders in zip(*(c.to_pylist() for c in batch.columns)):
                known = np.frombuffer(known, np.uint64)
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                found += np.where(known[at] == terms, np.frombuffer(holders, np.int32)[at], 0)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": some, "holders": found[some]})

    total = np.zeros(len(terms), dtype=np.int64)
    for term, holders in (index.select("terms", "holders").mapInArrow(frugal(count), "term long, holders long")
                          .groupBy("term").agg(F.sum("holders")).collect()):
        total[term] = holders
    return total


def _search_block(index: DataFrame, found: int, block: list[tuple[object, dict[int, int]]], count: int) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each item of a block, found task by task."""
    terms = np.unique(np.array([t for _, counts in block for t in counts], dtype=np.uint64))
    weights = np.array([math.floor(WEIGHT_UNIT * math.log((2 * found + 2) / (2 * int(n) + 1))) for n in _holders(index, terms)],
                       dtype=np.int64)
    asked = []
    for _, counts in block:
        own = np.array(sorted(counts), dtype=np.uint64)
        at = np.searchsorted(terms, own)
        asked.append((at, weights[at] * np.array([counts[int(t)] for t in own], dtype=np.int64)))
    shared = index.sparkSession.sparkContext.broadcast((terms, asked))

    def search(batches):
        terms, asked = shared.value
        best = [[] for _ in asked]
        for batch in batches:
            for ids, known, rows, raw, sizes in zip(*(batch.column(c) for c in ("ids", "terms", "rows", "cells", "sizes"))):
                treap = Treap.unpacked(np.frombuffer(known.as_py(), np.uint64), np.frombuffer(rows.as_py(), np.int32),
                                       raw.as_py(), sizes.as_py())
                ids = np.frombuffer(ids.as_py(), np.int64)
                at, there = treap.rows_of(terms)
                for item, (own, weight) in enumerate(asked):
                    some = there[own]
                    if some.any():
                        # What this task has found already bounds what is worth looking for.
                        least = -best[item][-1][0] if len(best[item]) == count else 1
                        columns, scores = treap.best(at[own[some]], weight[some], count, least)
                        best[item] = sorted(best[item] + list(zip((-scores).tolist(), ids[columns].tolist())))[:count]
        rows = [(item, doc_id, -score) for item, some in enumerate(best) for score, doc_id in some]
        item, doc_id, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (item, doc_id, score)], names=["item", "doc_id", "score"])

    return index.mapInArrow(frugal(search), "item long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
                     item_text: str = "text", item_key: str = "item_id", count: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the documents that match each item best.

    Every document is ranked; equal scores are ordered by id, and scores of 0 left out.
    Null and empty texts match nothing. Each row of ``items`` gets a ranking of its own, so a
    repeated item repeats its ranking; repeated documents are ranked one by one, and one
    without an id comes after its equals. Other columns are ignored.
    """
    index, found = build_index(documents, text, key)
    spark, kind = documents.sparkSession, items.schema[item_key].dataType.simpleString()
    ranking = None
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for block in _item_blocks(items.select(item_key, F.col(item_text).cast("string"))):
        hits = _search_block(index, found, block, count).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item long, item_id {kind}")
        ranked = stored(hits.join(names, "item").select(
            "item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score"), "ranking")
        ranking = ranked if ranking is None else ranking.unionByName(ranked)
    return ranking if ranking is not None else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return ranked_documents(load(spark, root, "documents"), load(spark, root, "benchmark"))
