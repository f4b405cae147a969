"""Removal of passages that an earlier document already holds, exact to the byte.

The corpus is parsed without common prefixes: where the rolling hash of 16 bytes is
the least within reach, a trigger ends one phrase and starts the next. Equal text
has equal triggers, and every 50-byte string holds at least one, so each such
string belongs to a trigger's phrase: the bytes about it that such strings reach.

A phrase that an earlier document holds whole is repeated text. Of the phrases that
share only their trigger with another document, the different ones form a
dictionary. Its suffixes are brought into order to a depth of 50 bytes, where equal
neighbours show which strings are repeated and the first document that holds them.
Only hashes of phrases travel for most of the corpus, and texts are dealt out once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import arrays
from paddock.llm.memory import frugal
from paddock.llm.scratch import stored
from paddock.sources.tables import load

# Strings of this many bytes are removed where an earlier document holds them.
DEPTH = 50
TRIGGER = 16
REACH = DEPTH - TRIGGER
# Dictionary phrases whose suffixes are ordered together.
_PHRASES_AT_ONCE = 100_000


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of every ``width`` neighbouring values, from each place onwards."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:-step] = best(out[:-step], out[step:])
        done += step
    return out


def triggers(block: arrays.TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place and hash of every trigger, start and end of its phrase, and the phrase's hash."""
    n, empty = len(block.data), np.zeros(0, dtype=np.int64)
    if n < DEPTH:
        return empty, empty.view(np.uint64), empty, empty, empty.view(np.uint64)
    sums, sizes = block.rolling(), np.diff(block.offsets)
    begins, ends = np.repeat(block.offsets[:-1], sizes), np.repeat(block.offsets[1:], sizes)
    at = np.arange(n - TRIGGER + 1)
    hashes = arrays.span_hashes(sums, at, at + TRIGGER)
    least = _slide(hashes, REACH + 1, np.minimum)[:n - DEPTH + 1]
    # Strings that would run into the next document do not count.
    least = np.where(np.arange(n - DEPTH + 1) + DEPTH <= ends[:n - DEPTH + 1], least, 0)
    edge = np.zeros(REACH, dtype=np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum)[:len(hashes)] == hashes)
    start, end = np.maximum(chosen - REACH, begins[chosen]), np.minimum(chosen + DEPTH, ends[chosen])
    phrase = arrays.mixed(arrays.span_hashes(sums, start, end) + (chosen - start).astype(np.uint64))
    return chosen, hashes[chosen], start, end, phrase


def _parse(docs: DataFrame) -> DataFrame:
    """One row per trigger of every document, hashes only."""
    def parse(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for block in arrays.text_blocks(batch.column("text")):
                at, trigger, _, _, phrase = triggers(block)
                row = np.searchsorted(block.offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row + block.first_row)), pa.array((at - block.offsets[row]).astype(np.int32)),
                     pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64))],
                    names=["doc_id", "at", "trigger", "phrase"])

    return docs.mapInArrow(frugal(parse), "doc_id long, at int, trigger long, phrase long")


def _judged(parsed: DataFrame) -> DataFrame:
    """Per document: triggers whose whole phrase is repeated, and those to be looked into."""
    same_phrase, same_trigger = Window.partitionBy("trigger", "phrase"), Window.partitionBy("trigger")
    # Dealt by trigger, the rows serve both windows without a second shuffle.
    first = parsed.repartition("trigger").withColumn("first", F.min("doc_id").over(same_phrase))
    repeated = F.col("first") < F.col("doc_id")
    seen = first.withColumn("seen", F.min("doc_id").over(same_trigger) < F.max(
        F.when(~repeated, F.col("doc_id"))).over(same_trigger))
    rows = seen.filter(repeated | F.col("seen"))
    return rows.groupBy("doc_id").agg(F.collect_list(F.when(repeated, F.col("at"))).alias("whole"),
                                      F.collect_list(F.when(~repeated, F.col("at"))).alias("open"))


def _dictionary(batches):
    """The phrases about the triggers that are to be looked into, as text."""
    for batch in batches:
        ids, wanted = batch.column("doc_id"), batch.column("open")
        for block in arrays.text_blocks(batch.column("text")):
            ask = wanted.slice(block.first_row, len(block))
            row = np.repeat(np.arange(len(block)), np.diff(ask.offsets.to_numpy()))
            at = ask.flatten().to_numpy().astype(np.int64) + block.offsets[row]
            start, end = np.maximum(at - REACH, block.offsets[row]), np.minimum(at + DEPTH, block.offsets[row + 1])
            hashes = arrays.span_hashes(block.rolling(), at, at + TRIGGER)
            raw = block.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), ids.take(pa.array(row + block.first_row)),
                 pa.array((at - block.offsets[row]).astype(np.int32)), pa.array((at - start).astype(np.int32)),
                 pa.array([raw[a:b] for a, b in zip(start, end)], pa.binary())],
                names=["trigger", "doc_id", "at", "before", "phrase"])


def _repeated_strings(table: pa.Table) -> pa.RecordBatch:
    """Spans of the strings of each phrase that an earlier document holds; triggers are complete."""
    ids, trigger = table["doc_id"].to_numpy(), table["trigger"].to_numpy().view(np.uint64)
    before, at = table["before"].to_numpy().astype(np.int64), table["at"].to_numpy().astype(np.int64)
    block = next(arrays.text_blocks(table["phrase"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()), 1 << 62))
    sums, places, size = block.rolling(), block.offsets[:-1] + before, np.diff(block.offsets)
    least, most = np.full(len(ids), DEPTH), np.full(len(ids), -1)
    for back in range(REACH + 1):
        # All suffixes that start this far before their trigger; equal ones lie side by side.
        rows = np.flatnonzero((before >= back) & (size - before + back >= DEPTH))
        starts = places[rows] - back
        keys = arrays.span_hashes(sums, starts, starts + DEPTH) ^ trigger[rows]
        order = np.lexsort((ids[rows], keys))
        new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[:len(order)]
        first = ids[rows][order][new][np.cumsum(new) - 1]
        later = rows[order][ids[rows][order] > first]
        least[later], most[later] = np.minimum(least[later], back), back
    found = np.flatnonzero(most >= 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[found]), pa.array((at - most)[found]), pa.array((at - least + DEPTH)[found])],
        names=["doc_id", "start", "end"])


def _order_suffixes(batches):
    """Streams phrases sorted by trigger through ``_repeated_strings``, whole triggers at a time."""
    waiting: list[pa.Table] = []
    for batch in batches:
        waiting.append(pa.Table.from_batches([batch]))
        if sum(map(len, waiting)) >= _PHRASES_AT_ONCE:
            table = pa.concat_tables(waiting)
            last = table["trigger"].to_numpy()
            cut = int(np.flatnonzero(last != last[-1])[-1]) + 1 if last[0] != last[-1] else 0
            if cut:
                yield _repeated_strings(table.slice(0, cut))
            waiting = [table.slice(cut)]
    if waiting and len(table := pa.concat_tables(waiting)):
        yield _repeated_strings(table)


def removed_spans(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans joined, as rows of start and end."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    inside = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def without_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)``: spans of repeated bytes and the bytes that remain.

    A byte is removed if it lies in a string of ``DEPTH`` bytes that also starts in a
    document with a smaller id; texts are judged as they came in. Null and empty texts keep
    nothing and lose nothing. Rows that repeat an id are taken for copies of one document,
    which never remove each other; a null id neither removes nor loses. Other columns are
    ignored. ``kept`` is binary, as a cut can split a character.
    """
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    judged = stored(_judged(_parse(docs.filter(F.col("doc_id").isNotNull()))), "judged_triggers")
    phrases = (docs.join(judged.filter(F.size("open") > 0).select("doc_id", "open"), "doc_id")
               .mapInArrow(frugal(_dictionary), "trigger long, doc_id long, at int, before int, phrase binary"))
    spans = (phrases.repartition("trigger").sortWithinPartitions("trigger")
             .mapInArrow(frugal(_order_suffixes), "doc_id long, start long, end long")
             .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def cut(batches):
        for batch in batches:
            rows = []
            columns = [batch.column(c) for c in ("text", "whole", "starts", "ends")]
            for value, whole, starts, ends in zip(*columns):
                data = value.as_py().encode()
                at = np.array(whole.as_py() or [], dtype=np.int64)
                spans = removed_spans(
                    len(data), np.concatenate([np.maximum(at - REACH, 0), np.array(starts.as_py() or [], dtype=np.int64)]),
                    np.concatenate([np.minimum(at + DEPTH, len(data)), np.array(ends.as_py() or [], dtype=np.int64)]))
                edges = np.concatenate([[0], spans.ravel(), [len(data)]])
                rows.append((len(data), spans.tolist(), b"".join(data[a:b] for a, b in edges.reshape(-1, 2))))
            sizes, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.list_(pa.int64()))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return (docs.join(judged.select("doc_id", "whole"), "doc_id", "left").join(spans, "doc_id", "left")
            .mapInArrow(frugal(cut), "doc_id long, n_bytes long, removed array<array<long>>, kept binary"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s[1] - s[0])
    return without_repeats(load(spark, root, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
