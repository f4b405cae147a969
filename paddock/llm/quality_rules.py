"""Document quality rules: fixed length and repetition limits, then robust outliers.

Every text is measured (words, symbols, repeated lines, repeated word runs).
Measures become a vector of transformed shares. For every language and source,
a minimum-covariance-determinant estimate finds the centre and spread of the
tightest half of its documents, so junk cannot widen the norm it is judged by
while it is the smaller part of a group. Documents far from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import arrays
from paddock.llm.memory import frugal
from paddock.llm.scratch import stored
from paddock.sources.tables import load

LEAST_WORDS = 50
# A text fails when more than this share of its words lies in repeated three-word runs.
MOST_REPEATED = 0.5
RUN_WORDS = 3
SYMBOLS = "#*$%&|<>"

# Share of a group's documents from which its centre and spread are estimated.
# Any larger share lets in junk once the junk is more than the rest.
CORE_SHARE = 0.5
CONCENTRATION_STEPS = 4
# Least standard deviation of each transformed measure: smaller spreads are not meaningful.
LEAST_SPREAD = 0.06
# A group's own estimate counts as much as its language's once it has this many core documents.
EQUAL_WEIGHT_ROWS = 50
# Squared distance beyond which a document is an outlier: ten standard deviations from the
# centre. Honest documents that repeat a line or quote a key stay well within it.
CUTOFF = 100.0
# Median of the chi-squared distribution with six degrees of freedom.
_MEDIAN_DISTANCE = 5.348
MEASURES = ("word_length", "symbols", "marks", "capitals", "repeats", "repeated_lines")

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_marks", "n_letters", "n_capitals")


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int8)
    table[[ord(c) for c in characters]] = 1
    return table


_IS_SYMBOL = _table(SYMBOLS)
_IS_MARK = _table("!?;:=+/\\^~@_{}[]()\"`" + SYMBOLS)
_IS_CAPITAL = _table("".join(map(chr, range(65, 91))))
_IS_LETTER = _IS_CAPITAL + _table("".join(map(chr, range(97, 123))))
_IS_CHARACTER = ((np.arange(256) & 0xC0) != 0x80).astype(np.int8)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys that occur twice or more, and of those that repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``_COUNTS`` for every text; a null text counts as empty."""
    parts = []
    for block in arrays.text_blocks(column):
        n, data = len(block), block.data
        words = arrays.words_of(block)
        sums = block.rolling()
        hashes = arrays.span_hashes(sums, words.starts, words.ends)
        owner = arrays.mixed(np.arange(n, dtype=np.uint64) + np.uint64(1))
        per_row = lambda rows, flags=None: np.bincount(rows, flags, minlength=n).astype(np.int64)

        runs = arrays.run_hashes(hashes, RUN_WORDS)
        inside = words.document[:len(runs)] == words.document[len(hashes) - len(runs):]
        at = np.flatnonzero(inside)
        twice, _ = _repeated(runs[at] ^ owner[words.document[at]])
        edges = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(edges, at[twice], 1)
        np.add.at(edges, at[twice] + RUN_WORDS, -1)
        repeated_words = np.cumsum(edges)[:-1] > 0

        # A line runs from the start of its document or a line feed to the next feed or the end of
        # the document. Adding the row keeps the limits of neighbouring documents apart.
        rows, feeds = np.arange(n), np.flatnonzero(data == 10)
        feed_row = np.searchsorted(block.offsets, feeds, side="right") - 1
        line_row = np.sort(np.concatenate([rows, feed_row]))
        starts = np.sort(np.concatenate([block.offsets[:-1] + rows, feeds + 1 + feed_row])) - line_row
        ends = np.sort(np.concatenate([block.offsets[1:] + rows, feeds + feed_row])) - line_row
        solid = np.concatenate([[0], np.cumsum(~arrays.SPACE[data])])
        full = np.flatnonzero(solid[ends] > solid[starts])
        lines, line_row = arrays.span_hashes(sums, starts[full], ends[full]), line_row[full]
        _, later = _repeated(lines ^ owner[line_row])

        character = _IS_CHARACTER[data] * ~arrays.SPACE[data]
        parts.append((np.diff(words.splits), block.per_document(character),
                      block.per_document(_IS_SYMBOL[data]), per_row(line_row[later]),
                      per_row(words.document[repeated_words]), per_row(line_row),
                      block.per_document(_IS_MARK[data]), block.per_document(_IS_LETTER[data]),
                      block.per_document(_IS_CAPITAL[data])))
    return {name: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64)
            for i, name in enumerate(_COUNTS)}


def measured(documents: DataFrame, text: str, key: str, group: tuple[str, str]) -> DataFrame:
    """One row per document: id, language, source and the counts of its text."""
    docs = documents.select(F.col(key).cast("long").alias("doc_id"),
                            F.coalesce(F.col(group[0]).cast("string"), F.lit("")).alias("lang"),
                            F.coalesce(F.col(group[1]).cast("string"), F.lit("")).alias("source"),
                            F.col(text).cast("string").alias("text"))

    def count(batches):
        for batch in batches:
            counts = text_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(counts[c]) for c in _COUNTS],
                names=["doc_id", "lang", "source", *_COUNTS])

    return docs.mapInArrow(frugal(count), "doc_id long, lang string, source string, "
                                  + ", ".join(f"{c} long" for c in _COUNTS))


def _with_measures(counts: DataFrame) -> DataFrame:
    part = lambda some, whole: F.col(some) / F.greatest(F.col(whole), F.lit(1))
    share = lambda some, whole: F.sqrt(part(some, whole))
    values = (F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
              share("n_symbols", "n_words"), share("n_marks", "n_words"), share("n_capitals", "n_letters"),
              part("n_repeat_words", "n_words"), part("n_dup_lines", "n_lines"))
    return counts.withColumns(dict(zip(MEASURES, values)))


def _moments(rows: DataFrame) -> DataFrame:
    """Row count, sums and sums of products of the measures, per language and source."""
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i:]]
    return rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(a) for a in MEASURES]).alias("sums"),
        F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products"))


def _norms(moments: DataFrame) -> DataFrame:
    """Centre and inverse covariance per group, drawn towards those of its language.

    Small groups have no spread of their own to speak of, so the language's moments
    count as ``EQUAL_WEIGHT_ROWS`` further documents of each group.
    """
    size = len(MEASURES)
    whole = moments.groupBy("lang").agg(
        F.sum("n").alias("all_n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("all_sums"),
        F.array(*[F.sum(F.col("products")[i]) for i in range(size * (size + 1) // 2)]).alias("all_products"))

    def invert(frames):
        rows, columns = np.triu_indices(size)
        for f in frames:
            centres, inverses = [], []
            for r in f.itertuples(index=False):
                weight = EQUAL_WEIGHT_ROWS / r.all_n
                n = r.n + EQUAL_WEIGHT_ROWS
                centre = (np.array(r.sums) + weight * np.array(r.all_sums)) / n
                square = np.zeros((size, size))
                square[rows, columns] = (np.array(r.products) + weight * np.array(r.all_products)) / n
                square = square + np.triu(square, 1).T - np.outer(centre, centre)
                square[np.diag_indices(size)] = np.maximum(np.diag(square), 0) + LEAST_SPREAD ** 2
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(square).ravel().tolist())
            yield pd.DataFrame({"lang": f["lang"], "source": f["source"], "centre": centres, "inverse": inverses})

    return moments.join(whole, "lang").mapInPandas(
        invert, "lang string, source string, centre array<double>, inverse array<double>")


def _with_distance(rows: DataFrame, norms: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each document from the centre of its group."""
    size = len(MEASURES)
    off = [F.col(m) - F.col("centre")[i] for i, m in enumerate(MEASURES)]
    total = sum((F.col("inverse")[i * size + j] * off[i] * off[j] for i in range(size) for j in range(size)), F.lit(0.0))
    return rows.join(norms, ["lang", "source"]).withColumn("distance", total).drop("centre", "inverse")


def _core_distance(rows: DataFrame, share: float) -> DataFrame:
    """Distance within which a share of each group lies.

    It is stored, like every small table here that meets the documents: Spark then knows its
    size and need not move the documents of a common language or source into one task.
    """
    return stored(rows.groupBy("lang", "source").agg(F.percentile_approx("distance", share, 1000).alias("reach")),
                  "group_reach")


def quality_verdicts(documents: DataFrame, text: str = "text", key: str = "doc_id",
                     group: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``distance`` and ``kept``.

    A null text counts as empty and fails for its length. Null languages and sources
    form groups of their own. Repeated rows are judged alike, one row each; an empty
    table gives an empty result. Columns that are not named are ignored.
    """
    words = F.col("n_words")
    failed = (words < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * words)
    rows = stored(_with_measures(measured(documents, text, key, group)).withColumn("base_failed", failed),
                  "text_measures")
    judged = rows.filter(~F.col("base_failed"))
    # Start from the medians, with the language's spread about them, then concentrate:
    # keep the nearest half of each group and estimate again.
    middle = stored(judged.groupBy("lang").agg(
        *[F.percentile_approx(m, 0.5, 1000).alias(f"middle_{m}") for m in MEASURES]), "language_medians")
    start = judged.join(middle, "lang").withColumn(
        "distance", sum((F.pow(F.col(m) - F.col(f"middle_{m}"), 2) for m in MEASURES), F.lit(0.0)))
    near = start.join(_core_distance(start, CORE_SHARE), ["lang", "source"]).filter("distance <= reach")
    norms = stored(_norms(_moments(near)), "group_norms")
    for _ in range(CONCENTRATION_STEPS):
        placed = _with_distance(judged, norms)
        near = placed.join(_core_distance(placed, CORE_SHARE), ["lang", "source"]).filter("distance <= reach")
        norms = stored(_norms(_moments(near)), "group_norms")
    placed = _with_distance(judged, norms)
    # The core is tighter than the whole: scale distances so that their median is the expected
    # one. They are never enlarged, or groups of equal documents would reject slight changes.
    scale = _core_distance(placed, 0.5).select("lang", "source",
                                               F.greatest(F.col("reach") / _MEDIAN_DISTANCE, F.lit(1.0)).alias("scale"))
    norms = stored(norms.join(scale, ["lang", "source"]), "group_norms")
    size = len(MEASURES)
    off = [F.col(m) - F.col("centre")[i] for i, m in enumerate(MEASURES)]
    distance = sum((F.col("inverse")[i * size + j] * off[i] * off[j] for i in range(size) for j in range(size)),
                   F.lit(0.0)) / F.col("scale")
    return (rows.join(norms, ["lang", "source"], "left")
            .withColumn("distance", F.when(~F.col("base_failed"), distance))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))
            .drop("centre", "inverse", "scale"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(load(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
