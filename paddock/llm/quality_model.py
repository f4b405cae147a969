"""A text quality classifier: random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum of
the random vectors of its neighbours over the whole corpus. A document is the mean
of its words' meaning vectors. A two-layer network learns the quality label from
that mean, and a temperature fitted on other labelled documents turns its outputs
into probabilities. Only texts enter a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import arrays
from paddock.llm.counters import corpus_counters
from paddock.llm.memory import frugal
from paddock.llm.scratch import stored
from paddock.sources.tables import load

# Words share 32,768 vectors of 32 dimensions; each random vector has four entries of 1 or -1.
WORDS, SIZE, ENTRIES = 1 << 15, 32, 4
# Most labelled documents the network is fitted on, taken in the order of a hash of their ids.
TRAINING_ROWS = 20_000
HIDDEN = 32
EPOCHS = 120
GOOD_FROM = 0.3
# One labelled document in this many is held out from fitting.
HELD_OUT = 5

_KIND = np.full(256, 3, dtype=np.int8)
_KIND[arrays.SPACE] = 0
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1


def _tokens(block: arrays.TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and document numbers of all runs of letters, digits or other signs."""
    kind = _KIND[block.data]
    change = np.ones(len(kind) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[block.offsets] = True
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    solid = kind[starts] > 0
    starts, ends = starts[solid], ends[solid]
    return (arrays.span_hashes(block.rolling(), starts, ends),
            np.searchsorted(block.offsets, starts, side="right") - 1)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Meaning vectors of all words, each scaled to length 1, from every document."""
    def fill(table, batch):
        for block in arrays.text_blocks(batch.column("text")):
            hashes, document = _tokens(block)
            word = (hashes % np.uint64(WORDS)).astype(np.int64) * SIZE
            together = document[1:] == document[:-1]
            left, right = np.flatnonzero(together), np.flatnonzero(together) + 1
            for e in range(ENTRIES):
                bits = hashes >> np.uint64(16 + 8 * e)
                entry, sign = (bits % np.uint64(SIZE)).astype(np.int64), 1 - 2 * (bits >> np.uint64(5) & np.uint64(1)).astype(np.int64)
                for at, near in ((left, right), (right, left)):
                    np.add.at(table, word[at] + entry[near], sign[near])

    table = corpus_counters(docs.select("text"), fill, WORDS * SIZE).reshape(WORDS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def document_vectors(docs: DataFrame) -> DataFrame:
    """``(doc_id, vector)``: mean meaning vector of each text; zeros for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(word_vectors(docs).astype(np.float32))

    def pool(batches):
        vectors = shared.value
        for batch in batches:
            ids = batch.column("doc_id")
            for block in arrays.text_blocks(batch.column("text"), 500_000):
                hashes, document = _tokens(block)
                counts = np.bincount(document, minlength=len(block))
                sums = np.zeros((len(block), SIZE), dtype=np.float32)
                full = np.flatnonzero(counts)
                if len(full):
                    firsts = (np.cumsum(counts) - counts)[full]
                    sums[full] = np.add.reduceat(vectors[(hashes % np.uint64(WORDS)).astype(np.int64)], firsts, axis=0)
                mean = sums / np.maximum(counts, 1).astype(np.float32)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(block.first_row, len(block)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * SIZE), pa.array(mean.ravel()))],
                    names=["doc_id", "vector"])

    return docs.mapInArrow(frugal(pool), "doc_id long, vector array<float>")


@dataclass
class Network:
    """Two layers over scaled inputs; ``temperature`` evens out over-sure outputs."""
    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def outputs(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.outputs(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 7) -> Network:
    """Fits the network on four fifths of the rows and its temperature on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    rest, fit = order[:len(x) // 5], order[len(x) // 5:]
    centre, spread = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-3
    net = Network(centre, spread, [random.normal(0, SIZE ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                                   random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    steps = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    count, scaled = 0, (x - centre) / spread
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(fit), max(len(fit) // 256, 1)):
            w1, b1, w2, _ = net.weights
            hidden = np.tanh(scaled[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + net.weights[3][0], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            slopes = [scaled[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2,
                      np.array([error.sum()])]
            count += 1
            for w, slope, (mean, square) in zip(net.weights, slopes, steps):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                w -= 0.003 * mean / (1 - 0.9 ** count) / (np.sqrt(square / (1 - 0.999 ** count)) + 1e-8)
    if len(rest):
        out = net.outputs(x[rest])
        loss = lambda t: np.mean(np.logaddexp(0, np.where(y[rest] > 0.5, -out, out) / t))
        net.temperature = float(min(np.geomspace(0.25, 16, 49), key=loss))
    return net


def is_held_out(key: Column) -> Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % HELD_OUT == 0


def quality_scores(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row; a score is the chance of a good text.

    Learns from labelled documents that are not held out: all of them up to
    ``TRAINING_ROWS``. Null or empty texts are scored from a vector of zeros. Rows with
    a null label or id are not learnt from; without two different labels every score is the
    share of good ones (0.5 if there are none). Repeated rows are scored alike.
    """
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    vectors = stored(document_vectors(docs), "document_vectors")
    marked = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
              .dropna().dropDuplicates(["doc_id"]).filter(~is_held_out(F.col("doc_id"))))
    rows = (vectors.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
            .select("vector", "quality").toPandas())
    x = np.array(rows["vector"].tolist(), dtype=np.float64).reshape(-1, SIZE)
    y = rows["quality"].to_numpy(dtype=np.float64)
    net = fit_network(x, y) if len(np.unique(y)) > 1 else None
    usual = float(y.mean()) if len(y) else 0.5

    def score(frames):
        for f in frames:
            chances = (net.probabilities(np.array(f["vector"].tolist(), dtype=np.float64).reshape(-1, SIZE))
                       if net else np.full(len(f), usual))
            yield pd.DataFrame({"doc_id": f["doc_id"], "score": chances})

    return vectors.mapInPandas(score, "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality_scores(load(spark, root, "documents"), load(spark, root, "labels"))
