"""Near-duplicate documents: an exact Jaccard self-join on sets of word n-grams.

The join uses adaptive multi-match prefixes. All shingles have one global
order, rarest first. Two sets with a Jaccard similarity of at least t share at
least m of the first ``size - ceil(t * size) + m`` shingles of each, for any m.
Documents whose prefix holds only rare shingles use m = 1; where the estimated
number of candidates is high, the prefix is lengthened, and as many more shared
shingles are asked for before a pair is verified on the texts.

Exact copies are reduced to one document first. Groups of near copies are then
joined to their least edited member, and other pairs are formed only between
documents that are not connected yet, so a group of n copies costs about n
verifications and no link between different groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import arrays
from paddock.llm.components import connected_components
from paddock.llm.counters import corpus_counters
from paddock.llm.memory import frugal
from paddock.llm.scratch import stored
from paddock.sources.tables import load

SHINGLE_WORDS = 5
# Similarity limit as a ratio of whole numbers, so that ties are decided exactly.
LIMIT = (75, 100)
# Counters of the document-frequency table; its size is fixed, whatever the corpus.
COUNTERS = 1 << 22
# The prefix is lengthened while more candidates than this are expected, up to MOST_MATCHES.
CANDIDATES = 32
MOST_MATCHES = 6
# Shingles counted in more documents than this are common; their entries are dealt over this many groups.
COMMON = 5000
_SALTS = 64


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as its one
    shingle; a text without words, or a null, has none.
    """
    for block in arrays.text_blocks(column):
        found = arrays.words_of(block)
        hashes = arrays.span_hashes(block.rolling(folded=True), found.starts, found.ends)
        runs = arrays.run_hashes(hashes, words)
        for a, b in zip(found.splits[:-1], found.splits[1:]):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            else:
                yield arrays.run_hashes(hashes[a:b], int(b - a)) if b > a else hashes[:0]


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents hold a shingle, in a hashed table of ``COUNTERS`` counters.

    Every document is counted. The table serves as the global order of shingles
    only: a shared counter costs time, never a result.
    """
    def fill(table, batch):
        for found in shingle_sets(batch.column("text")):
            np.add.at(table, (found & np.uint64(COUNTERS - 1)).astype(np.int64), 1)

    return corpus_counters(docs.select("text"), fill, COUNTERS)


def adaptive_prefix(found: np.ndarray, frequencies: np.ndarray, usual: float) -> tuple[np.ndarray, int, int]:
    """The prefix of a shingle set in global order, how many of it a partner must share,
    and how many shingles at its end are common.

    ``usual`` is the mean counter, which every shingle shows through chance alone.
    """
    size = len(found)
    counts = frequencies[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]
    order = np.lexsort((found, counts))
    needed = -(-size * LIMIT[0] // LIMIT[1])
    cost = np.cumsum(np.maximum(counts[order] - 2 * usual, 0))
    matches = 1
    while matches < min(MOST_MATCHES, needed) and cost[size - needed + matches - 1] > CANDIDATES * matches:
        matches += 1
    order = order[:size - needed + matches]
    return found[order], matches, int((counts[order] > COMMON + 2 * usual).sum())


def _prefix_table(docs: DataFrame) -> DataFrame:
    """Per document: set size, digest of the set, matches asked for, and the prefix shingles."""
    table = shingle_frequencies(docs)
    shared, usual = docs.sparkSession.sparkContext.broadcast(table), float(table.mean())

    def prefixes(batches):
        frequencies = shared.value
        for batch in batches:
            ids = batch.column("doc_id")
            rows, done = [], 0

            def out():
                sizes, digests, kept, matches, common = zip(*rows)
                lengths = np.array([len(k) for k in kept])
                return pa.RecordBatch.from_arrays([
                    ids.slice(done, len(rows)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(matches, pa.int32()), pa.array(common, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                             pa.array(np.concatenate(kept).view(np.int64)))],
                    names=["doc_id", "n_shingles", "digest", "matches", "n_common", "prefix"])

            for found in shingle_sets(batch.column("text")):
                prefix = adaptive_prefix(found, frequencies, usual) if len(found) else (found, 1, 0)
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
                rows.append((len(found), digest, *prefix))
                if len(rows) == 2000:
                    yield out()
                    done, rows = done + len(rows), []
            if rows:
                yield out()

    return docs.mapInArrow(frugal(prefixes), "doc_id long, n_shingles long, digest binary, matches int, "
                                     "n_common int, prefix array<long>")


def _postings(sets: DataFrame, leaders: DataFrame) -> DataFrame:
    """Prefix shingles that two or more different sets share, with each one's place in its set.

    Very common shingles are known to be shared from the frequency table; their
    entries are dealt over ``_SALTS`` groups, so that none of them fills one task.
    """
    common = F.col("place") >= F.size("prefix") - F.col("n_common")
    entries = (sets.select("doc_id", "n_common", "prefix", F.posexplode("prefix").alias("place", "token"))
               .select("token", F.when(common, F.pmod(F.hash("doc_id"), F.lit(_SALTS)) + 1).otherwise(0).alias("salt"),
                       "doc_id", "place"))
    repeated = (entries.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("token", "salt")))
                .filter("n > 1 or salt > 0").select("token", "doc_id", "place"))
    found = stored(repeated.join(leaders.select("doc_id", "size", "matches"), "doc_id"), "repeated_shingles")
    # The member in which a shingle comes earliest has the fewest shingles of its own.
    central = (found.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct((F.col("place") / F.col("size")).alias("edited"), "doc_id", "size", "matches", "place"))
        .alias("central")).filter("n > 1").drop("n"))
    return stored(found.join(central, "token"), "shared_shingles")


def _possible(a: str, b: str):
    """Whether two entries of one shingle can belong to documents that are similar enough.

    The first shingle that two sets share, at place p of one, leaves that one at most
    ``size - p`` shared shingles. So a pair that is similar passes at its first shared one.
    """
    least, of = LIMIT
    overlap = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return ((F.col(f"{a}.doc_id") != F.col(f"{b}.doc_id"))
            & (F.col(f"{a}.size") * of >= F.col(f"{b}.size") * least)
            & (F.col(f"{b}.size") * of >= F.col(f"{a}.size") * least)
            & (overlap * (least + of) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * least))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts really reach the similarity limit."""
    least, of = LIMIT

    def similar(batches):
        for batch in batches:
            sides = zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")))
            keep = []
            for x, y in sides:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared > 0 and of * shared >= least * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_texts = (pairs.select("a", "b")
                  .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return with_texts.mapInArrow(frugal(similar), "a long, b long")


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest id that links lead to, the row's own included.
    Texts without words (null, empty, white space) have no shingle and no link. Rows
    that repeat an id are one document, which has the links of each of its texts;
    a row with a null id is returned with a null component. Other columns are ignored.
    """
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sets = stored(_prefix_table(docs), "shingle_prefixes")
    named = sets.filter("doc_id is not null and digest is not null")
    leaders = (named.groupBy("digest")
               .agg(F.min(F.struct("doc_id", F.col("n_shingles").alias("size"), "matches")).alias("leader"))
               .select("digest", "leader.*"))
    copies = (named.select("digest", F.col("doc_id").alias("a"))
              .join(leaders.select("digest", F.col("doc_id").alias("b")), "digest").filter("a != b").select("a", "b"))

    postings = _postings(named, leaders)
    texts = stored(docs.join(postings.select("doc_id").distinct(), "doc_id", "left_semi"), "candidate_texts")

    to_central = (postings.select(F.struct("doc_id", "size", "matches", "place").alias("e"), F.col("central").alias("c"))
                  .filter(_possible("e", "c"))
                  .select(F.greatest("e.doc_id", "c.doc_id").alias("a"), F.least("e.doc_id", "c.doc_id").alias("b"))
                  .distinct())
    first = stored(_verified(to_central, texts), "links")
    groups = connected_components(first)

    placed = (postings.drop("central").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    # Per shingle, the group with most members is only ever the second side of a pair.
    largest = (placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("token")
               .agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("groups"))
               .filter("groups > 1").select("token", F.col("top.component").alias("top")))
    open_entries = stored(placed.join(largest, "token"), "open_shingles")
    x, y = open_entries.filter("component != top").alias("x"), open_entries.alias("y")
    once = (F.col("y.component") == F.col("y.top")) | (F.col("x.component") < F.col("y.component"))
    across = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component"))
                     & once & _possible("x", "y"))
              .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"))
              .distinct())
    prefixes = open_entries.groupBy("doc_id").agg(F.first("matches").alias("matches"),
                                                  F.collect_set("token").alias("tokens"))
    for side in ("a", "b"):
        across = across.join(prefixes.select(F.col("doc_id").alias(side), F.col("matches").alias(f"matches_{side}"),
                                             F.col("tokens").alias(f"tokens_{side}")), side)
    across = across.filter(F.size(F.array_intersect("tokens_a", "tokens_b")) >= F.least("matches_a", "matches_b"))
    links = first.unionByName(_verified(across, texts)).unionByName(copies)
    components = connected_components(links)
    return (sets.select("doc_id", "n_shingles")
            .join(components.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")),
                  "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(load(spark, root, "documents"))
