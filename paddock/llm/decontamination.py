"""Benchmark passages in documents, also with other numbers, names or units.

Texts are brought to a template form: numbers, names and units become typed
placeholders, other words lose case and outer punctuation. Windows of template
words of all documents are hash-joined with those of the benchmark items. A
joined window counts only if its slots are consistent: where the item repeats a
value the document does too, and different values stay different. Windows are also
joined by their own words in any letter case, so exact copies are found however many
numbers and names they hold, and items shorter than a window are looked for whole. A
document leaks an item when it holds a large enough part of the item's windows, or a
long enough passage of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import arrays
from paddock.llm.memory import frugal
from paddock.llm.scratch import stored
from paddock.sources.tables import load

WINDOW_WORDS = 8
# Share of an item's windows that a document must hold.
LEAST_COVERAGE = 0.25
# A passage of this many words is a leak, however small its share of the item.
PASSAGE_WORDS = 20
# Shorter items are everyday phrases: they count only as a sentence or line of their own.
LEAST_PHRASE = 4
# A window with more placeholders than this is a list of values: only its own words can match.
MOST_SLOTS = WINDOW_WORDS // 2
# Benchmark windows that one pass over the documents looks for; more take further passes.
WINDOWS_AT_ONCE = 4_000_000

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l s sec second seconds min minute minutes h hour hours day days "
         "week weeks month months year years % percent dollar dollars euro euros pound pounds cent cents "
         "metre metres meter meters kilometre kilometres kilometer kilometers mile miles gram grams kilogram "
         "kilograms litre litres liter liters degree degrees km/h mph").split()

_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (0x51ED270B9F652295, 0xA24BAED4963EE407, 0x3C6EF372FE94F82B))
_IS_DIGIT = np.zeros(256, dtype=bool)
_IS_DIGIT[48:58] = True
_IN_NUMBER = _IS_DIGIT.copy()
_IN_NUMBER[[ord(c) for c in ".,:/-+"]] = True
_OUTER = np.zeros(256, dtype=bool)
_OUTER[[ord(c) for c in ".,;:!?()[]{}\"'`*_<>|#$&~-"]] = True
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?:\n"]] = True


def _hashes(words: list[str]) -> np.ndarray:
    block = next(arrays.text_blocks(pa.array([" ".join(words)])))
    found = arrays.words_of(block)
    return np.sort(arrays.span_hashes(block.rolling(folded=True), found.starts, found.ends))


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Membership in a sorted array."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values


def template_words(block: arrays.TextBlock, units: np.ndarray) -> tuple[arrays.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block with their template hashes, slot flags, own hashes and sentence starts.

    A word of digits is a number. A word with a capital first letter is a name unless it
    opens a sentence or a line. A unit is one of ``UNITS`` after a number. Words of
    punctuation alone are left out.
    """
    data, found = block.data, arrays.words_of(block)
    starts, ends = found.starts.copy(), found.ends.copy()
    for edge, step in ((starts, 1), (ends, -1)):
        open_ = np.arange(len(starts))
        while len(open_):
            at = edge[open_] if step == 1 else edge[open_] - 1
            open_ = open_[(starts[open_] < ends[open_]) & _OUTER[data[np.minimum(at, len(data) - 1)]]]
            edge[open_] += step
    keep = starts < ends
    splits = np.concatenate([[0], np.cumsum(keep)])[found.splits]
    outer_ends = found.ends
    opens = np.ones(len(starts), dtype=bool)
    if len(starts) > 1:
        gap = data[outer_ends[:-1]]
        opens[1:] = _SENTENCE_END[data[outer_ends[:-1] - 1]] | (gap == 10) | (found.document[1:] != found.document[:-1])
    starts, ends, opens = starts[keep], ends[keep], opens[keep]
    words = arrays.Words(starts, ends, found.document[keep], splits)
    own = arrays.span_hashes(block.rolling(folded=True), starts, ends)
    other = np.concatenate([[0], np.cumsum(~_IN_NUMBER[data])])
    number = (other[ends] == other[starts]) & (_IS_DIGIT[data[starts]] | _IS_DIGIT[data[np.maximum(ends - 1, 0)]])
    first = data[starts]
    name = (first >= 65) & (first <= 90) & ~opens
    unit = np.zeros(len(own), dtype=bool)
    unit[1:] = number[:-1] & _is_in(own[1:], units)
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, own)))
    return words, template, number | unit | name, own, opens


def _windows(batches, key: str, wanted: dict[int, np.ndarray] | None):
    """Windows of each text: hash, first word, size, slot values in order, template and whether it has few slots.

    A window is given by its own words, and again by its template if it has a few slots.
    Without ``wanted`` hashes by size, a text shorter than a window is one window.
    """
    units = _hashes(UNITS)
    for batch in batches:
        keys = batch.column(key)
        for block in arrays.text_blocks(batch.column("text")):
            words, template, slot, own, opens = template_words(block, units)
            slots = np.concatenate([[0], np.cumsum(slot)])
            closes = np.append(opens[1:], True)
            for size in range(1, WINDOW_WORDS + 1) if wanted is None else wanted:
                exact, general = arrays.run_hashes(own, size), arrays.run_hashes(template, size)
                n = len(exact)
                first = words.document[:n]
                inside = first == words.document[len(own) - n:]
                filled = slots[size:][:n] - slots[:n]
                if size < WINDOW_WORDS and wanted is None:
                    inside &= np.diff(words.splits)[first] == size
                elif size < LEAST_PHRASE:
                    inside &= opens[:n] & closes[size - 1:][:n]
                few = filled <= MOST_SLOTS
                for hashes, good, free in ((exact, inside, False),
                                           (general, inside & few & (filled > 0) & (size == WINDOW_WORDS), True)):
                    if wanted is not None:
                        good = good & _is_in(hashes, wanted[size])
                    at = np.flatnonzero(good)
                    values = [own[i:i + size][slot[i:i + size]].view(np.int64) if free else [] for i in at]
                    document = words.document[at]
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(document + block.first_row)), pa.array(hashes[at].view(np.int64)),
                         pa.array(at - words.splits[document]), pa.array(np.full(len(at), size)),
                         pa.array(values, pa.list_(pa.int64())), pa.array(general[at].view(np.int64)), pa.array(few[at])],
                        names=[key, "hash", "place", "size", "slots", "template", "few_slots"])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                    item_key: str = "item_id") -> DataFrame:
    """``(doc_id, item_id, n_matched, n_windows, coverage, first_word, last_word)`` per leaked item.

    Null and empty texts hold no window, so they match nothing. Items of fewer than
    ``WINDOW_WORDS`` words match only whole and unchanged, those of fewer than ``LEAST_PHRASE``
    only as a sentence or line of their own. Repeated rows count once, and rows with a null
    id are left out. Other columns are ignored.
    """
    docs = documents.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"),
                                                           F.col(text).cast("string").alias("text"))
    items = (benchmark.filter(F.col(item_key).isNotNull())
             .select(F.col(item_key).cast("long").alias("item_id"), F.col("text").cast("string").alias("text")))
    kind = "hash long, place long, size long, slots array<long>, template long, few_slots boolean"
    item_windows = stored(items.mapInArrow(frugal(lambda b: _windows(b, "item_id", None)), f"item_id long, {kind}")
                          .dropDuplicates(["item_id", "hash"]), "benchmark_windows")
    spark, hits = documents.sparkSession, None
    different = item_windows.select("size", "hash").distinct()
    passes = max(-(-different.count() // WINDOWS_AT_ONCE), 1)
    for part in range(passes):
        # A pass holds only the hashes that fall to it, whose number has a known limit.
        rows = different.filter(F.pmod(F.xxhash64("hash"), F.lit(passes)) == part).toPandas()
        if not len(rows):
            continue
        wanted = spark.sparkContext.broadcast({
            int(size): np.sort(hashes.to_numpy().view(np.uint64)) for size, hashes in rows.groupby("size")["hash"]})
        found = docs.mapInArrow(frugal(lambda b, w=wanted: _windows(b, "doc_id", w.value)), f"doc_id long, {kind}")
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        hits = spark.createDataFrame([], f"doc_id long, {kind}")

    pairs = F.arrays_zip(F.col("i.slots").alias("a"), F.col("d.slots").alias("b"))
    different_pairs = F.size(F.array_distinct(pairs))
    consistent = ((different_pairs == F.size(F.array_distinct("i.slots")))
                  & (different_pairs == F.size(F.array_distinct("d.slots"))))
    # Windows with many slots match only unchanged, so they must not lower the share of a reworded copy.
    count = lambda side: (F.size(F.collect_set(f"{side}template")),
                          F.size(F.collect_set(F.when(F.col(f"{side}few_slots"), F.col(f"{side}template")))))
    n_windows, n_general = count("")
    n_matched, general_matched = count("i.")
    sizes = item_windows.groupBy("item_id").agg(n_windows.alias("n_windows"), n_general.alias("n_general"))
    # A passage is a row of neighbouring windows.
    row = PASSAGE_WORDS - WINDOW_WORDS + 1
    is_passage = F.exists(F.zip_with("places", F.slice("places", F.lit(row), F.greatest(F.size("places"), F.lit(1))),
                                     lambda a, b: F.coalesce(b - a == row - 1, F.lit(False))), lambda x: x)
    is_part = (F.col("general_matched") > 0) & (F.col("general_matched") >= LEAST_COVERAGE * F.col("n_general"))
    return (hits.alias("d").join(item_windows.alias("i"), ["size", "hash"]).filter(consistent)
            .groupBy("doc_id", "item_id")
            .agg(n_matched.alias("n_matched"), general_matched.alias("general_matched"),
                 F.min("d.place").alias("first_word"), F.max(F.col("d.place") + F.col("size") - 1).alias("last_word"),
                 F.array_sort(F.collect_set("d.place")).alias("places"))
            .join(sizes, "item_id").withColumn("coverage", F.col("n_matched") / F.col("n_windows"))
            .filter((F.col("coverage") >= LEAST_COVERAGE) | is_part | is_passage)
            .select("doc_id", "item_id", "n_matched", "n_windows", "coverage", "first_word", "last_word"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return benchmark_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))
