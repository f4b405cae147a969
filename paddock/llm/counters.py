"""Counter tables of fixed size, filled from every document of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.memory import frugal

_PARTS = 64


def corpus_counters(docs: DataFrame, fill: Callable[[np.ndarray, pa.RecordBatch], None], size: int) -> np.ndarray:
    """Sums over all documents: ``fill(table, batch)`` adds a batch to a table of ``size`` counters.

    Each task fills one table; tables are added part by part, so that neither a task
    nor the driver ever holds more than a few of them, however large the corpus.
    ``size`` is a multiple of 64.
    """
    width = size // _PARTS

    def packed(parts) -> Iterator[pa.RecordBatch]:
        for part, counts in parts:
            kind = next(k for k in (np.int8, np.int16, np.int32, np.int64)
                        if np.iinfo(k).min <= counts.min() and counts.max() <= np.iinfo(k).max)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "counts": pa.array([counts.astype(kind).tobytes()], pa.binary())})

    def unpacked(raw: bytes) -> np.ndarray:
        return np.frombuffer(raw, dtype=f"i{len(raw) // width}").astype(np.int64)

    def count(batches):
        table = np.zeros(size, dtype=np.int64)
        for batch in batches:
            fill(table, batch)
        yield from packed(enumerate(table.reshape(_PARTS, -1)))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums[part] + unpacked(raw) if part in sums else unpacked(raw)
        yield from packed(sums.items())

    kind = "part int, counts binary"
    table = np.zeros((_PARTS, width), dtype=np.float32)
    for part, raw in docs.mapInArrow(frugal(count), kind).repartition(_PARTS, "part").mapInArrow(frugal(add), kind).collect():
        table[part] = unpacked(raw)
    return table.reshape(-1)
