"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

Vectors are rounded down to whole multiples of a step, and each different one counts
once for the fit. The centred vectors form a tall matrix A. Alternating products A v and
Aᵀ u, with full reorthogonalisation on both sides, reduce A to a small bidiagonal matrix,
whose singular values and vectors give the principal components and their deviations.

Both products of a step are one pass over the data: a left vector u is a combination
A w of the rows' own products, so only the short vector w is kept and nothing as long as
the table is ever stored. A step takes several vectors together, which divides the number
of passes and finds components of equal weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.memory import frugal
from paddock.llm.scratch import stored
from paddock.sources.tables import load

COMPONENTS = 4
# Whole steps per unit of an entry.
SCALE = 256
# Vectors of up to this many entries are reduced completely; longer ones until the components stand.
FULL_WIDTH = 256
PRECISION = 1e-14
_KINDS = ("i1", "i2", "i4", "i8")
_ROWS_AT_ONCE = 4096
_LARGEST = 2**63 - 1
# Sums of whole numbers are exact in double precision below this.
_EXACT_BELOW = 2**53


def usable_vectors(embeddings: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """``(vec_id, x)``: the vectors whose entries are all finite, in whole steps; and their length.

    The commonest length counts, the greater of equally common ones; vectors of any other
    length have no place in the same space and are left out.
    """
    value = F.transform(F.col(vector), lambda c: c.cast("double"))
    finite = F.coalesce(F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))
    rows = embeddings.select(F.col(key).alias("vec_id"), value.alias("value")).filter(finite & (F.size("value") > 0))
    widths = rows.groupBy(F.size("value").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(1)
    width = (widths.first() or [0])[0]
    return rows.filter(F.size("value") == width).select(
        "vec_id", F.transform("value", lambda c: F.floor(c * SCALE)).alias("x")), width


def _packed(row: np.ndarray) -> bytes:
    """A vector in the smallest whole-number type that holds it; equal vectors give equal bytes."""
    low, high = row.min(), row.max()
    return row.astype(next(k for k in _KINDS if np.iinfo(k).min <= low and high <= np.iinfo(k).max)).tobytes()


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix of 64-bit whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.int64)


@dataclass
class Fit:
    """The different vectors with their number, exact sums and width."""
    vectors: DataFrame
    n: int
    sums: list[int]

    @property
    def centre(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def total(self, function, size: int) -> np.ndarray:
        """Sum over the fit of ``function(centred rows)``, an array of ``size`` numbers."""
        centre, width = self.centre, len(self.sums)

        def add(batches):
            found = np.zeros(size)
            for batch in batches:
                raw = batch.column("x").to_pylist()
                for at in range(0, len(raw), _ROWS_AT_ONCE):
                    some = raw[at:at + _ROWS_AT_ONCE]
                    by_kind: dict[int, list[bytes]] = {}
                    for r in some:
                        by_kind.setdefault(len(r) // width, []).append(r)
                    for k, rows in by_kind.items():
                        found += function(np.frombuffer(b"".join(rows), f"i{k}").reshape(-1, width) - centre)
            yield pa.RecordBatch.from_pydict({"part": [found.tobytes()]})

        def join(batches):
            found = sum((np.frombuffer(raw) for batch in batches for raw in batch.column("part").to_pylist()), np.zeros(size))
            yield pa.RecordBatch.from_pydict({"part": [found.tobytes()]})

        # Every task gives one short array; one more task adds them up as they come.
        (found,), = self.vectors.mapInArrow(frugal(add), "part binary").repartition(1).mapInArrow(frugal(join), "part binary").collect()
        return np.frombuffer(found)


def fit_vectors(vectors: DataFrame, width: int) -> Fit:
    """The different vectors, stored once in packed form for the passes that follow."""
    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"x": pa.array([_packed(r) for r in _matrix(batch.column("x"))], pa.binary())})

    different = stored(vectors.select("x").mapInArrow(frugal(pack), "x binary").distinct(), "different_vectors")
    fit = Fit(different, different.count(), [0] * width)
    if not fit.n:
        return fit
    sums, sizes = np.split(fit.total(lambda rows: np.concatenate([rows.sum(axis=0), np.abs(rows).sum(axis=0)]), 2 * width), 2)
    if sizes.max() < _EXACT_BELOW:
        fit.sums = [int(s) for s in sums]
    else:
        entries = vectors.select("x").distinct().select(F.posexplode("x")).groupBy("pos").agg(
            F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
        fit.sums = [int(r.total) for r in entries.orderBy("pos").collect()]
    return fit


def _orthonormal(block: np.ndarray, past: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Orthonormal columns that span the block and are orthogonal to the past ones.

    Columns that hold nothing new are replaced by random directions while there are any left.
    """
    width = past.shape[0]
    columns: list[np.ndarray] = []
    scale = np.linalg.norm(block, axis=0).max(initial=0) or 1.0
    for column in block.T:
        if past.shape[1] + len(columns) == width:
            break
        known = np.column_stack([past, *columns])
        least = PRECISION * 100 * scale
        while True:
            for _ in range(3):
                column = column - known @ (known.T @ column)
            size = np.linalg.norm(column)
            if size > least:
                break
            column, least = random.normal(size=width), 1e-8
        columns.append(column / size)
    return np.column_stack(columns) if columns else np.zeros((width, 0))


def principal_components(fit: Fit, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit components (columns) of the fit; those without variance are left out."""
    width, random = len(fit.sums), np.random.default_rng(1)
    right = _orthonormal(random.normal(size=(width, min(count, width))), np.zeros((width, 0)), random)
    # Columns of ``short`` and ``back`` stand for the left vectors u = A w: w itself, and Aᵀ u.
    known, short, back = right, np.zeros((width, 0)), np.zeros((width, 0))
    while True:
        step = right
        product = fit.total(lambda rows: (rows.T @ (rows @ step)).ravel(), step.size).reshape(step.shape)
        for _ in range(2):
            shared = short.T @ product
            step, product = step - short @ shared, product - back @ shared
        sizes, turn = np.linalg.eigh((step.T @ product + product.T @ step) / 2)
        largest = max(sizes.max(initial=0), (back ** 2).sum(axis=0).max(initial=0))
        kept = sizes > largest * PRECISION
        scaled = turn[:, kept] / np.sqrt(sizes[kept])
        short, back = np.column_stack([short, step @ scaled]), np.column_stack([back, product @ scaled])
        # The bidiagonal matrix: Uᵀ A V.
        left, deviations, turned = np.linalg.svd(back.T @ known, full_matrices=False)
        found = (known @ turned.T)[:, :count]
        rest = back - known @ (known.T @ back)
        right = _orthonormal(rest[:, rest.shape[1] - kept.sum():] if kept.any() else 0 * right, known, random)
        open_ = np.abs(rest @ left[:, :count]).max(initial=0)
        stands = len(deviations) >= count and open_ <= PRECISION * deviations[0]
        if not right.shape[1] or (known.shape[1] >= FULL_WIDTH and stands):
            break
        known = np.column_stack([known, right])
    variances = deviations[:count] ** 2 / fit.n
    some = variances > (variances.max(initial=0) * PRECISION)
    return variances[some], found[:, some]


def whitened_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding",
                     count: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: its whitened coordinate, and how good the fit is.

    ``deviation`` is the squared distance from the centre times the squared number of
    fitted vectors, an exact whole number, or null beyond 64 bits. ``explained`` is the
    component's share of all variance. ``identity_error`` tells how far the covariance of
    the whitened fit is from the identity. Null vectors and those with a null or
    non-finite entry give no rows, and so do tables whose vectors are all equal. Repeated rows give
    repeated results; other columns are ignored.
    """
    vectors, width = usable_vectors(embeddings, key, vector)
    fit = fit_vectors(vectors, width)
    schema = (f"vec_id {embeddings.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    spark = embeddings.sparkSession
    if not fit.n:
        return spark.createDataFrame([], schema)
    variances, components = principal_components(fit, count)
    if not len(variances):
        return spark.createDataFrame([], schema)
    axes, k = components / np.sqrt(variances), len(variances)

    def check(rows: np.ndarray) -> np.ndarray:
        white = rows @ axes
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0), [(rows * rows).sum()]])

    sums = fit.total(check, k * k + k + 1) / fit.n
    mean = sums[k * k:-1]
    error = float(np.abs(sums[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())
    explained, n, centre, totals = variances / sums[-1], fit.n, fit.centre, fit.sums

    def deviations(rows: np.ndarray) -> list[int | None]:
        bound = (max(abs(int(rows.min())), abs(int(rows.max()))) * n + max(map(abs, totals))) ** 2 * len(totals)
        if bound <= _LARGEST:
            return ((n * rows - np.array(totals)) ** 2).sum(axis=1).tolist()
        exact = [sum((n * x - s) ** 2 for x, s in zip(row, totals)) for row in rows.tolist()]
        return [v if v <= _LARGEST else None for v in exact]

    def place(batches):
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                some = batch.slice(at, _ROWS_AT_ONCE)
                rows = _matrix(some.column("x"))
                size = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id").take(pa.array(np.repeat(np.arange(size), k))),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)), pa.array(np.full(size * k, n)),
                     pa.array([d for d in deviations(rows) for _ in range(k)], pa.int64()),
                     pa.array(((rows - centre) @ axes).ravel()), pa.array(np.tile(explained, size)),
                     pa.array(np.full(size * k, error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(frugal(place), schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first whitened coordinates of every embedding."""
    return whitened_vectors(load(spark, root, "embeddings"))
