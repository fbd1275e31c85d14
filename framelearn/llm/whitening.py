"""Whitening of embeddings from exact integer covariances.

Vectors count in whole steps. Each task packs the bits of every dimension across
its rows into machine words: the cross-product of two dimensions is then a sum of
weighted bit counts of two words' common bits, and exact. The products are
added up and centred as integers; only the eigenvectors are floating-point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelearn.llm.tables import stored
from framelearn.llm.vector_search import whole_steps

BLOCK_ROWS = 1 << 14  # rows packed at once
EXACT = "decimal(38,0)"


def scatter(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and cross-products of the columns of ``rows``, as exact integers."""
    low = rows.min(axis=0)
    shifted = rows.astype(np.uint64) - low.astype(np.uint64)  # wraps to the right difference
    n, size = rows.shape
    depth = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-n // 64) * 64, size), np.uint64)
    padded[:n] = shifted
    planes = np.stack([np.packbits((padded >> np.uint64(p) & np.uint64(1)).astype(np.uint8), axis=0).T.copy().view(np.uint64)
                       for p in range(depth)]).reshape(depth * size, -1)
    common = np.zeros((depth * size, depth * size), np.int64)
    for i, plane in enumerate(planes):
        common[i, i:] = np.bitwise_count(plane & planes[i:]).sum(axis=1)
    common = np.triu(common) + np.triu(common, 1).T
    products, above = np.zeros((size, size), object), np.zeros(size, object)
    for p in range(depth):
        own = common[p * size:(p + 1) * size]
        above += np.diagonal(own[:, p * size:]).astype(object) << p
        for q in range(depth):
            products += own[:, q * size:(q + 1) * size].astype(object) << (p + q)
    low = low.astype(object)
    return above + n * low, products + np.outer(above, low) + np.outer(low, above) + n * np.outer(low, low)


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` distinct vectors with the sums ``sums``; ``axes`` holds one
    component per row, ``spread`` their eigenvalues."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    spread: np.ndarray
    explained: np.ndarray

    @staticmethod
    def from_products(n: int, sums: np.ndarray, products: np.ndarray, k: int) -> Whitening:
        covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
        values, vectors = np.linalg.eigh(covariance)
        first = np.argsort(-values, kind="stable")[:k]
        spread, total = values[first], np.trace(covariance)
        flat = spread <= total * len(sums) * 1e-14  # nothing but rounding errors
        return Whitening(n, sums, vectors[:, first].T, np.where(flat, np.nan, spread), np.where(flat, 0.0, spread) / (total or np.nan))

    def apply(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared length of each centred row times ``n`` squared, and the
        whitened components."""
        largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
        reach = self.n * largest + max((abs(s) for s in self.sums), default=0)
        kind = np.int64 if reach * reach * max(1, len(self.sums)) < 2 ** 63 else object
        centred = self.n * rows.astype(kind) - self.sums.astype(kind)
        return (centred * centred).sum(axis=1), (centred / self.n).astype(np.float64) @ self.axes.T / np.sqrt(self.spread)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and values of the vectors of each size."""
    vectors = batch.column("vector")
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        own = np.flatnonzero(sizes == size)
        yield own, vectors.take(pa.array(own)).flatten().to_numpy().reshape(-1, size)


def fit(vectors: DataFrame, k: int) -> dict[int, Whitening]:
    """One whitening per vector size, from the distinct rows ``vector``."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for _, rows in _rows(batch):
                for at in range(0, len(rows), BLOCK_ROWS):
                    block = rows[at:at + BLOCK_ROWS]
                    sums, products = scatter(block)
                    n, s, p = totals.get(rows.shape[1], (0, 0, 0))
                    totals[rows.shape[1]] = [n + len(block), s + sums, p + products]
        for size, (n, sums, products) in totals.items():
            # Row -1 holds the sums and, at the end, the number of vectors.
            i, j = np.triu_indices(size)
            values = [*products[i, j], *sums, n]
            yield pa.RecordBatch.from_pydict({
                "size": pa.array([size] * len(values), pa.int32()), "i": pa.array([*i, *[-1] * (size + 1)], pa.int32()),
                "j": pa.array([*j, *range(size + 1)], pa.int32()), "total": pa.array(list(map(int, values)), pa.decimal128(38, 0))})

    totals = (vectors.mapInArrow(add_up, f"size int, i int, j int, total {EXACT}")
              .groupBy("size", "i", "j").agg(F.sum("total").cast(EXACT).alias("total")))
    found: dict[int, dict[tuple[int, int], int]] = {}
    for row in totals.collect():  # as many numbers as pairs of dimensions
        found.setdefault(row.size, {})[row.i, row.j] = int(row.total)
    fitted = {}
    for size, total in found.items():
        products = np.array([[total[min(i, j), max(i, j)] for j in range(size)] for i in range(size)], dtype=object)
        sums = np.array([total[-1, j] for j in range(size)], dtype=object)
        fitted[size] = Whitening.from_products(total[-1, size], sums, products, k)
    return fitted


def _project(vectors: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    """``vectors`` with ``size``, ``deviation`` and the components ``whitened``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, rows in _rows(batch):
                model = fitted[rows.shape[1]]
                deviation, whitened = model.apply(rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(own)), pa.array([rows.shape[1]] * len(own), pa.int32()),
                    pa.array(list(map(int, deviation)), pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))],
                    ["vec_id", "size", "deviation", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(work, f"vec_id bigint, size int, deviation {EXACT}, whitened array<double>")


def identity_errors(projected: DataFrame, fitted: dict[int, Whitening]) -> dict[int, float | None]:
    """Per vector size, the largest difference between the covariance of the
    whitened fit vectors and the identity. Components without spread don't count."""
    k = max((len(w.spread) for w in fitted.values()), default=0)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    if not pairs:
        return {}
    x = [F.get("whitened", F.lit(i)) for i in range(k)]
    gaps = [F.abs(F.covar_pop(x[i], x[j]) - float(i == j)) for i, j in pairs]
    largest = F.array_max(F.filter(F.array(*gaps), lambda g: ~F.isnan(g)))
    return {r["size"]: r.error for r in projected.groupBy("size").agg(largest.alias("error")).collect()}


def whiten(vectors: DataFrame, k: int = 4, steps: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.

    Vectors count in whole steps of 1 / ``steps``. The components are fitted on
    each distinct vector once; vectors of different sizes are fitted apart.
    Vectors that are null or hold a null, infinite or undefined component take no
    part, and empty ones have no components. A component without spread has a
    null ``whitened`` and explains nothing. Repeated rows are all returned.
    """
    whole = vectors.select(F.col(key).cast("long").alias("vec_id"), whole_steps(F.col(vector), steps).alias("vector")).where("vector IS NOT NULL")
    distinct = stored(whole.select("vector").distinct().withColumn("vec_id", F.lit(0).cast("long")), "whitening")
    fitted = fit(distinct, k)
    errors = identity_errors(_project(distinct, fitted), fitted)
    components = [(size, c + 1, w.n, float(w.explained[c]), errors[size]) for size, w in fitted.items() for c in range(len(w.spread))]
    facts = vectors.sparkSession.createDataFrame(components, "size int, component int, n bigint, explained double, identity_error double")

    def defined(value):
        return F.when(~F.isnan(value), value)

    return (_project(whole, fitted).select("vec_id", "size", "deviation", F.posexplode("whitened").alias("place", "value"))
            .withColumn("component", F.col("place") + 1).join(F.broadcast(facts), ["size", "component"])
            .select(F.col("vec_id").alias(key), "component", "n", "deviation", defined(F.col("value")).alias("whitened"),
                    defined(F.col("explained")).alias("explained"), "identity_error"))
