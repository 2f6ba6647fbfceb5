"""Embedding whitening by incremental eigendecomposition.

Every partition keeps the eigenvalues and eigenvectors of the scatter of the
vectors it has seen. A further vector changes the scatter by a rank-one term, the
vector less the mean so far, and the new eigenvalues are the roots of a secular
equation. Directions that the vector doesn't touch, and all but one of those with
equal eigenvalues, are deflated: they stay as they are. The spectra of two
partitions combine the same way, one rank-one update for each eigenvector of the
second. Updates leave rounding errors, so a Rayleigh-Ritz step over all
partitions ends the fit: the exact covariance is projected on the basis found and
diagonalised there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.llm.tables import materialize, read_table

# Vectors that one task adds up, each in a millisecond or two.
VECTORS_PER_TASK = 4000
# Spectra that one task combines.
SPECTRA_PER_TASK = 8
# Relative size below which a direction counts as untouched and two eigenvalues as equal.
NEGLIGIBLE = 8 * np.finfo(float).eps
SECULAR_STEPS = 60


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) = 0, one above each pole, as (nearest pole, distance from it).

    `poles` rise strictly and `weights` are positive. Each step replaces the sums
    left and right of a root by one fraction each, which fits far better than a
    tangent; where it would leave the root's bracket, the bracket is halved.
    """
    n = len(poles)
    above = np.r_[poles[1:], poles[-1] + weights.sum()]
    gap = above - poles
    left = np.tri(n, dtype=bool)
    half = poles + gap / 2
    at_half = 1 + (weights / (poles - half[:, None])).sum(1)
    # Distances are kept from the closer pole, so that roots next to a pole stay accurate.
    origin = np.where((at_half >= 0) | (np.arange(n) == n - 1), np.arange(n), np.minimum(np.arange(n) + 1, n - 1))
    far = poles - poles[origin][:, None]
    low, high = poles - poles[origin], above - poles[origin]
    low, high = np.where(at_half < 0, half - poles[origin], low), np.where(at_half < 0, high, half - poles[origin])
    x = (low + high) / 2
    for _ in range(SECULAR_STEPS):
        apart = far - x[:, None]
        terms = weights / apart
        slopes = terms / apart
        value = 1 + terms.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        found = (abs(value) <= NEGLIGIBLE * n * (1 + abs(terms).sum(1))) | (high - low <= NEGLIGIBLE * abs(x))
        if found.all():
            break
        below, beyond = np.where(left, slopes, 0).sum(1), np.where(left, 0, slopes).sum(1)
        near, next_ = np.diagonal(apart), np.r_[np.diagonal(apart, 1), above[-1] - poles[origin[-1]] - x[-1]]
        c = value - near * below - next_ * beyond
        a = (near + next_) * value - near * next_ * (below + beyond)
        b = near * next_ * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        moved = x + step
        inside = (moved > low) & (moved < high)
        x = np.where(found, x, np.where(inside, moved, (low + high) / 2))
    return origin, x


def update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray, weight: float = 1.0) -> tuple:
    """Eigenvalues (rising) and eigenvectors (columns) after adding weight * change * change' to the matrix."""
    part = vectors.T @ change
    scale = max(values[-1], weight * (part @ part))
    if scale <= 0:
        return values, vectors
    vectors, part = vectors.copy(), part * np.sqrt(weight)
    # Turn directions of equal eigenvalues so that only the last of them is touched.
    starts = np.flatnonzero(np.r_[True, np.diff(values) > NEGLIGIBLE * scale])
    for start, end in zip(starts, np.r_[starts[1:], len(values)]):
        size = np.linalg.norm(part[start:end])
        if end - start > 1 and size > 0:
            mirror = part[start:end].copy()
            mirror[-1] += size if mirror[-1] >= 0 else -size
            mirror /= np.linalg.norm(mirror)
            vectors[:, start:end] -= 2 * np.outer(vectors[:, start:end] @ mirror, mirror)
            part[end - 1] -= 2 * (part[start:end] @ mirror) * mirror[-1]
            part[start:end - 1] = 0
    touched = np.flatnonzero(abs(part) > NEGLIGIBLE * np.sqrt(scale))
    if len(touched):
        poles, weights = values[touched], part[touched] ** 2
        origin, x = secular_roots(poles, weights)
        # Distance of each new eigenvalue (row) from each old one (column).
        apart = (poles[origin][:, None] - poles) + x[:, None]
        # The change for which these roots are exact, so that the new eigenvectors are orthogonal.
        old = poles[:, None] - poles
        np.fill_diagonal(old, 1)
        exact = np.sqrt(abs(np.prod(apart / old, axis=0))) * np.sign(part[touched])
        mixed = exact / apart
        mixed /= np.linalg.norm(mixed, axis=1, keepdims=True)
        vectors[:, touched] = vectors[:, touched] @ mixed.T
        values = values.copy()
        values[touched] = poles[origin] + x
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter (sum of squares around the mean) of some vectors, the scatter by its eigenpairs."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        away = vector - self.mean
        self.values, self.vectors = update(self.values, self.vectors, away, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + away / self.n

    def combine(self, other: Spectrum) -> None:
        for value, direction in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = update(self.values, self.vectors, direction, value)
        if total := self.n + other.n:
            away = other.mean - self.mean
            self.values, self.vectors = update(self.values, self.vectors, away, self.n * other.n / total)
            self.mean = self.mean + away * (other.n / total)
            self.n = total

    def to_arrow(self, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "part": part, "n": self.n, "mean": self.mean.tolist(), "values": self.values.tolist(),
            "vectors": self.vectors.ravel().tolist()}], SPECTRUM)


SPECTRUM = pa.schema({"part": pa.int64(), "n": pa.int64(), "mean": pa.list_(pa.float64()),
                      "values": pa.list_(pa.float64()), "vectors": pa.list_(pa.float64())})
SPECTRUM_SQL = "part long, n long, mean array<double>, values array<double>, vectors array<double>"


def rows_of(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def incremental_basis(vectors: DataFrame, size: int, n: int) -> np.ndarray:
    """Orthonormal basis near the eigenvectors of the covariance; `x` holds `n` vectors of `size` longs."""
    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for vector in rows_of(batch.column("x"), size).astype(float):
                spectrum.add(vector)
        if spectrum.n:
            yield spectrum.to_arrow(TaskContext.get().partitionId())

    def combine(table: pa.Table) -> pa.Table:
        total = Spectrum.empty(size)
        for row in table.sort_by("part").to_pylist():
            total.combine(Spectrum(row["n"], *map(np.array, (row["mean"], row["values"])),
                                   np.array(row["vectors"]).reshape(size, size)))
        return pa.Table.from_batches([total.to_arrow(table["part"][0].as_py() // SPECTRA_PER_TASK)])

    parts = -(-n // VECTORS_PER_TASK)
    spectra = materialize(vectors.select("x").repartition(parts).mapInArrow(decompose, SPECTRUM_SQL))
    while parts > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / SPECTRA_PER_TASK)).applyInArrow(combine, SPECTRUM_SQL)
        parts = -(-parts // SPECTRA_PER_TASK)
    found = np.array(spectra.first()["vectors"]).reshape(size, size)
    return np.linalg.qr(found[:, ::-1])[0]


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums as exact whole numbers, however large."""
    wide = n * int(abs(x).max(initial=1)) + int(max(map(abs, sums.tolist()), default=0)) >= 1 << 62
    return x.astype(object) * n - sums.astype(object) if wide else x * n - sums


def projected_products(vectors: DataFrame, size: int, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors after projecting them on the columns of `basis`."""
    wide = basis.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wide, wide))
        for batch in batches:
            projected = (centred(rows_of(batch.column("x"), size), n, sums) / n).astype(float) @ basis
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(wide * wide)), pa.array(total.ravel())], ["at", "value"])

    # One number for each pair of components reaches the driver, however many vectors there are.
    rows = vectors.select("x").mapInArrow(products, "at long, value double").groupBy("at").agg(
        F.sum("value").alias("value")).collect()
    total = np.zeros(wide * wide)
    for at, value in rows:
        total[at] = value
    return total.reshape(wide, wide) / n


def scaled(vector: Column) -> Column:
    """Components as whole numbers: floor(64 c) + 1,000,000."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)


def whiten(embeddings: DataFrame, components: int = 16, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Every vector's place along the main directions of the table, each with variance 1.

    Returns for each row and component (1 has the largest variance): vec_id,
    component, n (distinct vectors, on which the fit rests), deviation (sum of
    squares of n * x - sum of all x, exact), whitened, explained (the component's
    share of the variance) and identity_error (how far the covariance of the
    whitened fit vectors is from the identity).

    Vectors that are NULL, hold NULL or a non-finite number, or are shorter than
    the longest one are left out. Repeated rows count once in the fit and each
    have their result. A component without variance (as in a table of equal
    vectors) has whitened NULL and explained 0, and identity_error looks at the
    others. A table without usable vectors gives an empty result.
    """
    finite = F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(finite).select(F.col(id_column).alias("vec_id"), scaled(F.col(vector_column)).alias("x"))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    size = rows.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return rows.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == size)
    fit = materialize(rows.select("x").distinct())
    totals = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sum")).orderBy("at").collect()
    n, sums = totals[0]["n"], np.array([row["sum"] for row in totals], np.int64)

    basis = incremental_basis(fit, size, n)
    values, turn = np.linalg.eigh(projected_products(fit, size, n, sums, basis))
    values, turn = np.maximum(values[::-1], 0), turn[:, ::-1]
    count = min(components, size)
    varied = int((values[:count] > size * np.finfo(float).eps * max(values[0], 1e-300)).sum())
    whitening = (basis @ turn)[:, :varied] / np.sqrt(values[:varied])
    error = float(abs(projected_products(fit, size, n, sums, whitening) - np.eye(varied)).max()) if varied else None
    explained = [float(v / values.sum()) if i < varied else 0.0 for i, v in enumerate(values[:count])]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = centred(rows_of(batch.column("x"), size), n, sums)
            # Squares are added as Python's whole numbers where a long might overflow on the way.
            small = float(abs(away).max(initial=0)) ** 2 * size < 2 ** 62
            deviation = (away ** 2).sum(1) if small else (away.astype(object) ** 2).sum(1)
            whitened = np.full((len(away), count), np.nan)
            whitened[:, :varied] = (away / n).astype(float) @ whitening
            row = pa.array(np.repeat(np.arange(len(away)), count))
            same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(row))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(away))),
                 same(n, pa.int64()), pa.array(deviation.tolist(), pa.int64()).take(row),
                 pa.array(whitened.ravel(), from_pandas=True), pa.array(np.tile(explained, len(away)), pa.float64()),
                 same(error, pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole embeddings table on its 16 main components."""
    return whiten(read_table(spark, folder, "embeddings"))
