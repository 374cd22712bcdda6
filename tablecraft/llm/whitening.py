"""Whitening of embeddings: uncorrelated components of unit variance.

The leading eigenvectors of the covariance are found by subspace iteration with a Chebyshev
filter. A pass over the vectors multiplies a block of directions by the covariance; a few
passes in a row evaluate a polynomial of it that is small on the unwanted part of the
spectrum and large above. Then the block is made orthonormal (QR), and the small problem
inside it gives the next eigenpairs (Rayleigh-Ritz). This ends when every wanted pair is
certified: the covariance moves its vector off its own line by no more than rounding does.

The work of a pass grows with the vectors times the width of the block, and no covariance
matrix is ever built. Only matrices of dimension times block reach the driver.

Entries are held in fixed point, as 64ths above ``OFFSET``, so that counts, sums and
deviations are exact whatever the order of rows. Every entry is centred before it is multiplied.

Vectors that are missing or hold missing or non-finite entries, or entries too large for the
fixed point, are left out. Repeated rows count each time. Vectors of different lengths lie in
different spaces; each length is whitened on its own. Components without variance can't be
scaled and are left out, so equal vectors, a single one or empty ones give no rows. Columns
other than vec_id and embedding are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.tables import read, saved

COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
LARGEST = 2.0**40  # largest entry held in fixed point, in 64ths
DEGREE = 8  # passes between two Rayleigh-Ritz steps, at most
SPREAD = 1e10  # most that the filter may amplify one wanted direction above another
CERTIFIED = 1e-13  # residual of an eigenpair, relative to the largest eigenvalue
PARTS = 16  # partial results that reach the driver in a pass

WHITENED = (
    "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
)


@dataclass(frozen=True)
class Centre:
    """The exact mean of whole-number vectors: sums / n, kept as a whole part and a rest."""

    n: int
    sums: tuple[int, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean; the large parts cancel as whole numbers, before any rounding."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        return (x - np.array(whole)) - np.array(rest) / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """For each row the sum of (n * x - sums) squared, None where it exceeds 64 bits."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        near = x - np.array(whole)
        if float(np.abs(near).max(initial=0) + 1) * self.n < math.sqrt(2.0**62 / x.shape[1]):
            return ((self.n * near - np.array(rest)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * near.astype(object) - np.array(rest, object)) ** 2).sum(axis=1)
        return [int(v) if v < 1 << 63 else None for v in exact]


@dataclass(frozen=True)
class Whitening:
    """Eigenvectors (columns) and eigenvalues of a covariance, and its trace."""

    centre: Centre
    vectors: np.ndarray
    values: np.ndarray
    trace: float

    @property
    def scaled(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _fixed_point(batches):
    for batch in batches:
        ids, kept = batch.column("vec_id").to_pylist(), ([], [])
        for vec_id, values in zip(ids, batch.column("embedding").to_pylist()):
            if values and None not in values:
                x = np.floor(np.array(values, float) * SCALE)
                if (np.abs(x) < LARGEST).all():  # false for what is not a number
                    kept[0].append(vec_id)
                    kept[1].append(x.astype(np.int64) + OFFSET)
        yield pa.RecordBatch.from_arrays([pa.array(kept[0], pa.int64()), pa.array(kept[1], pa.list_(pa.int64()))], ["vec_id", "x"])


def _sums(batches):
    """Count and sum per dimension of the rows of one task."""
    n, total = 0, 0
    for batch in batches:
        if len(batch):
            x = _matrix(batch.column("x"))
            n, total = n + len(x), total + x.sum(axis=0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(np.full(len(total), n)), pa.array(total)], ["dim", "n", "total"])


def centre_of(vectors: DataFrame) -> Centre:
    """The exact mean of all ``vectors`` (column x)."""
    parts = vectors.select("x").mapInArrow(_sums, "dim BIGINT, n BIGINT, total BIGINT")
    found = parts.groupBy("dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()  # a row per dimension
    return Centre(found[0]["n"], tuple(r["total"] for r in sorted(found)))


def _multiply(centre: Centre, block: np.ndarray):
    def products(batches):
        """Centred XᵀXQ of one task's rows, and the squares of each dimension as a last column."""
        total = None
        for batch in batches:
            if len(batch):
                x = centre.centred(_matrix(batch.column("x")))
                part = np.column_stack([x.T @ (x @ block), (x**2).sum(axis=0)])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    return products


def _add(batches):
    total = None
    for batch in batches:
        for raw in batch.column("part").to_pylist():
            part = np.frombuffer(raw)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])


def times_covariance(vectors: DataFrame, centre: Centre, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance of ``vectors`` times ``block``, and its trace: one pass over the rows."""
    parts = vectors.select("x").mapInArrow(_multiply(centre, block), "part BINARY").repartition(PARTS).mapInArrow(_add, "part BINARY")
    total = sum(np.frombuffer(r["part"]) for r in parts.collect()).reshape(len(block), -1) / centre.n
    return total[:, :-1], float(total[:, -1].sum())


def _growth(place: float) -> float:
    """Factor by which one more degree of the Chebyshev polynomial grows at ``place``, outside -1 to 1."""
    return place + math.sqrt(place * place - 1) if place > 1 else 1.0


def leading_eigenpairs(times, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their vectors of the matrix that ``times`` multiplies by.

    The block holds more directions than wanted; its smallest eigenvalue bounds the part of
    the spectrum that the filter damps. Where the filter stops gaining, because many eigenvalues are
    nearly equal, the block grows, up to the whole space, in which one step is exact.
    """
    rng = np.random.default_rng(7)
    size = min(dimensions, wanted + max(8, wanted // 2))
    block = np.linalg.qr(rng.standard_normal((dimensions, size)))[0]
    low, before = math.inf, math.inf
    while True:
        image = times(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        off = np.linalg.norm(image - block * values, axis=0)
        worst = off[:wanted].max()
        if worst <= CERTIFIED * values[0] or len(values) == dimensions:
            return values[:wanted], block[:, :wanted]
        if worst > before / 2:
            more = rng.standard_normal((dimensions, min(dimensions, 2 * len(values)) - len(values)))
            block, low, before = np.linalg.qr(np.column_stack([block, more]))[0], math.inf, math.inf
            continue
        before = worst
        cut = values[-1]
        low = max(0.0, min(low, cut - off[-1]))
        middle, half = (cut + low) / 2, max((cut - low) / 2, CERTIFIED * values[0])
        top, least = (_growth((values[i] - middle) / half) for i in (0, wanted - 1))
        degree = DEGREE if top <= least * 1.001 else int(np.clip(math.log(SPREAD) / math.log(top / least), 2, DEGREE))
        last, block = block, (image - middle * block) / half
        for _ in range(degree - 1):
            last, block = block, 2 / half * (times(block) - middle * block) - last
        block = np.linalg.qr(block)[0]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Whitening of all ``vectors`` (column x, equal lengths) to at most ``components`` components."""
    centre = centre_of(vectors)
    dimensions, trace = len(centre.sums), 0.0

    def times(block: np.ndarray) -> np.ndarray:
        nonlocal trace
        product, trace = times_covariance(vectors, centre, block)
        return product

    values, directions = leading_eigenpairs(times, dimensions, min(components, dimensions))
    real = values > 1e-12 * max(values[0], 0)
    return Whitening(centre, directions[:, real], values[real], trace)


def _project(found: Whitening, error: float):
    def rows(batches):
        k = len(found.values)
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                ids, deviations = batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))), found.centre.deviations(x)
                columns = [
                    ids,
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * k, found.centre.n)),
                    pa.array(deviations, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array((found.centre.centred(x) @ found.scaled).ravel()),
                    pa.array(np.tile(found.values / found.trace, len(x))),
                    pa.array(np.full(len(x) * k, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, with the vector's whitened value.

    ``deviation`` is the exact squared distance from the mean, times n squared, in fixed
    point (NULL where it exceeds 64 bits); ``explained`` the component's share of the
    variance; ``identity_error`` how far the covariance of the whitened values, measured by
    a last pass, is from the identity.
    """
    vectors = saved(embeddings.select("vec_id", "embedding").mapInArrow(_fixed_point, "vec_id BIGINT, x ARRAY<BIGINT>"), "vectors")
    parts = [vectors.sparkSession.createDataFrame([], WHITENED)]
    for row in vectors.select(F.size("x").alias("size")).distinct().orderBy("size").collect():  # lengths in use
        space = vectors.where(F.size("x") == row["size"])
        found = fit(space, components)
        if len(found.values):
            covariance = found.scaled.T @ times_covariance(space, found.centre, found.scaled)[0]
            error = float(np.abs(covariance - np.eye(len(covariance))).max())
            parts.append(space.mapInArrow(_project(found, error), WHITENED))
    return reduce(DataFrame.union, parts)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of all embeddings of ``folder``."""
    return whiten(read(spark, folder, "embeddings"))
