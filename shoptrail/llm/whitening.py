"""Whitened principal components of embeddings, by slicing the spectrum of their covariance.

Spark sums the integer vectors and their products; what comes to the driver is
one square matrix, however many vectors there are.  The driver finds the leading
eigenvalues there.  Factoring the covariance less a shift as LDL' counts the
eigenvalues below that shift, so bisection isolates each one, Rayleigh quotient
iteration sharpens it, and two more counts certify its place in the order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.common import saved

#: Scaled components are held to this size, so that sums and differences of two fit 64 bits.
LARGEST = float(1 << 61)
ROWS = 1 << 14


@dataclass(frozen=True)
class Whitening:
    """What the vectors of one length share: their number and sums, and the components in falling order."""

    n: int
    sums: list[int]
    centre: np.ndarray  # whole numbers nearest the means
    values: np.ndarray
    components: np.ndarray  # one unit vector a row
    explained: np.ndarray


def below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``.

    They are as many as the negative pivots in the LDL' factors of the matrix
    less the shift.  A pivot is the largest diagonal entry, or a block of two
    rows around the largest entry if the diagonal is small beside it; such a
    block has one negative eigenvalue.
    """
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i, (r, s) = int(np.diagonal(size).argmax()), divmod(int(size.argmax()), len(rest))
        if not size[r, s]:
            break
        single = size[i, i] >= 0.64 * size[r, s]
        count += bool(rest[i, i] < 0) if single else 1
        pivot = [i] if single else [r, s]
        others = np.delete(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside.T)
    return count


def refine(matrix: np.ndarray, low: float, high: float, found: np.ndarray, exact: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, orthogonal to the vectors ``found``."""
    vector, shift = np.random.default_rng(len(found)).standard_normal(len(matrix)), (low + high) / 2
    for _ in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + exact) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= exact:
            break
        if low <= value <= high:
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that rounding can't tell from zero are left out.  Equal ones
    get orthogonal vectors.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    exact = 8 * np.finfo(float).eps * top
    near, counts = 1e-12 * top, {}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = size - below(matrix, shift)
        return counts[shift]

    values, vectors = [], np.zeros((0, size))
    for number in range(1, min(k, above(size * exact) if top else 0) + 1):
        low = max(s for s, n in counts.items() if n >= number)
        high = min([s for s, n in counts.items() if n < number and s > low], default=top + near)
        while above(low) - above(high) > 1 and high - low > near:
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        while True:
            value, vector = refine(matrix, low, high, vectors, exact)
            if above(value + near) < number <= above(value - near) or high - low <= near:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def scaled(column: pa.Array, length: int, scale: float, offset: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(-1, length) + offset


def summed(vectors: DataFrame, measure: Callable[[int, pa.Array], np.ndarray], dtype: type) -> dict[int, np.ndarray]:
    """For the vectors of each length, the sum of a matrix that ``measure`` makes of some of them.

    Every task adds up its own; the matrices are then added row by row, so that
    no task holds more than one row of all of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                b = whole.slice(start, ROWS)
                lengths = b.column("length").to_numpy()
                for length in np.unique(lengths).tolist():
                    one = measure(length, b.column("embedding").filter(pa.array(lengths == length)))
                    totals[length] = totals[length] + one if length in totals else one
        for length, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "length": pa.array([length] * len(total), pa.int32()), "row": pa.array(range(len(total)), pa.int32()),
                "total": pa.array([r.tobytes() for r in total], pa.binary()),
            })

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(v.as_buffer(), dtype) for b in batches for v in b.column("total"))
        yield pa.RecordBatch.from_pydict({"length": [key[0]], "row": [key[1]], "total": pa.array([total.tobytes()], pa.binary())})

    schema = "length int, row int, total binary"
    rows = vectors.select("length", "embedding").mapInArrow(run, schema).groupBy("length", "row").applyInArrow(add, schema).orderBy("length", "row").collect()
    out: dict[int, list] = {}
    for r in rows:
        out.setdefault(r.length, []).append(np.frombuffer(r.total, dtype))
    return {length: np.array(m) for length, m in out.items()}


def fit(vectors: DataFrame, k: int, scale: float, offset: int) -> dict[int, Whitening]:
    """The whitening of the vectors of each length.

    Products are taken after the nearest whole number to each mean is
    subtracted.  They are whole numbers too, so their sums are exact in any
    order; the rest of the means, at most a half, is taken off afterwards.
    """

    def sums(length: int, column: pa.Array) -> np.ndarray:
        x = scaled(column, length, scale, offset)
        return np.stack([np.full(length, len(x)), (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])

    first = {}
    for length, (count, high, low) in summed(vectors, sums, np.int64).items():
        n, total = int(count[0]), [(int(h) << 32) + int(l) for h, l in zip(high, low)]
        first[length] = n, total, np.array([(2 * s + n) // (2 * n) for s in total], np.int64)

    def products(length: int, column: pa.Array) -> np.ndarray:
        y = (scaled(column, length, scale, offset) - first[length][2]).astype(np.float64)
        return y.T @ y

    out = {}
    for length, gram in summed(vectors, products, np.float64).items():
        n, total, centre = first[length]
        rest = np.array([(s - n * int(c)) / n for s, c in zip(total, centre)])
        covariance = gram / n - np.outer(rest, rest)
        values, components = leading_eigenpairs(covariance, k)
        out[length] = Whitening(n, total, centre, values, components, values / covariance.trace())
    return out


def whiten(vectors: DataFrame, k: int = 8, scale: float = 1024, offset: int = 100000) -> DataFrame:
    """The first ``k`` principal components of every vector, each scaled to a variance of one.

    ``vectors`` has vec_id and embedding; a component c counts as the whole
    number floor(scale * c) + offset.  Vectors that are null, or hold a null or
    non-finite component, are left out.  Vectors of different lengths are
    whitened apart, and repeated rows each count.  Returns vec_id, n (vectors
    fitted), deviation (the exact sum of squares of n * x less the sums, a
    decimal, null beyond 38 digits), whitened and explained (arrays with an
    entry for each component) and identity_error, how far the covariance of
    the whitened values is from the identity.  There are fewer components than
    ``k`` if the vectors vary in fewer directions, and none if all are equal.
    """
    whole = vectors.where("embedding is not null and size(embedding) > 0 and not exists(embedding, c -> c is null or isnan(c) or abs(c) = double('infinity'))")
    whole = whole.select("vec_id", "embedding", F.size("embedding").alias("length"))
    models = fit(whole, k, scale, offset)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                b = batch.slice(start, ROWS)
                for length in np.unique(b.column("length").to_numpy()).tolist():
                    rows = b.filter(pa.array(b.column("length").to_numpy() == length))
                    yield project(rows, models[length], length)

    def project(rows: pa.RecordBatch, m: Whitening, length: int) -> pa.RecordBatch:
        y = scaled(rows.column("embedding"), length, scale, offset) - m.centre
        rest = [s - m.n * int(c) for s, c in zip(m.sums, m.centre)]
        values = (y - np.array([r / m.n for r in rest])) @ (m.components / np.sqrt(m.values)[:, None]).T
        largest = max(float(np.abs(y).max()), float(max(map(abs, rest))))
        exact = y if length * largest * max(float(np.abs(y).max()), 1.0) < 2.0**62 else y.astype(object)
        other = np.array(rest, exact.dtype)
        squares, cross, last = (exact * exact).sum(axis=1).tolist(), (exact * other).sum(axis=1).tolist(), sum(r * r for r in rest)
        deviation = [m.n * m.n * s - 2 * m.n * c + last for s, c in zip(squares, cross)]
        width = len(m.values)
        lists = lambda flat: pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * width, pa.int32()), pa.array(flat))
        return pa.RecordBatch.from_arrays([
            rows.column("vec_id"), rows.column("length"), pa.array(np.full(len(y), m.n)),
            pa.array([Decimal(d) if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)),
            lists(values.ravel()), lists(np.tile(m.explained, len(y))),
        ], names=["vec_id", "length", "n", "deviation", "whitened", "explained"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    out = saved(whole.mapInArrow(run, f"vec_id {kind}, length int, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"), "whitened")
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    off = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - int(i == j)) for i, j in pairs]
    errors = out.groupBy("length").agg(F.array_max(F.array(*off)).alias("identity_error"))
    return out.join(F.broadcast(errors), "length").drop("length")
