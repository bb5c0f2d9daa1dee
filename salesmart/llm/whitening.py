"""Whiten embeddings along their strongest principal components.

The covariance matrix is never formed.  Its products with a few directions at a time are sums
over all vectors, which Spark adds up, and the Jacobi-Davidson method needs nothing else:

1. Rayleigh-Ritz: the best directions that a small search space holds.
2. Pairs whose residual is down to double precision are locked and get no more corrections.
3. For each other pair, a few steps of MINRES solve the correction equation, projected away
   from all directions found so far.  The corrections widen the search space.

Entries are taken as fixed-point numbers, so sums over them are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored

#: Bytes of entries in one stored block of vectors.
BLOCK_BYTES = 4 << 20
#: Residual, relative to the greatest eigenvalue, that counts as double precision.
PRECISION = 1e-14
#: Greatest fixed-point entry; sums over a billion of them still fit 64 bits.
LARGEST = 1 << 33

Product = Callable[[np.ndarray], np.ndarray]


def vector_blocks(vectors: DataFrame, *, scale: int, offset: int) -> DataFrame:
    """Pack ``vectors`` (vec_id, embedding) into blocks of fixed-point entries, stored for many passes.

    An entry c becomes floor(scale * c) + offset.  Vectors that are NULL or empty, or that hold
    NULL or non-finite entries, are left out.  All others must have one length.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = batch["embedding"], batch["vec_id"]
            sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            vectors, ids = vectors.filter(pa.array(sizes > 0)), ids.filter(pa.array(sizes > 0))
            sizes = sizes[sizes > 0]
            if not len(sizes):
                continue
            if (sizes != sizes[0]).any():
                raise ValueError(f"vectors of {sizes.min()} and of {sizes.max()} entries can't be whitened together")
            entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, sizes[0])
            whole = np.isfinite(entries).all(axis=1)
            fixed = np.floor(entries[whole] * scale)
            if np.abs(fixed).max(initial=0) > LARGEST:
                raise ValueError("an entry is too large for exact sums; lower the scale")
            fixed, ids = fixed.astype("<i8") + offset, ids.filter(pa.array(whole)).to_pylist()
            rows = max(1, BLOCK_BYTES // (8 * int(sizes[0])))
            cuts = range(0, len(fixed), rows)
            columns = {
                "width": pa.array([int(sizes[0])] * len(cuts), pa.int32()),
                "ids": pa.array([ids[a : a + rows] for a in cuts], pa.list_(pa.int64())),
                "entries": pa.array([fixed[a : a + rows].tobytes() for a in cuts], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    chosen = vectors.select(F.col("vec_id").cast("long"), "embedding")
    blocks = stored(chosen.mapInArrow(pack, "width int, ids array<long>, entries binary"), "vector-blocks")
    widths = blocks.agg(F.min("width"), F.max("width")).first()
    if widths[0] != widths[1]:
        raise ValueError(f"vectors of {widths[0]} and of {widths[1]} entries can't be whitened together")
    return blocks


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.ListScalar, np.ndarray]]:
    for batch in batches:
        for ids, width, entries in zip(batch["ids"], batch["width"], batch["entries"], strict=True):
            yield ids, np.frombuffer(entries.as_buffer(), "<i8").reshape(-1, width.as_py())


def total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part(entries)`` over all blocks: one short row per task, added up in a last one."""

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for one in parts:
            found = one if found is None else found + one
        if found is not None:
            yield pa.RecordBatch.from_pydict({"part": [found.tobytes()], "kind": [found.dtype.str], "shape": [found.shape]})

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for row in batch.to_pylist():
                yield np.frombuffer(row["part"], row["kind"]).reshape(row["shape"])

    kinds = "part binary, kind string, shape array<long>"
    parts = blocks.mapInArrow(lambda batches: add(part(x) for _, x in _matrices(batches)), kinds)
    return next(held(parts.repartition(1).mapInArrow(lambda b: add(held(b)), kinds).toArrow().to_batches()), None)


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of product(x) = right, a column each, by ``steps`` steps of MINRES."""
    size = np.linalg.norm(right, axis=0)
    left_over = size.copy()
    now, before = right / np.where(size > 0, size, 1), np.zeros_like(right)
    way, way_before, x = np.zeros((3, *right.shape))
    cos, cos_before = np.ones((2, right.shape[1]))
    sin, sin_before = np.zeros((2, right.shape[1]))
    for _ in range(steps):
        following = product(now)
        along = (now * following).sum(axis=0)
        following = following - along * now - size * before
        next_size = np.linalg.norm(following, axis=0)
        turned = cos * along - cos_before * sin * size
        length = np.hypot(turned, next_size)
        length = np.where(length > 0, length, 1)
        step = (now - sin_before * size * way_before - (sin * along + cos_before * cos * size) * way) / length
        cos_before, sin_before, cos, sin = cos, sin, turned / length, next_size / length
        x = x + cos * left_over * step
        left_over = -sin * left_over
        way_before, way = way, step
        before, now, size = now, following / np.where(next_size > 0, next_size, 1), next_size
    return x


def _widen(space: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``more`` that ``space`` lacks."""
    for _ in range(2):
        more = more - space @ (space.T @ more)
        more = more / np.maximum(np.linalg.norm(more, axis=0), np.finfo(float).tiny)
    more, sizes, _ = np.linalg.svd(more, full_matrices=False)
    more = more[:, sizes > 1e-8][:, : len(space) - space.shape[1]]
    return np.linalg.qr(more - space @ (space.T @ more))[0]


def principal_components(
    product: Product, size: int, wanted: int, *, inner_steps: int = 2, most_directions: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by several columns at once.  The search space is cut back
    to its best directions once it would pass ``most_directions`` (twelve times those wanted).
    """
    wanted = min(wanted, size)
    most = most_directions or 12 * wanted
    space = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, 2 * wanted))))[0]
    image = product(space)
    while True:
        inside = space.T @ image
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, value = space @ turn[:, :wanted], values[:wanted]
        residual = image @ turn[:, :wanted] - found * value
        open_pairs = np.linalg.norm(residual, axis=0) > PRECISION * abs(value[0])
        if not open_pairs.any() or space.shape[1] == size:
            return value, found
        if space.shape[1] + wanted > most:
            space, image = space @ turn[:, : most // 3], image @ turn[:, : most // 3]

        def away(x: np.ndarray) -> np.ndarray:
            return x - found @ (found.T @ x)

        def projected(x: np.ndarray) -> np.ndarray:
            return away(product(away(x)) - away(x) * value[open_pairs])

        new = _widen(space, _minres(projected, away(-residual[:, open_pairs]), inner_steps))
        if not new.shape[1]:
            return value, found
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])


@dataclass
class Whitening:
    """``n`` vectors with entry sums ``sums``; components are the columns of ``directions``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, entries: np.ndarray) -> np.ndarray:
        """Entries less their mean; the mean's whole part is taken off exactly."""
        whole = self.sums // self.n
        return (entries - whole) - (self.sums - whole * self.n) / self.n

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        """Places along the components in units of their standard deviation; NaN where there is none."""
        flat = self.variances <= 1e-12 * self.total_variance
        return self.centred(entries) @ self.directions / np.sqrt(np.where(flat, np.nan, self.variances))

    def deviations(self, entries: np.ndarray) -> list[int]:
        """The exact sum of (n * entry - entry sum) ** 2 for each vector."""
        away = self.n * entries - self.sums
        if (away.astype(float) ** 2).sum(axis=1).max(initial=0) < 2**62:
            return (away**2).sum(axis=1).tolist()
        return (away.astype(object) ** 2).sum(axis=1).tolist()


def fit_whitening(blocks: DataFrame, components: int = 8) -> Whitening | None:
    """Principal components of all vectors in ``blocks``, or None without vectors."""
    found = total(blocks, lambda x: np.append(x.sum(axis=0), len(x)))
    if found is None:
        return None
    n, sums = int(found[-1]), found[:-1]
    empty = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    variance = float(total(blocks, lambda x: np.array((empty.centred(x) ** 2).sum()))) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(entries: np.ndarray) -> np.ndarray:
            away = empty.centred(entries)
            return away.T @ (away @ directions)

        return total(blocks, part) / n

    values, directions = principal_components(product, len(sums), components)
    strongest = np.abs(directions).argmax(axis=0)
    directions = directions * np.sign(directions[strongest, np.arange(len(values))])
    return Whitening(n, sums, directions, np.maximum(values, 0), variance)


def identity_error(blocks: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""

    def part(entries: np.ndarray) -> np.ndarray:
        ahead = np.column_stack([np.ones(len(entries)), model.whitened(entries)])
        return ahead.T @ ahead

    moments = total(blocks, part) / model.n
    found = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(moments) - 1)
    return float(np.nanmax(np.abs(found), initial=0))


def whiten(vectors: DataFrame, *, components: int = 8, scale: int = 1024, offset: int = 0) -> DataFrame:
    """A row for each vector and component, numbered from 1 by falling variance.

    ``deviation`` is n**2 times the vector's squared distance from the mean, exact for any n;
    ``whitened`` its place along the component in standard deviations, NULL where all vectors
    lie in one place; ``explained`` the component's share of all variance; ``identity_error``
    checks the whole result.  Rows that repeat a vec_id are all kept, and count as often.
    :func:`vector_blocks` says which vectors are left out.
    """
    blocks = vector_blocks(vectors, scale=scale, offset=offset)
    model = fit_whitening(blocks, components)
    kinds = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"
    kinds += ", identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], kinds)
    error = identity_error(blocks, model)
    shares = model.variances / (model.total_variance or 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(shares)
        for ids, entries in _matrices(batches):
            rows = np.repeat(np.arange(len(entries)), count)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": ids.values.take(pa.array(rows)),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(entries))),
                    "n": pa.array(np.full(len(rows), model.n)),
                    "deviation": pa.array(model.deviations(entries), pa.decimal128(38, 0)).take(pa.array(rows)),
                    "whitened": pa.array(model.whitened(entries).ravel(), from_pandas=True),
                    "explained": pa.array(np.tile(shares, len(entries))),
                    "identity_error": pa.array(np.full(len(rows), error)),
                }
            )

    return blocks.mapInArrow(place, kinds)
