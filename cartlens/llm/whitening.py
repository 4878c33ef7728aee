"""Whitening of embeddings: projections on the principal directions, each scaled to variance 1.

The directions come from an incremental eigendecomposition. Every task adds its vectors one
by one to a :class:`~cartlens.llm.spectrum.Spectrum`; the spectra of the tasks are merged in
groups until one is left. Rounding errors of many thousand updates are then removed in one
more pass (Rayleigh-Ritz): all centred vectors are projected on the directions found, and the
covariance of these projections, nearly diagonal, is decomposed once more.

Each pass reads the vectors in batches. What leaves a task has the size of a covariance
matrix, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.spectrum import Spectrum
from cartlens.llm.storage import stored

#: Spectra merged by one task.
FAN_IN = 16
_SPECTRUM = "part long, n long, sums array<long>, spread array<double>, basis array<double>"


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the vectors learned from, their variances (falling) and directions (in columns)."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The share of each direction in the whole variance; 0 where there is none."""
        total = self.variances.sum()
        return self.variances / total if total > 0 else np.zeros_like(self.variances)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less the mean."""
        return vectors - self.sums / max(self.count, 1)

    def project(self, vectors: np.ndarray, components: int) -> np.ndarray:
        """Whitened values of the first ``components`` directions; 0 in a direction without variance."""
        kept = self.variances[:components]
        flat = kept <= 1e-12 * self.variances[:1].sum()
        scale = np.where(flat, 0.0, 1 / np.sqrt(np.where(flat, 1.0, kept)))
        return self.centred(vectors) @ self.directions[:, :components] * scale


def whole_vectors(embedding: Column | str, unit: int = 256) -> Column:
    """The entries as whole numbers of ``1 / unit``, rounded down; null unless all are finite numbers."""
    entries = F.col(embedding) if isinstance(embedding, str) else embedding
    odd = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(entries.isNotNull() & ~odd, F.transform(entries, lambda c: F.floor(c.cast("double") * unit)))


def same_length(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with all vectors of ``column`` as long as the longest, filled up with zeros."""
    longest = rows.agg(F.max(F.size(column))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size(column))
    return rows.withColumn(column, F.concat(column, missing))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (_matrix(batch.column(0)) for batch in batches if batch.num_rows)


def _spectra(vectors: DataFrame) -> DataFrame:
    """The spectrum of each task's vectors."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for matrix in _matrices(batches):
            found = found or Spectrum(matrix.shape[1])
            for vector in matrix:
                found.add(vector)
        if found:
            values = [[found.count], [found.sums], [found.values], [found.basis.ravel()]]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["n", "sums", "spread", "basis"])

    found = vectors.mapInArrow(update, _SPECTRUM.removeprefix("part long, "))
    return stored(found.withColumn("part", F.monotonically_increasing_id()).select("part", "n", "sums", "spread", "basis"), "spectra")


def _merged(spectra: DataFrame) -> Spectrum | None:
    """All spectra as one, merged in groups of ``FAN_IN``."""

    def read(row: pd.Series) -> Spectrum:
        spectrum = Spectrum(len(row["sums"]))
        spectrum.count, spectrum.sums = int(row["n"]), np.array(row["sums"])
        spectrum.values, spectrum.basis = np.array(row["spread"]), np.array(row["basis"]).reshape(len(row["sums"]), -1)
        return spectrum

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (read(row) for _, row in rows.sort_values("part").iterrows())
        for other in others:
            first.merge(other)
        found = {"part": key[0], "n": first.count, "sums": first.sums, "spread": first.values, "basis": first.basis.ravel()}
        return pd.DataFrame([found])

    left = spectra.count()
    while left > 1:
        groups = -(-left // FAN_IN)
        group = F.pmod(F.xxhash64("part"), F.lit(groups)) if groups > 1 else F.lit(0).cast("long")
        spectra = stored(spectra.groupBy(group.alias("group")).applyInPandas(merge, _SPECTRUM), "spectra")
        left = spectra.count()
    rows = spectra.toPandas()
    return read(rows.iloc[0]) if len(rows) else None


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all vectors of what ``measure`` gives for a batch, a square matrix of ``size``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for matrix in _matrices(batches):
            total += measure(matrix)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    parts = vectors.mapInArrow(add, "part array<double>").select(F.posexplode("part").alias("place", "value"))
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size * size)
    total[rows["place"]] = rows["value"]
    return total.reshape(size, size)


def learn_whitening(vectors: DataFrame) -> Whitening:
    """Directions and variances of ``vectors``, a table with one column of long arrays of one length.

    The table is read twice, so store it first if it is costly. Sums of entries must fit in
    64 bits. Variances have the number of vectors as divisor. Without any vector there are no
    directions.
    """
    spectrum = _merged(_spectra(vectors))
    if spectrum is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)))
    count, sums = spectrum.count, spectrum.sums
    basis = np.linalg.qr(spectrum.basis[:, ::-1])[0]

    def projected(matrix: np.ndarray) -> np.ndarray:
        parts = (matrix - sums / count) @ basis
        return parts.T @ parts

    variances, turn = np.linalg.eigh(_summed(vectors, projected, len(sums)) / count)
    return Whitening(count, sums, np.maximum(variances[::-1], 0.0), basis @ turn[:, ::-1])


def identity_error(vectors: DataFrame, model: Whitening, components: int) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity: the largest difference of an entry.

    A direction without variance counts with an error of 1.
    """
    size = min(components, len(model.sums))
    if not size:
        return 0.0

    def projected(matrix: np.ndarray) -> np.ndarray:
        parts = model.project(matrix, size)
        return parts.T @ parts

    covariance = _summed(vectors, projected, size) / model.count
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: Column | str, model: Whitening, components: int) -> Column:
    """``whitened`` values (array) and ``deviation`` of each vector.

    ``deviation`` is the exact sum of the squares of ``count * vector - sums``, the squared
    distance from the mean times ``count`` squared; null where it does not fit in 64 bits.
    """

    @F.pandas_udf("whitened array<double>, deviation long")
    def project(column: pd.Series) -> pd.DataFrame:
        matrix = np.stack(column.to_list())
        size = max(int(np.abs(matrix).max(initial=0)), 1) * model.count + int(np.abs(model.sums).max(initial=0))
        fits = size * size * max(matrix.shape[1], 1) < 1 << 63
        apart = (matrix if fits else matrix.astype(object)) * model.count - model.sums
        squares = (apart * apart).sum(axis=1)
        deviation = squares if fits else [int(s) if s < 1 << 63 else None for s in squares]
        whitened = list(model.project(matrix, components))
        return pd.DataFrame({"whitened": whitened, "deviation": pd.array(deviation, "Int64")})

    return project(vectors)
