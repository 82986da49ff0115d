"""One-bit codes of randomly rotated vectors, with the scalars that make inner products unbiased.

A unit vector is rotated at random and each coordinate is replaced by its sign.  With ``factor``, the
inner product of the vector and its own code, the inner product with any other unit vector q is
estimated as <code, rotated q> / factor.  The error shrinks with the root of the number of bits, and
:func:`error_bound` gives the distance that is exceeded with negligible probability.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Errors beyond this many standard deviations are not expected in any corpus (1 in 10^7).
DEVIATIONS = 5.3


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the rows that have an id and a complete, finite vector of the usual length, not zero."""
    vectors = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usual = vectors.agg(F.mode(F.when(F.size("vector") > 0, F.size("vector")), deterministic=True)).first()[0] or 0

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") == usual)
                         & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def rotations(width: int, turns: int, seed: int = 5) -> np.ndarray:
    """``turns`` random rotations side by side: a matrix of ``width`` rows."""
    rng = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(turns)]).astype(np.float32)


def encode(rotated: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits and factors of rotated unit vectors."""
    bits = rotated > 0
    return np.packbits(bits, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1] * turns)


def estimate(codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray, turns: int) -> np.ndarray:
    """Estimated inner products of coded unit vectors (rows) with rotated ones (columns)."""
    signs = np.unpackbits(codes, axis=1, count=rotated.shape[1]).astype(np.float32) * 2 - 1
    return (signs @ rotated.T) / (np.sqrt(rotated.shape[1] * turns) * factors[:, None])


def error_bound(factors: np.ndarray, bits: int, turns: int) -> np.ndarray:
    """How far an estimate may lie from the inner product."""
    return DEVIATIONS * np.sqrt(np.maximum(1 - factors ** 2, 0) / factors ** 2 / max(1, bits - turns))
