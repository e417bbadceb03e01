"""Bounded training samples and sparse rows for the numpy classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.text_arrays import runs


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def sample_rows(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, always the same ones, picked by a hash of ``key``."""
    return rows.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(size)


@dataclass
class SparseRows:
    """Rows of (index, value) pairs laid out one after another; row r ends at ``ends[r + 1]``.

    Products run over a few rows at a time, so they need little memory beside the pairs.
    """

    index: np.ndarray
    value: np.ndarray | None
    ends: np.ndarray
    width: int

    @classmethod
    def read(cls, lists: pa.ChunkedArray, values: pa.ChunkedArray | None, width: int) -> SparseRows:
        """From a column of index lists and one of value lists (none: every value is 1)."""
        flat = lambda column: np.concatenate([np.asarray(c.flatten()) for c in column.chunks] or [np.zeros(0, np.int32)])
        sizes = np.concatenate([np.asarray(c.value_lengths(), np.int64) for c in lists.chunks] or [np.zeros(0, np.int64)])
        return cls(flat(lists), None if values is None else flat(values), np.concatenate([[0], np.cumsum(sizes)]), width)

    @property
    def rows(self) -> int:
        return len(self.ends) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        """Some of the rows, in the given order."""
        sizes = np.diff(self.ends)[rows]
        at = runs(self.ends[rows], sizes)
        return SparseRows(self.index[at], None if self.value is None else self.value[at], np.concatenate([[0], np.cumsum(sizes)]), self.width)

    def parts(self):
        """(first row, row of each pair, index, value) of a few hundred rows at a time."""
        for first in range(0, self.rows, 256):
            ends = self.ends[first:first + 257]
            at = slice(ends[0], ends[-1])
            yield first, np.repeat(np.arange(len(ends) - 1), np.diff(ends)), self.index[at], 1.0 if self.value is None else self.value[at]

    def times(self, weights: np.ndarray) -> np.ndarray:
        out = np.zeros(self.rows)
        for first, row, index, value in self.parts():
            sums = np.bincount(row, weights=weights[index] * value)
            out[first:first + len(sums)] = sums
        return out

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        out = np.zeros(self.width)
        for first, row, index, value in self.parts():
            out += np.bincount(index, weights=errors[first + row] * value, minlength=self.width)
        return out


class Adam:
    """Step sizes from running means of the gradient and of its square."""

    def __init__(self, width: int, rate: float):
        self.rate, self.steps = rate, 0
        self.mean, self.square = np.zeros(width), np.zeros(width)

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        return self.rate * (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
