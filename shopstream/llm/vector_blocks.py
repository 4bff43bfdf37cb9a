"""Blocks of vectors that meet in tasks, and the sorted component lists of a block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Queries answered at a time within a task, which bounds its score matrices.
SLICE_QUERIES = 256


def meet(stock: DataFrame, queries: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str, block_stock: int, block_queries: int) -> DataFrame:
    """Apply ``answer`` to every pair of a block of ``stock`` and a block of ``queries``.

    Both frames have ``vec_id`` and ``vector``; only vectors of one length meet.
    Rows are dealt by id, so no block grows with the data.
    """
    # toDF names the columns anew, since both frames may come from the same rows.
    stock, queries = (rows.toDF(*rows.columns).withColumn("dims", F.size("vector")) for rows in (stock, queries))
    n_stock, n_queries = (max(1, -(-rows.count() // size)) for rows, size in ((stock, block_stock), (queries, block_queries)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["dims", "stock_block", "query_block"]
    dealt = stock.withColumn("stock_block", block(n_stock)).withColumn("query_block", every(n_queries))
    asked = queries.withColumn("query_block", block(n_queries)).withColumn("stock_block", every(n_stock))
    return dealt.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(answer, schema)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


class SortedLists:
    """One list per component, holding a block's vectors in the order of that component.

    A query reads a list from its high end where its own component is positive
    and from its low end where it is negative, so it meets large products first.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        order = np.argsort(vectors, axis=0, kind="stable")
        self.vectors, self.values = vectors, np.take_along_axis(vectors, order, 0)
        self._place = np.empty_like(order)
        np.put_along_axis(self._place, order, np.arange(len(vectors))[:, None], 0)

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Which components are among the first ``depth`` from the high end, and from the low end."""
        return self._place >= len(self.vectors) - depth, self._place < depth

    def by_first_read(self) -> np.ndarray:
        """Put the vectors in the order in which reading all lists from both ends shows them, and return that order.

        ``first_read`` then tells how many vectors of a list stand before each one at its first showing.
        """
        first = np.minimum(self._place, len(self.vectors) - 1 - self._place).min(1)
        order = np.argsort(first, kind="stable")
        self.vectors, self._place, self.first_read = self.vectors[order], self._place[order], first[order]
        return order

    def last_read(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The values at ``depth`` from either end: what is not read yet lies behind them."""
        return self.values[len(self.vectors) - depth], self.values[depth - 1]


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and rank (from 0) of each row's ``k`` highest scores, ties to the earlier column.

    Scores of minus infinity never count.
    """
    if not scores.size:
        return (np.empty(0, np.int64),) * 3
    bar = kth_highest(scores, k)
    rows, columns = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = rank < k
    return rows[kept], columns[kept], rank[kept]


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k``-th highest score; minus infinity where it has fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k]
