"""Exact inner-product search that reads sorted component lists from the top.

Vectors are dealt into blocks.  In a block every dimension has a list of its
vectors sorted by component.  Queries read all lists from the end that helps
their score and keep for each vector a lower and an upper bound from the
components read so far.  Reading stops once a vector not met yet can't enter
the best ones; the candidates' remaining components then settle their scores.
No list is ever probed at random.  The bounds of many queries are updated in
one matrix step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.vector_blocks import SLICE_QUERIES, SortedLists, best, kth_highest, matrix, meet

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
# Share of every list that is read first; each further step doubles it.
FIRST_SHARE = 1 / 8

_FOUND = pa.schema([("query_id", pa.int64()), ("dims", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` highest inner products of every query, ties to the smaller id.

    Both frames hold ``vec_id`` and ``vector``, an ARRAY<BIGINT> without nulls whose
    products sum below 2**53.  Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``; a row never finds its own id, and only vectors of the
    query's length count.  Repeated rows count once; of different vectors of one
    length under one id the smallest counts.
    """
    vectors, queries = (rows.groupBy("vec_id", F.size("vector")).agg(F.min("vector").alias("vector")).select("vec_id", "vector") for rows in (vectors, queries))
    found = meet(vectors, queries, lambda stock, asked: _answer(stock, asked, k), "query_id long, dims int, vec_id long, score long", block_vectors, block_queries)
    order = Window.partitionBy("query_id", "dims").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answer(stock: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The best of one block of vectors for one block of queries."""
    if not len(stock) or not len(asked):
        return _FOUND.empty_table()
    stock = stock.sort_by("vec_id")
    ids, asked_ids = stock["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
    lists, queries, tables = SortedLists(matrix(stock["vector"])), matrix(asked["vector"]), []
    for start in range(0, len(queries), SLICE_QUERIES):
        part, part_ids = queries[start : start + SLICE_QUERIES], asked_ids[start : start + SLICE_QUERIES]
        scores = candidate_scores(lists, part, part_ids[:, None] == ids, k)
        rows, columns, _ = best(scores, k)
        dims = np.full(len(rows), part.shape[1], np.int32)
        tables.append(pa.table([part_ids[rows], dims, ids[columns], scores[rows, columns].astype(np.int64)], schema=_FOUND))
    return pa.concat_tables(tables)


def candidate_scores(lists: SortedLists, queries: np.ndarray, excluded: np.ndarray, k: int) -> np.ndarray:
    """Scores of all vectors that can be among a query's ``k`` best; minus infinity for the others.

    A component that was read counts as it is.  One not read lies between the
    end of its list and the last value read, which gives the two bounds.
    """
    vectors, count = lists.vectors, len(lists.vectors)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    depth = max(1, int(count * FIRST_SHARE))
    while True:
        high, low = lists.read(depth)
        last_high, last_low = lists.last_read(depth)
        lower = up @ np.where(high, vectors, lists.values[0]).T + down @ np.where(low, vectors, lists.values[-1]).T
        lower[excluded] = -np.inf
        bar = kth_highest(lower, k)
        if depth == count or (up @ last_high + down @ last_low < bar).all():
            break
        depth = min(2 * depth, count)
    upper = up @ np.where(high, vectors, last_high).T + down @ np.where(low, vectors, last_low).T
    return np.where((upper >= bar[:, None]) & ~excluded, queries @ vectors.T, -np.inf)


def whole_components(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id``, the columns ``keep`` and ``vector`` with components ``floor(scale * x)``.

    Leaves out rows without an id or vector and vectors holding null or non-finite components.
    """
    wide = F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall("_wide", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return stored(
        vectors.select(F.col(id_column).alias("vec_id"), *keep, wide.alias("_wide"))
        .where(F.col("vec_id").isNotNull() & F.col("_wide").isNotNull())
        .where(finite)
        .select("vec_id", *keep, F.transform("_wide", lambda x: F.floor(x * scale)).alias("vector"))
    )
