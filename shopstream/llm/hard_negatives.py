"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Both the positives and the negatives are found by the threshold algorithm.
In a block of vectors every dimension has a list sorted by component, which an
anchor reads from the end that its own component's sign favours.  Each vector
met in any list is scored at once, in whole numbers, and serves all windows of
the anchor.  Only scores that can still enter a window are looked at further.
The last values read add up to a threshold that no vector not met yet can
exceed; an anchor stops when it is strictly below the last place of every
window it fills.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.vector_blocks import SLICE_QUERIES, SortedLists, matrix, meet

BLOCK_VECTORS = 16384
BLOCK_ANCHORS = 8192
# Places read from both ends of every list at first; each further step doubles them.
FIRST_PLACES = 64
# Vectors scored at first; each further part doubles them, since by then the last places leave few scores.
FIRST_SCORED = 256
# Negatives score between these percentages of the positive's score.
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
# Whole numbers below this are exact in single precision.
SINGLE_EXACT = 2**24

_FOUND = pa.schema([("window_id", pa.int64()), ("anchor_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (LOWEST_PERCENT, HIGHEST_PERCENT),
    block_vectors: int = BLOCK_VECTORS, block_windows: int = BLOCK_ANCHORS,
) -> DataFrame:
    """The ``negatives`` highest-scoring rows of other labels in the window below each positive.

    Both frames hold ``vec_id``, ``label`` and ``vector``, an ARRAY<BIGINT> without nulls
    whose products sum below 2**46; rows without a label or vector take no part.
    Scores are inner products with the anchor, ties go to the smaller id.  An anchor's
    positives are its best ``positives`` other rows of the same label; a window holds the
    scores from ``percent[0]`` to ``percent[1]`` percent of the positive's.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Windows without a row give none.  Repeated rows count once; of
    different rows under one id the smallest counts.  ``block_windows`` anchors, each with
    all its windows, meet ``block_vectors`` vectors in one task.
    """
    vectors, anchors = (stored(_one_per_id(rows)) for rows in (vectors, anchors))
    search = lambda asked, k, same: _ranked(
        meet(vectors, asked, lambda stock, part: _answer(stock, part, k, same), "window_id long, anchor_id long, vec_id long, score long", block_vectors, block_windows), k
    )
    window = lambda positive, low, high: F.struct(positive.cast("long").alias("id"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    whole = anchors.withColumn("windows", F.array(window(F.lit(None), F.lit(float("-inf")), F.lit(float("inf")))))
    found = stored(search(whole, positives, True).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    low, high = (F.col("positive_score") * share / 100 for share in percent)
    below = found.select(F.col("anchor_id").alias("vec_id"), window(F.col("positive_id"), F.ceil(low), F.floor(high)).alias("window")).where("window.low <= window.high")
    windows = anchors.join(below.groupBy("vec_id").agg(F.collect_list("window").alias("windows")), "vec_id")
    mined = search(windows, negatives, False).select("anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return mined.join(found, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _one_per_id(rows: DataFrame) -> DataFrame:
    row = F.min(F.struct("label", "vector")).alias("row")
    return rows.where("vec_id is not null and label is not null and vector is not null").groupBy("vec_id").agg(row).select("vec_id", "row.*")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every window over all blocks."""
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _answer(stock: pa.Table, asked: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best of one block of vectors for all windows of one block of anchors."""
    if not len(stock) or not len(asked):
        return _FOUND.empty_table()
    lists, tables = SortedLists(matrix(stock["vector"])), []
    order = lists.by_first_read()
    ids, labels = stock["vec_id"].to_numpy()[order], np.asarray(stock["label"])[order]
    for start in range(0, len(asked), SLICE_QUERIES):
        part = asked.slice(start, SLICE_QUERIES)
        anchor_ids = part["vec_id"].to_numpy()
        allowed = ((np.asarray(part["label"])[:, None] == labels) == same_label) & (anchor_ids[:, None] != ids)
        windows = part["windows"].combine_chunks()
        each, counts = windows.flatten(), windows.value_lengths().to_numpy()
        # Anchors with fewer windows than others get empty ones at the end.
        used = np.arange(counts.max()) < counts[:, None]
        low, high = np.full(used.shape, np.inf), np.full(used.shape, -np.inf)
        low[used], high[used] = each.field("low").to_numpy(), each.field("high").to_numpy()
        rows, numbers, columns, scores = threshold_search(lists, ids, matrix(part["vector"]), allowed, low, high, k)
        window_ids = each.field("id").take(pa.array((np.cumsum(counts) - counts)[rows] + numbers))
        tables.append(pa.table([window_ids, anchor_ids[rows], ids[columns], scores.astype(np.int64)], schema=_FOUND))
    return pa.concat_tables(tables)


def threshold_search(
    lists: SortedLists, ids: np.ndarray, anchors: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, window, vector and score of the ``k`` best allowed vectors whose score lies in each window.

    ``low`` and ``high`` have a row for each anchor and a column for each of its windows.
    The vectors stand in the order in which the lists show them first.
    """
    count, n_windows = len(lists.vectors), low.shape[1]
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    longest = np.sqrt((anchors**2).sum(1).max() * (lists.vectors**2).sum(1).max())
    exact = np.float32 if longest < SINGLE_EXACT else np.float64
    vectors, sides = lists.vectors.astype(exact), anchors.astype(exact)
    # The score that a vector needs to enter each window: its lower end, then its last place.
    bar = low.copy()
    slots, columns, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    active, depth, done, scored = np.arange(len(anchors)), min(FIRST_PLACES, count), 0, FIRST_SCORED
    while len(active):
        met = np.searchsorted(lists.first_read, depth)
        while done < met:
            part = np.arange(done, min(done + scored, met))
            done, scored = done + len(part), 2 * scored
            products = sides[active] @ vectors[part[0] : done].T
            lowest, highest = bar[active].min(1).astype(exact), high[active].max(1).astype(exact)
            inside = (products >= lowest[:, None]) & (products <= highest[:, None])
            inside &= allowed[active, part[0] : done]
            rows, places = np.divmod(np.flatnonzero(inside), len(part))
            score, anchor = products[rows, places].astype(np.float64), active[rows]
            hit, window = np.nonzero((score[:, None] >= bar[anchor]) & (score[:, None] <= high[anchor]))
            slots = np.concatenate([slots, anchor[hit] * n_windows + window])
            columns, scores = np.concatenate([columns, part[places[hit]]]), np.concatenate([scores, score[hit]])
            order = np.lexsort((ids[columns], -scores, slots))
            slots, columns, scores = slots[order], columns[order], scores[order]
            rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
            last = rank == k - 1
            bar.flat[slots[last]] = scores[last]
            slots, columns, scores = slots[rank < k], columns[rank < k], scores[rank < k]
        if done == count:
            break
        last_high, last_low = lists.last_read(depth)
        threshold = up[active] @ last_high + down[active] @ last_low
        active = active[((threshold[:, None] >= bar[active]) & (bar[active] <= high[active])).any(1)]
        depth = min(2 * depth, count)
    return slots // n_windows, slots % n_windows, columns, scores
