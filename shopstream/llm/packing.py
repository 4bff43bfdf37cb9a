"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized where they lie; only lengths and checksums travel.
Pieces are dealt by hash into groups that each fit one task, and every group is packed
best-two-fit: a sequence is filled greedily with the longest pieces that fit,
then its smallest piece gives way to two unpacked ones if those leave a
smaller gap.  A group wastes at most its last few sequences, so the total is
close to what packing everything at once would need.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.tokens import WordTokenizer

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
GROUP_PIECES = 50_000


def packed_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document in a sequence of at most ``sequence_tokens`` tokens.

    Reads ``doc_id`` and ``text``; ``tokenizer_file`` is the JSON definition of a tokenizer
    that drops white space.  A document is its ids followed by id 0; a null
    text is empty.  Only longer documents are cut.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the little-endian unsigned 32-bit ids),
    ``sequence_id`` and ``offset`` in the sequence.  Repeated rows are packed
    each on its own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(docs.select("doc_id", "text").mapInArrow(lambda batches: _pieces(batches, definition, sequence_tokens), columns))
    groups = max(1, -(-pieces.count() // group_pieces))
    return (
        pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
        .groupBy("pack_group")
        .applyInPandas(lambda rows: _packed(rows, sequence_tokens), f"{columns}, sequence_id long, offset long")
    )


_tokenizers: dict[str, WordTokenizer] = {}


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut each document's ids into pieces of at most ``size``."""
    if definition not in _tokenizers:  # workers serve many tasks and keep the words they know
        _tokenizers.clear()
        _tokenizers[definition] = WordTokenizer(definition)
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _tokenizers[definition].ids(batch.column("text"))):
            ids = np.append(ids, END_OF_TEXT).astype("<u4")
            for piece, start in enumerate(range(0, len(ids), size)):
                part = ids[start : start + size]
                rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])
        pa.default_memory_pool().release_unused()


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; no length exceeds ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    stock = np.bincount(lengths, minlength=capacity + 1)
    # Places in ``order`` of the next unpacked item of each length.
    following = np.cumsum(stock) - stock
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sizes = np.arange(capacity + 1)
    longest = np.maximum.accumulate(np.where(stock > 0, sizes, 0))
    left, number = len(lengths), 0
    while left:
        chosen, gap = [], capacity
        while (size := int(longest[gap])) > 0:
            take = min(int(stock[size]), gap // size)
            chosen += [size] * take
            stock[size] -= take
            gap -= take * size
            if not stock[size]:
                _forget(longest, size)
        if gap and left > len(chosen) > 1:
            room = gap + chosen[-1]
            firsts = sizes[1:room]
            firsts = firsts[stock[1:room] > 0]
            seconds = longest[room - firsts]
            # One item can't be taken twice: its length then pairs with the next shorter one.
            twice = (seconds == firsts) & (stock[firsts] == 1)
            seconds = np.where(twice, longest[np.maximum(firsts - 1, 0)], seconds)
            sums = np.where(seconds > 0, firsts + seconds, 0)
            if len(sums) and sums.max() > chosen[-1]:
                best = int(sums.argmax())
                stock[chosen[-1]] += 1
                chosen[-1:] = [int(firsts[best]), int(seconds[best])]
                for size in chosen[-2:]:
                    stock[size] -= 1
                longest = np.maximum.accumulate(np.where(stock > 0, sizes, 0))
        at = 0
        for size in chosen:
            bins[order[following[size]]], offsets[order[following[size]]] = number, at
            following[size] += 1
            at += size
        left -= len(chosen)
        number += 1
    return bins, offsets


def _forget(longest: np.ndarray, size: int) -> None:
    """No item of this length is left: larger gaps fall back to the next shorter one."""
    end = size + int(np.argmax(longest[size:] != size)) if longest[-1] != size else len(longest)
    longest[size:end] = longest[size - 1]


def _packed(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
    bins, offsets = best_two_fit(rows["length"].to_numpy(), capacity)
    return rows.drop(columns="pack_group").assign(sequence_id=(rows["pack_group"].to_numpy() << 32) + bins, offset=offsets)
