"""Removal of passages that repeat word for word across or within documents.

A passage repeats if each of its words lies in a run of ``min_words`` words that
also stands earlier in the corpus, by ``(doc_id, start)``.  Runs begin at every
word, so a passage may start and end anywhere, with or without punctuation.

Comparing every run would take a row per word.  So each run is first known by a
mark, the smallest hash among its half-length runs.  Equal runs have equal marks,
neighbouring runs mostly share one, and only runs whose mark occurs in two places
are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shingles import run_hashes, word_hashes

MIN_WORDS = 50

_WORD = re.compile(r"\S+")
_BATCH_ROWS = 50_000


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that lose passages: ``doc_id``, ``removed_words``, ``passages`` and ``clean_text``.

    ``passages`` lists ``start`` and ``length`` in code points of the original
    text, ``words``, and the document and offset where the passage's first
    ``min_words`` words stay.  Case and the kind of white space don't matter.  In a
    text that loops, the first round stays.  Null texts, rows without ``doc_id`` and
    documents without a repeat give no row.  Rows that repeat a ``doc_id`` count as
    one document.
    """
    texts = docs.where("doc_id is not null and text is not null").groupBy("doc_id").agg(F.min("text").alias("text"))
    marks = texts.mapInArrow(lambda batches: _marks(batches, min_words), "doc_id long, mark long, places int")
    shared = marks.groupBy("mark").agg(F.sum("places").alias("all_places")).where("all_places > 1").select("mark")
    marked = marks.join(shared, "mark").groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    runs = texts.join(marked, "doc_id").mapInArrow(lambda batches: _runs(batches, min_words), "doc_id long, start long, digest long, places int")
    earliest = (
        runs.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "start")).alias("kept"), F.sum("places").alias("all_places"))
        .where("all_places > 1").select("digest", "kept.doc_id", "kept.start").toDF("digest", "kept_doc_id", "kept_start")
    )
    repeats = runs.join(earliest, "digest").where("doc_id > kept_doc_id or places > 1")
    found = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "kept_doc_id", "kept_start")).alias("runs"))
    return texts.join(found, "doc_id").mapInArrow(
        lambda batches: _cut(batches, min_words),
        "doc_id long, removed_words long, passages array<struct<start:long,length:long,words:long,kept_doc_id:long,kept_start:long>>, clean_text string",
    )


def _folded(text: str) -> np.ndarray:
    """The hashes of a text's words, whatever their case and the white space between them."""
    return word_hashes(" ".join(text.lower().split()))


def run_marks(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The mark of every run of ``min_words`` words, and the hashes it was chosen from."""
    half = max(1, min_words // 2)
    hashes = least = run_hashes(words, half)
    if len(words) < min_words:
        return least[:0], hashes
    # Minima over 2, 4, 8, ... neighbours; the last step overlaps to reach the full number.
    reach, width = 1, min_words - half + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least, hashes


def _marks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The distinct marks of every document, and in how many places each stands there."""

    def found(doc_id: int, text: str) -> tuple[np.ndarray, ...]:
        marks, hashes = run_marks(_folded(text), min_words)
        marks, hashes = np.unique(marks), np.sort(hashes)
        places = np.searchsorted(hashes, marks, "right") - np.searchsorted(hashes, marks)
        return np.full(len(marks), doc_id), marks.view(np.int64), places.astype(np.int32)

    for batch in batches:
        yield from _gathered((found(doc_id, text.as_py()) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))), ["doc_id", "mark", "places"])


def _runs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The distinct runs whose mark is among the document's ``marks``: first place, digest and number of places."""

    def found(doc_id: int, text: str, shared: np.ndarray) -> tuple[np.ndarray, ...]:
        words = _folded(text)
        chosen = np.flatnonzero(np.isin(run_marks(words, min_words)[0].view(np.int64), shared))
        starts = np.fromiter((match.start() for match in _WORD.finditer(text)), np.int64, len(words))
        digests, first, places = np.unique(run_hashes(words, min_words)[chosen].view(np.int64), return_index=True, return_counts=True)
        return np.full(len(digests), doc_id), starts[chosen[first]], digests, places.astype(np.int32)

    for batch in batches:
        rows = zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("marks"))
        yield from _gathered((found(doc_id, text.as_py(), marks.values.to_numpy()) for doc_id, text, marks in rows), ["doc_id", "start", "digest", "places"])


def _gathered(parts: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The documents' columns joined to batches of about ``_BATCH_ROWS`` rows."""
    waiting, rows = [], 0
    for part in parts:
        waiting.append(part)
        rows += len(part[0])
        if rows >= _BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*waiting)], names)
            waiting, rows = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*waiting)], names)


def passages(doc_id: int, text: str, digests: np.ndarray, kept_ids: np.ndarray, kept_starts: np.ndarray, min_words: int) -> list[dict]:
    """Join the text's runs that stand earlier, by digest and earliest place, into passages."""
    order = np.argsort(digests)
    own = run_hashes(_folded(text), min_words).view(np.int64)
    place = order[np.minimum(np.searchsorted(digests, own, sorter=order), len(order) - 1)]
    spans = np.array([match.span() for match in _WORD.finditer(text)])
    # A run that overlaps its own earlier place belongs to the first round of a loop.
    overlaps = (kept_ids[place] == doc_id) & (np.searchsorted(spans[:, 0], kept_starts[place]) + min_words > np.arange(len(own)))
    repeated = np.flatnonzero((digests[place] == own) & ~overlaps)
    found = []
    for runs in np.split(repeated, np.flatnonzero(np.diff(repeated) > min_words) + 1) if len(repeated) else []:
        first, last = int(runs[0]), int(runs[-1]) + min_words - 1
        start = int(spans[first, 0])
        found.append({
            "start": start, "length": int(spans[last, 1]) - start, "words": last + 1 - first,
            "kept_doc_id": int(kept_ids[place[first]]), "kept_start": int(kept_starts[place[first]]),
        })
    return found


def without(text: str, cuts: list[dict]) -> str:
    """The text without the given passages and the blank after each."""
    parts, at = [], 0
    for cut in cuts:
        parts.append(text[at : cut["start"]])
        at = cut["start"] + cut["length"] + 1
    return "".join([*parts, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    kept = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("words", pa.int64()), ("kept_doc_id", pa.int64()), ("kept_start", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("removed_words", pa.int64()), ("passages", pa.list_(kept)), ("clean_text", pa.string())])
    for batch in batches:
        rows = []
        for row in range(batch.num_rows):
            doc_id, text = batch.column("doc_id")[row].as_py(), batch.column("text")[row].as_py()
            cuts = passages(doc_id, text, *(column.to_numpy() for column in batch.column("runs")[row].values.flatten()), min_words)
            if cuts:
                rows.append({"doc_id": doc_id, "removed_words": sum(c["words"] for c in cuts), "passages": cuts, "clean_text": without(text, cuts)})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
