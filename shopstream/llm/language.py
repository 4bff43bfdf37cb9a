"""Language identification by rank-order n-gram profiles.

Each language has a profile: its most frequent letter n-grams (one to three
letters, words padded by a blank) in order of frequency.  A document's own
ranking is compared with every profile; an n-gram adds the distance between its
two ranks, or the largest distance if the profile lacks it.  The nearest
profile wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_GRAMS = 300
UNKNOWN = "und"
# About this many labelled documents, shared evenly among the languages, make the profiles.
SAMPLE_DOCS = 20_000
MIN_SAMPLE = 50

_IS_LETTER = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text as packed 21-bit code points, and their counts."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _IS_LETTER[codes]
    # Everything between two words becomes one blank, also before the first and after the last.
    before = np.concatenate(([False], letter[:-1])) if len(letter) else letter
    line = np.where(letter, codes, 32)[letter | before].astype(np.int64)
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    line = np.concatenate(([32], line, [32] if line[-1] != 32 else [])).astype(np.int64)
    pairs = (line[:-1] << 21) | line[1:]
    triples = (pairs[:-1] << 21) | line[2:]
    return np.unique(np.concatenate((line[line != 32], pairs, triples)), return_counts=True)


def ranked(text: str | None, size: int = PROFILE_GRAMS) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties by code."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, size: int = PROFILE_GRAMS) -> dict[str, list[int]]:
    """Profiles per language from ``doc_id``, ``text`` and ``lang``.

    Reads every row, or about ``sample_docs`` of them where there are more: each
    language has an equal share, gives all its documents if it has fewer, and else
    those chosen by a hash of ``doc_id``.  Rows without text or language are left out.
    What comes back to the driver is ``size`` numbers per language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if sum(sizes.values()) > sample_docs:
        # At least some documents of every language, also where languages are many.
        quota = max(MIN_SAMPLE, sample_docs // len(sizes))
        shares = labelled.sparkSession.createDataFrame([(lang, quota / count) for lang, count in sizes.items()], "sampled_lang string, share double")
        chance = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / F.lit(2**40)
        labelled = labelled.join(F.broadcast(shares), F.col("lang") == F.col("sampled_lang")).where(chance < F.col("share")).select("doc_id", "text", "lang")
    totals = labelled.mapInPandas(_partial_counts, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    best = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    return {row.lang: row.grams for row in best.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "gram"))), lambda x: x["gram"]).alias("grams")).collect()}


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counted = [gram_counts(text) for text in texts]
            grams, where = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
            times = np.bincount(where, np.concatenate([c for _, c in counted]), len(grams)).astype(np.int64)
            yield pd.DataFrame({"lang": lang, "gram": grams, "times": times})


def classifier(profiles: dict[str, list[int]]) -> Callable[[str | None], tuple[str, float]]:
    """A function from text to its language and a score from 0 to 1.

    The score is 1 for a ranking equal to the profile and 0 for one that
    shares nothing with it.  ``und`` with score 0 means no letters, or no profiles.
    """
    languages = sorted(profiles)
    known = np.unique(np.array([gram for lang in languages for gram in profiles[lang]], np.int64))
    worst = max([1, *map(len, profiles.values())])
    # Row per language, column per known n-gram, and a last column for all others.
    places = np.full((len(languages), len(known) + 1), -1, np.int64)
    for row, lang in enumerate(languages):
        places[row, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def classify(text: str | None) -> tuple[str, float]:
        grams = ranked(text, worst)
        if not len(grams) or not languages:
            return UNKNOWN, 0.0
        column = np.searchsorted(known, grams)
        column[(column < len(known)) & (known[np.minimum(column, len(known) - 1)] != grams)] = len(known)
        there = places[:, column]
        apart = np.where(there < 0, worst, np.abs(there - np.arange(len(grams)))).sum(axis=1)
        nearest = int(apart.argmin())
        return languages[nearest], 1.0 - float(apart[nearest]) / (worst * len(grams))

    return classify


def with_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, from its whole text alone."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = classifier(profiles)
        for batch in batches:
            found = [classify(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
