"""Suggested product words against a comparison of every pair of words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopstream.functions.text import tokens
from shopstream.operators import corrections, search
from shopstream.plans import catalog
from shopstream.sources import tables as T

from .conftest import data_root


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(asked: dict[str, int], known: dict[str, int]) -> set[tuple]:
    found = set()
    for token, searches in asked.items():
        if token in known:
            continue
        near = [(_edits(token, word), -names, word) for word, names in known.items() if abs(len(word) - len(token)) <= 2]
        near = [entry for entry in near if entry[0] <= 2 and 2 * entry[0] < len(token)]
        best = min(near, default=(None, None, None))
        found.add((token, searches, best[2], best[0]))
    return found


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_corrections_of_logged_searches(spark, sample):
    folder = f"{data_root()}/{sample}"
    asked, known = {}, {}
    requests = T.read_table(spark, folder, T.SEARCH_REQUEST).distinct().select(tokens(F.col("keyword")).alias("tokens"))
    for counts, rows in ((asked, requests), (known, catalog.sku_tokens(spark, folder))):
        for row in rows.collect():
            for token in set(row.tokens or []):
                counts[token] = counts.get(token, 0) + 1
    found = catalog.search_corrections(spark, folder).collect()
    assert {tuple(row) for row in found} == _expected(asked, known) and len(found) == len(set(found))


def test_words_of_every_length_are_corrected(spark):
    """Made-up words over few letters, so that many lie close together, each misspelled by up to three edits."""
    rng = random.Random(5)
    letters = "abéж𝒳"
    words = ["".join(rng.choices(letters, k=length)) for length in range(1, 26) for _ in range(12)]
    misspelled = []
    for word in words:
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", *letters]) + word[at + rng.randint(0, 1):]
        misspelled.append(word)
    known = {word: rng.randint(1, 3) for word in words}
    asked = {word: misspelled.count(word) for word in misspelled if word}
    unknown = spark.createDataFrame([entry for entry in asked.items() if entry[0] not in known], "token string, searches long")
    found = corrections.search_corrections(unknown, spark.createDataFrame(list(known.items()), "word string, names long"))
    assert {tuple(row) for row in found.collect()} == _expected(asked, known)


def test_keywords_without_words_and_repeated_words(spark):
    requests = spark.createDataFrame([(1, None), (2, "  "), (3, "Wigdet wigdet  RED"), (4, "wigdet")], "request_id long, keyword string")
    known = corrections.known_words(search.sku_tokens(spark.createDataFrame([("red widget",), (None,)], "sku_name string")))
    found = corrections.search_corrections(corrections.unknown_words(requests, known), known)
    assert [tuple(row) for row in found.collect()] == [("wigdet", 2, "widget", 2)]
