"""Stages of the corpus pipeline on small texts made up for the tests."""

from __future__ import annotations

import pytest

from corpus_pipeline import keep_known_languages, keep_one_of_near_copies

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("lang", [None, "en"])
def test_documents_with_letters_stay_with_or_without_labels(spark, lang):
    texts = ["plain words", "12 34 .", "é", "中文", None, ""]
    docs = spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text in enumerate(texts)], DOCS)
    assert {r.doc_id for r in keep_known_languages(spark, docs, "").collect()} == {0, 2, 3}


def test_repeated_rows_and_rows_without_id_are_copies_too(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, three), (3, "another text")]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], DOCS)
    kept = keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, two), (1, one), (3, three), (3, "another text")])
