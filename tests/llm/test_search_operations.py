"""Spelling variants, hard negatives and URL filtering against plain Python, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shopstream.llm import vector_blocks
from shopstream.llm.exact_search import whole_components
from shopstream.llm.hard_negatives import hard_negatives
from shopstream.llm.spelling import document_words, spelling_variants
from shopstream.llm.url_filter import ALLOW, BLOCK, Rule, judged_urls

RULES = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "shop.org", "/ads/"), Rule(BLOCK, "com", "/ads/"), Rule(ALLOW, "com", "/news/")]


def edits(word):
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    return cut, {word[:i] + "*" + word[i + 1 :] for i in range(len(word))}


def one_edit(a, b):
    return a != b and abs(len(a) - len(b)) < 2 and (a in edits(b)[0] or b in edits(a)[0] or bool(edits(a)[1] & edits(b)[1]))


def brute_variants(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= 2 * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {a: (n, len(near[a]), form.get(a), counts.get(form.get(a)), root(a)) for a, n in counts.items()}


@pytest.mark.parametrize("branch_words", [2, 20_000])
def test_spelling_variants_match_comparison_of_all_words(spark, monkeypatch, branch_words):
    monkeypatch.setattr("shopstream.llm.spelling.BRANCH_WORDS", branch_words)
    pick, counts = random.Random(4), Counter()
    for _ in range(150):
        word = "".join(pick.choice("abenéx") for _ in range(pick.randrange(5, 8)))
        counts[word] += pick.choice([3, 6, 13, 40])
        for _ in range(2):
            at = pick.randrange(len(word))
            counts[word[:at] + pick.choice(["", "a", "n"]) + word[at + pick.randrange(2) :]] += 3
    # A long chain of forms, a very long word and its misspelling.
    counts |= {"qqqqq" + "z" * i: 3 * 2**i for i in range(9)} | {"y" * 2000: 9, "y" * 1999: 3}
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("abcd",), ("seldom",), ("seldom",)]
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert found == brute_variants({word: n for word, n in counts.items() if len(word) >= 5})


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't STOP-É2x"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in document_words(docs).collect()] == ["don", "t", "stop", "É", "x"]
    assert spelling_variants(document_words(docs.limit(0))).count() == 0


def brute_negatives(ids, labels, vectors, anchors):
    found = []
    for a in anchors:
        scores = vectors @ vectors[a]
        ranked = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            window = [i for i in ranked if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(window[:3], 1)]
    return sorted(tuple(map(int, row)) for row in found)


def test_hard_negatives_match_comparison_of_all_rows(spark):
    draw = np.random.default_rng(6)
    values, labels = draw.normal(size=(400, 8)).round(2), draw.integers(0, 3, 400)
    values[100:230] = values[7]  # a vector that a third of the rows share
    rows = [(i, int(label), [float(x) for x in v]) for i, (v, label) in enumerate(zip(values, labels))]
    odd = [(900, None, [1.0] * 8), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [float("inf")] * 8), (904, 1, [2.0]), (None, 1, [1.0] * 8), rows[3]]
    vectors = whole_components(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>"), keep=["label"])
    asked = vectors.where("vec_id % 25 = 0 or vec_id > 900")
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    for sizes in ({}, {"block_vectors": 60, "block_windows": 7}):
        found = hard_negatives(vectors, asked, **sizes).select(columns).collect()
        assert sorted(map(tuple, found)) == brute_negatives(np.arange(400), labels, np.floor(values * 256).astype(int), range(0, 400, 25))
    assert hard_negatives(vectors.limit(0), asked).count() == hard_negatives(vectors, asked.limit(0)).count() == 0


def test_an_anchor_meets_the_vectors_once_for_all_its_windows(spark, monkeypatch):
    asked, meet = [], vector_blocks.meet
    monkeypatch.setattr("shopstream.llm.hard_negatives.meet", lambda stock, queries, *rest: asked.append(queries.count()) or meet(stock, queries, *rest))
    rows = [(i, i % 2, [100 - i, i]) for i in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    hard_negatives(vectors, vectors.where("vec_id < 3"))
    assert asked == [3, 3]


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = {
        "http://a.SHOP.org/ads/1": ("a.shop.org", "/ads/1", "shop.org/ads/", BLOCK), "https://shop.org/x?/ads/": ("shop.org", "/x", "org/", ALLOW),
        "x://notorg/": ("notorg", "/", None, None), "http://b.com/news/#a": ("b.com", "/news/", "com/news/", ALLOW), "http://org": ("org", "", None, None),
        "org/ads/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None), "a://b.com:80/ads/": ("b.com:80", "/ads/", None, None),
    }
    pages = spark.createDataFrame([(url, "h", 1.5) for url in [*urls, "http://org"]], "url string, host string, score double")
    found = judged_urls(pages, RULES).collect()
    assert len(found) == len(urls) + 1 and set(found[0].asDict()) == {"url", "host", "path", "rule", "verdict", "score"}
    for row in found:
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ([verdict] if verdict else [ALLOW, BLOCK])
    assert judged_urls(pages.limit(0), RULES).count() == 0
    assert {r.score for r in judged_urls(pages, []).collect()} == {0.0}


def test_models_judge_urls_without_a_rule_like_those_with_one(spark):
    pick = random.Random(9)
    site = lambda words: f"http://{pick.choice(words)}{pick.randrange(100)}"
    good, bad = ["library", "museum", "college"], ["casino", "jackpot", "poker"]
    rows = [(f"{site(good)}.com/news/{i}", 1) for i in range(300)] + [(f"{site(bad)}.com/ads/{i}", 0) for i in range(300)]
    asked = [(f"{site(good)}.net/{i}", 1) for i in range(50)] + [(f"{site(bad)}.net/{i}", 0) for i in range(50)] + [("http://" + "casino" * 5000, 0)]
    found = judged_urls(spark.createDataFrame(rows + asked, "url string, good int"), RULES).where("rule is null").collect()
    assert len(found) == 101 and sum((r.verdict == ALLOW) == bool(r.good) for r in found) >= 99
