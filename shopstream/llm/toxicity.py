"""Toxicity scores from a weighted finite-state grammar of clauses.

A word list alone would flag "he never said that he is an idiot".  Here words
become symbols (insult, threat, target, negation, reported speech), and four
small transducers read them one clause at a time, each passing on weighted
symbols to the next:

- negation weakens an insult or threat that directly follows it,
- reported speech weakens the rest of its clause,
- a target (someone addressed or named) strengthens insults and threats,
- the last one adds up what is left.

Insult terms and their weights are learned from labelled documents as words
and word beginnings that separate toxic from clean ones; the closed classes
are short lists.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

# About this many labelled documents, spread evenly over the table, teach the insult terms.
SAMPLE_DOCS = 20_000
MAX_TERMS = 5_000
# A term must occur in this many toxic documents, and in this share of them.
MIN_DOCS, MIN_SHARE = 4, 0.01
MIN_WEIGHT = 3.5
# It may occur in one clean document for this many toxic ones.
TOXIC_PER_CLEAN = 20
STEMS = range(3, 9)
# Clause weight at which a text is as likely toxic as clean.
EVEN_WEIGHT = 3.5

INSULTS = {word: 3.0 for word in "idiot moron scum loser pathetic worthless disgusting stupid trash clown".split()}
THREATS = {word: 2.0 for word in "kill hurt destroy burn crush murder strangle".split()}
TARGETS = frozenset("you your you're they them he him she her".split())
NEGATIONS = frozenset("not never no isn't aren't wasn't don't doesn't nobody".split())
REPORTS = frozenset("said says wrote writes claimed claims called quoted reported".split())

_CLAUSE_END = re.compile(r"[.,;:!?|]")
_EDGES = " \t\"'()[]{}<>.,;:!?|*#$%&/\\-"

Symbol = tuple[str, float]


def learn_terms(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, float]:
    """Terms that mark toxic documents, with their log-odds.

    Reads ``doc_id`` and ``text`` of the documents, ``doc_id`` and ``toxic`` of the labels.
    Uses every labelled document, or about ``sample_docs`` of them chosen by a hash of
    ``doc_id``; a document with several labels is toxic if one says so.  A term ending in
    ``*`` is a word beginning; at most ``MAX_TERMS`` terms come back.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = sample_docs / max(1, labels.count())
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample bounds the labels' size, so they go to the texts and no text is shuffled.
    labelled = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    totals = labelled.mapInPandas(_term_counts, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = stored(totals.where((F.col("toxic") >= MIN_DOCS) | (F.col("term") == "")))
    # The empty term counts the documents themselves.
    sizes = counts.where("term = ''").first()
    if not sizes:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (sizes.toxic + 1)) - F.log((F.col("clean") + 0.5) / (sizes.clean + 1))
    best = counts.where((F.col("toxic") >= F.greatest(F.lit(MIN_SHARE * sizes.toxic), F.col("clean") * TOXIC_PER_CLEAN)) & (F.col("term") != "")).withColumn("weight", odds).where(F.col("weight") >= MIN_WEIGHT)
    return telling(best.orderBy(F.desc(F.col("toxic") * F.col("weight")), "term").limit(MAX_TERMS).collect())


def telling(terms: list) -> dict[str, float]:
    """Weights of the terms, without beginnings that only echo a longer term.

    If nearly all toxic documents with ``lose*`` have ``loser``, the beginning adds
    nothing but clean words.
    """
    echoes = set()
    toxic = {term.term: term for term in terms}
    for term in terms:
        word = term.term.rstrip("*")
        for size in STEMS:
            shorter = toxic.get(f"{word[:size]}*") if size < len(word) or not term.term.endswith("*") else None
            if shorter and term.toxic >= 0.9 * shorter.toxic and term.weight > shorter.weight:
                echoes.add(shorter.term)
    return {term.term: term.weight for term in terms if term.term not in echoes}


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents per word and word beginning."""
    for batch in batches:
        counts = {1: Counter(), 0: Counter()}
        # Copies of one text would make its every word look telling.
        for text, toxic in batch.drop_duplicates("text")[["text", "toxic"]].itertuples(index=False):
            words = {word.strip(_EDGES) for word in text.lower().split()}
            terms = {f"{word[:size]}*" for word in words for size in STEMS if len(word) > size}
            counts[int(toxic > 0)].update(words | terms | {""})
        terms = list(counts[1] | counts[0])
        yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})


class Lexicon(dict):
    """Maps a word as written to its symbol, remembering every word seen."""

    def __init__(self, terms: dict[str, float]) -> None:
        super().__init__()
        self._terms = {**INSULTS, **terms}

    def __missing__(self, word: str) -> Symbol | None:
        if len(self) > 1_000_000:
            self.clear()
        plain = word.strip(_EDGES)
        found: Symbol | None = None
        if plain in NEGATIONS:
            found = ("negation", 0.0)
        elif plain in REPORTS:
            found = ("report", 0.0)
        elif plain in TARGETS:
            found = ("target", 0.0)
        elif plain in THREATS:
            found = ("threat", THREATS[plain])
        else:
            beginnings = (f"{plain[:size]}*" for size in STEMS if len(plain) > size)
            weight = max(self._terms.get(term, 0.0) for term in (plain, *beginnings))
            if weight > 0:
                found = ("insult", weight)
        self[word] = found
        return found


def negated(symbols: Iterable[Symbol]) -> Iterator[Symbol]:
    """Weaken a hit right after a negation."""
    after = False
    for kind, weight in symbols:
        yield kind, weight * (0.3 if after else 1.0)
        after = kind == "negation"


def reported(symbols: Iterable[Symbol]) -> Iterator[Symbol]:
    """Weaken hits after a verb of speech."""
    quoting = False
    for kind, weight in symbols:
        yield kind, weight * (0.5 if quoting else 1.0)
        quoting = quoting or kind == "report"


def aimed(symbols: Iterable[Symbol]) -> Iterator[Symbol]:
    """Strengthen hits after a target; a threat without one counts for little."""
    target = False
    for kind, weight in symbols:
        if kind == "threat":
            weight *= 1.5 if target else 0.1
        yield kind, weight * (1.3 if target and kind == "insult" else 1.0)
        target = target or kind == "target"


def clause_weight(symbols: Iterable[Symbol]) -> float:
    """Run one clause's symbols through the composed transducers."""
    return sum(weight for _, weight in aimed(reported(negated(symbols))))


def toxicity(text: str | None, lexicon: Lexicon) -> float:
    """0 to 1 for a whole text, growing with the weight of its clauses; null counts as empty."""
    total = 0.0
    for line in (text or "").lower().split("\n"):
        words = line.split()
        symbols = list(map(lexicon.__getitem__, words))
        if not any(symbol and symbol[1] for symbol in symbols):
            continue
        clause: list[Symbol] = []
        for word, symbol in zip(words, symbols):
            # A word between a negation and an insult separates them.
            clause.append(symbol or ("word", 0.0))
            if _CLAUSE_END.search(word[-1]):
                total += clause_weight(clause)
                clause = []
        # A clause ends with its line.
        total += clause_weight(clause)
    return 1.0 / (1.0 + math.exp(EVEN_WEIGHT - total))


def with_toxicity(docs: DataFrame, terms: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``score`` for every row, from its whole text alone."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            scores = [toxicity(text.as_py(), lexicon) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
