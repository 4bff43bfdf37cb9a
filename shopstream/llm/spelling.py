"""Groups spelling variants: words one inserted, deleted or replaced letter apart.

Words are arranged in a trie by how often they hold each letter group, one
group per level.  One edit gives a word at most one letter too many and one
too few, so a search walks down depth first with a budget of one surplus and
one deficit and compares letters only with the words of the leaves it reaches.

The first levels and the length name a branch of the trie.  Branches are dealt
to tasks, and a word also visits those that its budget can reach.  The more
words there are, the more levels name a branch, so branches stay small.
"""

from __future__ import annotations

from itertools import product
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
# A word's form occurs at least so many times as often.
FORM_FACTOR = 2
# Letter groups in the order of the trie's levels: frequent letters alone, rare ones together.
GROUPS = ("e", "n", "t", "a", "i", "o", "rs", "h", "dl", "ucg", "mbpfwvykjqxz")
# Words that a branch holds on average; a level divides branches by about three.
BRANCH_WORDS = 20_000
LEVEL_FACTOR = 3
# Words looked up, and pairs of words compared, at a time.
SEARCHED = COMPARED = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters, with only A-Z lower-cased; none for a null text."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTER_RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The distinct words of a column ``word`` that are long and frequent enough, with their forms.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (words one edit away), ``form`` and
    ``form_n`` (the most frequent of those, ties to the first in code-point order, if it
    occurs at least twice as often, else null) and ``root`` (the last of the forms that
    follow from the word, itself without any).  Null words count as none.
    """
    counted = stored(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    near = near_words(counted)
    frequent = F.col("near_n") >= FORM_FACTOR * F.col("n")
    formed = stored(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("near")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n")
        )
    )
    return formed.join(_roots(formed), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(formed: DataFrame) -> DataFrame:
    """``word`` and ``root`` of every word with a form.

    Each round follows twice as many forms as the last.  Forms occur ever more
    often, so chains are short and a few rounds reach all ends.
    """
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = found.select("word", "root")
        if found.where("moved").isEmpty():
            return links


def near_words(counted: DataFrame) -> DataFrame:
    """For each ``word`` with neighbours their number ``n_near`` and the most frequent, ``near`` with ``near_n``."""
    levels = min(len(GROUPS), max(1, round(log(max(1, counted.count() / BRANCH_WORDS), LEVEL_FACTOR))))
    branch = [F.length("word"), *[_held("word", group) for group in GROUPS[:levels]]]
    moves = F.array(*[F.array(*[at + step for at, step in zip(branch, move)]) for move in _moves(levels)])
    visits = counted.select("word", "n", F.posexplode(moves).alias("move", "branch")).where(F.forall("branch", lambda held: held >= 0))
    found = visits.select("word", "n", (F.col("move") == 0).alias("at_home"), "branch").groupBy("branch").applyInPandas(_search_branch, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _held(word: str, group: str) -> Column:
    """How many letters of a group a word holds."""
    return F.length(word) - F.length(F.translate(word, group, ""))


def _moves(levels: int) -> list[tuple[int, ...]]:
    """How one edit can change a branch's name, the unchanged one first.

    Of a change and its reverse only one is listed, so two words of different
    branches meet once.
    """
    moves = []
    for surplus, deficit in product(range(-1, levels), repeat=2):  # -1: at a deeper level, or not at all
        change = [0] * levels
        for place, step in ((surplus, 1), (deficit, -1)):
            if place >= 0:
                change[place] += step
        for longer in {0, 1 if deficit < 0 else 0}:
            moves.append((longer, *change))
    return sorted({move for move in moves if move >= (0,) * len(move)})


def _search_branch(rows: pd.DataFrame) -> pd.DataFrame:
    """Look up every visitor of a branch among the words that live there."""
    words, counts, at_home = rows["word"].to_numpy(str), rows["n"].to_numpy(), rows["at_home"].to_numpy()
    home = np.flatnonzero(at_home)
    pairs = [np.empty((0, 2), np.int64)]
    if len(home):
        letters = words.view(np.uint32).reshape(len(words), -1)
        pairs += Trie(letters, home).near(np.arange(len(words)))
    found = np.concatenate(pairs)
    # Words at home find each other both ways; visitors must be told to them.
    found = np.concatenate([found, found[~at_home[found[:, 0]]][:, ::-1]])
    order = np.lexsort((words[found[:, 1]], -counts[found[:, 1]], found[:, 0]))
    word, first, number = np.unique(found[order, 0], return_index=True, return_counts=True)
    best = found[order][first, 1]
    return pd.DataFrame({"word": words[word], "n_near": number, "near": words[best], "near_n": counts[best]})


class Trie:
    """Words by their successive letter-group counts; a leaf holds words with the same counts."""

    def __init__(self, letters: np.ndarray, members: np.ndarray) -> None:
        self._letters = letters
        group_of = {ord(letter): level for level, group in enumerate(GROUPS) for letter in group}
        # Letters of no group make up the last level.
        self._held = np.zeros((len(letters), len(GROUPS) + 1), np.int64)
        for letter in np.unique(letters[letters > 0]):
            self._held[:, group_of.get(int(letter), len(GROUPS))] += (letters == letter).sum(1)
        self._width = int(self._held.max()) + 2
        node, self._children = np.zeros(len(members), np.int64), []
        for level in range(self._held.shape[1]):
            edges, node = np.unique(node * self._width + self._held[members, level], return_inverse=True)
            self._children.append(edges)
        order = np.argsort(node, kind="stable")
        self._members, self._leaves = members[order], np.searchsorted(node[order], np.arange(len(self._children[-1]) + 1))

    def near(self, words: np.ndarray) -> list[np.ndarray]:
        """Pairs of a word and a member exactly one edit apart.

        The search goes down depth first, with a block of words at a time.
        """
        ones, found = np.ones(len(words), np.int64), []
        stack = [(0, np.stack([words, 0 * ones, ones, ones]))]
        while stack:
            level, states = stack.pop()
            if level == len(self._children):
                found += self._verified(states[0], states[1])
            elif states.shape[1] > SEARCHED:
                stack += [(level, half) for half in np.array_split(states, 2, axis=1)]
            elif states.shape[1]:
                stack.append((level + 1, self._below(level, states)))
        return found

    def _below(self, level: int, states: np.ndarray) -> np.ndarray:
        """The children each word can go on to, and what is left of its budget there."""
        word, node, surplus, deficit = states
        held, edges, below = self._held[word, level], self._children[level], []
        for step, able in ((0, held >= 0), (1, surplus > 0), (-1, (deficit > 0) & (held > 0))):
            able = np.flatnonzero(able)
            wanted = node[able] * self._width + held[able] + step
            child = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
            there = edges[child] == wanted
            able = able[there]
            below.append(np.stack([word[able], child[there], surplus[able] - (step > 0), deficit[able] - (step < 0)]))
        return np.concatenate(below, axis=1)

    def _verified(self, words: np.ndarray, leaf: np.ndarray):
        """Pairs of each word with its leaf's members that one edit turns into each other."""
        sizes = self._leaves[leaf + 1] - self._leaves[leaf]
        ends = np.cumsum(sizes)
        for start in range(0, int(ends[-1]), COMPARED):
            pair = np.arange(start, min(start + COMPARED, int(ends[-1])))
            of = np.searchsorted(ends, pair, side="right")
            word, member = words[of], self._members[self._leaves[leaf[of]] + pair - (ends[of] - sizes[of])]
            near = one_edit_apart(self._letters[word], self._letters[member])
            yield np.column_stack([word[near], member[near]])


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether words, as rows of letters padded with zeros, differ by one inserted, deleted or replaced letter."""
    differ = left != right
    first = differ.argmax(1)
    longer = (left > 0).sum(1) - (right > 0).sum(1)
    behind = np.arange(left.shape[1] - 1) >= first[:, None]
    replaced = (longer == 0) & (differ.sum(1) == 1)
    deleted = (longer == 1) & ~((left[:, 1:] != right[:, :-1]) & behind).any(1)
    inserted = (longer == -1) & ~((right[:, 1:] != left[:, :-1]) & behind).any(1)
    return replaced | deleted | inserted
