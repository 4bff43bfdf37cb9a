"""Product words for searched words that no product name contains.

Two words at most two edits apart meet on a key that both can derive from
themselves, so a searched word is compared with its likely neighbours only:

- A short known word is filed under itself with up to two characters left
  out.  A searched word that loses the characters it differs in gives the same key.
- A long known word is cut into three pieces.  Two edits leave one piece whole,
  so the searched word holds it, moved by two places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import tokens

MAX_EDITS = 2
# Known words up to this length are filed by what is left of them, longer ones by their pieces.
SHORT_WORD = 15


def unknown_words(requests: DataFrame, known: DataFrame) -> DataFrame:
    """``(token, searches)``: keyword tokens that no product name holds, with the requests that have them."""
    asked = requests.select(F.explode(F.array_distinct(tokens(F.col("keyword")))).alias("token"))
    counts = asked.groupBy("token").agg(F.count(F.lit(1)).alias("searches"))
    return counts.join(known, counts["token"] == known["word"], "left_anti")


def known_words(names: DataFrame) -> DataFrame:
    """``(word, names)``: every token of the tokenised product names, with how many names hold it."""
    return names.select(F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("names"))


def _shorter(word: Column) -> Column:
    """The word with any one character left out."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _remainders(word: Column) -> Column:
    """Keys of a short word: itself and what is left without one or two characters.

    Corrections change less than half of a word, so two characters are only
    left out where three remain, and one where two remain.
    """
    one = F.when(F.length(word) > 2, _shorter(word)).otherwise(F.array().cast("array<string>"))
    two = F.when(F.length(word) > 4, F.flatten(F.transform(one, _shorter))).otherwise(F.array().cast("array<string>"))
    keys = F.array_distinct(F.concat(F.array(word), one, two))
    return F.transform(keys, lambda key: F.struct(F.lit(0).alias("length"), F.lit(0).alias("piece"), key.alias("text")))


def _piece(text: Column, length: Column, piece: Column, shift: Column | int = 0) -> Column:
    """The stretch of ``text`` where a word of ``length`` has its piece 0, 1 or 2, moved by ``shift``."""
    cut = lambda n: F.floor(length * n / (MAX_EDITS + 1)).cast("int")
    stretch = F.substring(text, cut(piece) + 1 + shift, cut(piece + 1) - cut(piece))
    return F.struct(length.alias("length"), piece.alias("piece"), stretch.alias("text"))


def _filed(known: DataFrame) -> DataFrame:
    """Every known word under each of its keys."""
    word, length = F.col("word"), F.length("word")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(MAX_EDITS)), lambda piece: _piece(word, length, piece))
    return known.select("word", "names", F.inline(F.when(length > SHORT_WORD, pieces).otherwise(_remainders(word))))


def _looked_up(unknown: DataFrame) -> DataFrame:
    """Every unknown word under each key that a known word near it can have."""
    word, length = F.col("token"), F.length("token")
    near = F.sequence(F.greatest(length - MAX_EDITS, F.lit(SHORT_WORD + 1)), length + MAX_EDITS)
    moves = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    numbers = F.sequence(F.lit(0), F.lit(MAX_EDITS))
    stretches = F.flatten(F.flatten(F.transform(near, lambda n: F.transform(numbers, lambda piece: F.transform(moves, lambda by: _piece(word, n, piece, by))))))
    # Stretches that would start before the word come from its end; they only add comparisons.
    none = F.array().cast("array<struct<length:int,piece:int,text:string>>")
    short = F.when(length <= SHORT_WORD + MAX_EDITS, _remainders(word)).otherwise(none)
    long = F.when(length + MAX_EDITS > SHORT_WORD, stretches).otherwise(none)
    return unknown.select("token", F.inline(F.array_distinct(F.concat(short, long))))


def search_corrections(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Each unknown word with its nearest known word, or nulls where none is near.

    Near is at most two characters inserted, deleted or replaced, and less than half
    of the word.  Ties go to the word in the most names, then the first by code point.
    """
    edits = F.levenshtein("token", "word", MAX_EDITS)
    met = _looked_up(unknown).join(_filed(known), ["length", "piece", "text"]).select("token", "word", "names", edits.alias("distance"))
    near = met.where((F.col("distance") >= 0) & (2 * F.col("distance") < F.length("token")))
    best = near.groupBy("token").agg(F.min(F.struct("distance", (-F.col("names")).alias("rank"), "word")).alias("best"))
    return unknown.join(best, "token", "left").select("token", "searches", F.col("best.word").alias("suggestion"), F.col("best.distance").alias("distance"))
