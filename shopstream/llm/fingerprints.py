"""Order-free document fingerprints that can be updated paragraph by paragraph.

A fingerprint is a vector of sums.  Every paragraph adds its own vector, so
the order of paragraphs does not matter, and inserting or deleting a paragraph
adds or subtracts one vector without reading the rest of the text.

- Eight lanes modulo 2**32 sum independent hashes of each paragraph.  They
  decide equality.
- 64 lanes modulo 2**32 sum one signed mark per group of three words in a row,
  placed by the group's hash.  Groups end with their paragraph.  Texts that share
  wording share marks, so the cosine of these lanes tells how alike two texts are.

Everything is a column expression, so any frame with a text column can use it.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_LANES, MARK_LANES, MODULUS = 8, 64, 2**32


def paragraph_sums(text: Column) -> Column:
    """The fingerprint vector (ARRAY<BIGINT>) of a text; null counts as empty.

    Paragraphs are the text's lines, each with its line feed: a text's
    fingerprint is the sum of its paragraphs' fingerprints.
    """
    hashes = _once(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda paragraphs: F.array(*[_total(paragraphs, lambda p, seed=seed: F.pmod(F.xxhash64(F.lit(seed), p), F.lit(MODULUS))) for seed in range(HASH_LANES)]),
    )
    # Every line feed is a word of its own, also one after the last paragraph.
    spaced = F.concat(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" \n ")), F.lit(" \n"))
    # An even code adds one to its lane, the odd code after it takes one away.  Counting by
    # removal keeps the loop over groups out of lambda functions.
    codes = _once(F.array_remove(F.split(spaced, r"[^\S\n]+"), ""), lambda words: F.transform(words, lambda word, i: _code(word, F.get(words, i + 1), F.get(words, i + 2))))
    marks = _once(codes, lambda found: F.transform(
        F.sequence(F.lit(0), F.lit(MARK_LANES - 1)),
        lambda lane: (F.size(F.array_remove(found, lane * 2 + 1)) - F.size(F.array_remove(found, lane * 2))).cast("bigint"),
    ))
    return _modulo(F.concat(hashes, marks))


def _code(word: Column, second: Column, third: Column) -> Column:
    """The code of the group that starts with a word; null for a line feed."""
    return F.when(word != "\n", F.pmod(F.xxhash64(word, second, F.when(second != "\n", third)), F.lit(2 * MARK_LANES)).cast("int"))


def added(left: Column, right: Column) -> Column:
    """The fingerprint of two texts' paragraphs taken together."""
    return _modulo(F.zip_with(left, right, lambda a, b: a + b))


def removed(left: Column, right: Column) -> Column:
    """The fingerprint after deleting the paragraphs behind ``right``."""
    return _modulo(F.zip_with(left, right, lambda a, b: a - b))


def as_text(sums: Column) -> Column:
    """A fingerprint vector as one lower-case hexadecimal string."""
    return F.lower(F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """0 to 1: 1 for equal fingerprints, near 0 for texts without common wording."""
    return _once(F.struct(left.alias("left"), right.alias("right")), lambda pair: _likeness(pair["left"], pair["right"]))


def _likeness(left: Column, right: Column) -> Column:
    a, b = _marks(left), _marks(right)
    norms = F.sqrt(_total(a, lambda x: x * x, 0.0)) * F.sqrt(_total(b, lambda x: x * x, 0.0))
    cosine = _total(F.zip_with(a, b, lambda x, y: x * y), lambda x: x, 0.0) / F.nullif(norms, F.lit(0.0))
    return F.when(left == right, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(items: Column, value, zero: int | float = 0) -> Column:
    return F.aggregate(items, F.lit(zero).cast("double" if isinstance(zero, float) else "bigint"), lambda total, item: total + value(item))


def _modulo(lanes: Column) -> Column:
    return F.transform(lanes, lambda x: F.pmod(x, F.lit(MODULUS).cast("bigint")))


def _marks(sums: Column) -> Column:
    """The mark lanes as signed numbers."""
    return F.transform(F.slice(sums, HASH_LANES + 1, MARK_LANES), lambda x: F.when(x >= MODULUS // 2, x - MODULUS).otherwise(x).cast("double"))
