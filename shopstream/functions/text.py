"""Search tokens of product names and keywords.

Text is lower-cased (Unicode lower case, nothing else), then read left to
right: each Han character is one token, and each maximal run of other
letters and digits is one token.  Everything else separates tokens.  The
same rule applies to names and keywords, so they meet on equal tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a run of letters and numbers outside the Han script.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
# The same rule in RE2 syntax, for the DuckDB statements.
TOKEN_PATTERN_RE2 = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"


def tokens(text: Column) -> Column:
    """Array of search tokens of a text, repeats kept in order; NULL for NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def clean_word(word: Column) -> Column:
    """A dictionary word trimmed of Unicode white space and lower-cased."""
    return F.lower(F.regexp_replace(word, r"(?U)^\s+|\s+$", ""))
