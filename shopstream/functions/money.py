"""Money: amounts arrive as text and are summed as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"


def parse_amount(text: Column) -> Column:
    """DECIMAL(18,2) of a numeric text; NULL when null, empty or not a number."""
    return F.when(text != "", text.try_cast(AMOUNT_TYPE))


def exact_sum_as_double(amount: Column) -> Column:
    """Sum decimals exactly and convert only the total to DOUBLE."""
    return F.sum(amount).cast("double")
