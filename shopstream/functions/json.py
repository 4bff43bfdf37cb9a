"""JSON checks for topic records.

Records are parsed once into a VARIANT, which keeps the JSON type of every
field.  That tells a string ``"5"`` from a number ``5`` and an integer from a
fraction, which typed ``from_json`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# VARIANT type names of JSON integers that fit a BIGINT.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Closes the array that a record is parsed in; no record holds it by chance.
_END = "end-of-record-5f0c1a"


def parse_enclosed(value: Column) -> Column:
    """VARIANT of ``[value, end]``; NULL if the text opens no object or is not valid JSON there.

    The parser stops after the first value, so text behind an object would go
    unnoticed if the object were parsed on its own.  Objects are told by their
    brace: asking a VARIANT for its type describes every field first.
    """
    opens_object = F.ltrim(value, F.lit(" \t\n\r")).startswith("{")
    return F.when(opens_object, F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]'))))


def whole_object(enclosed: Column) -> Column:
    """VARIANT of the record if it is one JSON object and nothing else, else NULL."""
    whole = F.try_variant_get(enclosed, "$[1]", "string") == F.lit(_END)
    return F.when(whole, F.variant_get(enclosed, "$[0]", "variant"))


def field_type(variant: Column, name: str) -> Column:
    """VARIANT type name of a top-level field; NULL when missing, 'VOID' for null."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{name}", "variant"))


def string_field(variant: Column, name: str) -> Column:
    """Text of a top-level field as sent; NULL when missing or JSON null."""
    return F.try_variant_get(variant, f"$.{name}", "string")
