"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` turns malformed text into null (``from_json`` would give an
object of nulls), and ``schema_of_variant`` exposes the JSON type of a value,
so a number is never mistaken for a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """JSON text -> VARIANT, null when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def json_type(variant: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` ('STRING', 'BIGINT', 'VOID', ...)."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def is_string(variant: Column, path: str) -> Column:
    return F.coalesce(json_type(variant, path) == F.lit("STRING"), F.lit(False))


def get(variant: Column, path: str, dtype: str) -> Column:
    """Value at ``path`` cast to ``dtype``; null when absent or not castable."""
    return F.try_variant_get(variant, path, dtype)


def get_string(variant: Column, path: str) -> Column:
    """A JSON string at ``path``; null for any other JSON type."""
    return F.when(is_string(variant, path), get(variant, path, "string"))


DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def get_number(variant: Column, path: str) -> Column:
    """A JSON number, or a string holding a decimal one, as DOUBLE; otherwise
    null. Casts alone would also take Java's '1.5d' and '0x1p3'."""
    kind = json_type(variant, path)
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    text = (kind == F.lit("STRING")) & get(variant, path, "string").rlike(DECIMAL_TEXT)
    return F.when(numeric | text, get(variant, path, "double"))


def get_integer(variant: Column, path: str) -> Column:
    """A JSON integer, or a string holding only an integer, as BIGINT."""
    kind = json_type(variant, path)
    text = get(variant, path, "string")
    integral_text = (kind == F.lit("STRING")) & text.rlike(r"^[+-]?[0-9]+$")
    integral_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(integral_number | integral_text, get(variant, path, "bigint"))


def get_array(variant: Column, path: str) -> Column:
    """The array at ``path`` as ARRAY<VARIANT>; null when it is not an array."""
    return get(variant, path, "array<variant>")
