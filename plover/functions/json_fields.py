"""Binding JSON text to typed fields with explicit accept/reject rules.

Text is parsed once into a VARIANT (``try_parse_json``); each field's JSON type is
read from the variant, so the rules can tell a number from a numeric string and a
missing field from an explicit ``null``. Everything stays a JVM expression.

Rules per target type:

* text: a JSON string as is, a number as its text; missing or null gives null;
  anything else (boolean, object, array) rejects the record.
* double: a number, or a string holding a number; missing or null gives 0.0.
* integer: an integer, or a string holding an integer that fits 32 bits;
  missing or null gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_JSON_SPACE = " \t\n\r"


def parse_object(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON object (white space around allowed), else null.

    The parser stops after the first complete value and ignores what follows. The text is
    therefore read as the first element of an array that a hash of the text ends: anything
    after the object leaves the hash in another place or out of the array.
    """
    seal = F.xxhash64(text)
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    sealed = F.try_variant_get(v, "$[1]", "bigint") == seal
    return F.when(F.btrim(text, F.lit(_JSON_SPACE)).startswith("{") & sealed, F.variant_get(v, "$[0]", "variant"))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def kind(obj: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...>,
    VOID for an explicit null, and null when the field is absent."""
    return F.schema_of_variant(F.variant_get(obj, _path(name), "variant"))


def _missing(k: Column) -> Column:
    return k.isNull() | (k == F.lit("VOID"))


def text_field(obj: Column, name: str, k: Column | None = None) -> tuple[Column, Column]:
    """Value and whether it is acceptable; ``k`` is the field's ``kind`` where a column holds it already."""
    k = kind(obj, name) if k is None else k
    ok = _missing(k) | (k == F.lit("STRING")) | k.rlike(_NUMBER_KINDS)
    value = F.when(~_missing(k) & ok, F.try_variant_get(obj, _path(name), "string"))
    return value, ok


def string_only_field(obj: Column, name: str) -> Column:
    """The field when it is a JSON string, else null (never rejects)."""
    k = kind(obj, name)
    return F.when(k == F.lit("STRING"), F.try_variant_get(obj, _path(name), "string"))


def double_field(obj: Column, name: str, k: Column | None = None) -> tuple[Column, Column]:
    k = kind(obj, name) if k is None else k
    as_text = F.try_variant_get(obj, _path(name), "string")
    value = (F.when(_missing(k), F.lit(0.0))
             .when(k.rlike(_NUMBER_KINDS), F.try_variant_get(obj, _path(name), "double"))
             .when((k == F.lit("STRING")) & as_text.rlike(_DECIMAL_TEXT), F.trim(as_text).try_cast("double")))
    return value, value.isNotNull()


def int_field(obj: Column, name: str, k: Column | None = None) -> tuple[Column, Column]:
    k = kind(obj, name) if k is None else k
    as_text = F.try_variant_get(obj, _path(name), "string")
    value = (F.when(_missing(k), F.lit(0))
             .when(k.rlike(_INTEGER_KINDS), F.try_variant_get(obj, _path(name), "int"))
             .when((k == F.lit("STRING")) & as_text.rlike(_INTEGER_TEXT), F.trim(as_text).try_cast("int")))
    return value.cast("int"), value.isNotNull()
