"""Parsing raw records: comma-separated feature lines and JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, an optional fraction (a point and digits), an optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def csv_fields(line: Column, names: Sequence[str]) -> tuple[list[Column], Column]:
    """Split a line at commas into ``len(names)`` trimmed numeric fields.

    Returns the typed field columns and a ``bad`` flag.  A line is good when it
    has exactly that many fields and every field is a decimal number; for a bad
    line every field is null.  Everything is a JVM expression, so parsing runs
    inside generated code on the executors.
    """
    parts = F.transform(F.split(line, ",", -1), lambda p: F.trim(p))
    n = len(names)
    good = (F.size(parts) == n) & F.forall(parts, lambda p: p.rlike(DECIMAL_PATTERN))
    good = F.coalesce(good, F.lit(False))
    fields = [
        F.when(good, F.element_at(parts, i + 1).cast("double")).alias(name)
        for i, name in enumerate(names)
    ]
    return fields, (~good).alias("bad")


def json_text_field(payload: Column, field: str = "text") -> Column:
    """The string value of a top-level field of a JSON object.

    Null for malformed or non-JSON payloads, non-object documents, and a field
    that is absent, null, repeated or not a string.  JSON escapes are resolved.  Parsing
    goes through Spark's VARIANT type, which keeps the JSON value types that a
    string schema would lose.
    """
    # The parser stops after the first value, so the payload is parsed as the only element of an array.  Text that closes this array by
    # itself would still pass; where it may occur, the payload must also be valid inside an object.
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"m":'), payload, F.lit("}")))
    whole = wrapped.isNotNull() & F.variant_get(wrapped, "$[1]", "variant").isNull() & (~payload.rlike(r"\}\s*\]") | inside.isNotNull())
    doc = F.when(whole, wrapped)
    value = F.variant_get(doc, f"$[0].{field}", "variant")
    is_string = F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))
    return F.when(is_string, F.variant_get(doc, f"$[0].{field}", "string"))
