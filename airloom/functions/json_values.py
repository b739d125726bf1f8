"""Parse JSON so that a type mismatch nulls only the offending value.

On its own, ``from_json`` loses a whole array to one bad element, returns partial results for
truncated documents and ignores trailing content. It is fast, though, so :func:`parse` uses it for
documents that match the schema and falls back to per-value variant decoding for the rest.

In a schema, a variant field distinguishes a missing key from an explicit null. A string field
coerces any value to text; to reject other types, declare a variant and read it with :func:`text`.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    VariantType,
)

from airloom.functions.binding import let
from airloom.functions.numeric import whole
from airloom.schemas import BOOLEAN, STRING, record

_END_SENTINEL = "end_of_document"
_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "misfit",
}


@cache
def parse(content: str, schema: StructType) -> Column:
    """Parse column ``content`` with ``schema``. Return null unless it is one valid JSON object."""
    # Spark stops after the first JSON value. The envelope forces it to read to the end sentinel.
    wrapped = F.concat(
        F.lit('{"found":['), content, F.lit(f'],"{_END_SENTINEL}":true}}')
    )
    envelope_schema = record(
        found=ArrayType(schema), misfit=STRING, **{_END_SENTINEL: BOOLEAN}
    )

    def unwrap(envelope: Column) -> Column:
        matches_schema = (
            envelope["misfit"].isNull()
            & envelope[_END_SENTINEL]
            & (F.array_size(envelope["found"]) == 1)
        )
        fallback = let(
            parse_value(content), lambda value: _decode(value, "", schema)
        ).cast(schema)
        return F.when(matches_schema, envelope["found"][0]).otherwise(fallback)

    return let(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_value(content: Column | str) -> Column:
    """Parse one JSON value as a variant. Return null for invalid JSON or trailing content."""
    envelope = F.try_parse_json(
        F.concat(F.lit("["), content, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return let(
        envelope,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(parsed, "$[0]", "variant"),
        ),
    )


def members(value: Column, path: str = "") -> Column:
    """Extract the object at a variant's dotted ``path`` as a map of variants."""
    return _try_get(value, path, "map<string,variant>")


def get_number(value: Column, path: str = "") -> Column:
    """Extract the number at ``path``. Unlike a cast, this returns null for ``"12"`` and ``true``."""
    return F.to_json(_try_get(value, path, "variant")).try_cast("double")


def text(value: Column, path: str = "") -> Column:
    """Extract the string at ``path``. Casting through binary rejects all other JSON types."""
    return _try_get(value, path, "binary").cast("string")


def _decode(value: Column, path: str, data_type: DataType) -> Column:
    """Recursively decode the value at ``path`` as ``data_type``, with null for type mismatches."""
    match data_type:
        case StructType():
            prefix = f"{path}." if path else ""
            fields = [
                _decode(value, prefix + field.name, field.dataType)
                for field in data_type
            ]
            return F.when(
                _try_get(value, path, "struct<>").isNotNull(), F.struct(*fields)
            )
        case ArrayType():
            elements = _try_get(value, path, "array<variant>")
            return F.transform(
                elements, lambda element: _decode(element, "", data_type.elementType)
            )
        case StringType() | VariantType():
            return _try_get(value, path, data_type.simpleString())
        case DoubleType():
            return get_number(value, path)
        case IntegralType():
            return whole(get_number(value, path), data_type)
        case BooleanType():
            literal = F.to_json(_try_get(value, path, "variant"))
            return F.when(literal.isin("true", "false"), literal == "true")
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}.")


def _try_get(value: Column, path: str, target_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", target_type)
