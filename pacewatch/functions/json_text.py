"""Lossless JSON serialisation and strict JSON parsing.

On its own, ``from_json`` ignores trailing content after the first value, coerces any value into
a string field, and accepts the string ``"NaN"`` as a number.
"""

import re
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from pacewatch.functions.values import ColumnOrName, to_column, first_failed_check
from pacewatch.schemas import DOUBLE, LONG, STRING, build_schema

# By default Spark writes timestamps in the session time zone, truncated to milliseconds.
UTC_MICROS_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "false",
}


class _JsonType(NamedTuple):
    plain_spelling: str
    variant_types: tuple[str, ...]


_SHORT_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17}+)"
_JSON_TYPES = {
    STRING: _JsonType(r'"[^"\\\x00-\x1f]*+"', ("STRING",)),
    LONG: _JsonType(_SHORT_INTEGER_PATTERN, ("BIGINT",)),
    DOUBLE: _JsonType(
        _SHORT_INTEGER_PATTERN + r"(?:\.[0-9]{1,30}+)?+",
        ("BIGINT", "DECIMAL", "DOUBLE"),
    ),
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_object(value: ColumnOrName, schema: StructType) -> Column:
    """Parse bytes into a struct of the schema's string, long and double fields, plus ``fault``.

    ``fault`` is ``not_json`` unless the bytes are exactly one UTF-8 JSON object (an unquoted NaN
    is allowed), and ``wrong_type`` if a field's value does not match its type in ``schema``.
    Missing fields are null and unknown fields are ignored.

    Nearly all objects are simple enough to validate with a regex and take the fast path. The
    rest fall back to slower variant-based parsing.
    """
    text = try_validate_utf8(to_column(value).cast("string"))
    fast_path = from_json(text, build_schema(schema, fault=STRING))
    return when(text.rlike(_build_simple_object_pattern(schema)), fast_path).otherwise(
        _parse_via_variant(text, schema)
    )


def _build_simple_object_pattern(schema: StructType) -> str:
    """Build a regex for objects with only known fields, each a simple literal of its type."""
    member_pattern = "|".join(
        f'"{re.escape(field.name)}": ?{_JSON_TYPES[field.dataType].plain_spelling}'
        for field in schema
    )
    return rf'\A\{{(?:(?:{member_pattern})(?:, ?(?=")|(?=\}})))++\}}\z'


def _parse_via_variant(text: Column, schema: StructType) -> Column:
    """Parse ``[<text>, {"_seal": <hash of text>}]`` into variants, which preserve JSON types.

    The ``_seal`` sentinel is the second element only if the text is exactly one JSON value.
    """
    variant_schema = build_schema(
        **dict.fromkeys([*schema.names, "_seal"], VariantType())
    )
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    # The parser option that allows an unquoted NaN also accepts Infinity and +INF.
    has_unquoted_inf = regexp_replace(text, _STRING_PATTERN, "").contains("I")

    def validate_and_cast(values: Column) -> Column:
        body = get(values, 0)
        parsed_sentinel = get(values, 1)["_seal"].try_cast("bigint")
        fault = first_failed_check(
            not_json=body.isNull()
            | ~parsed_sentinel.eqNullSafe(sentinel)
            | has_unquoted_inf,
            wrong_type=reduce(or_, (_is_mistyped(body, field) for field in schema)),
        )
        columns = (
            body[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        )
        return struct(*columns, fault.alias("fault"))

    values = from_json(
        wrapped, ArrayType(variant_schema), {"allowSingleQuotes": "false"}
    )
    # Bind the values through transform so the JSON is parsed once rather than per reference.
    return get(transform(array(values), validate_and_cast), 0)


def _is_mistyped(body: Column, field: StructField) -> Column:
    actual_type = substring_index(schema_of_variant(body[field.name]), "(", 1)
    return ~actual_type.isin("VOID", *_JSON_TYPES[field.dataType].variant_types)
