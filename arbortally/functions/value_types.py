"""Strict parsing and type inference for numeric and date strings.

A plain cast is too permissive for field data: it trims spaces, parses the house number `12D` as
12.0 and the year `2016` as a date. Values must therefore match the type's regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?+[0-9]++\z"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _DECIMAL,
    "date": _DATE,
}

# Bit flags for the inferable types, in order of preference.
_TYPE_FLAGS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def try_parse_as(text: Column, type_name: str) -> Column:
    """Parse `text` as the given SQL type, returning null if it is invalid."""
    if type_name not in _TYPE_PATTERNS:
        return text.try_cast(type_name)
    return F.when(text.rlike(_TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with `text`, or null for null input.

    Aggregate with `bit_and` to get the types compatible with an entire column.
    """
    bigint_value = text.try_cast("bigint")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    return (
        # Digits, signs and the decimal point sort before ":", so most text skips regex matching.
        F.when(text >= ":", _type_mask())
        .when(text.rlike(_INTEGER), integer_mask)
        .when(text.rlike(_DECIMAL), _type_mask("double"))
        .when(try_parse_as(text, "date").isNotNull(), _type_mask("date"))
        .when(text.isNotNull(), _type_mask())
    )


def narrowest_type(mask: Column) -> Column:
    """Return the narrowest type name in a `compatible_type_mask` result, defaulting to `string`."""
    candidates = [
        F.when(mask.bitwiseAND(flag) != 0, name) for name, flag in _TYPE_FLAGS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))


def _type_mask(*type_names: str) -> int:
    return sum(_TYPE_FLAGS[name] for name in type_names)
