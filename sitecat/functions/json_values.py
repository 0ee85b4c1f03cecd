"""Strict JSON parsing and typed accessors for the parsed values.

Spark's JSON functions are permissive: they accept single quotes and trailing text, return partial results
for malformed documents, and give the same string for ``true`` and ``"true"``. Landed responses need strict
validation, so values are parsed as *tokens*: a JSON string becomes its text prefixed with an apostrophe,
and any other value stays as JSON text. Every accessor here returns null for a token of the wrong type.
Spark's variant type would also preserve types, but is slower to read and rejects objects with duplicate keys.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sitecat.functions.columns import evaluate_once
from sitecat.functions.numbers import finite_or_null
from sitecat.functions.text import null_if_empty
from sitecat.functions.times import parse_instant

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_KEY = f"end-{uuid4().hex}"

_STRING_MARKER = "'"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Captures everything through the opening quote of the next non-key string, then the rest of that string.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+")({_REST_OF_STRING})'
# These match a decimal that may exceed the precision or range of a double, and everything before it.
_DECIMAL = r"(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+(?:[,\]}]|\z))"
_LONG_DECIMAL = "-?(?=[0-9.]{16}|[0-9.]++[eE][+-]?[0-9]{3})" + _DECIMAL
_NEXT_LONG_DECIMAL = rf'\G((?:[^"0-9-]++|"{_REST_OF_STRING}|(?!{_LONG_DECIMAL})[0-9.eE+-]++)*+)({_LONG_DECIMAL})'
_INTEGER = r"\A-?(0|[1-9][0-9]*+)\z"
_NUMBER = rf"\A{_STRING_MARKER}?(-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?)\z"


def _parse_with_sentinel(text: Column, schema: str) -> Column:
    """Parse the text as the first member of a wrapper object whose second member has a random sentinel key.

    The parser returns exactly those two members only if the text is a single complete JSON value.
    """
    wrapped = F.concat(
        F.lit('{"members":{"value":'), text, F.lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    return F.from_json(
        wrapped, f"members map<string, {schema}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _is_complete(parsed: Column) -> Column:
    return parsed["corrupt"].isNull() & F.map_keys(parsed["members"]).eqNullSafe(
        F.lit(["value", _SENTINEL_KEY])
    )


def is_json(text: Column) -> Column:
    """Return whether the text is a single complete JSON value. False for null."""
    return evaluate_once(_parse_with_sentinel(text, "string"), _is_complete)


def parse_json(text: Column, schema: str) -> Column:
    """Parse the text as the DDL type ``schema``; null unless the entire text is one value matching the schema."""
    return evaluate_once(
        _parse_with_sentinel(text, schema),
        lambda parsed: F.when(_is_complete(parsed), parsed["members"]["value"]),
    )


def parse_tokens(text: Column, schema: str) -> Column:
    """Like ``parse_json``, but return a token for every string in the schema."""
    marked_text = F.regexp_replace(text, _NEXT_STRING_VALUE, f"$1{_STRING_MARKER}$2")
    # Quote long decimals to preserve their exact text; the parser would otherwise round them.
    return parse_json(
        F.regexp_replace(marked_text, _NEXT_LONG_DECIMAL, '$1"$2"'), schema
    )


def get_json_token(token: Column, path: str) -> Column:
    """Extract the token at a JSON path such as ``$[0].name`` from an object or array; null if missing."""
    return F.get_json_object(token, path)


def as_string(token: Column) -> Column:
    return F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))


def as_text(token: Column) -> Column:
    """Return the value of a string token, or the JSON text of any other token."""
    marker_pattern = rf'\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+)(?:("){_STRING_MARKER}({_REST_OF_STRING})|"([^"]*+)")'
    return F.coalesce(
        as_string(token), F.regexp_replace(token, marker_pattern, "$1$2$3$4")
    )


def as_digits(token: Column) -> Column:
    """Return a JSON integer of any size as a decimal string."""
    return F.when(token.rlike(_INTEGER), token)


def as_integer(token: Column) -> Column:
    """Return a JSON integer as a bigint; null if it overflows 64 bits."""
    return as_digits(token).try_cast("bigint")


def as_number(token: Column) -> Column:
    """Return an unquoted JSON number as a double."""
    return token.try_cast("double")


def cast_token(token: Column, target_type: DataType) -> Column:
    """Cast a record field's token to the target type, tolerating differences in how servers serialize values.

    Strings may arrive as integers, numbers may be quoted, and integers may arrive as ``32.0``.
    """
    match target_type.simpleString():
        case "string":
            return F.coalesce(as_string(token), as_digits(token))
        case "boolean":
            return F.when(token.isin("true", "false"), token == "true")
        case "timestamp":
            return parse_instant(as_string(token))
        case "double":
            return finite_or_null(_number_text(token).try_cast("double"))
        case "int" | "bigint":
            return F.coalesce(
                as_digits(token).try_cast(target_type),
                evaluate_once(_number_text(token), _integral_or_null).try_cast(
                    target_type
                ),
            )
    raise TypeError(f"no JSON reading for columns of type {target_type.simpleString()}")


def _number_text(token: Column) -> Column:
    """Extract the text of a quoted or unquoted JSON number."""
    return null_if_empty(F.regexp_extract(token, _NUMBER, 1))


def _integral_or_null(number_text: Column) -> Column:
    decimal_value = number_text.try_cast("decimal(38,19)")
    return F.when(
        (number_text.try_cast("double") % 1 == 0) & (decimal_value % 1 == 0),
        decimal_value,
    )
