"""JSON parsing with Spark variants, which distinguish missing keys from nulls and numbers from numeric strings."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_WHITESPACE = " \t\r\n"
# Marks the end of the input inside a JSON wrapper. Randomly generated so that input data cannot spoof it.
_SENTINEL = f"end_{uuid.uuid4().hex}"

# Spark variant type name prefix -> JSON type.
_JSON_TYPES_BY_PREFIX = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "integer",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def parse_object(text: Column, target_type: str = "variant") -> Column:
    """Parse a single JSON object as ``target_type``, returning null for any other input.

    Spark ignores content after the first JSON value. To detect trailing content, the input is wrapped in an array
    and accepted only if the appended sentinel is parsed as the second element.
    """

    def unwrap(wrapper: Column) -> Column:
        is_single_value = F.try_variant_get(wrapper, "$[1]", "string") == _SENTINEL
        return F.when(is_single_value, F.try_variant_get(wrapper, "$[0]", target_type))

    starts_with_brace = F.ltrim(text, F.lit(_JSON_WHITESPACE)).startswith("{")
    return F.when(
        starts_with_brace,
        _evaluate_once(
            F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]'))),
            unwrap,
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` as a Spark lambda so that ``value`` is evaluated once, however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def parse_struct(text: Column, fields: str) -> Column:
    """Parse a single JSON object into a struct with the DDL schema ``fields``, returning null for any other input.

    ``from_json`` is much faster than variant parsing, but one type mismatch can null out an entire array. Records it
    flags as corrupt therefore fall back to variant parsing, which nulls only the mismatched value.
    """
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "refused",
    }
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, refused string"

    def unwrap_or_reparse(parsed: Column) -> Column:
        value, sentinel_item = (F.get(parsed[_SENTINEL], index) for index in (0, 1))
        fast_path = F.when(sentinel_item[_SENTINEL], value.dropFields(_SENTINEL))
        return F.when(parsed["refused"].isNull(), fast_path).otherwise(
            parse_object(text, f"struct<{fields}>")
        )

    return _evaluate_once(
        F.from_json(wrapped, schema, strict_options), unwrap_or_reparse
    )


def parse_fields(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to variants, returning null for any other input."""
    return parse_object(text, "map<string,variant>")


def get_json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, integer, number, string, array or object.

    Integers have no fraction or exponent and fit in 64 bits. Missing values return SQL null.
    """
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES_BY_PREFIX.items() for name in pair)
    )
    return type_map[F.substring(F.schema_of_variant(value), 1, 3)]
