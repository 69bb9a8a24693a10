"""Strict parsing of JSON string columns.

Parsing a JSON object as a map of strings loses the difference between 5 and "5", and the original
number formatting. Parsing it as a variant fails if any nested object has a duplicate key. Valid
JSON is therefore *tagged* before parsing: strings get a leading apostrophe, and numbers become
strings with a trailing one. The first character of a parsed value then identifies its type.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fairrent.functions.numbers import PLAIN_DECIMAL, finite

JSON_TYPES = ("null", "number", "text", "boolean", "nested")

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CONTENT = r'(?:[^"\\]++|\\.)*+'
_SCALAR = rf'"({_CONTENT})"|([-0-9][-+.0-9eE]*+)'
_TAGGED_SCALAR = rf"""(")'({_CONTENT}")|"([^"']++)'["]"""


def count_objects(text: Column) -> Column:
    """Count the elements of a JSON array that contains only objects; otherwise return null.

    On its own, ``from_json`` ignores content after the first value and accepts a single object as
    an array. The text is therefore parsed as the first of two array elements. The second is a
    sentinel containing the hash of the text, which the input cannot forge.
    """
    checksum = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',[{"_seal":"'), checksum, F.lit('"}]]'))

    def count_if_valid(pair: Column) -> Column:
        objects = F.get(pair, 0)
        sentinel = F.get(F.get(pair, 1), 0)
        is_complete = (F.array_size(pair) == 2) & (sentinel["_seal"] == checksum)
        return F.when(
            is_complete & F.forall(objects, lambda obj: obj.isNotNull()),
            F.array_size(objects),
        )

    parsed = F.from_json(wrapped, "array<array<struct<_seal: string>>>", _STRICT)
    return F.transform(F.array(parsed), count_if_valid)[0]


def parse_objects(text: Column) -> Column:
    """Parse a valid JSON array of objects into the tagged objects used by the functions below."""
    tagged = F.regexp_replace(text, _SCALAR, '"$2\'$1"')
    return F.from_json(tagged, "array<map<string, string>>")


def parse_object(text: Column) -> Column:
    """Parse exactly one valid JSON object into a tagged object; otherwise return null."""
    array_text = F.concat(F.lit("["), text, F.lit("]"))
    return F.when(count_objects(array_text) == 1, F.get(parse_objects(array_text), 0))


def has_member(tagged: Column, key: str) -> Column:
    """Check whether an object contains the key, even if its value is null."""
    return F.map_contains_key(tagged, f"'{key}")


def get_member(tagged: Column, key: Column | str) -> Column:
    """Return a key's tagged value (the last, for duplicate keys), or null if missing or null."""
    position_from_end = F.array_position(
        F.reverse(F.map_keys(tagged)), F.concat(F.lit("'"), F.lit(key))
    )
    return F.get(F.map_values(tagged), (F.size(tagged) - position_from_end).cast("int"))


def get_members(tagged: Column, without: Sequence[str] = ()) -> Column:
    """Return an array of (``key``, tagged ``value``) structs. Duplicate keys use the last value."""
    keys = F.map_keys(tagged)
    excluded_keys = [f"'{key}" for key in without]
    included_keys = F.array_except(keys, F.lit(excluded_keys).cast("array<string>"))

    def build_entry(tagged_key: Column) -> Column:
        key = _untag_text(tagged_key)
        return F.struct(key.alias("key"), get_member(tagged, key).alias("value"))

    return F.transform(included_keys, build_entry)


def json_type(value: Column) -> Column:
    """Return the type of a tagged value, as one of ``JSON_TYPES``."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(value.isNull(), "null")
        .when(first_char == "'", "text")
        .when(first_char.isin("{", "["), "nested")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Return a tagged string's text, or JSON for other types. Number formatting is preserved."""
    return (
        F.when(value.startswith("'"), _untag_text(value))
        .when(value.endswith("'"), F.substring_index(value, "'", 1))
        .otherwise(_untag_json(value))
    )


def as_number(value: Column, accept_text: bool = False) -> Column:
    """Cast a tagged number to a finite double; ``accept_text`` also allows plain decimal text."""
    text = _untag_text(value)
    number_text = F.when(~value.startswith("'"), F.substring_index(value, "'", 1))
    if accept_text:
        number_text = number_text.when(text.rlike(PLAIN_DECIMAL), text)
    return finite(number_text.try_cast("double"))


def to_json_object(entries: Column) -> Column:
    """Serialize the result of ``get_members`` to untagged JSON, preserving value types."""

    def quote_string(text: Column) -> Column:
        return F.btrim(F.to_json(F.array(text)), F.lit("[]"))

    def serialize_entry(entry: Column) -> Column:
        key = F.concat(F.lit("'"), entry["key"])
        value = entry["value"]
        is_scalar = value.startswith("'") | value.endswith("'")
        tagged = F.coalesce(
            F.when(is_scalar, quote_string(value)), value, F.lit("null")
        )
        return F.concat_ws(":", quote_string(key), tagged)

    body = F.array_join(F.transform(entries, serialize_entry), ",")
    return _untag_json(F.concat(F.lit("{"), body, F.lit("}")))


def string_array_literal(values: Sequence[str | None]) -> Column:
    """Build a string array literal of any length, sent to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def _untag_text(value: Column) -> Column:
    return F.substr(value, F.lit(2))


def _untag_json(text: Column) -> Column:
    return F.regexp_replace(text, _TAGGED_SCALAR, "$1$2$3")
