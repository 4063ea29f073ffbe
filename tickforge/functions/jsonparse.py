"""Strict JSON parsing of ticker payloads with built-in expressions only.

A payload is accepted when it is valid UTF-8 holding exactly one JSON object.
Keys match case-sensitively. String fields must be JSON strings, long fields JSON
integers, double fields JSON numbers (bare NaN and Infinity included); any other
value parses as null while the rest of the object is kept.

`from_json` alone is lenient in three ways: it ignores text after the first
value, renders non-string values of string fields as text and accepts the quoted
strings "NaN"/"Infinity" for doubles. Wrapping the payload in brackets and
parsing an array of structs rejects trailing data in the same single pass; the
two remaining cases are rare and are checked by the value's JSON type only on the
rows that could be affected (CASE WHEN evaluates the check lazily).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A parsed string that could be the text of a non-string JSON value.
_NON_STRING_TEXT = r"^(-?[0-9]|[\[{]|true$|false$)"


_STRICT = {"allowSingleQuotes": "false"}

# Times in ms beyond this cannot be held as a timestamp; such a value reads as null, like any other that is no time.
MAX_MS = 9_000_000_000_000_000


def as_text(value: Column) -> Column:
    """Binary payload to string; null unless it is valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


_BLANKS = " \t\r\n"


def first_char(text: Column) -> Column:
    """First non-blank character."""
    return F.substring(F.ltrim(text, F.lit(_BLANKS)), 1, 1)


def last_char(text: Column) -> Column:
    """Last non-blank character."""
    return F.substring(F.rtrim(text, F.lit(_BLANKS)), -1, 1)


def _ends_like_object(text: Column) -> Column:
    # Most payloads end with the brace itself, so the text is rarely trimmed.
    return text.endswith("}") | F.rtrim(text, F.lit(_BLANKS)).endswith("}")


def object_array(text: Column, schema: T.StructType) -> Column:
    """Parse `[text]` as an array of `schema` structs (one pass, partial results)."""
    return F.from_json(_wrapped(text), T.ArrayType(schema), _STRICT)


def object_from_array(arr: Column, text: Column) -> Column:
    """The single parsed object, or null when the payload is not exactly one object."""
    first = F.get(arr, 0)
    ok = (F.size(arr) == 1) & first.isNotNull() & _ends_like_object(text)
    return F.when(ok, first)


def is_single_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value of any kind."""
    arr = F.from_json(_wrapped(text), T.ArrayType(T.StringType()), _STRICT)
    return F.coalesce(F.size(arr) == 1, F.lit(False))


def one_json_value(text: Column) -> Column:
    """Exactly one JSON value of any kind: the text parses as one array element,
    and its first and last non-blank characters belong to the same value.

    Meant for the rare rows that are not objects; it parses the text again."""
    first, last = first_char(text), last_char(text)
    brackets = (
        ((first == "{") & (last == "}")) | ((first == "[") & (last == "]"))
        | ((first == '"') & (last == '"'))
        | (~first.isin("{", "[", '"') & ~last.isin("}", "]", '"'))
    )
    return is_single_json_value(text) & brackets


def _is_json_string(text: Column, key: str) -> Column:
    """Whether the object's own value for `key` is a JSON string; meant for the few rows in doubt."""
    # Variants know no bare NaN or Infinity. One inside a string may be replaced as well, which changes no type.
    known = F.regexp_replace(text, r"([:,\[][ \t\r\n]*)[-+]?(?:NaN|INF|Infinity)", "$1null")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(known), f"$.{key}", "variant"))
    # Nor repeated keys, of which the last one counts.
    last = F.regexp_extract(text, rf'(?s)^.*"{key}"[ \t\r\n]*:[ \t\r\n]*(.)', 1)
    return F.coalesce(kind == "STRING", last == '"')


def strict_field(obj: Column, text: Column, name: str, dtype: T.DataType) -> Column:
    """One field of the parsed object with exact JSON-type rules applied.

    The costly check stands in a branch of its own. Beside another condition it would be a common part of
    all fields, which Spark computes for every row."""
    v = obj.getField(name)
    if isinstance(dtype, T.StringType):
        return F.when(v.rlike(_NON_STRING_TEXT), F.when(_is_json_string(text, name), v)).otherwise(v)
    if isinstance(dtype, T.DoubleType):
        special = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
        return F.when(special, F.when(~_is_json_string(text, name), v)).otherwise(v)
    if isinstance(dtype, T.LongType):
        return F.when(v.between(-MAX_MS, MAX_MS), v)
    return v
