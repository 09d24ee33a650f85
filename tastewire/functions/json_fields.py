"""Strict JSON object parsing in which a type mismatch nulls only the affected field."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastewire.functions.once import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Random token that prevents input from spoofing the envelope or a number tag.
_NONCE = f"n{uuid4().hex[-16:]}"

# The subset of the JSON grammar needed by the patterns below.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_SCALAR = rf"{_SPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_SPACE}"
_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_SCALAR}"
_FLAT_VALUE = rf"(?:\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_SPACE})\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}})"

# Spark's parser supports 1,000 levels of nesting; leave headroom for the envelope.
_MAX_PARSER_DEPTH = 990
MAX_DEPTH = 5000


@dataclass(frozen=True)
class FieldType:
    """A field's Spark SQL type and, for non-struct fields, a parser for its string value with numbers tagged."""

    sql_type: str
    from_tagged: Callable[[Column], Column] | None = None


def _parse_integer(value: Column) -> Column:
    return F.regexp_extract(value, rf"\A{_NONCE}(-?\d++)\z", 1).try_cast("bigint")


def _number(value: Column) -> Column:
    return F.regexp_extract(value, rf"\A{_NONCE}(.++)", 1).try_cast("double")


def _parse_whole_number(value: Column) -> Column:
    return F.coalesce(
        _parse_integer(value),
        F.when(_number(value) % 1 == 0, _number(value).try_cast("bigint")),
    )


def _parse_number_or_nan(value: Column) -> Column:
    return F.coalesce(_number(value), F.when(value == "NaN", float("nan")))


def _parse_text(value: Column) -> Column:
    untagged = F.regexp_replace(value, rf'"?{_NONCE}([^"]*+)"?', "$1")
    return F.when(value.contains(_NONCE), untagged).otherwise(value)


# Numbers must be unquoted. INTEGER accepts 3 but not 3.0; WHOLE_NUMBER accepts both.
# TEXT accepts any value and returns its JSON text.
INTEGER = FieldType("BIGINT", _parse_integer)
WHOLE_NUMBER = FieldType("BIGINT", _parse_whole_number)
NUMBER = FieldType("DOUBLE", _number)
NUMBER_OR_NAN = FieldType("DOUBLE", _parse_number_or_nan)
TEXT = FieldType("STRING", _parse_text)


def parse_json_object(text: Column, fields: Mapping[str, FieldType]) -> Column:
    """Parse ``text`` into a struct of ``fields``.

    Return null unless ``text`` is exactly one UTF-8 JSON object nested at most ``MAX_DEPTH`` levels deep.

    Missing fields and fields of the wrong type are null. To isolate type mismatches, numbers are rewritten as tagged
    strings and every field is parsed as a string, which cannot fail and preserves numeric literals as written. If
    there are no ``TEXT`` fields, this is only a fallback for the few objects that do not match the schema.
    """

    def convert_fields(parsed: Column) -> Column:
        columns = (
            (
                field.from_tagged(parsed[name]) if field.from_tagged else parsed[name]
            ).alias(name)
            for name, field in fields.items()
        )
        return F.when(parsed.isNotNull(), F.struct(*columns))

    text = F.try_validate_utf8(text)
    next_number_pattern = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})(?!{_SPACE}:)'
    tagged = F.regexp_replace(
        _limit_nesting_depth(text, fields), next_number_pattern, f'$1"{_NONCE}$2"'
    )
    tagged_types = {
        name: "STRING" if field.from_tagged else field.sql_type
        for name, field in fields.items()
    }
    parsed_per_field = let(_parse_strict(tagged, tagged_types), convert_fields)
    if TEXT in fields.values():
        return parsed_per_field
    return F.coalesce(
        _parse_strict(text, {name: field.sql_type for name, field in fields.items()}),
        parsed_per_field,
    )


def _limit_nesting_depth(text: Column, field_names: Iterable[str]) -> Column:
    """Reduce the nesting depth of ``text`` if it may exceed the parser's limit.

    Well-formed arrays and objects are replaced with null, innermost first. The root object and the values of
    ``field_names`` are not themselves replaced.
    """
    preserved_pattern = (
        rf'\A{_SPACE}\{{|"(?:{"|".join(field_names)})"{_SPACE}:{_SPACE}[\[{{]'
    )
    innermost_pattern = (
        rf'\G((?:{preserved_pattern}|{_STRING}|(?!{_FLAT_VALUE})[^"])*+){_FLAT_VALUE}'
    )
    excess_depth = (
        F.least(F.regexp_count(text, F.lit(r"[\[{]")), F.lit(MAX_DEPTH))
        - _MAX_PARSER_DEPTH
    )
    passes = F.array_repeat(F.lit(True), excess_depth)
    pruned = F.aggregate(
        passes, text, lambda acc, _: F.regexp_replace(acc, innermost_pattern, "$1null")
    )
    return F.when(F.octet_length(text) > 2 * _MAX_PARSER_DEPTH, pruned).otherwise(text)


def _parse_strict(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse ``text`` as a single JSON object. Return null if it has any other content or a field type mismatch.

    ``from_json`` ignores trailing content and returns partial results for malformed objects. To detect both, the text
    is wrapped as the first of two envelope elements; the second, a sentinel, is reached only if the text is one
    well-formed value.
    """

    def unwrap_envelope(envelope: Column) -> Column:
        elements = envelope[_NONCE]
        is_valid = (
            envelope["fault"].isNull()
            & (F.size(elements) == 2)
            & F.get(elements, 1)[_NONCE]
        )
        return F.when(is_valid, F.get(elements, 0).dropFields(_NONCE))

    fields_ddl = ", ".join(
        f"`{name}` {sql_type}" for name, sql_type in field_types.items()
    )
    schema = f"{_NONCE} ARRAY<STRUCT<{fields_ddl}, {_NONCE} BOOLEAN>>, fault STRING"
    wrapped = F.concat(
        F.lit(f'{{"{_NONCE}":['), text, F.lit(f',{{"{_NONCE}":true}}]}}')
    )
    return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_envelope)
