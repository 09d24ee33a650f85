"""CSV field parsers that return null for malformed fields instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'
_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN"


def split_csv_fields(line: Column) -> Column:
    """Split ``line`` on commas outside double quotes, preserving quotes and whitespace."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def parse_csv_integer(field: Column) -> Column:
    """Parse an optionally signed integer as BIGINT. Return null if it is malformed or overflows 64 bits."""
    return _extract_value(field, _INTEGER).try_cast("bigint")


def parse_csv_float(field: Column) -> Column:
    """Parse a number or ``NaN`` as FLOAT. Return null for anything else."""
    return _extract_value(field, _NUMBER).try_cast("float")


def _extract_value(field: Column, pattern: str) -> Column:
    # A cast alone is too permissive: it also accepts "4f", "inf" and hexadecimal numbers.
    return F.when(
        field.rlike(rf'\A *+("?) *+(?:{pattern}) *+\1 *+\z'),
        F.btrim(field, F.lit(' "')),
    )
