"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once per row. A null struct yields null columns.

    With a plain projection, the optimizer inlines the expression into every downstream filter that references it.
    It cannot do so across a generator, so this uses one that yields exactly one row per input row.
    """
    return df.select("*", F.inline(F.array(struct)))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, evaluating each once per row."""
    return with_struct_fields(
        df, F.struct(*(column.alias(name) for name, column in columns.items()))
    )
