"""Shared conventions and helpers for document operators.

A document table has an integer ``doc_id`` column, a ``text`` column and any number of arbitrarily named extra columns.

* Null text is treated as empty.
* Documents are ordered by id, with null ids last and ties broken by text hash.
* Rows with the same id and text are duplicates of one document, and each gets that document's result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc_order", "text_hash"]
DOCUMENT_KEY_SCHEMA = "doc_order LONG, text_hash LONG"

_MAX_DOC_ID = (1 << 63) - 1


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, a non-null ``text`` and the ``DOCUMENT_KEY`` columns that identify and order documents.

    The original columns are packed into a struct to avoid name collisions with operator columns.
    Use :func:`restore_columns` to unpack them.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    packed_columns = (
        F.isnull("text") if name == "text" else F.col(quoted(name))
        for name in docs.columns
    )
    return docs.select(
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc_order"),
        F.xxhash64(text).alias("text_hash"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.struct(
            *(column.alias(f"c{i}") for i, column in enumerate(packed_columns))
        ).alias("folded"),
    )


def restore_columns(
    keyed_df: DataFrame, docs: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Reverse :func:`with_document_key`, restoring the original columns of ``docs`` and any null texts.

    If ``text_col`` names a replacement text column, an existing integer ``n_chars`` column is updated to its length.
    """
    columns = {name: F.col("folded")[f"c{i}"] for i, name in enumerate(docs.columns)}
    columns["text"] = F.when(~columns["text"], F.col(text_col))
    if text_col != "text" and dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        columns["n_chars"] = F.length(columns["text"]).cast(
            docs.schema["n_chars"].dataType
        )
    return keyed_df.select(*(column.alias(name) for name, column in columns.items()))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally."""
    return "`{}`".format(name.replace("`", "``"))
