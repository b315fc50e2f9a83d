"""Helpers for building document keys and passing input columns through an operator without name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOCUMENT_KEY = ["doc", "digest"]

_NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> list[Column]:
    """Return two non-null numeric columns that identify a document and sort by ``doc_id``, nulls last.

    Ids may be null or duplicated, so the key includes a text hash. Rows with the same id and text are one document.
    """
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(doc_id, "text", col("text").isNull())
    return [
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("doc"),
        text_hash.alias("digest"),
    ]


def wrap_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return df.select(struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, result_columns: Sequence[str] = ()) -> DataFrame:
    """Undo ``wrap_rows``. Each of ``result_columns`` replaces the input column of the same name, or is appended."""
    row = col("row")
    for name in result_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")
