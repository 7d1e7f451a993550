"""Join per-document results back to the source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.bloom import sparse_lookup

DOC_KEY = ["id", "text_hash"]
"""Join key that distinguishes documents sharing an id. Wrapping the id in a struct makes joins null-safe."""


def key_columns() -> list[Column]:
    return [F.struct("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")]


def join_findings(docs: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left join the documents, each packed into a ``row`` struct, to ``findings_df``.

    ``findings_df`` must have at most one row per ``DOC_KEY``. Unmatched documents are not shuffled.
    """
    keyed_df = docs.select(F.struct("*").alias("row"), *key_columns())
    return sparse_lookup(keyed_df, findings_df, DOC_KEY, origin=keyed_df.select("id"))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``excluded_df`` (an anti join)."""
    flags_df = excluded_df.select(*DOC_KEY, F.lit(True).alias("unwanted")).distinct()
    return join_findings(docs, flags_df).where(F.isnull("unwanted")).select("row.*")


def replace_text(row: Column, columns: list[str], text: Column) -> Column:
    """Replace ``text`` in a document struct, and update ``n_chars`` if it is in ``columns``."""
    row = row.withField("text", text)
    return (
        row.withField("n_chars", F.length(text).cast("long"))
        if "n_chars" in columns
        else row
    )
