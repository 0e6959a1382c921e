"""Changing the texts of some documents, whatever other columns they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import travelling


def edit_texts(documents: DataFrame, edits: DataFrame, edited: Column) -> DataFrame:
    """The documents with new texts where `edits` (doc_id, version, ...) has a row; all rows and columns stay.

    version is a hash of the text before. `edited` is the new text, built from
    document.text and the columns of `edits`. An n_chars column is counted anew for
    texts that change. Null texts and rows without doc_id stay as they are.
    """
    # Each document travels as one struct, so that its columns can have any name.
    nested = documents.select(F.struct("*").alias("document"))
    same_text = (F.col("document.doc_id") == F.col("doc_id")) & (F.xxhash64("document.text") == F.col("version"))
    joined = nested.join(travelling(edits), same_text, "left")
    joined = joined.select("document", F.when(F.col("version").isNotNull(), edited).alias("edited"))
    columns = {name: F.col("document").getField(name) for name in documents.columns}
    columns["text"] = F.coalesce("edited", columns["text"])
    if "n_chars" in columns:
        counted = F.length("edited").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("edited").isNull(), columns["n_chars"]).otherwise(counted)
    return joined.select(*(column.alias(name) for name, column in columns.items()))
