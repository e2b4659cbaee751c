"""Helpers for identifying documents and preserving their columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of the document key. Spark sorts by these numeric columns much faster than by their struct.
KEY_FIELDS = "doc_id", "text_hash"


def document_key() -> Column:
    """Build a key that identifies a document even when ids are null or duplicated. Keys sort by id, nulls first."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``key`` and a ``doc`` struct, so intermediate columns cannot collide with input columns."""
    return docs.select(document_key(), F.struct("*").alias("doc"))


def unwrap_documents(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the columns packed by ``wrap_documents``, replacing ``text`` if given."""
    doc = F.col("doc") if text is None else F.col("doc").withField("text", text)
    return df.select(doc.alias("doc")).select("doc.*")


def explode_copies(df: DataFrame) -> DataFrame:
    """Restore deduplicated rows by repeating each one ``copies`` times."""
    return df.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def sample_by_hash(sample_size: int, df: DataFrame, *columns: str) -> DataFrame:
    """Deterministically sample about ``sample_size`` rows by hashing ``columns``."""
    return df.filter(
        F.pmod(F.xxhash64(*columns), F.lit(max(df.count(), 1))) < sample_size
    )
