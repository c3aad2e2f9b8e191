"""Corpus table names and shared helpers for document operators.

A document is a row with a ``doc_id`` and a ``text``. Operators that report on documents return
``doc_id`` plus their own output columns; those that filter or rewrite them keep the input schema.
As a result, extra input columns never collide with an operator's column names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from bankmart.functions.columns import ColumnOrName, as_column
from bankmart.operators.joins import broadcast_if_small
from bankmart.operators.partitioning import spread
from bankmart.sources.tables import read_table_with_inferred_schema

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned to use all cores even if it is a single file."""
    return spread(read_table_with_inferred_schema(spark, data_dir, DOCUMENTS))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text)), lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on ``document_key`` against ``key`` in the materialized ``excluded_df``."""
    keys_df = broadcast_if_small(excluded_df.select("key"))
    return docs_df.join(keys_df, document_key() == keys_df["key"], "left_anti")


def replace_text(docs_df: DataFrame, replacement: Column) -> DataFrame:
    """Replace ``text`` where the replacement is not null, and update ``n_chars`` if present."""
    updates = {"text": coalesce(replacement, "text")}
    if "n_chars" in docs_df.columns:
        length = F.length(replacement).cast(docs_df.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return docs_df.withColumns(updates)


def bounded_sample(df: DataFrame, key: str, at_most: int) -> DataFrame:
    """Return a deterministic, hash-based training sample with the rows of up to ``at_most`` keys.

    Only the hashes are sorted, after prefiltering to about twice the requested sample size.
    """
    key_hash = xxhash64(key, lit("sample"))
    candidates_df = df.filter(key_hash % (df.count() // (2 * at_most) + 1) == 0)
    lowest_hashes_df = (
        candidates_df.select(key_hash.alias("draw")).orderBy("draw").limit(at_most)
    )
    return candidates_df.filter(
        key_hash <= lit(lowest_hashes_df.agg(F.max("draw")).first()[0])
    )
