"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the columns of ``docs``. Each result is materialized as Parquet in the
checkpoint directory, so losing an executor never causes earlier stages to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from bankmart.llm.corpus import BENCHMARK, read_documents
from bankmart.llm.decontamination import drop_contaminated
from bankmart.llm.packing import pack_documents, explode_pieces
from bankmart.llm.pii import redact_pii
from bankmart.llm.queries import packing_vocabulary, toxicity_model
from bankmart.llm.simhash import drop_near_duplicates
from bankmart.llm.toxicity import drop_toxic
from bankmart.sources.tables import read_table_with_inferred_schema
from bankmart.workspace import written


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``data_dir``."""
    return drop_toxic(docs, toxicity_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each SimHash cluster. Null and blank texts are one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark in ``data_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_table_with_inferred_schema(spark, data_dir, BENCHMARK)
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_pii(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return packed sequence segments with their token IDs. Null text yields only the end token."""
    return explode_pieces(pack_documents(docs, packing_vocabulary(spark)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Empty input produces empty output."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
