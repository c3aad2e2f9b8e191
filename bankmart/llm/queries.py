"""Queries that run each corpus operator on a full table and return rows that are easy to compare.

Operators write their files to a new subdirectory of the shared workspace, whose path is logged.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from bankmart.llm import pii, secret_scan
from bankmart.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    read_documents,
)
from bankmart.llm.decontamination import find_contamination
from bankmart.llm.encoding import Vocabulary
from bankmart.llm.extraction import extract_main_text, train_extractor
from bankmart.llm.neighbours import find_nearest_neighbours
from bankmart.llm.packing import pack_documents, explode_pieces
from bankmart.llm.sharding import stored_size, write_shards
from bankmart.llm.simhash import find_near_duplicate_groups
from bankmart.llm.starter_pages import generate_starter_pages
from bankmart.llm.token_store import write_token_store
from bankmart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from bankmart.operators.partitioning import spread
from bankmart.sources.tables import read_table_with_inferred_schema
from bankmart.workspace import new_scratch_path

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SHARD_BALANCE = "rows"
NEIGHBOURS, QUERY_STRIDE = 20, 20


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set used to evaluate accuracy."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table_with_inferred_schema(spark, data_dir, LABELS).filter(
        ~is_held_out()
    )
    return train_toxicity_model(read_documents(spark, data_dir), labels)


def storage_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    return Vocabulary.load(
        spark, _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def packing_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    return Vocabulary.load(
        spark, _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and supporting passages."""
    scores = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using a model trained on the starter pages."""
    pages = spread(read_table_with_inferred_schema(spark, data_dir, PAGES))
    articles = extract_main_text(pages, train_extractor(generate_starter_pages(spark)))
    return articles.withColumn("n_chars", length("text").cast("long"))


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, look up each document by key, and return its offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    vocabulary = storage_vocabulary(spark, tokenizer_dir)
    store = write_token_store(read_documents(spark, data_dir), path, vocabulary)
    records = store.lookup(store.keys())
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards clustered by language, source and length, and return each document's location."""
    docs = read_documents(spark, data_dir)
    path = new_scratch_path(spark, "shards")
    shards = write_shards(docs, path, SHARD_DIMENSIONS, SHARDS, SHARD_BALANCE)
    text = coalesce("document.text", lit(""))
    return shards.read().select(
        "document.doc_id",
        stored_size(text).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit(SHARD_BALANCE).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    docs, items = (
        read_table_with_inferred_schema(spark, data_dir, name)
        for name in (DOCUMENTS, BENCHMARK)
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the plaintext ones."""
    findings = secret_scan.find_secrets(read_documents(spark, data_dir))
    return _summarise_spans(findings, secret_scan.PLAIN_KINDS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in ``PLAIN_KINDS``."""
    return _summarise_spans(
        pii.find_pii(read_documents(spark, data_dir)), pii.PLAIN_KINDS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's location and checksum."""
    vocabulary = packing_vocabulary(spark, tokenizer_dir)
    return explode_pieces(
        pack_documents(read_documents(spark, data_dir), vocabulary)
    ).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "tier", "step", "device"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding."""
    vectors = read_table_with_inferred_schema(spark, data_dir, EMBEDDINGS)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(queries, vectors, NEIGHBOURS)


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _summarise_spans(findings: DataFrame, plain_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in plain_kinds
        ),
        sha2(format_spans(filter_spans(*plain_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
