"""Tests that each pipeline stage handles its target documents and leaves the rest unchanged."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from bankmart.workspace import written
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)

# The toxic term and the email address are synthetic.
QUESTION = prose(30, "question")
CLEAN_DOCUMENTS = [(doc_id, prose(80, doc_id)) for doc_id in range(100, 200)]
TOXIC_DOCUMENTS = [
    (doc_id, f"{prose(40, doc_id)} grobnak {prose(40, -doc_id)}")
    for doc_id in range(200, 230)
]
NEAR_DUPLICATE_DOCUMENT = (300, EDGE_CASE_DOCUMENTS[5][1].upper() + " and more")
CONTAMINATED_DOCUMENT = (301, f"{prose(80, 'before')} {QUESTION}")
PII_DOCUMENT = (302, f"{prose(80, 'letter')} jo@example.org")
REDACTED_DOCUMENT = (302, f"{prose(80, 'letter')} [EMAIL]")

ALL_DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *CLEAN_DOCUMENTS,
    *TOXIC_DOCUMENTS,
    NEAR_DUPLICATE_DOCUMENT,
    CONTAMINATED_DOCUMENT,
    PII_DOCUMENT,
]
EDGE_CASE_DUPLICATES = {
    (2, ""),
    (3, " \t\r\n "),
    (None, None),
    (8, prose(60, "copied")),
}
UNCHANGED_DOCUMENTS = [
    *(set(EDGE_CASE_DOCUMENTS) - EDGE_CASE_DUPLICATES),
    *CLEAN_DOCUMENTS,
]
EXPECTED_AFTER_STAGE = {
    "toxicity": [
        *EDGE_CASE_DOCUMENTS,
        *CLEAN_DOCUMENTS,
        NEAR_DUPLICATE_DOCUMENT,
        CONTAMINATED_DOCUMENT,
        PII_DOCUMENT,
    ],
    "near_duplicates": [*UNCHANGED_DOCUMENTS, CONTAMINATED_DOCUMENT, PII_DOCUMENT],
    "decontamination": [*UNCHANGED_DOCUMENTS, PII_DOCUMENT],
    "personal_data": [*UNCHANGED_DOCUMENTS, REDACTED_DOCUMENT],
}


def create_data_dir(spark, data_dir, keep="true"):
    docs_df = with_conflicting_columns(documents(spark, ALL_DOCUMENTS))
    label_rows = [
        (doc_id, int(doc_id >= 200))
        for doc_id, _ in CLEAN_DOCUMENTS + TOXIC_DOCUMENTS[:-3]
    ]
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": table(spark, label_rows, doc_id="bigint", toxic="int"),
        "benchmark": table(
            spark, [(1, QUESTION), (2, None)], item_id="bigint", text="string"
        ),
    }
    for name, df in tables.items():
        df.filter(keep).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return create_data_dir(spark, tmp_path_factory.mktemp("corpus"))


def test_each_filter_stage_changes_only_its_target_documents(spark, planted_dir):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = written(stage(spark, docs_df, planted_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert_rows(result_df.select("doc_id", "text"), EXPECTED_AFTER_STAGE[name])
        assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()
        docs_df = result_df


def test_pipeline_packs_exactly_the_cleaned_documents(spark, planted_dir):
    packed_tokens = defaultdict(list)
    for piece in corpus_pipeline.run(spark, planted_dir).collect():
        packed_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = defaultdict(list)
    for doc_id, text in EXPECTED_AFTER_STAGE["personal_data"]:
        expected[doc_id] += [*reference_token_ids("word_bpe_49k.json", text), 1]
    assert packed_tokens.keys() == expected.keys()
    assert all(
        sorted(packed_tokens[doc_id]) == sorted(ids) for doc_id, ids in expected.items()
    )


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, create_data_dir(spark, tmp_path, keep="false")
    ).isEmpty()
