"""Tests for the utilities shared by the corpus operators."""

import pytest

from bankmart.llm.corpus import bounded_sample
from bankmart.llm.pii import find_pii
from tests.comparison import assert_rows, collect_rows


@pytest.mark.parametrize(("rows", "sampled"), [(0, 0), (70, 70), (20_000, 100)])
def test_sample_is_bounded_and_independent_of_partitioning(spark, rows, sampled):
    sample = collect_rows(bounded_sample(spark.range(0, rows, 1, 2), "id", at_most=100))
    assert len(sample) == sampled
    assert_rows(bounded_sample(spark.range(0, rows, 1, 7), "id", at_most=100), sample)


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    # The email address is synthetic.
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, string(X'FFFE') || ' jo@example.org' AS text"
    )
    assert_rows(find_pii(docs_df), [(1, [("email", 3, 17, "@")])])
