"""Tests for Hilbert curve ordering, shard balance, row preservation and file skipping."""

import itertools
import re
import zlib
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from bankmart.llm import sharding
from bankmart.llm.bins import equal_weight_bin
from bankmart.llm.hilbert import hilbert_index
from bankmart.llm.queries import shard_placements
from bankmart.llm.sharding import stored_size, write_shards
from tests.builders import table
from tests.comparison import assert_rows, get_plan, collect_rows
from tests.llm.samples import read_sample_rows


def assert_shards_contiguous_on_curve(placements):
    sorted_rows = sorted(placements, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in placements
    )
    for _, shard_rows in itertools.groupby(sorted_rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    side = 1 << bits
    coordinates = [expr(f"id div {side**axis} % {side}") for axis in range(dimensions)]
    grid_df = spark.range(side**dimensions).select(
        hilbert_index(coordinates, bits), *coordinates
    )
    curve = np.array(sorted(collect_rows(grid_df)))
    assert curve[:, 0].tolist() == list(range(side**dimensions))
    assert (np.abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_bins_follow_rank_with_nulls_first_and_ties_in_same_bin(spark, as_on_a_cluster):
    days = [None] * 2 + [date(2020, 1, 1)] * 4 + [date(2020, 1, 2), date(2021, 1, 1)]
    df = table(spark, [(day,) for day in days], day="date")
    binned_df = df.select("day", equal_weight_bin(df, col("day"), lit(1), 8))
    assert_rows(binned_df, zip(days, [1, 1, 4, 4, 4, 4, 6, 7]))


def test_sample_documents_are_balanced_across_sixteen_shards(spark, sample_dir):
    placements = shard_placements(spark, sample_dir).collect()
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    texts = {doc_id: text.encode() for doc_id, text in rows}
    assert sorted(row[:3] for row in placements) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    counts = Counter(row.shard for row in placements)
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert_shards_contiguous_on_curve(placements)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "id div 64 AS y"
    )
    shards = write_shards(
        grid_df.withColumn("text", lit("")), str(tmp_path), ["x", "y"], 16
    )
    assert (
        len(shards.files_within({"x": (3, 9)}))
        == len(shards.files_within({"y": (3, 9)}))
        == 4
    )
    bounds = {"x": (3, 9), "y": (30, 33)}
    assert len(shards.files_within(bounds)) == 2
    predicate = "document.x BETWEEN 3 AND 9 AND document.y BETWEEN 30 AND 33"
    assert_rows(shards.read(bounds), collect_rows(shards.read().filter(predicate)))
    assert shards.read({"x": (70, 80)}).isEmpty()


def test_balances_shard_bytes_with_skewed_key(spark, tmp_path, as_on_a_cluster):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id",
        "repeat('é', int(id div 10)) AS text",
        "if(id % 9 = 0, id, 0) AS source",
    )
    sharded_df = write_shards(
        docs_df, str(tmp_path), ["source"], shards=3, balance="bytes"
    ).read()
    totals_df = sharded_df.groupBy("shard").agg(
        F.sum(stored_size(col("document.text")))
    )
    sizes = [size for _, size in totals_df.collect()]
    assert len(sizes) == 3 and np.abs(sizes - np.mean(sizes)).max() <= 179
    assert_shards_contiguous_on_curve(sharded_df.collect())


def test_cell_and_shard_boundary_scans_prune_text_column(
    spark, sample_dir, tmp_path, monkeypatch
):
    input_dfs = []

    def spy_equal_weight_bin(df, value, weight, bins):
        input_dfs.append(df.select(value, weight))
        return equal_weight_bin(df, value, weight, bins)

    monkeypatch.setattr(sharding, "equal_weight_bin", spy_equal_weight_bin)
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    write_shards(docs_df, str(tmp_path), ["lang", "n_chars"], shards=2)
    scans = [
        re.search("ReadSchema: .*", get_plan(df, "formatted"))[0] for df in input_dfs
    ]
    *boundary_scans, size_scan = scans
    assert (
        len(boundary_scans) == 3
        and "text" not in "".join(boundary_scans)
        and "text" in size_scan
    )
    assert "from_json" not in get_plan(input_dfs[-1])


def test_balances_file_bytes_when_long_texts_are_clustered(spark, tmp_path):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "repeat('x', if(id < 100, 999, 0)) AS text"
    )
    shards = write_shards(docs_df, str(tmp_path), ["doc_id"], shards=1)
    assert sorted(row.n_rows for row in shards.zones.collect())[:7] == [
        12,
        12,
        13,
        13,
        13,
        13,
        13,
    ]


def test_edge_case_rows_round_trip(odd_docs, tmp_path, as_on_a_cluster):
    docs_df = odd_docs.withColumns(
        {"n_chars": length("text"), "lang": lit(None).cast("string")}
    )
    sharded_df = write_shards(
        docs_df, str(tmp_path), ["n_chars", "lang", "shard"], shards=20
    ).read()
    assert_rows(sharded_df.select("document.*"), collect_rows(docs_df))
    assert_shards_contiguous_on_curve(sharded_df.collect())


def test_empty_input_produces_empty_shards(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path), ["doc_id"], shards=4).read().isEmpty()
