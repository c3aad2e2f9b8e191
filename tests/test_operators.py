"""Tests for joins, deduplication, modes, connected components and mappings against reference results."""

import random

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from bankmart.operators import components, dedup, joins, mapping, modes
from bankmart.operators.joins import broadcast_if_small, prefilter_by_keys, salted_join
from bankmart.operators.partitioning import SLICE_COLUMN, with_ordered_slices
from bankmart.schema import SchemaValidationError
from bankmart.session import session_settings
from tests.builders import table
from tests.comparison import assert_rows, get_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return skewed data: half the rows are exact duplicates with key 0, and a tenth have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 500)
    value = when(col("key") == 0, 0).otherwise(col("id"))
    return (
        spark.range(0, 6000, 1, 24)
        .withColumn("key", key)
        .select("key", value.alias("value"))
    )


@pytest.fixture
def lookup(spark):
    rows = [
        (0, "hot"),
        (0, "hot again"),
        (None, "null"),
        *((key, "") for key in range(3, 400)),
    ]
    return table(spark, rows, key="bigint", label="string")


def largest_partition_fraction(df, partition_col):
    sizes = [
        size
        for _, size in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how, as_on_a_cluster):
    assert_rows(
        salted_join(skewed, lookup, ["key"], how),
        collect_rows(skewed.join(lookup, "key", how)),
    )


def test_salted_join_supports_null_safe_equality(skewed, lookup, as_on_a_cluster):
    expected_df = skewed.join(lookup, skewed.key.eqNullSafe(lookup.key)).drop(
        lookup.key
    )
    assert_rows(
        salted_join(skewed, lookup, ["key"], nulls_match=True),
        collect_rows(expected_df),
    )


def test_salted_join_distributes_identical_rows_across_partitions(
    skewed, lookup, as_on_a_cluster
):
    assert (
        largest_partition_fraction(skewed.join(lookup, "key"), spark_partition_id())
        > 0.7
    )
    assert (
        largest_partition_fraction(
            salted_join(skewed, lookup, ["key"]), spark_partition_id()
        )
        < 0.3
    )


def test_salted_join_triggers_no_job_for_broadcast_lookup(spark, skewed, lookup):
    unreadable_df = skewed.withColumn(
        "key", when(col("value") >= 0, raise_error("was read"))
    )
    assert "BroadcastHashJoin" in get_plan(
        salted_join(unreadable_df, lookup, ["key"], "left")
    )


def test_salt_counts_scale_with_hot_key_frequency(spark, as_on_a_cluster):
    """Key 0 has half of the rows, and 1,500 other keys each fill a partition."""
    key = when(col("id") < 30_000, col("id") % 1500 + 1).otherwise(0)
    df = spark.range(60_000).withColumn("key", key)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3000"}):
        salt_counts = joins._salt_counts(df, ["key"])
    keys_df = spark.range(1600).withColumnRenamed("id", "key")
    assert_rows(keys_df.groupBy(salt_counts).count(), [(8192, 1), (4, 1500), (1, 99)])


@pytest.mark.parametrize("hot_rows", [1, 150])
def test_salted_join_handles_lookup_side_skew(spark, hot_rows, as_on_a_cluster):
    def build_skewed_df(id_column, hot_row_count):
        key = when(col("id") < hot_row_count, 0).otherwise(col("id"))
        return spark.range(0, 400, 1, 4).select(
            key.alias("key"), col("id").alias(id_column)
        )

    df = build_skewed_df("row", hot_rows)
    lookup_df = build_skewed_df("match", 350)
    joined_df = salted_join(df, lookup_df, ["key"], lookup_repeats=True)
    assert_rows(joined_df, collect_rows(df.join(lookup_df, "key")))
    assert largest_partition_fraction(joined_df, spark_partition_id()) < 0.35


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, lookup, ["key"], "full")


def test_broadcasts_only_within_row_limit(skewed, lookup, as_on_a_cluster):
    row_count = lookup.count()
    assert "BroadcastHashJoin" in get_plan(
        skewed.join(broadcast_if_small(lookup, row_count), "key")
    )
    assert "Broadcast" not in get_plan(
        skewed.join(broadcast_if_small(lookup, row_count - 1), "key")
    )


def test_prefilters_only_when_keys_are_within_row_limit(spark, lookup):
    keys_df = table(spark, [(0,), (0,), (5,), (-1,)], key="bigint")
    assert_rows(
        prefilter_by_keys(lookup, keys_df, max_rows=4),
        [(0, "hot"), (0, "hot again"), (5, "")],
    )
    assert prefilter_by_keys(lookup, keys_df, max_rows=3) is lookup


def test_ordered_slices_split_single_group_and_preserve_order(spark, as_on_a_cluster):
    sliced_df = with_ordered_slices(
        spark.range(4000).withColumn("key", lit("one")), ["key", "id"]
    )
    assert largest_partition_fraction(sliced_df, col(SLICE_COLUMN)) < 0.3
    slice_ids = [
        slice_id
        for (slice_id,) in sliced_df.orderBy("id").select(SLICE_COLUMN).collect()
    ]
    assert slice_ids == sorted(slice_ids)


def test_dedup_keeps_whole_rows_sorts_nulls_first_and_breaks_ties(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, "z"),
        ("a", None, "y"),
        ("b", 1, "p"),
        ("b", 1, "q"),
    ]
    df = table(spark, rows, key="string", day="int", note="string")
    assert_rows(
        dedup.last_per_key(df, ["key"], ["day"]), [("a", 2, None), ("b", 1, "q")]
    )
    assert_rows(
        dedup.first_per_key(df, ["key"], ["day"]), [("a", None, "y"), ("b", 1, "p")]
    )


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [(1, letter) for letter in [*"babac", None, None, None]] + [
        (2, None),
        (None, "x"),
    ]
    df = table(spark, rows, key="int", letter="string")
    assert_rows(
        modes.mode_per_key(df, "key", ["letter"]), [(1, "a", 2, 8), (2, None, 0, 1)]
    )
    assert_rows(
        modes.overwrite_with_mode(df, "key", ["letter"]), [(1, "a")] * 8 + [(2, None)]
    )


def test_overwrite_with_mode_distributes_hot_key_across_partitions(
    spark, as_on_a_cluster
):
    hot_key_rows = [(i, 1, "ab"[i % 3 == 0]) for i in range(600)]
    edge_case_rows = [
        (0, 2, None),
        (0, 2, None),
        (0, 3, None),
        (0, 3, "c"),
        (0, None, "d"),
    ]
    df = table(
        spark, hot_key_rows + edge_case_rows, no="int", key="int", letter="string"
    )
    result_df = modes.overwrite_with_mode(df, "key", ["letter"])
    assert_rows(
        result_df, [(i, 1, "a") for i in range(600)] + [(0, 2, None), (0, 3, "c")] * 2
    )
    assert largest_partition_fraction(result_df, spark_partition_id()) < 0.3


@pytest.mark.parametrize("records", [[], [(None, "a")] * 2], ids=["no rows", "no keys"])
def test_overwrite_with_mode_returns_no_rows_for_empty_input_or_null_keys(
    spark, records, as_on_a_cluster
):
    df = table(spark, records, key="int", letter="string")
    assert_rows(modes.overwrite_with_mode(df, "key", ["letter"]), [])


def reference_component_roots(edges):
    groups = {}
    for src, dst in edges:
        merged = groups.get(src, {src}) | groups.get(dst, {dst})
        groups.update(dict.fromkeys(merged, merged))
    return [(node, min(group)) for node, group in groups.items() if node != min(group)]


def test_connected_components_converge_quickly_on_chains_stars_and_cycles(
    spark, monkeypatch
):
    shuffled = random.Random(3).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled, shuffled[1:]),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *[(3000, 3000), (3001, 3002), (3002, 3001), (3002, 3003), (3003, 3001)],
    ]
    write_calls = []
    original_written = components.written
    monkeypatch.setattr(
        components, "written", lambda df: write_calls.append(1) or original_written(df)
    )
    result_df = components.connected_components(
        table(spark, edges, a="int", b="int"), "a", "b"
    )
    assert_rows(result_df, reference_component_roots(edges))
    assert len(write_calls) <= 10


def test_mapping_renames_casts_drops_and_reorders_columns(spark):
    columns = {"Amount (I.N.R)": "string", "id": "bigint", "n": "string"}
    df = table(spark, [("7", 1, "x")], **columns)
    entries = [
        ("id", "long", "id", "string"),
        ("Amount (I.N.R)", "string", "amount", "double"),
        ("n", "string", "id", "string", True),
    ]
    mapped_df = mapping.apply_mapping(df, entries)
    assert mapped_df.dtypes == [("id", "string"), ("amount", "double")]
    assert_rows(mapped_df, [("1", 7.0)])


@pytest.mark.parametrize(
    ("entries", "complaint"),
    [
        ([("absent", "bigint", "a", "bigint", True)], "unknown column"),
        ([("id", "string", "a", "string")], "is bigint, not string"),
        ([("id", "bigint", "a", "bigint"), ("id", "bigint", "A", "string")], "twice"),
    ],
)
def test_invalid_mapping_is_rejected(spark, entries, complaint):
    with pytest.raises(SchemaValidationError, match=complaint):
        mapping.apply_mapping(spark.range(1), entries)


def test_run_step_selects_output_by_name_or_index(spark):
    def split(tables):
        return {
            "low": tables["all"].filter("id < 1"),
            "high": tables["all"].filter("id >= 1"),
        }

    inputs = {"all": spark.range(2)}
    assert_rows(mapping.run_step(split, inputs), [(0,)])
    assert_rows(mapping.run_step(split, inputs, "high"), [(1,)])
    with pytest.raises(LookupError, match="low"):
        mapping.run_step(split, inputs, 2)
