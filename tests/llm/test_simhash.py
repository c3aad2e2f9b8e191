"""Test SimHash fingerprints, pairs and groups against a brute-force all-pairs reference."""

import numpy as np
import pytest
import xxhash

from bankmart.llm.queries import near_duplicate_components
from bankmart.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_similar_fingerprint_pairs,
    find_near_duplicate_groups,
)
from bankmart.llm.vantage import Router, find_close_pairs, build_tree_metrics
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, prose, read_sample_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def adjacency_matrix(points, max_distance=3):
    return np.bitwise_count(points[:, None] ^ points) <= max_distance


def reference_components(rows):
    ids = np.array([doc_id for doc_id, _ in rows])
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    adjacency = adjacency_matrix(fingerprints)
    labels = ids
    while (
        labels != (min_labels := np.where(adjacency, labels, ids.max()).min(axis=1))
    ).any():
        labels = min_labels
    return list(
        zip(ids.tolist(), (f"{value:016x}" for value in fingerprints), labels.tolist())
    )


def clustered_points(count):
    """Scattered points, chains of near ones, and one dense cluster."""
    rng = np.random.default_rng(0)
    points = rng.integers(0, 2**64, count, np.uint64).tolist()
    for _ in range(count):
        bits_to_flip = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
        points.append(
            points[rng.integers(len(points))] ^ sum(1 << bit for bit in bits_to_flip)
        )
    points += [
        points[0] ^ (int(noise) << 26) for noise in rng.integers(0, 1 << 12, count // 2)
    ]
    return np.unique(np.array(points, np.uint64))


def reference_pairs(points, max_distance=3):
    left_indices, right_indices = np.nonzero(
        np.triu(adjacency_matrix(points, max_distance), 1)
    )
    return np.column_stack([points[left_indices], points[right_indices]])


@pytest.mark.parametrize(
    "text",
    ["a b", "a\x0bB\x0cc d", *(text or "" for _, text in EDGE_CASE_DOCUMENTS[1:7])],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert SimHashConfig().fingerprint(
        text.encode()
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_vantage_point_trees_find_all_close_pairs(max_distance):
    points = clustered_points(1200)
    actual_pairs = {
        tuple(pair)
        for metrics in build_tree_metrics(max_distance)
        for pairs in find_close_pairs(points, metrics, max_distance, leaf_size=32)
        for pair in pairs.T.tolist()
    }
    assert actual_pairs == set(
        map(tuple, reference_pairs(points, max_distance).tolist())
    )


def test_shard_size_is_bounded_with_skewed_high_bits():
    points = np.random.default_rng(1).integers(0, 2**64, 90_000, np.uint64)
    points[::3] >>= np.uint64(32)
    for metrics in build_tree_metrics(3):
        router = Router.fit(np.sort(points[::80]), metrics, leaf_size=64)
        sizes = [len(shard_points) for _, shard_points in router.route(points)]
        assert max(sizes) < 10_000 and sum(sizes) < 4 * len(points)


def test_pairs_are_exact_across_many_overlapping_shards(spark):
    points = clustered_points(800)
    fingerprints_df = table(
        spark, zip(points.view(np.int64).tolist() * 2), fingerprint="bigint"
    )
    pairs_df = find_similar_fingerprint_pairs(
        fingerprints_df, SimHashConfig(shard_size=100)
    )
    assert_rows(pairs_df, reference_pairs(points).view(np.int64).tolist())


def test_sample_components_match_brute_force(spark, sample_dir):
    expected = reference_components(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(near_duplicate_components(spark, sample_dir), expected)


def test_groups_transitive_near_duplicates_across_shards(spark, as_on_a_cluster):
    words = prose(1500, "drift").split()
    rows = [
        (900 - offset, " ".join(words[offset : offset + 1200]))
        for offset in range(0, 300, 2)
    ]
    rows += [(doc_id, "copy of a text") for doc_id in range(100)]
    expected = [(doc_id, label) for doc_id, _, label in reference_components(rows)]
    assert len({label for _, label in expected}) < 20
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimHashConfig(shard_size=16)
    )
    assert_rows(groups_df.select("doc_id", "component_id"), expected)


def test_deduplicates_edge_case_rows_to_one_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    duplicates = {(2, ""), (3, " \t\r\n "), (None, None), (8, prose(60, "copied"))}
    assert_rows(
        deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_DOCUMENTS) - duplicates
    )


def test_deduplicating_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
