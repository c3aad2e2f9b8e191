"""Near-duplicate detection using SimHash and exact search with vantage-point trees.

Texts are read once to compute fingerprints. All later stages work on distinct fingerprints, so any
number of exact duplicates collapses to one point. The top levels of the trees are fitted to a
sample and partition the points into balanced, overlapping shards. Each task builds its own subtree
and reduces the edges it finds to one per point. Connected components then merges the groups across
shards.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from bankmart.llm.corpus import document_key, text_or_empty, exclude_documents
from bankmart.llm.vantage import Router, find_close_pairs, build_tree_metrics
from bankmart.llm.workers import ship_library
from bankmart.operators.components import connected_components
from bankmart.operators.joins import salted_join
from bankmart.workspace import unique_name, written

HASH_SEED = 42

# Sample size for fitting the top levels of the trees: points per shard, and an overall cap. Above
# the cap, shards grow instead: 30 billion fingerprints produce 16 MB shards.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 1_000_000

_SHINGLES_PER_VOTE = 1 << 15
_PAIRS_PER_MERGE = 1 << 19

Pairs = Iterator[np.ndarray]


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching parameters. ``shard_size`` affects only performance."""

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 10_000

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed long: the bits set in over half of the shingles' XXH64s.

        Words are split on ASCII whitespace and only A to Z are lowercased. A text shorter than a
        shingle is treated as a single shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        digests = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
        hashes = np.fromiter(digests, "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint``, ``group`` and ``component_id``.

    Two rows share a group if their fingerprints are in the same connected component. ``group`` is
    the group's smallest fingerprint, and ``component_id`` its smallest id (null if all ids are
    null). Null and blank texts have fingerprint zero and are matched like any other text. Ids are
    not used for matching, so they need not be unique.
    """
    ship_library(docs.sparkSession)
    fingerprints = written(
        docs.select("doc_id", document_key().alias("key"), _fingerprint(config))
    )
    points = written(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _search_shards(points, config, _build_spanning_edges)
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    members = written(
        points.join(roots, "fingerprint", "left").select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("group")
        )
    )
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_join(members.drop("first_id"), component_ids, ["group"])
    labelled_df = salted_join(fingerprints, labels, ["fingerprint"])
    return labelled_df.select("doc_id", "key", "fingerprint", "group", "component_id")


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return unique pairs (``one``, ``other``) of distinct fingerprints within ``max_distance``."""
    ship_library(fingerprints.sparkSession)
    points = written(fingerprints.select("fingerprint").na.drop().distinct())
    return _search_shards(points, config, lambda pairs: pairs).distinct()


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Ties are broken arbitrarily."""
    has_min_id = col("doc_id").eqNullSafe(col("component_id")).alias("leads")
    flagged_df = written(
        find_near_duplicate_groups(docs, config).select("key", "group", has_min_id)
    )
    candidates = flagged_df.filter("leads")
    duplicate_keys = flagged_df.filter("NOT leads").select("key")
    tied_groups = (
        candidates.groupBy("group").count().filter("count > 1").select("group")
    )
    if tied_groups.isEmpty():
        return exclude_documents(docs, duplicate_keys)

    # Repeated rows share a key, so remove the few tied rows and add back one per group.
    tied_keys = written(
        candidates.distinct().join(tied_groups, "group").select("key", "group")
    )
    key_col = unique_name("key")
    group_col = unique_name("group")
    tied_docs = docs.join(
        tied_keys.toDF(key_col, group_col), document_key() == col(key_col)
    )
    untied_docs = exclude_documents(
        docs, duplicate_keys.unionByName(tied_keys.select("key"))
    )
    return untied_docs.unionByName(
        tied_docs.dropDuplicates([group_col]).drop(key_col, group_col)
    )


def _fingerprint(config: SimHashConfig) -> Column:
    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [config.fingerprint(text.as_py()) for text in texts], pa.int64()
        )

    return fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint")


def _search_shards(
    points: DataFrame, config: SimHashConfig, reduce_pairs: Callable[[Pairs], Pairs]
) -> DataFrame:
    """Find the close pairs in each shard and apply ``reduce_pairs`` to them.

    ``points`` must be a materialised table of distinct fingerprints.
    """
    trees = build_tree_metrics(config.max_distance)
    sample = _sample_fingerprints(points, config.shard_size)
    leaf_size = min(SAMPLE_PER_SHARD, config.shard_size)
    routers = [Router.fit(sample, metrics, leaf_size) for metrics in trees]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A tree traversal costs the same for few points as for many, so merge batches first.
        while chunks := [
            batch["fingerprint"] for batch in itertools.islice(batches, 100)
        ]:
            fingerprints = np.concatenate(chunks).view(np.uint64)
            for tree_index, router in enumerate(routers):
                for shard, shard_points in router.route(fingerprints):
                    shard_ids = np.full(
                        len(shard_points), shard * len(trees) + tree_index
                    )
                    yield pa.record_batch(
                        {"shard": shard_ids, "fingerprint": shard_points.view(np.int64)}
                    )

    def search_shard(shard: pa.Table) -> pa.Table:
        metrics = trees[shard["shard"][0].as_py() % len(trees)]
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        pairs = reduce_pairs(
            find_close_pairs(fingerprints, metrics, config.max_distance)
        )
        src, dst = np.hstack([np.empty((2, 0), np.uint64), *pairs]).astype(np.int64)
        return pa.table({"one": src, "other": dst})

    routed_df = points.select("fingerprint").mapInArrow(
        route_to_shards, "shard long, fingerprint long"
    )
    return routed_df.groupBy("shard").applyInArrow(search_shard, "one long, other long")


def _sample_fingerprints(points: DataFrame, shard_size: int) -> np.ndarray:
    modulus = max(shard_size // SAMPLE_PER_SHARD, points.count() // MAX_SAMPLE + 1)
    sample_df = points.select("fingerprint").filter(
        xxhash64("fingerprint") % modulus == 0
    )
    return np.sort(sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64))


def _build_spanning_edges(batches: Pairs) -> Pairs:
    """Reduce the pairs to at most one edge per point, preserving the connected components."""
    buffer, num_new_pairs = [], 0
    for pairs in batches:
        buffer.append(pairs)
        num_new_pairs += pairs.shape[1]
        if num_new_pairs > _PAIRS_PER_MERGE:
            buffer = [_build_root_edges(np.hstack(buffer))]
            num_new_pairs = 0
    if buffer:
        yield _build_root_edges(np.hstack(buffer))


def _build_root_edges(pairs: np.ndarray) -> np.ndarray:
    points, edges = np.unique(pairs.ravel(), return_inverse=True)
    roots = np.arange(len(points))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return np.stack([points, points[roots]])[:, points != points[roots]]
