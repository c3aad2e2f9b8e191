"""Exact batch k-nearest-neighbour search by inner product, implemented as a block matrix join.

Queries and corpus are partitioned into blocks of bounded size, and a task processes a pair of
blocks by multiplying their int8 codes tile by tile. The quantisation error gives lower and upper
bounds on each true product, so most pairs are safely pruned and only the rest are rescored in
double precision. Heaps keep each query's top k, first within a block and then across blocks. The
results match a brute-force search.
"""

import heapq
import itertools
import math
import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bankmart.llm.workers import ship_library

BLOCK_COMPONENTS = 4 << 20  # 32 MB in double precision

_TILE_QUERIES, _TILE_CANDIDATES = 512, 1024
_COMPONENTS_PER_RESCORE = 1 << 16
_ROWS_PER_BATCH = 10_000
_MAX_QUANTISED_CODE = 127
_ROUNDING_TOLERANCE = (
    1e-6  # relative to a vector's norm; covers comparisons in single precision
)

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RANKED_MATCH_SCHEMA = _MATCH_SCHEMA.insert(1, pa.field("rank", pa.int32()))


class Quantised(NamedTuple):
    """Vectors approximated by int8 ``codes`` times ``scales``, with error at most ``residuals``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantised":
        max_abs = np.abs(vectors).max(axis=1)
        scales = max_abs / _MAX_QUANTISED_CODE
        scaled = vectors / max_abs[:, None] * _MAX_QUANTISED_CODE
        codes = np.rint(scaled).astype(np.int8)
        norms = scales * np.linalg.norm(scaled, axis=1)
        residuals = (
            scales * np.linalg.norm(scaled - codes, axis=1)
            + _ROUNDING_TOLERANCE * norms
        )
        return cls(ids, vectors, codes, scales, norms, residuals)

    def longest_first(self) -> "Quantised":
        """Sort by descending norm, so likely matches come first and errors within a tile are similar."""
        order = np.argsort(-self.norms, kind="stable")
        return Quantised(*(values[order] for values in self))

    def tiles(self, size: int) -> Iterator["Quantised"]:
        for start in range(0, len(self.ids), size):
            yield Quantised(*(values[start : start + size] for values in self))


def find_nearest_neighbours(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and an ``embedding``. The score is the inner product of
    the original vectors in double precision, with ties broken by the smaller id. A query is compared
    with every vector of the same dimension and a different id, and has fewer than ``k`` rows only if
    there are too few candidates. Rows with a null id are dropped, as are vectors that are null, empty
    or zero, or contain a null or non-finite component. Corpus rows with the same id are separate
    candidates; queries with the same id share one ranking. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("ask for at least one neighbour")
    ship_library(corpus_df.sparkSession)
    query_blocks = _count_required_blocks(queries_df, block_components)
    min_corpus_blocks = math.ceil(
        corpus_df.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    corpus_blocks = max(
        _count_required_blocks(corpus_df, block_components), min_corpus_blocks
    )
    queries_df = _filter_valid_vectors(queries_df)
    corpus_df = _filter_valid_vectors(corpus_df)

    def search_block_pair(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block(query_block, corpus_block, k)

    group_keys = ["width", "query_block", "corpus_block"]
    query_groups = _assign_block_pairs(
        queries_df, _assign_block_id(query_blocks), _explode_block_ids(corpus_blocks)
    ).groupBy(group_keys)
    corpus_groups = _assign_block_pairs(
        corpus_df, _explode_block_ids(query_blocks), _assign_block_id(corpus_blocks)
    ).groupBy(group_keys)
    return (
        query_groups.cogroup(corpus_groups)
        .applyInArrow(search_block_pair, from_arrow_schema(_MATCH_SCHEMA))
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_top_k(batches, k),
            from_arrow_schema(_RANKED_MATCH_SCHEMA),
        )
    )


def inner_product_bounds(
    queries: Quantised, candidates: Quantised
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each inner product, using the codes and Cauchy-Schwarz."""
    estimates = _quantised_inner_products(queries, candidates) * np.outer(
        queries.scales, candidates.scales
    )
    errors = np.outer(queries.norms + queries.residuals, candidates.residuals)
    errors += np.outer(queries.residuals, candidates.norms)
    return estimates - errors, estimates + errors


def may_reach_threshold(
    queries: Quantised, candidates: Quantised, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask that is False where the inner product is provably below the query's threshold.

    Each threshold is reduced by the tile's maximum error and converted to quantised units, so a
    pair costs only one multiplication and one comparison beyond the product of its codes.
    """
    errors = (queries.norms + queries.residuals) * candidates.residuals.max()
    errors += queries.residuals * candidates.norms.max()
    products = _quantised_inner_products(queries, candidates)
    max_scale = candidates.scales.max()
    with np.errstate(all="ignore"):
        products *= (candidates.scales / max_scale).astype(products.dtype)
        scaled_thresholds = ((thresholds - errors) / queries.scales / max_scale).astype(
            products.dtype
        )
    return ~(products < scaled_thresholds[:, None])


def _quantised_inner_products(queries: Quantised, candidates: Quantised) -> np.ndarray:
    # BLAS has no integer matrix multiplication, but floats represent sums of this size exactly.
    exact_dtype = (
        np.float32
        if queries.codes.shape[1] * _MAX_QUANTISED_CODE**2 < 1 << 24
        else np.float64
    )
    return queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("embedding", lambda component: component != 0)
    vectors_df = df.select(col("vec_id").cast("long"), "embedding")
    return vectors_df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _count_required_blocks(df: DataFrame, block_components: int) -> int:
    total_components = df.agg(F.sum(array_size("embedding"))).first()[0]
    return math.ceil((total_components or 1) / block_components)


def _assign_block_id(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id", "embedding", "origin"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _assign_block_pairs(
    df: DataFrame, query_block: Column, corpus_block: Column
) -> DataFrame:
    # Salt the hash with the source partition id to spread duplicate rows across blocks.
    return df.withColumn("origin", spark_partition_id()).select(
        F.size("embedding").alias("width"),
        query_block.alias("query_block"),
        corpus_block.alias("corpus_block"),
        col("vec_id").alias("id"),
        col("embedding").alias("vector"),
    )


def _to_ids_and_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = pc.list_flatten(block["vector"]).to_numpy().astype(np.float64)
    return block["id"].to_numpy(), components.reshape(block.num_rows, -1)


def _search_block(query_block: pa.Table, corpus_block: pa.Table, k: int) -> pa.Table:
    batches = []
    if query_block.num_rows and corpus_block.num_rows:
        corpus = Quantised.of(
            *_drop_excess_duplicates(*_to_ids_and_matrix(corpus_block), k)
        ).longest_first()
        for queries in Quantised.of(*_to_ids_and_matrix(query_block)).tiles(
            _TILE_QUERIES
        ):
            matches = [
                (query_id, -negated_id, score)
                for query_id, heap in zip(
                    queries.ids.tolist(), _search_top_k(queries, corpus, k)
                )
                for score, negated_id in heap
            ]
            if matches:
                batches.append(pa.record_batch(list(zip(*matches)), _MATCH_SCHEMA))
    return pa.Table.from_batches(batches, _MATCH_SCHEMA)


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the rows with the ``k + 1`` smallest distinct ids in each group of identical vectors.

    Duplicates tie on score, so only the ``k`` smallest ids other than the query's can rank.
    """
    vector_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    groups = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, groups))
    ids, groups = ids[order], groups[order]
    id_ranks = np.cumsum(ids != np.roll(ids, 1))
    keep_mask = id_ranks - id_ranks[np.searchsorted(groups, groups)] <= k
    return ids[keep_mask], vectors[order[keep_mask]]


def _search_top_k(
    queries: Quantised, corpus: Quantised, k: int
) -> list[list[tuple[float, int]]]:
    """Return a min-heap of the top ``k`` ``(score, -vec_id)`` pairs for each query.

    The corpus must be sorted by descending norm: the search stops early once no remaining norm is
    large enough to reach the top ``k``.
    """
    heaps = [[] for _ in queries.ids]
    thresholds = _top_k_lower_bounds(queries, next(corpus.tiles(_TILE_CANDIDATES)), k)
    for candidates in corpus.tiles(_TILE_CANDIDATES):
        if (
            (queries.norms + queries.residuals) * candidates.norms[0] < thresholds
        ).all():
            break
        pair_indices = np.flatnonzero(
            may_reach_threshold(queries, candidates, thresholds)
        )
        rows, columns = np.divmod(pair_indices, len(candidates.ids))
        scores = _exact_inner_products(
            queries.vectors, rows, candidates.vectors, columns
        )
        is_eligible = ~(scores < thresholds[rows]) & (
            candidates.ids[columns] != queries.ids[rows]
        )
        rows, scores, ids = (
            rows[is_eligible],
            scores[is_eligible],
            candidates.ids[columns[is_eligible]],
        )

        order = np.lexsort((ids, -scores, rows))
        top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        for row, score, vec_id in zip(
            *(values[top_indices].tolist() for values in (rows, scores, ids))
        ):
            heap = heaps[row]
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == k:
                thresholds[row] = heap[0][0]
    return heaps


def _top_k_lower_bounds(
    queries: Quantised, candidates: Quantised, k: int
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score, or ``-inf`` with too few candidates."""
    if len(candidates.ids) < k:
        return np.full(len(queries.ids), -np.inf)
    lower_bounds, _ = inner_product_bounds(queries, candidates)
    lower_bounds[queries.ids[:, None] == candidates.ids] = -np.inf
    return np.partition(lower_bounds, -k, axis=1)[:, -k].copy()


def _exact_inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, so equal vectors tie regardless of position."""
    scores = np.empty(len(rows))
    batch_size = max(1, _COMPONENTS_PER_RESCORE // left.shape[1])
    for start in range(0, len(rows), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = np.cumsum(left[rows[pairs]] * right[columns[pairs]], axis=1)[
            :, -1
        ]
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Stream per-block matches, sorted by query id, through a heap to get each query's top ``k``."""
    matches = itertools.chain.from_iterable(
        zip(*(column.to_numpy().tolist() for column in batch.columns))
        for batch in batches
    )
    ranked = (
        (query_id, rank, vec_id, score)
        for query_id, query_matches in itertools.groupby(
            matches, operator.itemgetter(0)
        )
        for rank, (_, vec_id, score) in enumerate(
            heapq.nsmallest(k, query_matches, _match_sort_key), 1
        )
    )
    while rows := list(itertools.islice(ranked, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), _RANKED_MATCH_SCHEMA)


def _match_sort_key(match: tuple[int, int, float]) -> tuple[float, int]:
    _, vec_id, score = match
    return -score, vec_id
