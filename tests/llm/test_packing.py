"""Tests that packing uses each token exactly once, fills sequences and balances load per step."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.llm.packing import (
    ContextTiers,
    attention_cost,
    pack_documents,
    explode_pieces,
    plan_sequences,
)
from bankmart.llm.queries import packed_pieces, packing_vocabulary
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    prose,
    read_sample_rows,
)

SMALL_TIERS = ContextTiers(sizes=(8, 16, 32), devices=2)


def expected_token_ids(text):
    return np.array([*reference_token_ids("word_bpe_49k.json", text), 1], "<u4")


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: getattr(row, sort_key)):
        groups[getattr(row, group_key)].append(row)
    return groups


def assert_contiguous(pieces, offset_column):
    ends = np.cumsum([piece.length for piece in pieces]).tolist()
    assert [piece[offset_column] for piece in pieces] == [0, *ends[:-1]]
    return ends[-1]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=80))
def test_plan_uses_each_token_once_and_fills_all_but_one_sequence_and_step(lengths):
    plan = list(plan_sequences(lengths, SMALL_TIERS))
    packed_tokens = [
        (piece.chunk, piece.skipped + i)
        for sequence in plan
        for piece in sequence.pieces
        for i in range(piece.length)
    ]
    assert sorted(packed_tokens) == [
        (chunk, i) for chunk, size in enumerate(lengths) for i in range(size)
    ]
    padding_sizes = [
        sequence.tier - sum(piece.length for piece in sequence.pieces)
        for sequence in plan
    ]
    assert (
        min(padding_sizes, default=0) >= 0
        and sum(padding > 0 for padding in padding_sizes) <= 1
    )
    steps = list(group_rows(plan, "step", "step").values())
    assert all(len({sequence.tier for sequence in step}) == 1 for step in steps)
    for step in steps[:-1]:
        sequences_per_device = 32 // step[0].tier
        assert Counter(sequence.device for sequence in step) == {
            0: sequences_per_device,
            1: sequences_per_device,
        }


def test_fills_long_sequences_from_shorter_tiers_without_splitting():
    plan = plan_sequences([20, 12, 25, 7, 5, 3], SMALL_TIERS)
    assert [
        (sequence.tier, [piece.length for piece in sequence.pieces])
        for sequence in plan
    ] == [
        (32, [25, 7]),
        (32, [20, 12]),
        (8, [5, 3]),
    ]


def test_balances_device_load_within_steps():
    lengths = (
        np.random.default_rng(0)
        .lognormal(6, 1, 3000)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    loads = defaultdict(lambda: np.zeros(8))
    for sequence in plan_sequences(lengths, ContextTiers()):
        loads[sequence.step][sequence.device] += attention_cost(sequence.pieces)
    total_max_load, total_mean_load = (
        sum(map(aggregate, loads.values())) for aggregate in (np.max, np.mean)
    )
    assert total_max_load < 1.03 * total_mean_load


def test_packs_sample_documents_completely_with_little_padding(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = expected_token_ids(text)
        assert assert_contiguous(pieces_by_doc[doc_id], "start") == len(ids)
        for piece in pieces_by_doc.pop(doc_id):
            checksum = zlib.crc32(ids[piece.start : piece.start + piece.length])
            assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(ids))
    assert not pieces_by_doc
    sequences = group_rows(pieces, "sequence_id", "offset").values()
    padding_sizes = [
        sequence[0].tier - assert_contiguous(sequence, "offset")
        for sequence in sequences
    ]
    assert min(padding_sizes) == 0 and sum(padding_sizes) < 2048
    assert {piece.tier for piece in pieces} == {512, 1024, 2048}


def test_packs_all_tokens_of_edge_case_documents(spark, odd_docs):
    sequences_df = pack_documents(
        odd_docs, packing_vocabulary(spark), pool_bytes=50_000
    )
    packed_tokens = Counter(
        (piece.doc_id, piece.start + offset, token)
        for piece in explode_pieces(sequences_df).collect()
        for offset, token in enumerate(np.frombuffer(piece.ids, "<u4"))
    )
    assert packed_tokens == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for indexed_token in enumerate(expected_token_ids(text))
    )


def test_distributes_duplicates_across_pools_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(doc_id, prose(9, 0)) for doc_id in range(400)])
    vocabulary = packing_vocabulary(spark)
    sequences_df = pack_documents(docs_df, vocabulary, SMALL_TIERS, pool_bytes=5000)
    repacked_df = pack_documents(
        docs_df.repartition(5), vocabulary, SMALL_TIERS, pool_bytes=5000
    )
    assert_rows(repacked_df, rows := collect_rows(sequences_df))
    assert max(Counter(row[0] >> 32 for row in rows).values()) < len(rows) / 4


def test_empty_input_produces_no_sequences(spark, no_docs):
    assert explode_pieces(pack_documents(no_docs, packing_vocabulary(spark))).isEmpty()


def test_rejects_tier_sizes_that_do_not_divide_the_largest():
    with pytest.raises(ValueError, match="divide"):
        ContextTiers(sizes=(600, 2048))
