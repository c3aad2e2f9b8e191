"""Tests for token store key lookups and the on-disk layout of raw, ordered token IDs."""

import zlib

import numpy as np
import pytest

from bankmart.llm.perfect_hash import PerfectHash
from bankmart.llm.queries import storage_vocabulary, stored_token_ids
from bankmart.llm.token_store import TokenStore, write_token_store
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    prose,
    read_sample_rows,
)


def expected_token_ids(text):
    return [*reference_token_ids("byte_bpe_50k.json", text), 0]


def expected_entries(rows):
    """Return (doc_id, offset, length, token bytes) per distinct non-null ID, in storage order."""
    entries, offset = {}, 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = expected_token_ids(text)
        entries.setdefault(
            doc_id,
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()),
        )
        offset += len(token_ids)
    return [entry for doc_id, entry in entries.items() if doc_id is not None]


@pytest.mark.parametrize("count", [0, 1, 2, 64, 65, 50_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.arange(count) * 2**20 - 12345
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) < 200 + count * 3.5 / 8


def test_stored_sample_tokens_match_reference_tokenizer(spark, sample_dir):
    entries = expected_entries(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [(*entry[:3], zlib.crc32(entry[3])) for entry in entries]
    assert_rows(stored_token_ids(spark, sample_dir), expected)


def test_stores_all_edge_case_rows_and_returns_one_entry_per_id(
    spark, odd_docs, tmp_path
):
    store = write_token_store(
        odd_docs, str(tmp_path / "a store"), storage_vocabulary(spark)
    )
    assert store.keys().count() == len(EDGE_CASE_DOCUMENTS)
    assert_rows(store.lookup(odd_docs), expected_entries(EDGE_CASE_DOCUMENTS))


def test_shards_store_raw_token_ids_in_order_and_support_key_lookup(
    spark, tmp_path, as_on_a_cluster
):
    rows = [(7 * i - 900, prose(i % 9, i)) for i in range(300)]
    docs_df = documents(spark, reversed(rows))
    write_token_store(
        docs_df, str(tmp_path), storage_vocabulary(spark), keys_per_part=25
    )
    # Simulate an orphan file left by a task attempt on a lost executor.
    (tmp_path / "shards" / "000000-lost.ids").write_bytes(b"\xff" * 10)

    store = TokenStore(spark, str(tmp_path))
    assert len(store.manifest.shard_files) > 4 and len(store.manifest.index_files) >= 12
    payload = b"".join(
        (tmp_path / name).read_bytes() for name in store.manifest.shard_files
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        n for _, text in rows for n in expected_token_ids(text)
    ]
    assert all(
        store.get(doc_id).tolist() == expected_token_ids(text) for doc_id, text in rows
    )
    assert all(store.get(doc_id + 1) is None for doc_id, _ in rows)
    lookup_keys_df = table(
        spark, [(key,) for key in range(-900, 1300, 3)], doc_id="bigint"
    )
    assert_rows(store.lookup(lookup_keys_df), expected_entries(rows)[::3])


def test_empty_input_produces_empty_store(spark, no_docs, tmp_path):
    store = write_token_store(no_docs, str(tmp_path), storage_vocabulary(spark))
    assert store.get(1) is None
    assert store.lookup(table(spark, [(1,)], doc_id="bigint")).isEmpty()
