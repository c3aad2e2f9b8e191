"""Tests that encoding with cached fragments yields the same ids as tokenizing the full text."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.llm import encoding
from bankmart.llm.encoding import FragmentEncoder
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    reference_token_ids,
    prose,
    tokenizer_file,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = ["  ", "\n\n", "'s", "<|endoftext|>", "word"]
TEXT_FRAGMENTS += " \n\t\r.,'!aZé9Σİ \x85\u0301\u3000\x1c😀"
text_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


def encode_batch(encoder, batch):
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def named_encoder(request):
    return request.param, FragmentEncoder(
        Path(tokenizer_file(request.param)).read_text(), "<u2"
    )


@settings(max_examples=600, deadline=None, database=None)
@given(batch=text_batches)
def test_splitting_text_preserves_token_ids(named_encoder, batch):
    name, encoder = named_encoder
    assert encoder.cuts_texts
    assert encode_batch(encoder, batch) == [
        reference_token_ids(name, text) for text in batch
    ]


def test_cache_eviction_preserves_token_ids(named_encoder, monkeypatch):
    name, encoder = named_encoder
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_FRAGMENTS", 40)
    for _, text in EDGE_CASE_DOCUMENTS:
        assert encode_batch(encoder, [text or ""]) == [reference_token_ids(name, text)]


def test_falls_back_to_full_text_when_splitting_is_unsafe():
    config = json.loads(Path(tokenizer_file(TOKENIZER_FILES[0])).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = FragmentEncoder(json.dumps(config), "<u2")
    text = prose(20, 1) + ", and so."
    assert not encoder.cuts_texts
    assert encode_batch(encoder, [text, ""]) == [
        reference_token_ids(TOKENIZER_FILES[0], " " + text),
        [],
    ]
