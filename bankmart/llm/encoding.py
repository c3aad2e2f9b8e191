"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

A corpus consists mostly of repeated words, so texts are split into fragments at boundaries that no
token can span. Each worker tokenizes a distinct fragment once and caches the result.
"""

import functools
import itertools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bankmart.llm.batches import (
    build_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
)

MAX_REMEMBERED_FRAGMENTS = 2_000_000  # about 80 MB
_FRAGMENTS_PER_CALL = 256

# If splitting this text changes its token ids, the encoder falls back to tokenizing whole texts.
_PROBE_TEXT = "One of those, isn't it.  Yes,\n\nno... in the U.S. (e.g. 3.14 of 1,000) café été \n end "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so executors need no local file, and its end-of-text id."""

    definition: Broadcast
    end_id: int
    id_type: str

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        definition = Path(path).read_text("utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = "<u2" if max_id < 1 << 16 else "<u4"
        return cls(spark.sparkContext.broadcast(definition), end_id, id_type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        ids, offsets = _get_cached_encoder(self.definition.value, self.id_type).encode(
            texts
        )
        # The cache arrays are copied as they grow, and Arrow would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class FragmentEncoder:
    """A caching encoder whose ids match whole-text tokenization without added special tokens."""

    def __init__(self, definition: str, id_type: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(id_type)
        self._fragments = self._ids = pa.array([], pa.large_binary())
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.cuts_texts = (
            self._encode_fragments(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.cuts_texts:
            return self._encode_fragments(texts)
        return self._tokenize(texts.to_pylist())

    def _encode_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, byte_offsets = flatten_to_bytes(texts)
        split_offsets = _find_safe_split_offsets(content, byte_offsets)
        fragments = build_binary_array(content, split_offsets).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        text_offsets = (
            id_offsets[np.searchsorted(split_offsets, byte_offsets)]
            // self._id_type.itemsize
        )
        return ids.view(self._id_type), text_offsets

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        if len(self._fragments) > MAX_REMEMBERED_FRAGMENTS:
            # Frequent fragments are cached early, so keep the older half and evict the rest.
            older_half = slice(MAX_REMEMBERED_FRAGMENTS // 2)
            self._fragments, self._ids = (
                self._fragments[older_half],
                self._ids[older_half],
            )
        input_indices = pc.index_in(self._fragments, value_set=unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        new_fragments = unique_fragments.take(misses)
        new_ids = build_binary_array(
            *self._tokenize(np.asarray(new_fragments.cast(pa.large_string())).tolist())
        )
        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _FRAGMENTS_PER_CALL):
            batch = texts[start : start + _FRAGMENTS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            text_indices = np.array(encoded.word_ids, np.int64)
            lengths[start : start + len(batch)] = np.bincount(
                text_indices, minlength=len(batch)
            )
        return np.fromiter(
            itertools.chain.from_iterable(ids), self._id_type
        ), lengths_to_offsets(lengths)


@functools.lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, id_type: str) -> FragmentEncoder:
    """Return the worker's shared encoder, single-threaded by default since each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return FragmentEncoder(definition, id_type)


def _find_safe_split_offsets(
    content: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return byte offsets of text boundaries, whitespace next to a word, and periods or commas after one."""
    is_split = np.zeros(len(content) + 1, bool)
    is_split[text_offsets] = True
    is_visible = (content > 0x20) & (content < 0x7F)
    is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
    interior = content[1:-1]
    is_whitespace = (interior == ord(" ")) | (interior == ord("\n"))
    is_punctuation = (interior == ord(".")) | (interior == ord(","))
    precedes_word = is_letter[2:] & ~is_split[2:-1]
    is_split[1:-2] |= (is_whitespace & (is_visible[:-2] | precedes_word)) | (
        is_punctuation & is_letter[:-2]
    )
    return np.flatnonzero(is_split)
