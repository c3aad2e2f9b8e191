"""Pack documents into training sequences of several context sizes with minimal padding.

This follows Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the
smallest tier that fits it. Tiers are packed from longest to shortest, filling gaps from the shorter
tiers. The sequences in a training step then share a tier and have similar attention costs, which
balances the load across devices.

Spark hash-partitions the documents into pools of a few megabytes, which are packed independently.
This also shuffles the corpus and spreads duplicates and the chunks of long documents across pools.
"""

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bankmart.llm.batches import (
    bounded_slices,
    build_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
)
from bankmart.llm.corpus import text_or_empty
from bankmart.llm.encoding import Vocabulary
from bankmart.llm.workers import ship_library

# Target bytes of text per pool. Only a pool's last sequence needs padding, and only its last step is partial.
POOL_BYTES = 8 << 20
_BYTES_PER_ROW = 64
_POOL_SHIFT = 32

_CHUNK_SCHEMA = "doc_id long, copy long, start long, doc_tokens long, ids binary"
_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tier": pa.int32(),
        "step": pa.int64(),
        "device": pa.int32(),
        "cost": pa.int64(),
        "pieces": pa.list_(_PIECE_TYPE),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class ContextTiers:
    """Context sizes and device count. Each device's token budget per step is the longest size."""

    sizes: tuple[int, ...] = (512, 1024, 2048)
    devices: int = 8

    def __post_init__(self) -> None:
        if min(self.devices, *self.sizes) < 1 or any(
            self.longest % size for size in self.sizes
        ):
            raise ValueError(
                "sizes and devices must be positive, and each size divide the longest"
            )

    @property
    def longest(self) -> int:
        return max(self.sizes)


class Piece(NamedTuple):
    """A contiguous slice of token ids from one chunk in a pool. Pieces sort by length."""

    length: int
    chunk: int
    skipped: int


class PlannedSequence(NamedTuple):
    tier: int
    step: int
    device: int
    pieces: list[Piece]


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    tiers: ContextTiers = ContextTiers(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence. Each token appears in exactly one.

    ``ids`` holds unpadded little-endian 32-bit token ids. ``pieces`` records their provenance:
    ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the
    sequence. ``tier`` is the context size, ``cost`` is the sum of squared piece lengths, and
    ``step`` and ``device`` are the sequence's assigned training step and device.

    A null or empty text encodes to just the end id. A text longer than the longest tier is split
    into full-length chunks and a remainder. Rows with null or duplicate ids are packed normally.
    With unique ids, the result is independent of input partitioning. Empty input yields no rows.
    """
    spark = docs_df.sparkSession
    ship_library(spark)
    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _BYTES_PER_ROW
    num_pools = math.ceil((docs_df.agg(F.sum(row_bytes)).first()[0] or 1) / pool_bytes)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, tiers, np.dtype(vocabulary.id_type))

    chunks_df = texts_df.mapInArrow(
        lambda batches: _tokenize_into_chunks(batches, vocabulary, tiers.longest),
        _CHUNK_SCHEMA,
    )
    pool_id = pmod(xxhash64(*chunks_df.columns), lit(num_pools)).cast("int")
    # Assign pools round-robin to avoid skew; hashing would give some partitions twice their share.
    num_partitions = min(num_pools, int(spark.conf.get("spark.sql.shuffle.partitions")))
    partitioned_df = chunks_df.withColumn("pool", pool_id).repartitionById(
        num_partitions, "pool"
    )
    return partitioned_df.groupBy("pool").applyInArrow(
        pack, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece, with its token ``ids`` and its sequence's id, tier, step and device."""
    ids = col("ids")
    pieces_with_ids = transform(
        "pieces",
        lambda piece: piece.withField(
            "ids", substring(ids, 4 * piece["offset"] + 1, 4 * piece["length"])
        ),
    )
    return sequences_df.select(
        inline(pieces_with_ids), "sequence_id", "tier", "step", "device"
    )


def plan_sequences(
    lengths: list[int], tiers: ContextTiers
) -> Iterator[PlannedSequence]:
    """Bin-pack chunks no longer than the longest tier. Every sequence except the last is full."""
    pending = sorted(
        Piece(length, chunk_index, 0) for chunk_index, length in enumerate(lengths)
    )
    sizes = sorted(set(tiers.sizes), reverse=True)
    step_offset = 0
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        windows_per_step = tiers.devices * tiers.longest // size
        windows = []
        # After packing this tier's pieces, fill its last step with pieces from shorter tiers.
        while pending and (
            pending[-1].length > next_size or len(windows) % windows_per_step
        ):
            windows.append(_fill_window(pending, size))
        for rank, pieces in enumerate(
            sorted(windows, key=attention_cost, reverse=True)
        ):
            # Assign sequences in zigzag order to balance the load across devices.
            round_index, position = divmod(rank % windows_per_step, tiers.devices)
            device = tiers.devices - 1 - position if round_index % 2 else position
            yield PlannedSequence(
                size, step_offset + rank // windows_per_step, device, pieces
            )
        step_offset += math.ceil(len(windows) / windows_per_step)


def attention_cost(pieces: list[Piece]) -> int:
    return sum(piece.length**2 for piece in pieces)


def _fill_window(pending: list[Piece], capacity: int) -> list[Piece]:
    """Greedily pop the longest pieces that fit, then split the shortest to fill any remaining gap."""
    window = []
    while capacity and pending:
        num_fitting = bisect.bisect_left(pending, (capacity + 1,))
        piece = pending.pop(max(num_fitting - 1, 0))
        if piece.length > capacity:
            bisect.insort(
                pending,
                Piece(piece.length - capacity, piece.chunk, piece.skipped + capacity),
            )
            piece = piece._replace(length=capacity)
        window.append(piece)
        capacity -= piece.length
    return window


def _tokenize_into_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, max_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Number the rows that share an id to salt the hash and spread duplicates across pools.
        doc_ids = batch["doc_id"].fill_null(0).to_pandas()
        salts = doc_ids.groupby(doc_ids).cumcount().to_numpy()
        for rows in bounded_slices(batch["text"]):
            ids, doc_offsets = vocabulary.encode(batch["text"][rows])
            doc_tokens = np.diff(doc_offsets)
            chunk_counts = (doc_tokens + max_length - 1) // max_length
            doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            starts = max_length * (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            )
            chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "copy": salts[rows][doc_indices],
                    "start": starts,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": build_binary_array(ids, chunk_offsets).cast(pa.binary()),
                }
            )


def _pack_pool(pool: pa.Table, tiers: ContextTiers, id_type: np.dtype) -> pa.Table:
    # Sort for deterministic output, since a retried task may receive its rows in a different order.
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    content, byte_offsets = flatten_to_bytes(pool["ids"].combine_chunks())
    chunk_tokens = np.split(
        content.view(id_type), byte_offsets[1:-1] // id_type.itemsize
    )
    chunks = pool.select(["doc_id", "start", "doc_tokens"]).to_pylist()
    base_id = pool["pool"][0].as_py() << _POOL_SHIFT

    sequences = []
    for sequence_index, plan in enumerate(
        plan_sequences([len(ids) for ids in chunk_tokens], tiers)
    ):
        pieces, ids, offset = [], [], 0
        for length, chunk_index, chunk_offset in plan.pieces:
            start = chunks[chunk_index]["start"] + chunk_offset
            pieces.append(
                chunks[chunk_index]
                | {"start": start, "length": length, "offset": offset}
            )
            ids.append(chunk_tokens[chunk_index][chunk_offset : chunk_offset + length])
            offset += length
        sequences.append(
            {
                "sequence_id": base_id + sequence_index,
                "tier": plan.tier,
                "step": base_id + plan.step,
                "device": plan.device,
                "cost": attention_cost(plan.pieces),
                "pieces": pieces,
                "ids": np.concatenate(ids, dtype="<u4").tobytes(),
            }
        )
    table = pa.Table.from_pylist(sequences, _SEQUENCE_SCHEMA)
    return pa.Table.from_batches(table.to_batches(max_chunksize=256), _SEQUENCE_SCHEMA)
