"""Token ids stored in raw binary shards, with an index for constant-time document lookup.

Directory layout::

    shards/*.ids    raw little-endian token ids, in ascending ``doc_id`` order
    index/*.mph     the size of a minimal perfect hash function (8 bytes), the serialized function,
                    and one slot per key: fingerprint, shard, offset and token count
    catalogue/      a Parquet table of the stored documents, used to build the index
    manifest.json   the token id dtype, the ordered shards, and the index partitions

Each task attempt writes uniquely named files. The manifest is written last and lists only files
from attempts that Spark committed, so a lost executor leaves at most an orphaned file.
"""

import functools
import itertools
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from bankmart.llm.batches import (
    bounded_slices,
    build_binary_array,
    lengths_to_offsets,
    iter_runs,
    slices_by_size,
)
from bankmart.llm.corpus import text_or_empty
from bankmart.llm.encoding import Vocabulary
from bankmart.llm.perfect_hash import PerfectHash, hash64
from bankmart.llm.workers import ship_library
from bankmart.sources import files

KEYS_PER_PART = 250_000

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_KEY_HASH_SEED = 1 << 20  # Larger than the seed of any perfect hash level
_SPARK_HASH_SEED = 42
_IDS_PER_BATCH = 1 << 20

_CATALOGUE_SCHEMA = "doc_id long, run int, file string, offset long, n_tokens long"
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class Manifest:
    """The files in a token store. ``shard_starts`` holds each shard's global token offset."""

    id_type: str
    shard_files: list[str]
    shard_starts: list[int]
    index_files: list[str | None]


class TokenStore:
    """Read access to a complete store written by ``write_token_store``."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.spark, self.folder = spark, store_dir
        self.manifest = Manifest(**files.read_json(spark, f"{store_dir}/manifest.json"))
        self._reader = _TokenStoreReader(
            files.qualify_path(spark, store_dir), self.manifest
        )

    def keys(self) -> DataFrame:
        return _read_catalogue(self.spark, self.folder).select("doc_id")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found.

        Uses a fixed number of small reads and does not run a Spark job.
        """
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        partition_id = int.from_bytes(digest, "big", signed=True) % len(
            self.manifest.index_files
        )
        key_batch = pa.record_batch({"doc_id": [doc_id], "part": [partition_id]})
        for result in self._reader.fetch(self._reader.locate(iter([key_batch]))):
            return np.frombuffer(result["ids"][0].as_py(), "<u4")
        return None

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return one row per distinct ``doc_id`` in ``keys`` that exists in the store.

        The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``
        (little-endian, 32 bits each). Unknown keys are rejected by fingerprint, with a false
        positive rate of one in four billion.
        """
        ship_library(self.spark)
        distinct_keys = keys.select(col("doc_id").cast("long")).na.drop().distinct()
        locations = (
            distinct_keys.withColumn(
                "part", _index_partition_id(len(self.manifest.index_files))
            )
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(self._reader.locate, _LOCATION_SCHEMA)
        )
        # Set the partition count explicitly, or Spark would coalesce the small location partitions.
        by_shard = locations.repartitionById(
            max(1, len(self.manifest.shard_files)), "shard"
        )
        sorted_locations = by_shard.sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(self._reader.fetch, _DOCUMENT_SCHEMA)


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    vocabulary: Vocabulary,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize documents into a new directory, range-partitioned into shards by integer ``doc_id``.

    Null or empty text is encoded as just the end token, and empty input produces an empty store.
    Every row is stored. Rows with a null id sort first and cannot be looked up; for duplicate ids,
    the index points to the first row. The directory must also be accessible to PyArrow.
    """
    spark = docs.sparkSession
    ship_library(spark)
    uri = files.qualify_path(spark, store_dir)
    input_df = docs.select(
        col("doc_id").cast("long"),
        spark_partition_id().alias(
            "origin"
        ),  # Lets duplicate ids span range partitions
        text_or_empty().alias("text"),
    )
    (
        input_df.repartitionByRange("doc_id", "origin")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", "text", spark_partition_id().alias("run"))
        .mapInArrow(
            lambda batches: _write_shard(batches, uri, vocabulary), _CATALOGUE_SCHEMA
        )
        .write.parquet(f"{store_dir}/catalogue")
    )
    catalogue = _read_catalogue(spark, store_dir)
    shard_sizes = catalogue.groupBy("run", "file").agg(
        F.sum("n_tokens").alias("ids"), count("doc_id").alias("keys")
    )
    shards = sorted(shard_sizes.collect())
    num_partitions = math.ceil(sum(shard["keys"] for shard in shards) / keys_per_part)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    manifest = Manifest(
        vocabulary.id_type,
        shard_files=[shard.file for shard in shards],
        shard_starts=[0, *itertools.accumulate(shard.ids for shard in shards)][:-1],
        index_files=_write_index(
            catalogue, uri, num_partitions, [shard.run for shard in shards]
        ),
    )
    files.create_json(spark, f"{store_dir}/manifest.json", asdict(manifest))
    return TokenStore(spark, store_dir)


def _read_catalogue(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_CATALOGUE_SCHEMA).parquet(f"{store_dir}/catalogue")


def _index_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_partitions))


def _open_output_stream(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path)


def _open(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    dir_uri, _, file_name = uri.rpartition("/")
    file_system, path = _get_filesystem(dir_uri)
    return file_system, f"{path}/{file_name}"


@functools.lru_cache(maxsize=8)
def _get_filesystem(dir_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(dir_uri.replace("s3a://", "s3://", 1))


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_file = f"shards/{first_batch['run'][0].as_py():06d}-{uuid.uuid4().hex}.ids"
    tokens_written = 0
    with _open_output_stream(f"{uri}/{shard_file}") as stream:
        for batch in itertools.chain([first_batch], batches):
            for row_slice in bounded_slices(batch["text"]):
                token_ids, offsets = vocabulary.encode(batch["text"][row_slice])
                stream.write(token_ids)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "run": batch["run"][row_slice],
                        "file": pa.repeat(shard_file, len(offsets) - 1),
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                tokens_written += len(token_ids)


def _write_index(
    catalogue: DataFrame, uri: str, num_partitions: int, shard_runs: list[int]
) -> list[str | None]:
    """Write the index and return each partition's file name, or None for an empty partition."""

    def write_partition(entries: pa.Table) -> pa.Table:
        keys = entries["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        slots = np.empty(len(keys), _SLOT_DTYPE)
        slot_ids = perfect_hash.slots(keys)
        slots["fingerprint"][slot_ids] = _hash_keys(keys)
        slots["shard"][slot_ids] = np.searchsorted(shard_runs, entries["run"])
        slots["offset"][slot_ids] = entries["offset"]
        slots["n_tokens"][slot_ids] = entries["n_tokens"]
        partition_id = entries["part"][0].as_py()
        hash_bytes = perfect_hash.to_bytes()
        index_file = f"index/{partition_id:06d}-{uuid.uuid4().hex}.mph"
        with _open_output_stream(f"{uri}/{index_file}") as stream:
            stream.write(
                len(hash_bytes).to_bytes(8, "little") + hash_bytes + slots.tobytes()
            )
        return pa.table({"part": [partition_id], "file": [index_file]})

    first_location = F.min(struct("run", "offset", "n_tokens")).alias("place")
    entries = catalogue.na.drop(subset="doc_id").groupBy("doc_id").agg(first_location)
    by_partition = entries.select(
        _index_partition_id(num_partitions).alias("part"), "doc_id", "place.*"
    ).groupBy("part")
    index_files = dict(
        by_partition.applyInArrow(write_partition, "part long, file string").collect()
    )
    return [index_files.get(partition_id) for partition_id in range(num_partitions)]


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return hash64(keys, _KEY_HASH_SEED).astype(np.uint32)


@dataclass(frozen=True)
class _TokenStoreReader:
    uri: str
    manifest: Manifest

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, row_slice in iter_runs(batch["part"].to_numpy()):
                if index_file := self.manifest.index_files[partition_id]:
                    yield from self._locate_in(
                        index_file, batch["doc_id"][row_slice].to_numpy()
                    )

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, row_slice in iter_runs(batch["shard"].to_numpy()):
                locations = batch[row_slice]
                with _open(f"{self.uri}/{self.manifest.shard_files[shard]}") as stream:
                    for chunk in slices_by_size(
                        locations["n_tokens"].to_numpy(), _IDS_PER_BATCH
                    ):
                        yield self._read(
                            stream, self.manifest.shard_starts[shard], locations[chunk]
                        )

    def _locate_in(self, index_file: str, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        with _open(f"{self.uri}/{index_file}") as stream:
            hash_size = int.from_bytes(stream.read(8), "little")
            slot_ids = PerfectHash.from_bytes(stream.read(hash_size)).slots(keys)
            keys, slot_ids = keys[slot_ids >= 0], slot_ids[slot_ids >= 0]
            if not len(keys):
                return
            first_slot = slot_ids.min()
            num_slots = np.ptp(slot_ids) + 1
            slot_bytes = stream.read_at(
                num_slots * _SLOT_DTYPE.itemsize,
                8 + hash_size + first_slot * _SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(slot_bytes, _SLOT_DTYPE)[slot_ids - first_slot]
        is_match = slots["fingerprint"] == _hash_keys(keys)
        columns = {
            field: slots[field][is_match] for field in ("shard", "offset", "n_tokens")
        }
        yield pa.record_batch({"doc_id": keys[is_match]} | columns)

    def _read(
        self, stream: pa.NativeFile, shard_start: int, locations: pa.RecordBatch
    ) -> pa.RecordBatch:
        id_type = np.dtype(self.manifest.id_type)
        offsets = locations["offset"].to_numpy()
        bounds = lengths_to_offsets(locations["n_tokens"].to_numpy())
        # Fetch contiguous documents in a single read.
        content = b"".join(
            stream.read_at(
                (bounds[row_slice.stop] - bounds[row_slice.start]) * id_type.itemsize,
                offsets[row_slice.start] * id_type.itemsize,
            )
            for _, row_slice in iter_runs(offsets - bounds[:-1])
        )
        if len(content) != bounds[-1] * id_type.itemsize:
            raise OSError(f"a shard of {self.uri} is shorter than its index says")
        return pa.record_batch(
            {
                "doc_id": locations["doc_id"],
                "start": shard_start + offsets,
                "n_tokens": locations["n_tokens"],
                "ids": build_binary_array(
                    np.frombuffer(content, id_type).astype("<u4"), bounds
                ).cast(pa.binary()),
            }
        )
