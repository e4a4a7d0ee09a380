"""Write a corpus as pre-shuffled binary token shards for training.

Token ids are concatenated in ``doc_id`` order and packed into fixed-length sequences. A keyed permutation assigns each
sequence a slot (its position in training order), and each slot range becomes one file of fixed-size records. A trainer
reads the files sequentially and needs only a slot number to resume. The output is deterministic for given documents,
layout and key.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.feistel import FeistelPermutation
from tallyhouse.llm.ragged import iter_batch_chunks
from tallyhouse.llm.subwords import TEXT_BYTES_PER_CALL, load_subwords
from tallyhouse.llm.tables import text_hash, sanitized_text
from tallyhouse.session import create_small_df
from tallyhouse.storage.files import Files
from tallyhouse.storage.scratch import eager_shuffle_cleanup, spooled
from tallyhouse.workers import ship_library

_MANIFEST_FILE = "manifest.json"
_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, crc32 long, doc_ids array<long>"


@dataclass(frozen=True)
class ShardSet:
    """Manifest metadata and reader for a completed set of shards."""

    folder: str
    key: str
    dtype: str
    end_id: int
    tokens: int
    sequence_length: int
    sequences_per_shard: int

    @classmethod
    def open(cls, folder: str) -> ShardSet:
        """Load the manifest from ``folder``, an absolute path or URI. Does not require Spark."""
        fs, path = FileSystem.from_uri(f"{folder}/{_MANIFEST_FILE}")
        with fs.open_input_stream(path) as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def count(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def locate(self, shard_id: int) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(f"{self.folder}/shard-{shard_id:08d}.bin")

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at ``first_slot``."""
        first_shard_id, records_to_skip = divmod(
            min(first_slot, self.sequences), self.sequences_per_shard
        )
        for shard_id in range(first_shard_id, self.count):
            fs, path = self.locate(shard_id)
            with fs.open_input_file(path) as file:
                file.seek(
                    records_to_skip * self.stride if shard_id == first_shard_id else 0
                )
                while record := file.read(self.stride):
                    yield np.frombuffer(record, self.dtype)


def write_training_shards(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str,
    permutation_key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    num_waves: int = 4,
) -> DataFrame:
    """Write shards and their index to a new or empty ``folder``, and return the index (one row per slot).

    The end-of-document token is the first unused vocabulary id and also pads the last sequence. ``n_tokens`` excludes
    padding, while ``crc32`` covers the whole record. Shards are written in up to ``num_waves`` batches, so shuffle files
    hold only one batch at a time. Each shard write is atomic and idempotent on task retry, and the manifest is written
    last.

    A null text is treated as empty and contributes only its end token. Long texts span multiple sequences. Duplicate
    rows are preserved, null ids sort first, and empty input produces no shards.
    """
    spark = docs.sparkSession
    files = Files(spark, folder)
    if files.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    ship_library(spark)
    tokenizer = load_subwords(vocabulary_path)
    end_id = len(tokenizer.tokens)
    with spooled(_tokenise_in_order(docs, vocabulary_path, end_id)) as tokenised:
        docs_with_offsets, total_tokens = _with_global_offsets(tokenised)
        uri = files.uri(folder)
        shards = ShardSet(
            uri,
            permutation_key,
            tokenizer.dtype.str,
            end_id,
            total_tokens,
            sequence_length,
            sequences_per_shard,
        )
        files.make_folder(f"{folder}/index")
        with eager_shuffle_cleanup(spark):
            for shard_ids in batched(
                range(shards.count), max(1, -(-shards.count // num_waves))
            ):
                _write_wave(
                    docs_with_offsets, shards, shard_ids[0], len(shard_ids)
                ).write.parquet(f"{folder}/index", mode="append")
    files.write_text(f"{folder}/{_MANIFEST_FILE}", json.dumps(asdict(shards), indent=2))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _tokenise_in_order(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """Sort and tokenise documents, recording each one's partition id and token offset within that partition."""

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in iter_batch_chunks(batches, "text", TEXT_BYTES_PER_CALL):
            ids = load_subwords(vocabulary_path).encode(chunk["text"], end_id)
            columns = {
                "start": token_offset + ids.offsets[:-1],
                "length": ids.lengths,
                "ids": ids.to_binary(),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "part": chunk["part"], **columns}
            )
            token_offset += len(ids.values)

    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).sort("doc_id", text_hash())
    with_partition_id = sorted_docs.withColumn("part", F.spark_partition_id())
    return with_partition_id.mapInArrow(
        tokenise_partition, "doc_id long, part int, start long, length long, ids binary"
    )


def _with_global_offsets(tokenised: DataFrame) -> tuple[DataFrame, int]:
    """Convert ``start`` to a global token offset and count all tokens. Collects one row per shuffle partition."""
    partition_sizes = sorted(tokenised.groupBy("part").sum("length").collect())
    *offsets, total_tokens = accumulate(
        (size for _, size in partition_sizes), initial=0
    )
    base_offsets = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(partition_sizes, offsets, strict=True)
    ]
    joined = tokenised.join(
        F.broadcast(
            create_small_df(tokenised.sparkSession, base_offsets, "part int, base long")
        ),
        "part",
    )
    return (
        joined.select(
            "doc_id", (F.col("base") + F.col("start")).alias("start"), "length", "ids"
        ),
        total_tokens,
    )


def _write_wave(
    docs_with_offsets: DataFrame, shards: ShardSet, first_shard_id: int, num_shards: int
) -> DataFrame:
    """Return index rows for a range of shards. Evaluating the result writes the shards, one task per shard."""
    seq_len = shards.sequence_length
    itemsize = np.dtype(shards.dtype).itemsize

    @F.arrow_udf("array<long>")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        slots = FeistelPermutation(shards.sequences, shards.key).slots(
            sequence_ids.values.to_numpy()
        )
        return pa.ListArray.from_arrays(sequence_ids.offsets, slots)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in iter_batch_chunks(batches, "ids")
            for row in chunk.to_pylist()
        )
        for shard_id, shard_segments in groupby(
            rows, lambda row: row["slot"] // shards.sequences_per_shard
        ):
            yield _write_shard(shards, shard_id, shard_segments)

    spanned_sequences = F.expr(
        f"sequence(start div {seq_len}, (start + length - 1) div {seq_len})"
    )
    sequence_id = F.expr(f"start div {seq_len} + pos")
    begin = F.greatest(F.col("start"), sequence_id * seq_len)
    end = F.least(F.col("start") + F.col("length"), (sequence_id + 1) * seq_len)
    ids = F.substring(
        "ids",
        ((begin - F.col("start")) * itemsize + 1).cast("int"),
        ((end - begin) * itemsize).cast("int"),
    )
    segments = docs_with_offsets.select(
        "*", F.posexplode_outer(assign_slots(spanned_sequences)).alias("pos", "slot")
    ).select(
        "slot",
        sequence_id.alias("sequence_id"),
        begin.alias("begin"),
        "doc_id",
        ids.alias("ids"),
    )
    partition_id = F.expr(
        f"slot div {shards.sequences_per_shard} - {first_shard_id}"
    ).cast("int")
    partitioned = segments.filter(
        partition_id.between(0, num_shards - 1)
    ).repartitionById(num_shards, partition_id)
    return partitioned.sortWithinPartitions("slot", "begin").mapInArrow(
        write_partition, _INDEX_SCHEMA
    )


def _write_shard(
    shards: ShardSet, shard_id: int, segments: Iterable[dict]
) -> pa.RecordBatch:
    fs, path = shards.locate(shard_id)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    pad_token = np.array(shards.end_id, shards.dtype).tobytes()
    index_rows, doc_ids = [], []
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for slot, group in groupby(segments, itemgetter("slot")):
            slot_segments = list(group)
            token_bytes = b"".join(segment["ids"] for segment in slot_segments)
            n_tokens = len(token_bytes) // len(pad_token)
            record = token_bytes + pad_token * (shards.sequence_length - n_tokens)
            file.write(record)
            offset = slot % shards.sequences_per_shard * shards.stride
            index_rows.append(
                (
                    slot,
                    shard_id,
                    offset,
                    slot_segments[0]["sequence_id"],
                    n_tokens,
                    zlib.crc32(record),
                )
            )
            doc_ids.append([segment["doc_id"] for segment in slot_segments])
    fs.move(temp_path, path)
    column_names = [field.split()[0] for field in _INDEX_SCHEMA.split(", ")]
    return pa.record_batch(
        [*np.array(index_rows, np.int64).T, pa.array(doc_ids, pa.list_(pa.int64()))],
        column_names,
    )
