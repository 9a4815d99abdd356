"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a folder with record files in `records` and a Parquet table `index`. The record layout is

    length (8 bytes) | masked checksum of the length (4) | payload | masked checksum of the payload (4)

and the payload is `has id (1) | bytes per token (1) | doc_id (8) | token ids`, all little-endian. The checksum is
zlib's CRC-32, masked by a rotation and an offset so that it stays reliable when a payload embeds other records.

Every task attempt writes a uniquely named file, and Spark commits only the index rows of the successful attempt.
Orphaned files from a lost executor are therefore never read.
"""

import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, spark_partition_id, xxhash64

from tickloom.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    resolve_filesystem,
)
from tickloom.llm.texts import iter_chunks
from tickloom.llm.tokens import CHUNK_BYTES, Vocabulary
from tickloom.session import get_shuffle_partitions
from tickloom.sources.files import Location, read_parquet, write_parquet
from tickloom.workspace import broadcast_if_small

INDEX_SCHEMA = "shard int, file string, offset long, size long, doc_id long, tokens_before long, n_tokens long"
SEQUENCE_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<?Bq")
# The constant that LevelDB and TFRecord add to the rotated checksum when masking it.
_CRC_MASK_DELTA = 0xA282EAD8
_READ_BUFFER_BYTES = 4 * 2**20


class _IndexEntry(NamedTuple):
    file: str
    offset: int
    size: int
    start: int


def encode_record(payload: bytes) -> bytes:
    """Frame `payload` with its length and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _masked_crc32c(length), payload, _masked_crc32c(payload)])


def decode_record(record: bytes) -> bytes:
    """Validate `record` and return its payload. Raise ValueError if the record is corrupt."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != _masked_crc32c(length) or length != _LENGTH.pack(len(payload)):
        raise ValueError("A record's length is damaged.")
    if record[-4:] != _masked_crc32c(payload):
        raise ValueError("A record's payload is damaged.")
    return payload


def write_records(
    docs: DataFrame, path: str, vocabulary: Vocabulary, shards: int | None = None
) -> None:
    """Write one record per row to a new dataset at `path`, sorted by `doc_id` within and across shards.

    Each text becomes one record regardless of its length, and a null or empty text encodes to just the end token.
    Null ids sort first. Rows with duplicate ids are ordered by the CRC-32 of their text; they are all kept and may
    span several shards. Other columns are ignored. Empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    if Location(spark, f"{path}/index").exists():
        raise FileExistsError(f"{path} holds a dataset already.")
    folder = Location(spark, f"{path}/records")
    folder.make_folder()
    # Including the source partition id in the range key lets identical rows be split across shards.
    keyed_df = select_id_and_text(docs).withColumns(
        {"tie": crc32("text"), "origin": spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange(
        shards or get_shuffle_partitions(spark), "doc_id", "tie", "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", "text"
    )
    write_partition = partial(_write_shard, folder=folder.uri(), vocabulary=vocabulary)
    write_parquet(
        map_batches(sorted_df, write_partition, INDEX_SCHEMA), f"{path}/index"
    )


def read_records(spark: SparkSession, path: str, seed: int | None = None) -> DataFrame:
    """Read and verify a dataset, returning `doc_id`, `n_tokens`, `ids` (32-bit) and the global token offset `start`.

    Records are returned in file order, or in a deterministic pseudo-random order if `seed` is given.
    """
    index_df = read_parquet(spark, f"{path}/index", INDEX_SCHEMA)
    shard_totals_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
    entries_df = index_df.join(
        broadcast_if_small(shard_totals_df.select("shard", shard_offset.alias("base"))),
        "shard",
    )
    entries_df = entries_df.select(
        "file", "offset", "size", (col("base") + col("tokens_before")).alias("start")
    )
    sort_key = col("start") if seed is None else xxhash64("start", lit(seed))
    sorted_df = entries_df.repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)
    return map_batches(
        sorted_df,
        partial(_read_records, folder=Location(spark, f"{path}/records").uri()),
        SEQUENCE_SCHEMA,
    )


def _masked_crc32c(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _write_shard(
    batches: Batches, folder: str, vocabulary: Vocabulary
) -> Iterator[Columns]:
    chunks = iter_chunks(batches, CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    filesystem, root = resolve_filesystem(folder)
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.records"
    tokens_written = 0
    with filesystem.open_output_stream(f"{root}/{file_name}", compression=None) as file:
        for chunk in chain([first_chunk], chunks):
            token_ids, bounds = vocabulary.encode(chunk["text"])
            records = [
                encode_record(
                    _HEADER.pack(doc_id is not None, token_ids.itemsize, doc_id or 0)
                    + token_ids[start:end].tobytes()
                )
                for doc_id, start, end in zip(
                    chunk["doc_id"].to_pylist(), bounds[:-1], bounds[1:]
                )
            ]
            sizes = np.fromiter(map(len, records), np.int64)
            offsets = file.tell() + np.cumsum(sizes) - sizes
            file.write(b"".join(records))
            yield {
                "shard": [shard_id] * len(records),
                "file": [file_name] * len(records),
                "offset": offsets,
                "size": sizes,
                "doc_id": chunk["doc_id"],
                "tokens_before": tokens_written + bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            tokens_written += len(token_ids)


def _read_records(batches: Batches, folder: str) -> Iterator[Columns]:
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        entries = map(
            _IndexEntry, *(batch[field].to_pylist() for field in _IndexEntry._fields)
        )
        chunk_ids = np.cumsum(batch["size"].to_numpy()) // _READ_BUFFER_BYTES
        for _, chunk in groupby(zip(chunk_ids, entries), itemgetter(0)):
            chunk_entries = [entry for _, entry in chunk]
            records = {}
            for file_name, file_entries in groupby(
                sorted(chunk_entries), attrgetter("file")
            ):
                with filesystem.open_input_file(f"{root}/{file_name}") as file:
                    records.update(_read(file, list(file_entries)))
            doc_ids, token_ids = zip(
                *(
                    _parse_example(decode_record(records[entry]))
                    for entry in chunk_entries
                )
            )
            starts = [entry.start for entry in chunk_entries]
            yield {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": [len(packed) // 4 for packed in token_ids],
                "ids": token_ids,
            }


def _read(
    file: NativeFile, entries: list[_IndexEntry]
) -> Iterator[tuple[_IndexEntry, bytes]]:
    """Yield each of the sorted `entries` with its record, coalescing contiguous records into a single read."""
    cumulative_sizes = accumulate((entry.size for entry in entries), initial=0)
    for _, run in groupby(
        zip(entries, cumulative_sizes), lambda pair: pair[0].offset - pair[1]
    ):
        contiguous = [entry for entry, _ in run]
        buffer = io.BytesIO(
            file.read_at(sum(entry.size for entry in contiguous), contiguous[0].offset)
        )
        yield from ((entry, buffer.read(entry.size)) for entry in contiguous)


def _parse_example(payload: bytes) -> tuple[int | None, bytes]:
    has_id, bytes_per_token, doc_id = _HEADER.unpack_from(payload)
    token_ids = np.frombuffer(payload, f"<u{bytes_per_token}", offset=_HEADER.size)
    return doc_id if has_id else None, token_ids.astype("<u4").tobytes()
