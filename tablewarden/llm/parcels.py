"""Shuffle billions of small integer records by packing many of them into each row.

One row per shingle or token would take several times the size of the corpus. Instead, each task
sorts its records by shard and emits one compressed message per shard, which Spark shuffles and
groups like any other row. The shard count scales with the input, so a shard always fits in one task.

More shards mean fewer records per message. A message still holds about 50 records as long as the
block and shard sizes are 20 * sqrt(corpus bytes): 4 MB for 40 GB of text, 200 MB for 100 TB.
Smaller sizes give the same results, but the cost approaches that of one row per record.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm.arrays import find_run_starts
from tablewarden.session import get_shuffle_partitions

# `kind` distinguishes record types that share a shuffle, and `sender` is used to route responses.
MESSAGE_SCHEMA = "shard long, kind string, sender long, payload binary"

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "kind": pa.string(),
        "sender": pa.int64(),
        "payload": pa.binary(),
    }
)
_WORD_BYTES = 8


def compute_shard_count(
    spark: SparkSession, total_size: int, max_shard_size: int
) -> int:
    """Return a shard count that respects the size limit and is at least the shuffle partition count."""
    return max(math.ceil(total_size / max_shard_size), get_shuffle_partitions(spark))


def pack_messages(
    kind: str,
    shard_ids: np.ndarray | int,
    columns: Sequence[np.ndarray],
    sender: int = 0,
) -> pa.Table:
    """Pack records into one message per shard, preserving their order within each message."""
    shard_ids = np.broadcast_to(shard_ids, len(columns[0]))
    if not len(shard_ids):
        return _MESSAGE_ARROW_SCHEMA.empty_table()
    if (shard_ids[1:] < shard_ids[:-1]).any():
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
        )
        shard_ids, columns = shard_ids[order], [column[order] for column in columns]

    # Split values into byte planes for better compression. Unused high-order bytes are omitted.
    planes = [_split_byte_planes(column) for column in columns]
    header = bytes(map(len, planes))
    body = np.empty((sum(map(len, planes)), len(shard_ids)), np.uint8)
    np.concatenate(planes, out=body)
    starts = find_run_starts(shard_ids)
    compress = zstandard.ZstdCompressor(level=1).compress
    bounds = pairwise([*starts.tolist(), len(shard_ids)])
    payloads = [
        header + compress(body[:, start:stop].copy().ravel()) for start, stop in bounds
    ]
    n_messages = len(starts)
    return pa.table(
        [shard_ids[starts], [kind] * n_messages, [sender] * n_messages, payloads],
        _MESSAGE_ARROW_SCHEMA,
    )


def unpack_messages(
    messages: pa.Table, kind: str, n_columns: int, senders: bool = False
) -> np.ndarray:
    """Decode the records of one kind into an int64 array with one row per column.

    If `senders` is true, an extra last row holds each record's sender.
    """
    messages = messages.filter(pc.equal(messages["kind"], kind))
    decompress = zstandard.ZstdDecompressor().decompress
    decoded = []
    for payload in messages["payload"].to_pylist():
        header, body = payload[:n_columns], decompress(payload[n_columns:])
        decoded.append((header, np.frombuffer(body, np.uint8).reshape(sum(header), -1)))

    record_counts = [body.shape[1] for _, body in decoded]
    plane_indices = {
        header: _get_plane_indices(header)
        for header in {header for header, _ in decoded}
    }
    planes = np.zeros((n_columns * _WORD_BYTES, sum(record_counts)), np.uint8)
    offset = 0
    for header, body in decoded:
        planes[plane_indices[header], offset : offset + body.shape[1]] = body
        offset += body.shape[1]

    records = np.zeros((n_columns + senders, offset), "<i8")
    for plane in set().union(*plane_indices.values()):
        column, byte = divmod(plane, _WORD_BYTES)
        records[column].view(np.uint8)[byte::_WORD_BYTES] = planes[plane]
    if senders:
        records[-1] = np.repeat(messages["sender"].to_numpy(), record_counts)
    return records


def concat_messages(tables: Iterable[pa.Table]) -> pa.Table:
    """Concatenate message tables into a single table."""
    return pa.concat_tables(
        table.cast(_MESSAGE_ARROW_SCHEMA) for table in tables
    ).combine_chunks()


def map_shards(
    messages_df: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by shard and call `func` with each shard's ID and messages."""
    return messages_df.groupBy("shard").applyInArrow(
        lambda key, group: func(key[0].as_py(), group), schema
    )


def map_messages(
    messages_df: DataFrame,
    kind: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply `func` to each message of the given kind, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from func(pa.table(batch.slice(row_index, 1))).to_batches()

    return messages_df.where(messages_df["kind"] == kind).mapInArrow(
        process_partition, schema
    )


def _split_byte_planes(column: np.ndarray) -> np.ndarray:
    unsigned = column.astype("<u8")
    width = max(1, math.ceil(int(unsigned.max()).bit_length() / 8))
    return unsigned.view(np.uint8).reshape(-1, _WORD_BYTES).T[:width]


def _get_plane_indices(widths: bytes) -> list[int]:
    return [
        column * _WORD_BYTES + byte
        for column, width in enumerate(widths)
        for byte in range(width)
    ]
