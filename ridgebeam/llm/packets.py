"""Batched shuffle for jobs that generate hundreds of tiny records per document.

As individual Spark rows, these records incur shuffle size and time overhead several times their
payload. Each task therefore packs a group's records into a packet: a single row holding a
compressed Arrow table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ridgebeam.llm.text import find_run_starts

FAN_OUT = 1024
BUFFER_BYTES = 16 << 20
_GROUPS_PER_TASK = 3
_PACKET_SCHEMA = "route int, packet binary"

Batches = Iterator[pa.RecordBatch]


def map_groups(
    docs: DataFrame,
    produce: Callable[[Batches], Iterator[pa.Table]],
    consume: Callable[[pa.Table], pa.Table],
    num_groups: int,
    schema: str,
) -> DataFrame:
    """Generate records from ``docs``, shuffle them by group and apply ``consume`` to each group.

    ``produce`` receives rows sorted by ``id``, so task retries are deterministic. It yields tables
    of about ``BUFFER_BYTES`` with a ``group`` column from 0 to ``num_groups - 1``. With more than
    ``FAN_OUT`` groups, records are first shuffled by group range to avoid small packets.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, -(-num_groups // _GROUPS_PER_TASK))
    width = 1
    while width * FAN_OUT < num_groups:
        width *= FAN_OUT
    emit = partial(_emit_packets, produce, width)
    packets = docs.sortWithinPartitions("id").mapInArrow(emit, _PACKET_SCHEMA)
    while width > 1:
        salt = pmod(xxhash64("packet"), lit(max(width // _GROUPS_PER_TASK, 1)))
        width //= FAN_OUT
        packets = packets.repartition(
            num_partitions, "route", salt
        ).sortWithinPartitions("route")
        packets = packets.mapInArrow(
            partial(_emit_packets, _read_packets, width), _PACKET_SCHEMA
        )

    def process_group(group: pa.Table) -> pa.Table:
        records = pa.concat_tables(
            map(_deserialize_packet, group["packet"])
        ).combine_chunks()
        pa.default_memory_pool().release_unused()
        return consume(records)

    return (
        packets.repartitionById(num_partitions, "route")
        .groupBy("route")
        .applyInArrow(process_group, schema)
    )


def buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate consecutive tables, flushing whenever the buffer reaches ``BUFFER_BYTES``."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            buffer = [pa.concat_tables(buffer).combine_chunks()]
            buffered_bytes = 0
            yield buffer.pop()
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _emit_packets(
    produce: Callable[[Batches], Iterator[pa.Table]], width: int, rows: Batches
) -> Batches:
    for records in produce(rows):
        routes = records["group"].to_numpy().astype(np.int32) // width
        if width == 1:
            records = records.drop_columns("group")
        order = np.argsort(
            routes.astype(np.min_scalar_type(routes.max())), kind="stable"
        )
        routes = routes[order]
        starts = find_run_starts(routes)
        packets = [
            _serialize_packet(records.take(order[a:b]))
            for a, b in pairwise([*starts, len(order)])
        ]
        yield pa.record_batch(
            {"route": routes[starts], "packet": pa.array(packets, pa.binary())}
        )


def _serialize_packet(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def _deserialize_packet(packet: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packet.as_buffer(), options=options).read_all()


def _read_packets(batches: Batches) -> Iterator[pa.Table]:
    return buffer_tables(
        _deserialize_packet(packet) for batch in batches for packet in batch["packet"]
    )
