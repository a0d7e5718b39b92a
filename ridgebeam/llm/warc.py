"""The ``warc`` data source, which exposes web archives as a table with one row per record.

    warc.read(spark, folder, where="http_status = 200 AND http_content_type LIKE 'text/html%'")

Predicates on WARC and HTTP header columns are pushed down and evaluated before the payload is read.
The payload of an HTTP message is its body, with any chunked transfer encoding decoded. After
:func:`register`, the format also works with ``spark.read`` and ``write``. Read options:

``headers``          extra headers: ``X-Page-ID,HTTP:Server`` adds ``x_page_id``, ``http_server``
``inflate``          ``true`` decompresses gzip- or deflate-encoded bodies of matching records
``payload``          ``false`` reads headers only and leaves the payload null
``partition_bytes``  target number of bytes per input partition
``pushdown``         ``true`` enables predicate pushdown; set by :func:`read`, see the caveat there

For writing, ``headers`` lists the extra header columns, ``compression`` is ``gzip`` or ``none``,
and ``split_bytes`` sets the spacing of the split index, a sidecar file of record offsets at which
readers can split a large archive. An archive without an index is read by a single task, because
payload bytes can look like a record boundary; :func:`index` builds indexes for archives written by
other tools.
Paths are resolved by ``pyarrow.fs``: local or shared directories, HDFS and object stores.
"""

from __future__ import annotations

import io
import operator
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from ridgebeam.llm.packets import Batches
from ridgebeam.llm.tables import configure_python_tasks
from ridgebeam.llm.warc_records import (
    HTTP_HEADER_PREFIX,
    HTTP_CONTENT_TYPE,
    HTTP_STATUS,
    Headers,
    encode_record,
    gzip_member,
    decompress_payload,
    read_records,
    find_split_offsets,
)
from ridgebeam.runtime import create_small_dataframe

# Maps each column name to its source header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
    "http_status": HTTP_STATUS,
    "http_content_type": HTTP_HEADER_PREFIX + "Content-Type",
}
PARTITION_BYTES = 128 << 20
SPLIT_BYTES = 4 << 20

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_NUMERIC_COLUMNS = ("content_length", "http_status")
_SPLIT_INDEX_SUFFIX = ".splits"
_PENDING_SUFFIX = ".pending"
_BATCH_BYTES = 4 << 20
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable predicate pushdown for Python data sources."""
    configure_python_tasks(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read(
    spark: SparkSession, path: str, where: Column | str = "true", **options: str
) -> DataFrame:
    """Read the records matching ``where`` from the archives under ``path``.

    Spark 4.1 caches one reader per loaded Python source, so predicates pushed down for one query
    would also filter every other query on that DataFrame. Pushdown is therefore off by default and
    limited to ``where`` here: an optimizer barrier stops later filters from being pushed down.
    """
    register(spark)
    records_df = spark.read.format("warc").load(path, pushdown="true", **options)
    return records_df.where(where).where(spark_partition_id() >= 0)


def index(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> int:
    """Build split indexes for large archives that lack one and return the number indexed.

    Each archive is scanned once by a single task, so that later reads can split it across tasks.
    """
    configure_python_tasks(spark)
    location = _to_absolute_path(path)
    unindexed = [
        name
        for name, size, has_index in _list_archives(location)
        if size > split_bytes and not has_index
    ]
    if not unindexed:
        return 0
    paths_df = create_small_dataframe(
        spark, enumerate(unindexed), "no int, path string"
    )
    indexed_df = paths_df.repartitionById(len(unindexed), "no").mapInArrow(
        partial(_build_split_indexes, location, split_bytes), paths_df.schema
    )
    return indexed_df.count()


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        types = dict.fromkeys(_resolve_header_columns(self.options), pa.string())
        types |= dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())
        return from_arrow_schema(
            pa.schema(types | {"payload": pa.binary(), "file": pa.string()})
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append to them or use a new folder"
            )
        return WarcWriter(self.options)


@dataclass
class FileRanges(datasource.InputPartition):
    """An input partition of ``(path, start, end)`` byte ranges aligned to record boundaries."""

    ranges: list[tuple[str, int, int]]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self.schema = to_arrow_schema(schema)
        self.location = _to_absolute_path(options["path"])
        self.headers = {
            name: header.lower()
            for name, header in _resolve_header_columns(options).items()
        }
        self.payloads = "payload" in schema.names and options.get("payload") != "false"
        self.partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self.inflate = options.get("inflate") == "true"
        self.pushdown = options.get("pushdown") == "true"
        self.filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for predicate in filters:
            inner = predicate
            while isinstance(inner, datasource.Not):
                inner = inner.child
            if self.pushdown and inner.attribute[0] in self.headers:
                self.filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[FileRanges]:
        """Plan partitions, splitting large archives at indexed offsets and combining small ones."""
        partitions, size = [FileRanges([])], 0
        for path, start, end in self._ranges():
            if size and size + end - start > self.partition_bytes:
                partitions.append(FileRanges([]))
                size = 0
            ranges = partitions[-1].ranges
            size += end - start
            if ranges and ranges[-1][0] == path:
                start = ranges.pop()[1]
            ranges.append((path, start, end))
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self.location)
        rows, batch_bytes = [], 0
        for path, start, end in partition.ranges:
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 16) as file:
                file.seek(start)
                for headers, payload in read_records(
                    file, end, self._wanted, self.payloads
                ):
                    if payload and self.inflate:
                        payload = decompress_payload(payload, headers)
                    row = {name: self._value(headers, name) for name in self.headers}
                    rows.append(row | {"payload": payload, "file": path})
                    batch_bytes += len(payload or b"") + 1024
                    if batch_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, self.schema)
                        rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _ranges(self) -> Iterator[tuple[str, int, int]]:
        filesystem, _ = fs.FileSystem.from_uri(self.location)
        for path, size, has_index in _list_archives(self.location):
            offsets = []
            if has_index and size > self.partition_bytes:
                with filesystem.open_input_file(
                    path + _SPLIT_INDEX_SUFFIX
                ) as index_file:
                    offsets = list(map(int, index_file.read().split()))
            yield from ((path, *bounds) for bounds in pairwise([0, *offsets, size]))

    def _value(self, headers: Headers, name: str) -> str | int | None:
        value = headers.get(self.headers[name])
        return int(value) if value and name in _NUMERIC_COLUMNS else value

    def _wanted(self, headers: Headers) -> bool:
        return all(
            _evaluate_predicate(predicate, lambda name: self._value(headers, name))
            for predicate in self.filters
        )


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The final paths of the files that one task has staged under temporary names."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes one archive per task and renames it to its final path when the job commits.

    Files left by failed or retried attempts keep their temporary names, which readers ignore.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self.location = _to_absolute_path(options["path"])
        columns = _resolve_header_columns(options).items()
        self.headers = {
            name: header
            for name, header in columns
            if not header.lower().startswith(HTTP_HEADER_PREFIX)
        }
        self.split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self.compression = options.get("compression", "gzip")
        if self.compression not in ("gzip", "none"):
            raise ValueError(f"unknown compression {self.compression!r}")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._record(row) for chunk in chunks for row in chunk.to_pylist())
        if (first_record := next(records, None)) is None:
            return WarcCommitMessage([])
        filesystem, root = fs.FileSystem.from_uri(self.location)
        filesystem.create_dir(root)
        filename = f"part-{uuid.uuid4().hex}.warc" + (
            ".gz" if self.compression == "gzip" else ""
        )
        path = posixpath.join(root, filename)
        offsets = [0]
        bytes_written = 0
        with filesystem.open_output_stream(
            path + _PENDING_SUFFIX, None, buffer_size=1 << 20
        ) as archive:
            for record in chain([first_record], records):
                if bytes_written - offsets[-1] >= self.split_bytes:
                    offsets.append(bytes_written)
                bytes_written += archive.write(record)
        if len(offsets) == 1:
            return WarcCommitMessage([path])
        _write_split_index(
            filesystem, path + _SPLIT_INDEX_SUFFIX + _PENDING_SUFFIX, offsets[1:]
        )
        return WarcCommitMessage([path + _SPLIT_INDEX_SUFFIX, path])

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self.location)
        filesystem.create_dir(root)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path + _PENDING_SUFFIX, path)

    def _record(self, row: dict) -> bytes:
        headers = {header: row.get(name) for name, header in self.headers.items()}
        if (headers["Content-Type"] or "").startswith(HTTP_CONTENT_TYPE):
            # The reader strips HTTP headers, so the payload is no longer a full HTTP message.
            headers["Content-Type"] = (
                row.get("http_content_type") or "application/octet-stream"
            )
        record = encode_record(headers, row.get("payload") or b"")
        return gzip_member(record) if self.compression == "gzip" else record


def _list_archives(location: str) -> list[tuple[str, int, bool]]:
    """Return the path and size of each archive, and whether it has a split index."""
    filesystem, root = fs.FileSystem.from_uri(location)
    if (root_info := filesystem.get_file_info(root)).is_file:
        entries, archives = [
            root_info,
            filesystem.get_file_info(root + _SPLIT_INDEX_SUFFIX),
        ], [root]
    else:
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        archives = [
            e.path for e in entries if e.is_file and e.path.endswith(_ARCHIVE_SUFFIXES)
        ]
    sizes = {entry.path: entry.size for entry in entries if entry.is_file}
    return [
        (path, sizes[path], path + _SPLIT_INDEX_SUFFIX in sizes)
        for path in sorted(archives)
    ]


def _build_split_indexes(location: str, split_bytes: int, batches: Batches) -> Batches:
    filesystem, _ = fs.FileSystem.from_uri(location)
    for batch in batches:
        for path in batch["path"].to_pylist():
            pending_path = f"{path}.{uuid.uuid4().hex}{_PENDING_SUFFIX}"
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
                _write_split_index(
                    filesystem, pending_path, find_split_offsets(file, split_bytes)
                )
            filesystem.move(pending_path, path + _SPLIT_INDEX_SUFFIX)
        yield batch


def _write_split_index(
    filesystem: fs.FileSystem, path: str, offsets: list[int]
) -> None:
    with filesystem.open_output_stream(path, None) as index_file:
        index_file.write("\n".join(map(str, offsets)).encode())


def _evaluate_predicate(
    predicate: datasource.Filter, get_value: Callable[[str], object]
) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where comparing with null yields null."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, get_value)
        return None if child_result is None else not child_result
    value = get_value(predicate.attribute[0])
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, datasource.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _resolve_header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_headers = filter(None, map(str.strip, options.get("headers", "").split(",")))
    columns = {re.sub("[-:]", "_", header.lower()): header for header in extra_headers}
    return HEADER_COLUMNS | {
        name: header for name, header in columns.items() if name not in HEADER_COLUMNS
    }


def _to_absolute_path(location: str) -> str:
    return location if ":/" in location else os.path.abspath(location)
