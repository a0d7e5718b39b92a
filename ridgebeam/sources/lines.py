"""Read text files as DataFrames of numbered lines, the input format for all text parsers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, sha2, when, xxhash64

from ridgebeam.functions import sql, text
from ridgebeam.runtime import (
    join_lookup_table,
    repartition_if_small,
    tune_for_wide_rows,
)
from ridgebeam.sources.store import Store

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string, landed_at timestamp_ntz"
LINE_NO_BITS = 31
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_FILE_COLUMNS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS block_start",
    "value AS line_text",
    # Always UTC, regardless of the session time zone.
    "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), "
    "timestamp_ntz'1970-01-01') AS landed_at",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file, or from all files in a folder."""
    return read_lines_per_path(spark, path)[0]


def read_lines_per_path(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Return one DataFrame of lines per path, with line IDs that are unique across all paths."""
    tune_for_wide_rows(spark)
    dfs, file_offset = [], 0
    for path in paths:
        lines, file_count = number_lines(
            spark.read.text(path).selectExpr(*_FILE_COLUMNS), file_offset
        )
        dfs.append(lines)
        file_offset += file_count
    return dfs


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream text files from a folder. Each micro-batch can be passed to :func:`number_lines`."""
    tune_for_wide_rows(spark)
    stream_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder
    )
    return stream_df.selectExpr(*_FILE_COLUMNS)


def number_lines(raw_lines: DataFrame, first_file_no: int = 0) -> tuple[DataFrame, int]:
    """Add ``line_no`` and ``line_id`` to a raw text scan; return the lines and the file count.

    Large files are read in blocks by many tasks. A first pass counts the lines per block, and later
    scans assign IDs on the fly, so the text is never copied or shuffled. The broadcast is 16 bytes
    per block, far smaller than the scan's own plan. IDs depend only on file names and contents,
    and the files must not change while the result is in use.
    """
    spark = raw_lines.sparkSession
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        # Pin this setting so that file splits stay stable when executors are added or removed.
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    block_key = xxhash64("file_name", "block_start")
    blocks = (
        raw_lines.groupBy("file_name", "block_start")
        .count()
        .withColumn("key", block_key)
        .toArrow()
    )
    blocks = blocks.sort_by([("file_name", "ascending"), ("block_start", "ascending")])
    file_no = (
        blocks["file_name"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    keys = blocks["key"].to_numpy()
    line_counts = blocks["count"].to_numpy()
    line_offsets = np.cumsum(line_counts) - line_counts
    first_ids = (file_no.astype(np.int64) + first_file_no) << LINE_NO_BITS
    first_ids += line_offsets - line_offsets[np.searchsorted(file_no, file_no)]
    block_lookup = spark.sparkContext.broadcast(
        (np.sort(keys), first_ids[np.argsort(keys)])
    )

    @arrow_udf("long")
    def assign_line_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (sorted_keys, start_ids), lines_seen = block_lookup.value, {}
        for batch in batches:
            batch_keys = batch.to_numpy()
            ids = np.arange(len(batch))
            for start, end in pairwise(
                [
                    0,
                    *np.flatnonzero(batch_keys[1:] != batch_keys[:-1]) + 1,
                    len(batch_keys),
                ]
            ):
                block_idx = np.searchsorted(sorted_keys, batch_keys[start]) % len(
                    sorted_keys
                )
                if sorted_keys[block_idx] != batch_keys[start]:
                    raise ValueError(
                        "the files or their blocks changed since they were counted"
                    )
                ids[start:end] += (
                    start_ids[block_idx] + lines_seen.get(block_idx, 0) - start
                )
                lines_seen[block_idx] = lines_seen.get(block_idx, 0) + end - start
            yield pa.array(ids)

    # The UDF must see every line, so mark it nondeterministic to prevent predicate pushdown.
    numbered_lines = raw_lines.withColumn(
        "line_id", assign_line_ids.asNondeterministic()(block_key)
    ).selectExpr(
        "line_id",
        "file_name",
        f"int(line_id & {2**LINE_NO_BITS - 1}) AS line_no",
        "line_text",
        "landed_at",
    )
    return numbered_lines, int(file_no.max(initial=-1)) + 1


def fingerprint(lines: DataFrame) -> list[int | None]:
    """Return the line count and checksum, used to verify that a resumed job has the same input."""
    return list(
        lines.selectExpr("count(*)", "bit_xor(xxhash64(line_id, line_text))").first()
    )


@dataclass(frozen=True)
class Header:
    """The most common header and the number of files with a different first line."""

    line_text: str
    fields: list[str]
    n_others: int


def detect_header(lines: DataFrame) -> Header:
    """Return the most common header, or an empty header if there are no files."""
    line_text, fields, n_others = (
        lines.filter("line_no = 0")
        .selectExpr("line_id", f"{sql.evaluate_once('line_text')} AS header")
        .groupBy("header")
        .agg(count("*").alias("n"), F.min("line_id").alias("first_id"))
        .selectExpr(
            "min_by(header, (-n, first_id)) AS usual", "sum(n) - max(n) AS n_others"
        )
        .selectExpr("usual", text.csv_fields("usual"), "n_others")
        .first()
    )
    if line_text is None:
        return Header("", [], 0)
    if fields is None:
        raise ValueError("the header has invalid quoting")
    return Header(line_text, fields, n_others)


def get_data_lines(lines: DataFrame, header: Header) -> DataFrame:
    """Drop each file's header line and add the ``usual_header`` and ``repeats_header`` flags."""
    data_lines = lines.filter("line_no > 0")
    matches_header = col("line_text") == header.line_text
    if not header.n_others:
        return data_lines.withColumns(
            {"usual_header": lit(True), "repeats_header": matches_header}
        )
    digest = sha2("line_text", 256)
    other_headers = (
        lines.filter("line_no = 0").filter(~matches_header).groupBy("file_name")
    )
    other_headers = other_headers.agg(F.min(digest).alias("_header"))
    has_common_header = col("_header").isNull()
    repeats_header = when(has_common_header, matches_header).otherwise(
        digest == col("_header")
    )
    flags = {"usual_header": has_common_header, "repeats_header": repeats_header}
    joined_df = join_lookup_table(
        data_lines, other_headers, header.n_others, ["file_name"], "line_no", "left"
    )
    return joined_df.withColumns(flags).drop("_header")


def with_fields(lines: DataFrame, n_fields: int) -> DataFrame:
    """Split CSV lines into ``_fields``, which is null for invalid quoting or a wrong field count."""
    split_df = repartition_if_small(lines).withColumn(
        "_fields", expr(sql.evaluate_once(text.csv_fields("line_text")))
    )
    return split_df.withColumn(
        "_fields", expr(f"IF(size(_fields) = {n_fields}, _fields, NULL)")
    )


def write_with_header(
    lines: DataFrame,
    header: str,
    folder: str,
    options: Mapping[str, str | int] | None = None,
) -> None:
    """Write a single column of preformatted ASCII lines, starting every file with ``header``.

    Only the CSV writer emits a header per file. Its separator and quote are set to characters that
    never occur in the data, so nothing is escaped. ``options`` are passed through to the writer.
    """
    separator, quote = [
        char for char in map(chr, range(0xE000, 0xF900)) if char not in header
    ][:2]
    lines.toDF(header).write.options(**(options or {})).csv(
        folder,
        header=True,
        sep=separator,
        quote=quote,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def quarantine_invalid_lines(
    parsed: DataFrame, store: Store, *details: str
) -> DataFrame:
    """Store parsed lines, write those with a ``reason`` to 'quarantine', and return the valid ones.

    Downstream steps read the stored columns, so each line is parsed only once.
    """
    invalid_line_text = expr("IF(reason IS NULL, NULL, line_text)")
    stored_df = store.write("parsed", parsed.withColumn("line_text", invalid_line_text))
    store.write("quarantine", rejected(stored_df, *details))
    return accepted(stored_df, *details)


def rejected(parsed: DataFrame, *details: str) -> DataFrame:
    """Return the invalid lines with their raw text, rejection reason and error details."""
    invalid_df = parsed.filter("reason IS NOT NULL")
    return invalid_df.select(
        "line_id", "file_name", "line_no", "line_text", "reason", *details
    )


def accepted(parsed: DataFrame, *details: str) -> DataFrame:
    """Return the valid lines without the raw text and error columns."""
    return parsed.filter("reason IS NULL").drop("line_text", "reason", *details)
