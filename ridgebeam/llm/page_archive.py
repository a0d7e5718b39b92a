"""Read and write crawled pages as WARC archives with payload deduplication."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    regexp_extract,
    sha1,
    sha2,
    unhex,
    xxhash64,
)

from ridgebeam.llm import warc
from ridgebeam.llm.tables import materialize, with_group_aggregates, exclude_ids
from ridgebeam.sources import files

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID_PREFIX = "<urn:page:"
_SALT_BUCKETS = 4096
_SALTED_KEY = ["refers_to", "salt"]


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    crawled_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new directory.

    The payload is the full HTML in UTF-8, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the largest ID is written as a response record and the
    rest as revisit records. Duplicate rows produce duplicate records, a row with a null ID is
    always a response, and a row with a null URL has no target URI. Other columns are ignored.
    Empty input produces an empty directory.
    """
    warc.register(pages.sparkSession)
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    payloads = pages.select("page_id", col("url").alias("target_uri"), payload)
    payloads = payloads.withColumn(
        "payload_digest", concat(lit("sha1:"), sha1("payload"))
    )

    # Archives record a SHA-1 digest, but SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    eligible = payloads.filter(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    digests = materialize(
        eligible.withColumn("payload", unhex(sha2("payload", 256))), "digests"
    )
    duplicates = with_group_aggregates(
        digests, "payload", at_least=2, response=F.max("page_id")
    )
    revisits = materialize(
        duplicates.filter("page_id < response").drop("payload", "members"), "revisits"
    )

    responses = exclude_ids(
        payloads, revisits.select("page_id"), "page_id"
    ).withColumns(
        {
            "record_type": lit("response"),
            "content_type": lit("text/html; charset=utf-8"),
        }
    )
    revisit_records = revisits.withColumns(
        {
            "record_type": lit("revisit"),
            "refers_to": _format_record_id("response"),
            "profile": lit(_REVISIT_PROFILE),
        }
    )
    date = f"{(crawled_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    fallback_id = concat(lit("<urn:uuid:"), F.expr("uuid()"), lit(">"))
    records = responses.unionByName(
        revisit_records.drop("response"), allowMissingColumns=True
    )
    records = records.withColumns(
        {
            "record_id": coalesce(_format_record_id("page_id"), fallback_id),
            "date": lit(date),
        }
    )
    records.write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str, **derived: Column) -> DataFrame:
    """Read each record's ``page_id``, ``url``, ``record_type``, ``refers_to`` and full ``payload``.

    Revisit records resolve to the payload of the referenced page. If given, ``derived`` columns
    replace ``payload``. They are computed from it once per response, so payloads aren't shuffled.
    """
    derived = derived or {"payload": col("payload")}
    meta_cols = [
        _parse_page_id("record_id").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    ]
    value_cols = [expr.alias(name) for name, expr in derived.items()]
    responses = materialize(
        _read_records(spark, path, "response").select(*meta_cols, *value_cols),
        "responses",
    )
    revisits = _read_records(spark, path, "revisit")
    revisits = materialize(
        revisits.select(*meta_cols, _parse_page_id("refers_to").alias("refers_to")),
        "revisits",
    )

    # Salt the join key to avoid skew on popular responses, replicating each once per salt in use.
    salted = revisits.withColumn("salt", pmod(xxhash64("page_id"), lit(_SALT_BUCKETS)))
    originals = responses.select(col("page_id").alias("refers_to"), *derived)
    replicated = (
        salted.select("refers_to", "salt").distinct().join(originals, "refers_to")
    )
    resolved = salted.join(
        replicated.dropDuplicates(_SALTED_KEY), _SALTED_KEY, "left"
    ).drop("salt")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _read_records(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    bytes_per_core = files.size(spark, path) // spark.sparkContext.defaultParallelism
    partition_bytes = min(max(bytes_per_core, warc.SPLIT_BYTES), warc.PARTITION_BYTES)
    return warc.read(
        spark,
        path,
        col("record_type") == record_type,
        partition_bytes=str(partition_bytes),
    )


def _format_record_id(page_id_column: str) -> Column:
    return concat(lit(_ID_PREFIX), col(page_id_column).cast("string"), lit(">"))


def _parse_page_id(record_id_column: str) -> Column:
    return regexp_extract(record_id_column, f"^{_ID_PREFIX}(.*)>$", 1).try_cast("long")
