"""Versioned output directories that tolerate job failures and reruns.

Every write goes to a new directory ``<store>/<name>/v<number>-<id>`` and is committed by creating
the empty marker ``v<number>-<id>.done`` next to it. Readers therefore see either the old or the new
output, never a partial write, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.runtime import new_scratch_folder, create_small_dataframe
from ridgebeam.sources import files

logger = logging.getLogger(__name__)

OUTPUT_DIR_CONF = "spark.ridgebeam.output.dir"
_DONE_MARKER = ".done"


@dataclass(frozen=True)
class Store:
    """A directory of named, versioned outputs."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_folder(spark, purpose))

    @classmethod
    def for_job(cls, spark: SparkSession, name: str) -> Store:
        """Return a built-in job's store under ``OUTPUT_DIR_CONF``, or a scratch store if unset."""
        output_dir = spark.conf.get(OUTPUT_DIR_CONF, None)
        return (
            cls(spark, f"{output_dir}/{name}")
            if output_dir
            else cls.scratch(spark, name)
        )

    def child(self, name: str) -> Store:
        return Store(self.spark, f"{self.path}/{name}")

    def versions(self, name: str) -> list[str]:
        """List the directories of an output's committed versions, oldest first."""
        output_dir = f"{self.path}/{name}"
        markers = [
            entry
            for entry in files.list_folder(self.spark, output_dir)
            if entry.endswith(_DONE_MARKER)
        ]
        return [
            f"{output_dir}/{marker.removesuffix(_DONE_MARKER)}" for marker in markers
        ]

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def names(self) -> list[str]:
        """List the outputs that have a committed version."""
        return [
            name for name in files.list_folder(self.spark, self.path) if self.has(name)
        ]

    def latest(self, name: str) -> str:
        """Return the directory of an output's latest committed version."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(
                f"{self.path} holds no finished output named {name}"
            )
        return versions[-1]

    @contextmanager
    def publish(self, name: str, tag: str = "") -> Iterator[str]:
        """Yield a new version directory and commit it if the block succeeds."""
        output_dir = f"{self.path}/{name}"
        version_numbers = [
            entry[1:].partition("-")[0]
            for entry in files.list_folder(self.spark, output_dir)
        ]
        next_version = (
            max(
                (int(number) for number in version_numbers if number.isdigit()),
                default=0,
            )
            + 1
        )
        version_dir = f"{output_dir}/v{next_version:08d}-{uuid.uuid4().hex[:8]}{tag}"
        yield version_dir
        files.write_bytes(self.spark, version_dir + _DONE_MARKER, b"")
        logger.info("wrote %s", version_dir)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a Parquet table and return a DataFrame that reads it."""
        with self.publish(name) as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.latest(name))

    def write_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table if it is already committed; otherwise build and write it."""
        return self.read(name) if self.has(name) else self.write(name, build())

    def read_all(self, ddl: str) -> DataFrame:
        """Read the union of the latest version of every table, such as all runs in a history."""
        version_dirs = [self.latest(name) for name in self.names()]
        if not version_dirs:
            return create_small_dataframe(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(*version_dirs)

    def write_json(self, name: str, value: Any) -> None:
        with self.publish(name) as version_dir:
            files.write_bytes(
                self.spark, f"{version_dir}/value.json", json.dumps(value).encode()
            )

    def read_json(self, name: str) -> Any:
        return json.loads(
            files.read_bytes(self.spark, f"{self.latest(name)}/value.json")
        )

    def pin(self, name: str, value: Any) -> None:
        """Persist a value on a job's first run and raise if the job resumes with a different one."""
        if not self.has(name):
            self.write_json(name, value)
        elif self.read_json(name) != json.loads(json.dumps(value)):
            raise ValueError(
                f"{self.path} was started with other {name}; use a new folder"
            )
