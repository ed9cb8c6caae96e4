"""Versioned job outputs with atomic commits.

    <root>/v0000000003/<attempt>/<table>/part-*.parquet
    <root>/v0000000003/<attempt>/_COMMITTED
    <root>/_NEWEST

Tables are never overwritten, renamed or deleted. An interrupted job leaves an attempt with no commit marker,
which readers ignore, so the layout is safe on object stores. Each root supports one writer at a time.

`_NEWEST` is written just before each commit marker. It points to the version being committed and the previous
latest version, so finding the latest takes a constant number of requests regardless of the version count.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from convlab import files
from convlab.sources.tables import create_empty_dataframe
from convlab.workspace import new_output_path

_COMMIT_MARKER = "_COMMITTED"
_NEWEST = "_NEWEST"
_VERSION_DIGITS = 10
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


@dataclass(frozen=True)
class Version:
    """The set of tables written by a single run or micro-batch."""

    spark: SparkSession
    number: int
    path: str

    def location(self, table: str) -> str:
        return f"{self.path}/{table}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(self.location(table), partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(self.location(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.location(table))


@dataclass(frozen=True)
class Output:
    """All versions under one root. Use `latest()` for snapshot outputs and `read_all()` for append-only ones."""

    spark: SparkSession
    root: str

    def child(self, name: str) -> "Output":
        """Return an independent output in a subdirectory."""
        return Output(self.spark, f"{self.root}/{name}")

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[Version]:
        """Yield a version to write to, and commit it if the block exits without an error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        version = Version(
            self.spark, number, f"{self._folder(number)}/{uuid.uuid4().hex[:12]}"
        )
        yield version
        if self.version(number):
            raise FileExistsError(
                f"version {number} of {self.root} was committed by another run"
            )
        previous = self.latest()
        candidates = json.dumps([number, previous.number] if previous else [number])
        files.write_text(self.spark, f"{self.root}/{_NEWEST}", candidates, replace=True)
        files.write_text(self.spark, version.location(_COMMIT_MARKER), "")

    def version(self, number: int) -> Version | None:
        paths = self._committed(self._folder(number), "*")
        return Version(self.spark, number, paths[0]) if paths else None

    def latest(self) -> Version | None:
        try:
            numbers = json.loads(files.read_text(self.spark, f"{self.root}/{_NEWEST}"))
        except (FileNotFoundError, json.JSONDecodeError):
            numbers = [
                int(folder[-_VERSION_DIGITS:])
                for folder in files.matching(self.spark, self.root, _VERSION_GLOB)
            ]
        return next(
            filter(None, map(self.version, sorted(numbers, reverse=True))), None
        )

    def read_latest(self, table: str) -> DataFrame:
        """Read a table from the latest committed version."""
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        return version.read(table)

    def read_all(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table across all committed versions. If there are none and `schema` is given, return no rows."""
        paths = [
            f"{path}/{table}"
            for path in self._committed(self.root, f"{_VERSION_GLOB}/*")
        ]
        if paths:
            return self.spark.read.load(paths, "parquet", schema)
        if schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        return create_empty_dataframe(self.spark, schema)

    def _folder(self, number: int) -> str:
        return f"{self.root}/v{number:0{_VERSION_DIGITS}}"

    def _committed(self, folder: str, attempt_glob: str) -> list[str]:
        markers = files.matching(self.spark, folder, f"{attempt_glob}/{_COMMIT_MARKER}")
        return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]


def fresh_output(spark: SparkSession, job_name: str) -> Output:
    """Return a new, empty output in the shared directory, for runs with no explicit destination."""
    return Output(spark, new_output_path(spark, job_name))
