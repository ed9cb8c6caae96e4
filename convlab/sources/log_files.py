"""Read raw click logs from a flat directory of plain or gzipped text files, with one record per line.

All files are read, except those whose name starts with '_' or '.' and does not end in `.tsv` or `.gz`.
This skips markers such as `_SUCCESS` and in-progress uploads such as `.a.tsv.gz.part`.
"""

import codecs
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convlab import files
from convlab.operators.joins import lookup_join
from convlab.operators.running import with_running_count
from convlab.sources.tables import create_empty_dataframe
from convlab.workspace import materialize, scratch_copy, scratch_folder

_FILE_SPLIT_KEYS = ["read_as", "split_start"]
_HIDDEN_PREFIXES = ("_", ".")
_LOG_EXTENSIONS = (".tsv", ".gz")
# Spark silently skips hidden files and in-progress copies, and Hadoop globs fail on a colon.
_UNREADABLE_NAME_PATTERN = re.compile(r"^[_.]|[:\\]|\._COPYING_$")
_FILE_OPEN_THREADS = 32


@dataclass(frozen=True)
class LogFolder:
    """A log directory. `escaped_names` percent-decodes file names, for storage that forbids some characters."""

    spark: SparkSession
    location: str
    escaped_names: bool = False

    def stored_names(self) -> list[str]:
        """Return the sorted log file names as stored, without decoding them."""
        names = files.list_file_names(self.spark, self.location)
        return [
            name
            for name in names
            if not name.startswith(_HIDDEN_PREFIXES) or name.endswith(_LOG_EXTENSIONS)
        ]

    def log_file(self, stored_name: str) -> str:
        return unquote(stored_name) if self.escaped_names else stored_name

    @contextmanager
    def open(
        self, stored_names: Sequence[str], with_line_id: bool = False
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame of (`log_file`, `line_no`, `line`), with lines numbered from 1 in each file.

        Each split is read sequentially by one task, so line numbers are a monotonic ID plus a per-split offset,
        with no need to sort the lines. The lines are staged in scratch storage first, which keeps the IDs stable,
        decompresses each gzip file only once, and lets large files be processed in parallel.
        """
        if not stored_names:
            yield create_empty_dataframe(
                self.spark,
                "line_id bigint, " * with_line_id
                + "log_file string, line_no bigint, line string",
            )
            return
        with scratch_folder(self.spark) as staging_dir:
            with ThreadPoolExecutor(_FILE_OPEN_THREADS) as pool:
                sources = list(
                    pool.map(
                        lambda item: self._source(*item, staging_dir),
                        enumerate(stored_names),
                    )
                )
            raw_lines = _with_file_metadata(
                self.spark.read.text([source.pop("pattern") for source in sources])
            )
            with scratch_copy(raw_lines) as lines:
                yield _with_line_numbers(
                    lines,
                    self.spark.createDataFrame(pa.Table.from_pylist(sources)),
                    with_line_id,
                )

    def _source(self, file_index: int, name: str, staging_dir: str) -> dict:
        """Return a file's path and metadata, copying it to `staging_dir` under a Spark-readable name if needed."""
        folder, readable_name = self.location, name
        if _UNREADABLE_NAME_PATTERN.search(name):
            extension = "".join(re.findall(r"\.[a-z0-9]+$", name))
            folder = staging_dir
            readable_name = f"{staging_dir.rpartition('/')[2]}-{file_index}{extension}"
            files.copy(self.spark, self.location, name, f"{folder}/{readable_name}")
        return {
            "pattern": files.escape_glob(f"{folder}/{readable_name}"),
            "read_as": readable_name,
            "log_file": self.log_file(name),
            # Spark strips the byte order mark (BOM), but it must be preserved as part of the first field.
            "has_mark": files.read_first_bytes(
                self.spark, folder, readable_name, len(codecs.BOM_UTF8)
            )
            == codecs.BOM_UTF8,
        }


def open_log_files(
    spark: SparkSession, folder: str, escaped_names: bool = False
) -> AbstractContextManager[DataFrame]:
    """Read all lines as (`line_id`, `log_file`, `line_no`, `line`), valid only inside the `with` block.

    `log_file` and `line_no` form a stable key. `line_id` is sequential across files in name order, so it may
    change when files are added.
    """
    log_folder = LogFolder(spark, folder, escaped_names)
    return log_folder.open(log_folder.stored_names(), with_line_id=True)


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    # Spark percent-encodes the file name but leaves '+' unescaped, which `url_decode` would turn into a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return raw_lines.select(
        file_name.alias("read_as"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.make_valid_utf8("value").alias("line"),
    )


def _with_line_numbers(
    lines: DataFrame, sources: DataFrame, with_line_id: bool
) -> DataFrame:
    # A file containing only a BOM counts as one line, but Spark returns no rows for it.
    bom_only_files = sources.filter("has_mark").join(
        lines.select("read_as").distinct(), "read_as", "left_anti"
    )
    bom_only_lines = bom_only_files.select("read_as", F.lit(0), F.lit(0), F.lit(""))
    lines = (
        lines
        if sources.filter("has_mark").isEmpty()
        else lines.union(materialize(bom_only_lines))
    )

    # Aggregate to one row per split, holding the serial and line number of its last line.
    is_read_once = F.max("serial") - F.min("serial") + 1 == F.count("*")
    line_count = F.when(is_read_once, F.count("*")).otherwise(
        F.raise_error(F.concat("read_as", F.lit(" was read twice")))
    )
    splits = materialize(
        lines.groupBy(*_FILE_SPLIT_KEYS)
        .agg(line_count.alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "line_no",
            F.sum("lines").over(Window.partitionBy("read_as").orderBy("split_start")),
        )
        .join(sources, "read_as")
    )
    offset_from_end = F.col("last_serial") - F.col("serial")
    line_no = F.col("line_no") - offset_from_end
    line = F.when(
        F.col("has_mark") & (line_no == 1), F.concat(F.lit("﻿"), "line")
    ).otherwise(F.col("line"))
    columns = ["log_file", line_no.alias("line_no"), line.alias("line")]
    if with_line_id:
        splits = materialize(
            with_running_count(
                splits,
                [F.col("log_file"), F.col("split_start")],
                "line_id",
                F.col("lines"),
            )
        )
        columns.insert(0, (F.col("line_id") - offset_from_end).alias("line_id"))
    return lookup_join(lines, splits, _FILE_SPLIT_KEYS).select(*columns)
