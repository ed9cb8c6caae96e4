"""Small-file utilities for any Hadoop-compatible file system available to the Spark session."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    file_system, path = resolve(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file names in a folder (non-recursive)."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        raise FileNotFoundError(folder)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(path)
        if status.isFile()
    )


def write_text(
    spark: SparkSession, location: str, text: str, replace: bool = False
) -> None:
    """Write a UTF-8 file. Fails if the file already exists, unless `replace` is set."""
    file_system, path = resolve(spark, location)
    with closing(file_system.create(path, replace)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        raise FileNotFoundError(location)
    folder, _, name = location.rpartition("/")
    with closing(_open(spark, folder, name)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_bytes(spark: SparkSession, folder: str, name: str, count: int) -> bytes:
    """Read the first `count` bytes of a file, decompressing it if its extension matches a codec."""
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(resolve(spark, f"{folder}/{name}")[1])
    with closing(_open(spark, folder, name)) as raw, closing(
        codec.createInputStream(raw) if codec else raw
    ) as stream:
        return bytes(stream.readNBytes(count))


def copy(spark: SparkSession, folder: str, name: str, target: str) -> None:
    """Copy a file to a new location."""
    file_system, path = resolve(spark, target)
    with closing(_open(spark, folder, name)) as source, closing(
        file_system.create(path, False)
    ) as sink:
        source.transferTo(sink)


def _open(spark: SparkSession, folder: str, name: str) -> JavaObject:
    """Open a file. Local files bypass checksums, as Hadoop cannot build a checksum path for a name with a colon."""
    file_system, path = resolve(spark, f"{folder}/{name}")
    return (
        file_system.getRawFileSystem()
        if file_system.getUri().getScheme() == "file"
        else file_system
    ).open(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def to_glob_pattern(spark: SparkSession, location: str) -> str:
    """Return a glob pattern that matches exactly one existing file or folder."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        raise FileNotFoundError(location)
    qualified_path = file_system.makeQualified(path)
    return qualified_path.toString() + ("" if qualified_path.isRoot() else "{}")
