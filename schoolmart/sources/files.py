"""Path operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer options that make an overwrite replace the whole directory and write the _SUCCESS marker,
# regardless of cluster defaults.
DEFAULT_COMMIT_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
NO_MARKER_COMMIT_OPTIONS = {
    **DEFAULT_COMMIT_OPTIONS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Writer options for Parquet tables with many narrow rows, which the default codec compresses poorly.
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_PARQUET_PART = re.compile(r"part-(?P<task>\d+)-.{36}[-.]c(?P<file>\d+)\b.*\.parquet")


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_parquet_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each Parquet part file from a single write to its size in bytes, in row order."""
    fs, hadoop_path = _resolve(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    matches = [
        _PARQUET_PART.fullmatch(name)
        for name in sizes
        if not name.startswith(("_", "."))
    ]
    if not all(matches):
        raise OSError(f"{folder} holds files that are not parts of a Parquet write")
    sorted_matches = sorted(
        matches, key=lambda match: (int(match["task"]), int(match["file"]))
    )
    return {join(folder, match[0]): sizes[match[0]] for match in sorted_matches}


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the values of a table's integer partition column in ascending order."""
    partition_specs = [name.partition("=") for name in list_names(spark, folder)]
    return sorted(int(value) for name, _, value in partition_specs if name == column)


def require(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` listing all missing input paths, if there are any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory so that it appears at ``target`` atomically."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only for scratch directories this process created."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)
