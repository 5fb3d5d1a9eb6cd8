"""Access storage through Spark's Hadoop file systems to support any path that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GLOB_ESCAPE_TABLE = str.maketrans(
    {character: f"\\{character}" for character in "\\*?[]{}"}
)


def list_files(spark: SparkSession, *folders: str, recursive: bool = True) -> DataFrame:
    """List non-hidden files under ``folders``, using the schema of an exported storage listing.

    No files are opened, and Spark distributes the listing when there are many directories.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(list(folders))
        .select(
            F.col("path").alias("file_uri"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
    )


def list_files_in_existing_folders(
    spark: SparkSession, folders: list[str], recursive: bool
) -> DataFrame | None:
    """List files under literal (non-glob) paths, skipping missing ones; None if none exist."""
    if not folders:
        return None
    try:
        return list_files(spark, *map(literal_path, folders), recursive=recursive)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    non_empty_paths = [
        literal_path(folder)
        for folder in folders
        if not is_missing_or_empty(spark, folder)
    ]
    return (
        list_files(spark, *non_empty_paths, recursive=recursive)
        if non_empty_paths
        else None
    )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return path.translate(_GLOB_ESCAPE_TABLE)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and remove redundant slashes to match the path a catalog would report."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def paths_overlap(first: str, second: str) -> bool:
    """Return whether two qualified paths are equal or one contains the other."""
    return f"{first}/".startswith(f"{second}/") or f"{second}/".startswith(f"{first}/")


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is an empty directory."""
    fs, hadoop_path = _open(spark, path)
    return (
        not fs.exists(hadoop_path) or not fs.listStatusIterator(hadoop_path).hasNext()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _open(spark, path)
    return fs.isFile(hadoop_path)


def list_relative_files(spark: SparkSession, folder: str) -> list[str]:
    """List relative paths of non-hidden files under ``folder``; empty if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    return list(_iter_visible_files(fs, hadoop_path)) if fs.exists(hadoop_path) else []


def _iter_visible_files(fs: Any, folder: Any) -> Iterator[str]:
    for status in fs.listStatus(folder):
        path = status.getPath()
        name = path.getName()
        if name.startswith(".") or (name.startswith("_") and "=" not in name):
            continue
        if status.isDirectory():
            yield from (
                f"{name}/{subpath}" for subpath in _iter_visible_files(fs, path)
            )
        else:
            yield name


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file within its file system, creating the destination directory if needed."""
    fs, destination_path = _open(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(source), destination_path):
        raise OSError(f"could not move {source} to {destination}")


def _open(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
