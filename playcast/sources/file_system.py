"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
import time
import weakref

from pyspark.sql import SparkSession

_reserved_folders = weakref.WeakKeyDictionary()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, which may be relative and need not exist."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it doesn't exist and return its fully qualified URI."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    return qualify_path(spark, folder)


def reserve_output_folder(spark: SparkSession, folder: str) -> str:
    """Reserve ``folder`` for this application's output and return the save mode to use.

    The folder must be new or empty on first use. Later writes may overwrite the application's own
    output, so a mistyped path can't delete unrelated files.
    """
    reserved = _reserved_folders.setdefault(spark.sparkContext, set())
    uri = qualify_path(spark, folder)
    if uri in reserved:
        return "overwrite"
    fs, path = _get_fs_and_path(spark, folder)
    if fs.exists(path) and len(fs.listStatus(path)):
        raise FileExistsError(
            f"{folder} holds files that this application did not write"
        )
    reserved.add(uri)
    return "append"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
    fs, path = _get_fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a completed file or folder to its final path so readers never see partial output."""
    fs, path = _get_fs_and_path(spark, source)
    if not fs.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set file modification times 1 ms apart in path order, since file streams read oldest first.

    Paths use natural sort order, so numbers compare numerically. Has no effect on object stores.
    """
    fs, path = _get_fs_and_path(spark, folder)
    listing, paths = fs.listFiles(path, True), []
    while listing.hasNext():
        paths.append(listing.next().getPath())
    now_ms = int(time.time() * 1000)
    for age_ms, path in enumerate(sorted(paths, key=_natural_sort_key, reverse=True)):
        fs.setTimes(path, now_ms - age_ms, -1)


def _natural_sort_key(path: object) -> list[str | int]:
    parts = re.split(r"((?:(?<==)-)?[0-9]+)", str(path))
    return [int(part) if index % 2 else part for index, part in enumerate(parts)]


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
