"""Make this package importable in Python tasks, whether or not executors have it installed."""

from __future__ import annotations

import shutil
import threading
import weakref
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parent

_lock = threading.Lock()
_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc not in _contexts_with_package and _PACKAGE_DIR.is_dir():
            archive = Path(
                SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-source"
            )
            sc.addPyFile(
                shutil.make_archive(
                    archive, "zip", _PACKAGE_DIR.parent, _PACKAGE_DIR.name
                )
            )
            _contexts_with_package.add(sc)
