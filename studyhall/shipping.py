"""Distribute this package to executors so they can import it without installing it."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from studyhall.lineage import new_work_dir
from studyhall.sources import folders

_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package into the shared directory and register it with ``addPyFile``, once per SparkContext."""
    package_dir = Path(__file__).parent
    with _lock:
        # If the package is not a directory, it was submitted as an archive and the executors already have it.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        zip_path = f"{new_work_dir(spark, package_dir.name)}.zip"
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for source_file in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folders.create_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(folders.qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)
