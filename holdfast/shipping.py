"""Distribute this package to the executors for tasks that run Python code."""

import io
import threading
import weakref
import zipfile
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import SparkSession

from holdfast.runtime import new_scratch_path
from holdfast.sources.files import create_file, qualify_path

_registered_contexts = weakref.WeakSet()
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable in tasks, whether or not it is installed on the executors."""
    package_dir = Path(__file__).parent
    with _distribution_lock:
        # If the library was imported from an archive, it was already distributed with the application.
        if spark.sparkContext in _registered_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}.zip"
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(quote(qualify_path(spark, path), safe=":/@"))
        _registered_contexts.add(spark.sparkContext)
