"""Make this library importable in the executors' Python workers."""

import io
import os
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import bankmart
from bankmart.sources.files import create_file, qualify_path
from bankmart.workspace import is_local_mode, get_checkpoint_dir, unique_name

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to current and future executors, once per application.

    Does nothing if it was imported from an archive, since ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(bankmart.__file__).resolve().parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    if is_local_mode(spark):
        search_path = filter(
            None, [str(package_dir.parent), sc.environment.get("PYTHONPATH")]
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(search_path)
    else:
        archive_path = f"{get_checkpoint_dir(spark)}/{unique_name('library')}.zip"
        create_file(spark, archive_path, _build_archive(package_dir))
        sc.addPyFile(qualify_path(spark, archive_path))
    _shipped_contexts.add(sc)


def _build_archive(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
