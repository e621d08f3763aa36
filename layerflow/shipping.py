"""Make this package importable on a cluster's Python workers."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from layerflow import storage

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute layerflow to the executors, once per application."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(storage.__file__).parent
    zip_buffer = io.BytesIO()
    # A package imported from an archive was already distributed through --py-files.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = (
            f"{storage.scratch_folder(spark, 'code')}/layerflow-{uuid.uuid4().hex}.zip"
        )
        storage.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)
