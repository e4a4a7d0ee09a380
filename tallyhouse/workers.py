"""Make the library importable in the executors' Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.storage.files import ManagedFolder
from tallyhouse.storage.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors, once per application.

    Call this before defining work that runs in Python workers. It is a no-op if the package was submitted as an
    archive, since the executors already have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    folder = ManagedFolder(spark, get_shared_folder(spark))
    zip_path = f"{folder.path}/tallyhouse-{folder.name}.zip"
    folder.write_bytes(zip_path, zip_buffer.getvalue())
    folder.remove_on_exit()
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)
