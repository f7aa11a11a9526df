"""Make the library importable in the Python workers of a session.

Pandas UDFs and grouped-map functions defined in this package are pickled by
reference to their module, so each executor's Python worker must be able to
import ``cohortspark``. Where the package is not installed on the executors,
it is zipped once per SparkContext and shipped with ``addPyFile``, the same
distribution ``spark-submit --py-files`` uses. The archive holds only code.
"""

from __future__ import annotations

import tempfile
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext."""
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        _ship(sc)
        _shipped.add(app)


def _ship(sc) -> None:
    package = Path(__file__).resolve().parent
    # Spark serves the archive to the executors from the driver, as it does for --py-files.
    archive = Path(tempfile.mkdtemp(prefix="cohortspark-lib-")) / "cohortspark.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package.rglob("*.py"):
            zf.write(path, Path(package.name) / path.relative_to(package))
    sc.addPyFile(str(archive))
