"""Make this library importable in Python tasks, without installing it on the executors."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from rotorwatch.session import new_work_dir
from rotorwatch.sources.folders import Folder

_ARCHIVE_NAME = f"{__package__}-modules.zip"
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            target = Folder(spark, new_work_dir(spark, "library")) / _ARCHIVE_NAME
            target.write_bytes(_zip_modules())
            sc.addPyFile(target.uri)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _modules(files(__package__), __package__):
            archive.writestr(name, module.read_bytes())
    return buffer.getvalue()


def _modules(directory: Traversable, prefix: str) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
