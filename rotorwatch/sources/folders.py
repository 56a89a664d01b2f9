"""Directory operations and atomic writes on any file system that Spark supports.

Output is written to a hidden staging path and committed by rename, so readers never see part of it.
An overwrite creates the next version, such as `v000002`, and readers use the latest one. Nothing is
ever deleted, so a failed rerun leaves the last successful output in place, in-progress scans keep
their files, and a mistyped path causes no data loss.

Exports to other tools need a stable path. They are published to the `current` subdirectory,
and previous versions are archived under `_earlier`.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

CURRENT = "current"
_VERSION_PATTERN = "v" + "[0-9]" * 6


class Folder:
    """A path accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return JavaClass(class_name, self.spark._jvm._gateway_client)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use outside Spark."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists. Glob patterns are supported."""
        return bool(self._files.globStatus(self._location))

    def make(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file at this path. Fail if the file already exists."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def paths(self, *patterns: str) -> list[str]:
        """List the full paths of entries that match any of the glob patterns."""
        matches = self._matches("{" + ",".join(patterns) + "}") if patterns else []
        if not matches:
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        jvm_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        return (
            self._java("scala.Predef")
            .genericWrapArray(jvm_paths)
            .mkString("\0")
            .split("\0")
        )

    def names(self, *patterns: str) -> list[str]:
        """List the base names of entries that match any of the glob patterns."""
        return [path.rpartition("/")[2] for path in self.paths(*patterns)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._location.suffix(f"/{pattern}")) or []

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"another job wrote {target.path} in the meantime")
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def adding(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to the new entry `name` on success."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        yield staging.path
        staging.move_to(self / name)

    def newest_version(self) -> "Folder | None":
        """Return the latest version directory, or None if there are no versions."""
        name = self.last_name(_VERSION_PATTERN)
        return self / name if name else None

    def next_version_name(self) -> str:
        """Return the directory name for the next version."""
        latest = self.last_name(_VERSION_PATTERN)
        if latest is None:
            self.require_unused()
        return f"v{int(latest[1:]) + 1 if latest else 1:06}"

    def require_unused(self) -> None:
        """Raise if this path is a file or contains non-hidden entries."""
        if self._files.isFile(self._location) or self.last_name("[^_.]*"):
            raise FileExistsError(
                f"{self.path} holds other data; write to a folder of its own"
            )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and commit it as the next version of `path` on success."""
    folder = Folder(spark, path)
    with folder.adding(folder.next_version_name()) as staging:
        yield staging


@contextmanager
def handing_over(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and publish it as `<path>/current` on success.

    The directory is briefly missing between the two renames, but never contains partial output.
    """
    folder = Folder(spark, path)
    current = folder / CURRENT
    archive = folder / "_earlier"
    if not archive.exists():
        folder.require_unused()
        archive.make()
    with folder.adding(CURRENT) as staging:
        yield staging
        if current.exists():
            current.move_to(archive / archive.next_version_name())


def resolve_path(spark: SparkSession, path: str, description: str = "input") -> str:
    """Resolve `path` to its `current` directory or latest version, or to itself if unversioned."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"the {description} does not exist: {path}")
    name = folder.last_name(f"{{{CURRENT},{_VERSION_PATTERN}}}")
    return f"{folder.path}/{name}" if name else folder.path
