"""File system operations built on the Hadoop FileSystem API, for any storage Spark can read."""

from collections.abc import Mapping
from itertools import combinations
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or a URI such as ``hdfs://`` or ``s3a://``.

    As with Spark's readers, the path may be a glob pattern.
    """

    def __init__(self, spark: SparkSession, uri: str):
        if not str(uri).strip():
            raise ValueError("a path must not be blank")
        self.spark = spark
        self.uri = str(uri)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether any file or directory matches the path."""
        return bool(self._fs.globStatus(self._path))

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this exact name."""
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the names of all glob matches in alphabetical order."""
        return [
            match.getPath().getName() for match in self._fs.globStatus(self._path) or ()
        ]

    def first_name(self) -> str | None:
        """Return the name of the first glob match in alphabetical order, or ``None``."""
        matches = self._fs.globStatus(self._path)
        return matches[0].getPath().getName() if matches else None

    def absolute(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def overlaps(self, other: "Location") -> bool:
        """Return whether the paths are equal or one is nested under the other."""
        self_uri, other_uri = (
            location.absolute().rstrip("/") + "/" for location in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def read_text(self) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._path)
        try:
            io_utils = getattr(self.spark._jvm, "org.apache.commons.io.IOUtils")
            return io_utils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_file = self / f".{uuid4().hex}"
        target = self / name
        if target.exists():
            raise FileExistsError(target.uri)
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_file._path, target._path):
            raise OSError(f"could not create {target.uri}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        return OwnFolder(self, prefix)


class OwnFolder(Location):
    """A directory created by the current run. These are the only ones the library may delete."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.uri.rstrip('/')}/{self.name}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)


def validate_paths(
    spark: SparkSession, inputs: Mapping[str, str], outputs: Mapping[str, str]
) -> None:
    """Raise if a path is blank, an input is missing, or an output overlaps another path.

    Overwriting an overlapping output would destroy other data. ``inputs`` and ``outputs`` map role
    names, used in error messages, to paths.
    """
    paths = {**inputs, **outputs}
    for role, path in paths.items():
        if not str(path or "").strip():
            raise ValueError(f"the {role} path is blank")
    locations = {role: Location(spark, path) for role, path in paths.items()}
    for role in inputs:
        if not locations[role].exists():
            raise FileNotFoundError(f"the {role} input is missing: {paths[role]}")
    for other_role, role in combinations(locations, 2):
        if role in outputs and locations[role].overlaps(locations[other_role]):
            raise ValueError(
                f"the {role} path overlaps the {other_role} path: {paths[role]}"
            )
