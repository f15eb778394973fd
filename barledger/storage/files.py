"""File operations missing from the DataFrame API, for any file system that Spark can access."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        statuses = self._fs.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Fetch all paths as one "{path,path}" string, since every JVM call is a round trip.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self._root.toString()}/")[1:])

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )

    def create_temporary(self) -> Callable[[], None]:
        """Create the folder, which must not exist yet, and return a callback that deletes it.

        If the callback is never called, the folder is deleted when the application exits.
        """
        if self.exists():
            raise FileExistsError(self._root.toString())
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

        def cleanup() -> None:
            self._fs.cancelDeleteOnExit(self._root)
            self._fs.delete(self._root, True)

        return cleanup

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
