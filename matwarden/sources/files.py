"""File utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a file system accessible to the cluster. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @staticmethod
    def around(spark: SparkSession, path: str) -> "Folder":
        """Return the folder at ``path``, or its parent folder if ``path`` is not a directory."""
        folder = Folder(spark, path)
        if folder.is_directory():
            return folder
        return Folder(spark, folder.qualified_path.rpartition("/")[0] + "/.")

    @property
    def qualified_path(self) -> str:
        """The fully qualified path of the folder, including its scheme."""
        return self._fs.makeQualified(self._root).toString().rstrip("/")

    def exists(self, name: str = ".") -> bool:
        """Return whether the entry ``name`` exists. Defaults to the folder itself."""
        return self._fs.exists(self._child(name))

    def is_directory(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._root)

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted entry names in the subfolder ``name``."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of the data under ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def make_folder(self, name: str) -> None:
        """Create the subfolder ``name`` and any missing parents."""
        self._fs.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"{self.path}/{name} could not be moved to {new_name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted by `discard` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def discard(self) -> None:
        """Delete the temporary folder and its contents."""
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)
