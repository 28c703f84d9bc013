"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections import defaultdict
from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession

# Names generated by this run, keyed by parent folder. Only these may ever be deleted.
_own_names: dict[str, set[str]] = defaultdict(set)


class Folder:
    """A folder on a file system shared by the whole cluster. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        folder_path = self._hadoop_path(path)
        self._fs = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(folder_path).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        entries = self._fs.globStatus(self._child("*")) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def stamp(self, name: str) -> str:
        """Return a file's modification time and size as a fingerprint for change detection."""
        status = self._fs.getFileStatus(self._child(name))
        return f"{status.getModificationTime()}/{status.getLen()}"

    def new_name(self) -> str:
        """Generate a unique subfolder name and register it as owned by this run."""
        name = uuid4().hex
        _own_names[self.path].add(name)
        return name

    def remove_own(self, keep: Collection[str]) -> None:
        """Delete the subfolders this run registered with ``new_name``, except those in ``keep``."""
        for name in _own_names[self.path].difference(keep):
            self._fs.delete(self._child(name), True)
            _own_names[self.path].discard(name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> str:
        self._fs.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if self.contains(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on close or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/feedmill-{uuid4().hex}")
        self._own_path = self._hadoop_path(self.path)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def close(self) -> None:
        self._fs.delete(self._own_path, True)
        self._fs.cancelDeleteOnExit(self._own_path)
