"""Directory operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._files.makeQualified(self._child(name)).toString()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. See `publish`."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file, so readers never see a partial write."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise `FileExistsError` if the target exists or the rename fails."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def supersede(self, name: str, temp_name: str) -> None:
        """Replace `name` with `temp_name`, archiving any existing entry instead of deleting it."""
        if self.contains(name):
            self.rename(name, f"_superseded-{name.replace('=', '-')}-{uuid4().hex}")
        self.rename(temp_name, name)

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, empty directory under `parent`, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/effortbook-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
