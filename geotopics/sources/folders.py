"""File system operations that Spark's readers and writers do not cover, for any Hadoop URI."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the session's Hadoop file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._fs.listStatus(self._at(name))
            ]
            if self.exists(name)
            else []
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        stream = self._fs.create(self._at(f"{name}.pending"), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(f"{name}.pending", name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass directories that they created."""
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
