"""Small-file I/O on any Spark-supported file system. Uses the Hadoop FileSystem API, as PySpark has no equivalent."""

from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder that is read and written through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._child("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists; checks the folder itself by default."""
        return self._system.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._child(""))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or ``subfolder``, or an empty list if it doesn't exist."""
        entries = (
            self._system.listStatus(self._child(subfolder))
            if self.has(subfolder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, name: str) -> bytes:
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        """Create a file. Fails without overwriting if the file already exists."""
        with closing(self._system.create(self._child(name), False)) as stream:
            stream.write(content)

    def write_all(self, files: Mapping[str, bytes]) -> None:
        for name, content in files.items():
            self.write(name, content)

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Fails without overwriting if the target already exists."""
        source = self._child(name)
        target = self._child(new_name)
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"can't move {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file as a string."""
    return HadoopFolder(spark, path).read("").decode()
