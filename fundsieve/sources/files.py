"""File and directory operations on any supported file system, resolved from the path."""

from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A Hadoop file system path, for manifests, marker files and listings, not for bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def file_size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the names of the directory's direct entries, or ``[]`` if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        if not self._fs.rename(self._path, self._path_class(target)):
            raise OSError(f"Could not move {self.qualified()} to {target}.")

    def delete(self) -> None:
        """Recursively delete the path. Intended for scratch directories created by this run."""
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Mark the path for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)


def encode_folder_name(text: str) -> str:
    """Encode text as one path component, preventing path traversal and names that Spark hides."""
    name = quote(text, safe="")
    return name if name[:1].isalnum() else f"+{name}"


def task_filesystem(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and the path within it, for use in Python workers."""
    scheme, _, rest = qualified_path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    return arrow_fs.FileSystem.from_uri(uri)
