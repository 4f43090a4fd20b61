"""Basic file operations on any file system that Spark is configured for."""

from contextlib import closing

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._client = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._client.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._client.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        with closing(self._client.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file; an existing one is never overwritten."""
        with closing(self._client.create(self._path(path), False)) as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder, failing if the target already exists."""
        self.require_absent(target)
        self._client.mkdirs(self._path(target).getParent())
        if not self._client.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders created by this run."""
        self._client.delete(self._path(folder), True)

    def require_absent(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        self.require_absent(path)
        self._client.mkdirs(self._path(path))
        self._client.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a temporary folder early and cancel its delete-on-exit registration."""
        self.remove(path)
        self._client.cancelDeleteOnExit(self._path(path))
