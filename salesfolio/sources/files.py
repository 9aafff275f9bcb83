"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = self._hadoop_class("Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def stamp(self, path: str) -> tuple[int, int, int]:
        """Return the size in bytes, file count and modification time of a file or folder, for change detection."""
        hadoop_path = self._path(path)
        summary = self._system.getContentSummary(hadoop_path)
        modified_at = self._system.getFileStatus(hadoop_path).getModificationTime()
        return summary.getLength(), summary.getFileCount(), modified_at

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new text file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def rename_over(self, source: str, target: str) -> None:
        """Rename a file, overwriting ``target`` if it exists."""
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop_class("Options$Rename"), 1
        )
        options[0] = self._hadoop_class("Options$Rename").OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(
            self._path(self.absolute(source)),
            self._path(self.absolute(target)),
            options,
        )

    def _hadoop_class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")


class TemporaryFolder(FileSystem):
    """A uniquely named folder under ``parent`` that is deleted on application exit, if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._own = self._path(self.path)
        self._system.mkdirs(self._own)
        self._system.deleteOnExit(self._own)

    def keep(self) -> None:
        """Cancel the folder's deletion on application exit."""
        self._system.cancelDeleteOnExit(self._own)

    def remove(self) -> None:
        self._system.delete(self._own, True)
        self.keep()
