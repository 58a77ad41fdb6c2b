"""File listing and control file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df`` without moving the list out of the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = getattr(jvm, "scala.Predef").genericWrapArray(df._jdf.inputFiles()).toSeq()
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


class Folder:
    """A folder on a Hadoop-compatible file system. Path arguments are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(root)
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: list[str] = []
        self.root: str = self._fs.makeQualified(root_path).toString().rstrip("/")

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path for Spark's readers and writers."""
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._at(relative_path))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._fs.globStatus(self._at(pattern)))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths matching a glob pattern."""
        return sorted(path.rpartition("/")[2] for path in self.matches(pattern))

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, in a constant number of JVM calls."""
        if not (statuses := self._fs.globStatus(self._at(pattern))):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.removeprefix(f"{self.root}/") for path in joined_paths.split("\n")]

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        temp_path = posixpath.join(
            posixpath.dirname(relative_path), f".{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._at(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.put_in_place(temp_path, relative_path)

    def put_in_place(self, staged_path: str, target_path: str) -> None:
        """Rename a staged file or folder to ``target_path``, which must not already exist."""
        if not self._fs.rename(self._at(staged_path), self._at(target_path)):
            raise OSError(f"could not create {self.path(target_path)}")

    def new_subfolder(self, prefix: str) -> str:
        """Return a unique subfolder name, registered for cleanup by ``remove_new_subfolders``."""
        self._made.append(f"{prefix}{uuid.uuid4().hex}")
        return self._made[-1]

    def remove_new_subfolders(self) -> None:
        """Delete the subfolders registered by this instance, the only paths it can delete."""
        while self._made:
            self._fs.delete(self._at(self._made.pop()), True)

    def _at(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))
