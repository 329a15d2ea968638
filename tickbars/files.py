"""File and directory operations on any Hadoop-compatible file system. This module never deletes data."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A path accessible from every cluster node, such as ``hdfs://...`` or ``abfs://...``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this path."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._path)
        if not matches:
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of three calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def rename(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_empty(self) -> bool:
        """Atomically create an empty file if it does not exist. Only one concurrent caller gets ``True``."""
        if self.scheme == "file":
            # Hadoop's local file system checks for existence before creating, which is not atomic.
            local_file = self._java("java.io.File")(
                self._fs.makeQualified(self._path).toUri().getPath()
            )
            local_file.getParentFile().mkdirs()
            return local_file.createNewFile()
        try:
            self._fs.create(self._path, False).close()
        except Py4JJavaError:
            if not self.exists():
                raise
            return False
        return True

    def create_text(self, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = SharedPath(
            self._spark,
            f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}",
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.rename(self)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)
