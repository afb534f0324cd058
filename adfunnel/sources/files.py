"""File utilities for any Hadoop-compatible file system. Existing files are never overwritten."""

import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, _HADOOP_PATH)
        self._root, self._system = _resolve_path(spark, self.path)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self.child(name)))

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden (prefixed with '_' or '.')."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_in(self, source: str, name: str) -> None:
        """Move the file or directory `source` into this directory as `name`, which must not exist."""
        target = self._hadoop_path(self.child(name))
        if self._system.exists(target):
            raise FileExistsError(self.child(name))
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._hadoop_path(source), target):
            raise OSError(f"could not rename {source} to {self.child(name)}")

    def add(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Create `name` atomically by calling `write_fn` on a hidden staging path and then renaming it."""
        staging_path = self.child(f"_attempt-{uuid.uuid4().hex}")
        write_fn(staging_path)
        self.move_in(staging_path, name)

    def add_text(self, name: str, text: str) -> None:
        def write_text(path: str) -> None:
            with closing(self._system.create(self._hadoop_path(path), False)) as stream:
                stream.write(text.encode())

        self.add(name, write_text)

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._hadoop_path(self.child(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()


class ManagedFolder(Folder):
    """A directory with a unique random name under `parent`. Deletion is restricted to these directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def delete_entries(self, should_delete: Callable[[str], bool]) -> None:
        for name in filter(should_delete, self.names()):
            self._delete(self._hadoop_path(self.child(name)))

    def delete(self) -> None:
        """Recursively delete the directory if it exists."""
        if self.exists():
            self._delete(self._root)

    def _delete(self, path: JavaObject) -> None:
        if not self._system.delete(path, True):
            raise OSError(f"could not delete {path}")
