"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import json
import re
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(self._as_path(path))

    @property
    def uri(self) -> str:
        return self._path.toString()

    def names(self) -> list[str]:
        """List the entry names in the directory, or return an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._as_path(self._path, name))

    def create_file(self, name: str, text: str) -> None:
        """Create a small file via write-then-rename so readers never see a partial write. Fail if it already exists."""
        temp_path = self._as_path(self._path, f".{name}.{uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._fs.rename(
            temp_path, self._as_path(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def read_file(self, name: str) -> str:
        with closing(self._fs.open(self._as_path(self._path, name))) as stream:
            return stream.readAllBytes().decode()


class OwnedFolder(Folder):
    """A directory newly created by this process, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._fs.exists(self._path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class Journal:
    """An append-only directory of small, immutable JSON records, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._known, self._last_read = 0, (0, {})

    def last_number(self) -> int:
        """Return the latest record number, or 0 if empty. Uses exponential search to avoid listing the directory."""
        latest, step = self._known, 1
        while step:
            latest, step = (
                (latest + step, 2 * step)
                if self._folder.has(f"{latest + step}.json")
                else (latest, step // 2)
            )
        self._known = latest
        return latest

    def read(self, number: int) -> dict:
        cached_number, record = self._last_read
        if cached_number != number:
            record = json.loads(self._folder.read_file(f"{number}.json"))
        if number > cached_number:
            self._last_read = number, record
        return record

    def write(self, number: int, record: dict) -> None:
        self._folder.create_file(f"{number}.json", json.dumps(record))

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self._spark, self._path)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
